"""Streaming ingestion that casts valid records and quarantines malformed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import INDEX_COL, KEY_COL
from riskframe.operators.tables import derive_columns, union_all
from riskframe.plans.features import CARD_AMOUNTS
from riskframe.plans.histories import CARD_OPENED
from riskframe.session import create_small_table
from riskframe.sources.dataset import Dataset
from riskframe.sources.schema import any_malformed, cast_by_suffix
from riskframe.sources.stored_tables import AppendTable
from riskframe.storage import materialize, resolve_output_folder, subpath
from riskframe.streaming.sinks import commit_batches

CARD_SCHEMA = {KEY_COL: "bigint", INDEX_COL: "bigint"} | dict.fromkeys(
    [*CARD_AMOUNTS, CARD_OPENED], "string"
)


def ingest_typed(stream_df: DataFrame, output_dir: str) -> DataFrame:
    """Append valid rows to ``clean``, cast by column suffix, and malformed rows to ``quarantine`` unchanged.

    Each file is read once. Return the union of both tables, cast by suffix, with a ``quarantined`` flag.
    """
    spark = stream_df.sparkSession
    is_malformed = any_malformed(stream_df)
    clean, quarantine = (
        AppendTable(spark, subpath(output_dir, name))
        for name in ("clean", "quarantine")
    )

    def quarantine_and_cast(batch_df: DataFrame, commit_label: str) -> DataFrame:
        raw_df = materialize(batch_df)
        quarantine.commit(commit_label, raw_df.filter(is_malformed))
        return cast_by_suffix(raw_df.filter(f"NOT {is_malformed}"))

    def read_with_quarantine_flag(table: AppendTable) -> DataFrame:
        typed_df = cast_by_suffix(
            table.read() or create_small_table(spark, [], stream_df.schema)
        )
        return derive_columns(typed_df, {"quarantined": str(table is quarantine)})

    commit_batches(stream_df, clean, "append", quarantine_and_cast)
    return union_all(map(read_with_quarantine_flag, (clean, quarantine)))


def stream_typed_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream typed card records to ``cards/clean`` and raw malformed records to ``cards/quarantine``."""
    cards_df = Dataset(spark, input_dir).stream(
        "debitcard_1", CARD_SCHEMA, files_per_batch
    )
    return ingest_typed(
        cards_df, subpath(resolve_output_folder(spark, output_dir), "cards")
    )
