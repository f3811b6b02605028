"""Exactly-once streaming sinks for stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskframe.session import create_small_table
from riskframe.sources.stored_tables import AppendTable, KeyedTable
from riskframe.storage import scratch_scope, subpath


def commit_batches(
    stream_df: DataFrame,
    table: AppendTable,
    mode: str,
    transform_batch: Callable[
        [DataFrame, str], DataFrame
    ] = lambda batch_df, commit_label: batch_df,
) -> None:
    """Commit all available micro-batches. The checkpoint is stored under the table path to keep the two in sync.

    ``transform_batch`` takes a micro-batch and its commit label, and returns the rows to write.
    """

    @scratch_scope()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (commit_label := f"batch_{batch_id}") in table.labels():
            # A replayed batch is already committed, but Spark saves aggregation state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(commit_label, transform_batch(batch_df, commit_label))

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", subpath(table.path, "checkpoint")
    )
    writer.foreachBatch(commit_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def upsert_aggregates(
    aggregates_df: DataFrame, path: str, keys: list[str]
) -> DataFrame:
    """Upsert the aggregate rows updated by each micro-batch and return the table's current rows."""
    table = KeyedTable(aggregates_df.sparkSession, path, keys)
    commit_batches(aggregates_df, table, "update")
    return (
        table.read()
        if table.labels()
        else create_small_table(table.spark, [], aggregates_df.schema)
    )
