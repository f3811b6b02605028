"""Incremental streaming aggregations. Micro-batches are partially aggregated by key before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import INDEX_COL, KEY_COL, MONTH, PATTERN_COL, WEEK_COL
from riskframe.operators.joins import build_key_range_filter
from riskframe.operators.patterns import with_patterns
from riskframe.operators.reduce import select_primary_with_totals, sum_by_key
from riskframe.operators.tables import aggregate, union_all
from riskframe.plans.features import (
    APPLICATION_FEATURES,
    APPROVED_APPLICATIONS,
    PAYMENT_VALUES,
    feature_names,
)
from riskframe.session import create_small_table
from riskframe.sources.dataset import Dataset
from riskframe.sources.stored_tables import KeyedTable
from riskframe.storage import materialize, resolve_output_folder, subpath
from riskframe.streaming.sinks import commit_batches, upsert_aggregates

_LATEST_VALUES = ("mainoccupationinc_437A", "annuity_853A")

PAYMENT_SCHEMA = {KEY_COL: "bigint"} | dict.fromkeys(PAYMENT_VALUES, "double")
HISTORY_SCHEMA = {
    KEY_COL: "bigint",
    INDEX_COL: "bigint",
    "status_219L": "string",
} | dict.fromkeys(_LATEST_VALUES, "double")
APPLICATION_SCHEMA = {KEY_COL: "bigint"} | {
    feature.name: "double" for feature in APPLICATION_FEATURES
}


def stream_payment_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each case's payment count, total days past due and total overdue amount into ``payment_totals``."""
    payments_df = Dataset(spark, input_dir).stream(
        "credit_bureau_b_2", PAYMENT_SCHEMA, files_per_batch
    )
    totals_df = sum_by_key(payments_df, PAYMENT_VALUES, count_as="payment_rows")
    return upsert_aggregates(
        totals_df,
        subpath(resolve_output_folder(spark, output_dir), "payment_totals"),
        [KEY_COL],
    )


def stream_approved_applications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Insert a case into ``approved_applications`` once its primary record arrives, and update it on later records."""
    history_df = Dataset(spark, input_dir).stream(
        "applprev_1", HISTORY_SCHEMA, files_per_batch
    )
    primary_exprs = {name: name for name in _LATEST_VALUES}
    features_df = select_primary_with_totals(
        history_df,
        primary_exprs,
        {APPROVED_APPLICATIONS.name: APPROVED_APPLICATIONS.sql},
    )
    return upsert_aggregates(
        features_df,
        subpath(resolve_output_folder(spark, output_dir), "approved_applications"),
        [KEY_COL],
    )


def count_patterns(dataset: Dataset, applications_df: DataFrame) -> DataFrame:
    """Count applications by decision month and missingness pattern, reading only matching base table key ranges."""
    joined_df = applications_df.join(
        dataset.cases(MONTH, WEEK_COL).filter(build_key_range_filter(applications_df)),
        KEY_COL,
    )
    patterns_df = with_patterns(joined_df, feature_names(APPLICATION_FEATURES))
    return aggregate(
        patterns_df,
        [MONTH, PATTERN_COL],
        {"cases": "count(*)", "first_case_id": f"min({KEY_COL})"},
    )


def stream_pattern_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``pattern_counts`` by decision month and missingness pattern to detect fields that go missing."""
    dataset = Dataset(spark, input_dir)
    table = KeyedTable(
        spark,
        subpath(resolve_output_folder(spark, output_dir), "pattern_counts"),
        [MONTH, PATTERN_COL],
    )

    def merge_counts(batch_df: DataFrame, _: str) -> DataFrame:
        new_df = count_patterns(dataset, materialize(batch_df))
        if (existing_df := table.read()) is None:
            return new_df
        agg_exprs = {"cases": "sum(cases)", "first_case_id": "min(first_case_id)"}
        return aggregate(
            union_all([existing_df.join(new_df, table.keys, "left_semi"), new_df]),
            table.keys,
            agg_exprs,
        )

    stream_df = dataset.stream("static_0", APPLICATION_SCHEMA, files_per_batch)
    commit_batches(stream_df, table, "append", merge_counts)
    return table.read() or count_patterns(
        dataset, create_small_table(spark, [], stream_df.schema)
    )
