"""Incrementally update stored feature tables without a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import (
    INDEX_COL,
    KEY_COL,
    LABEL_COL,
    MONTH,
    PATTERN_COL,
    SHARD_COL,
    WEEK_COL,
)
from riskframe.operators.joins import build_key_range_filter, with_key_range_filter
from riskframe.operators.patterns import with_patterns
from riskframe.operators.tables import aggregate, project, union_all
from riskframe.plans.features import (
    APPROVED_APPLICATIONS,
    CURRENT_DEBT,
    IS_APPROVED,
    MODEL_FEATURES,
    Feature,
    assemble_features,
    passthrough_features,
    feature_names,
    read_typed_inputs,
)
from riskframe.session import map_concurrently
from riskframe.sources.csv_files import overwrite_output
from riskframe.sources.dataset import BASE, Dataset
from riskframe.sources.stored_tables import KeyedTable
from riskframe.storage import (
    Location,
    materialize,
    resolve_output_folder,
    scratch_scope,
    subpath,
)

SHARDED_SOURCES = ("static_0", "applprev_1", "credit_bureau_a_1")

_PREVIOUS_INCOME = passthrough_features("applprev_1", "mainoccupationinc_437A")
_BUREAU_DEBTS = passthrough_features(
    "credit_bureau_a_1", "debtoutstand_525A", "debtoverdue_47A"
)

# Aggregations that merge a case's stored row with rows from a new shard. All are independent of arrival order.
_MERGE_AGGREGATES = {
    "current_debt": "max(current_debt)",
    "mainoccupationinc_437A": "max(mainoccupationinc_437A)",
    "approvals": "sum(approvals)",
    "has_latest_application": "bool_or(has_latest_application)",
    "debtoutstand_525A": "max(debtoutstand_525A)",
    "debtoverdue_47A": "max(debtoverdue_47A)",
}


def shard_contributions(dataset: Dataset) -> DataFrame:
    """Return the row-level feature contributions from the three sharded sources, tagged with their ``shard``."""
    dataset.open([BASE, *SHARDED_SOURCES])
    is_primary = f"{INDEX_COL} = 0"

    def build_primary_exprs(features: Sequence[Feature]) -> dict[str, str]:
        return {
            feature.name: f"IF({is_primary}, {feature.sql}, NULL)"
            for feature in features
        }

    history_exprs = {
        "approvals": f"IF({IS_APPROVED}, 1L, 0L)",
        "has_latest_application": is_primary,
    }
    source_specs = {
        "static_0": ([CURRENT_DEBT], {CURRENT_DEBT.name: CURRENT_DEBT.sql}),
        "applprev_1": (
            [*_PREVIOUS_INCOME, APPROVED_APPLICATIONS],
            build_primary_exprs(_PREVIOUS_INCOME) | history_exprs,
        ),
        "credit_bureau_a_1": (_BUREAU_DEBTS, build_primary_exprs(_BUREAU_DEBTS)),
    }
    contributions = [
        project(
            read_typed_inputs(dataset, source, features, SHARD_COL),
            exprs,
            keep=[KEY_COL, SHARD_COL],
        )
        for source, (features, exprs) in source_specs.items()
    ]
    return union_all(contributions, fill_missing=True)


def get_applied_shards(table: KeyedTable) -> set[int]:
    """Return the shard numbers already committed to the table."""
    return {int(label.removeprefix("shard_")) for label in table.labels()}


@scratch_scope()
def apply_shard(table: KeyedTable, contributions: DataFrame, shard: int) -> bool:
    """Upsert the cases affected by a shard in a single commit. Skip the shard if it was already applied."""
    if shard in get_applied_shards(table):
        return False
    changes = materialize(
        aggregate(
            contributions.filter(f"{SHARD_COL} = {shard}"), [KEY_COL], _MERGE_AGGREGATES
        )
    )
    return table.commit(
        f"shard_{shard}", merge_with_stored(table, changes).repartitionByRange(KEY_COL)
    )


def merge_with_stored(table: KeyedTable, changes: DataFrame) -> DataFrame:
    """Merge changes with their matching stored rows, reading only the affected key ranges of the table."""
    if (stored_df := table.read()) is None:
        return changes
    matched_df = stored_df.filter(build_key_range_filter(changes)).join(
        changes, KEY_COL, "left_semi"
    )
    return aggregate(union_all([matched_df, changes]), [KEY_COL], _MERGE_AGGREGATES)


def case_features(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the ``case_features`` table maintained by ``upsert_late_shards``."""
    return KeyedTable(spark, subpath(output_dir, "case_features"), [KEY_COL])


def upsert_late_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new shards into the ``case_features`` table in ascending order and return features for known cases.

    Each shard is committed separately. Approval counts accumulate across all shards but are returned as null until
    the case's most recent previous application has arrived.
    """
    dataset = Dataset(spark, input_dir)
    table = case_features(spark, resolve_output_folder(spark, output_dir))
    contributions = shard_contributions(dataset)
    available_shards = set().union(
        *map_concurrently(spark, dataset.shard_numbers, SHARDED_SOURCES)
    )
    for shard in sorted(available_shards - get_applied_shards(table)):
        apply_shard(table, contributions, shard)
    stored_df = (
        table.read()
        if table.labels()
        else aggregate(contributions, [KEY_COL], _MERGE_AGGREGATES)
    )
    return stored_df.join(dataset.cases(), KEY_COL, "left_semi").selectExpr(
        KEY_COL,
        "current_debt",
        "mainoccupationinc_437A",
        "IF(has_latest_application, approvals, NULL) AS approved_applications",
        "debtoutstand_525A",
        "debtoverdue_47A",
    )


def load_months(
    spark: SparkSession, input_dir: str, output_dir: str, months: Sequence[int]
) -> DataFrame:
    """Overwrite only the given decision month partitions of ``model_by_month`` and return the full table."""
    dataset = Dataset(spark, input_dir)
    path = subpath(output_dir, "model_by_month")
    cases = dataset.labelled(MONTH, WEEK_COL)
    cases = cases.filter(cases[MONTH].isin(list(months)))
    model_df = assemble_features(dataset, with_key_range_filter(cases), MODEL_FEATURES)
    writer = model_df.hint("rebalance", MONTH).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=MONTH)
    for month in set(months) - set(_collect_months(cases)):
        if Location(
            spark, partition_path := subpath(path, f"{MONTH}={month}")
        ).exists():
            overwrite_output(model_df.drop(MONTH).limit(0), partition_path, "parquet")
    return spark.read.schema(model_df.schema).parquet(path)


def refresh_model_table_by_month(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    months: Sequence[int] = (),
) -> DataFrame:
    """Refresh the model table, partitioned by decision month, and return summary statistics per month.

    If ``months`` is given, only those partitions are rebuilt. Otherwise, missing months before the latest are
    backfilled, then the latest two are rebuilt to pick up late-arriving labels and corrections.
    """
    output_path = resolve_output_folder(spark, output_dir)
    if not months:
        labelled_months = _collect_months(Dataset(spark, input_dir).labelled(MONTH))
        existing_partitions = Location(
            spark, subpath(output_path, "model_by_month")
        ).names()
        if backfill_months := [
            month
            for month in labelled_months[:-1]
            if f"{MONTH}={month}" not in existing_partitions
        ]:
            load_months(spark, input_dir, output_path, backfill_months)
        months = labelled_months[-2:]
    return aggregate(
        with_patterns(
            load_months(spark, input_dir, output_path, months),
            feature_names(MODEL_FEATURES),
        ),
        [MONTH],
        {
            "cases": "count(*)",
            "positives": f"count_if({LABEL_COL} = 1)",
            "filled_values": f"sum(bit_count({PATTERN_COL}))",
            "patterns": f"count(DISTINCT {PATTERN_COL})",
        },
    )


def _collect_months(cases: DataFrame) -> list[int]:
    return sorted(month for (month,) in cases.select(MONTH).distinct().collect())
