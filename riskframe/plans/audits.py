"""Data quality reports on sources and features, to review before joining or modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import (
    DECISION_DATE_COL,
    INDEX_COL,
    KEY_COL,
    LABEL_COL,
    MONTH,
    PATTERN_COL,
    REGISTRY_COL,
    SUB_INDEX_COL,
    WEEK_COL,
    get_feature_columns,
)
from riskframe.functions.aggregates import class_counts
from riskframe.functions.missing import has_feature
from riskframe.functions.text import literal
from riskframe.operators.profile import compute_null_rates, select_numeric
from riskframe.operators.tables import (
    aggregate,
    derive_columns,
    project,
    stack,
    union_all,
)
from riskframe.plans.assembly import build_model_patterns
from riskframe.plans.features import MODEL_FEATURES, feature_names, with_week_of_year
from riskframe.session import map_concurrently, create_small_table
from riskframe.sources.dataset import (
    BASE,
    SOURCE_TABLES,
    TAX_REGISTRIES,
    TAX_TABLE,
    Dataset,
    depth,
)
from riskframe.sources.schema import cast_by_suffix, cast_columns, suffix_type


def audit_source_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate keys, orphan rows, missing primary records and join key skew for each source."""
    return Dataset(spark, input_dir).summarise(
        [BASE, *SOURCE_TABLES], _count_key_violations
    )


def _count_key_violations(dataset: Dataset) -> DataFrame:
    keys_df = union_all(
        [
            _encode_record_keys(dataset.delivered(source), source)
            for source in SOURCE_TABLES
        ],
        fill_missing=True,
    )
    bucket_counts_df = aggregate(
        keys_df,
        ["place", KEY_COL, REGISTRY_COL, INDEX_COL, "run"],
        {
            "run_rows": "count(*)",
            "records": "bit_count(bit_or(record_bit))",
            "primary_rows": "sum(int(is_primary))",
            "primary_records": "bit_count(bit_or(IF(is_primary, record_bit, 0)))",
        },
    )
    case_counts_df = aggregate(
        bucket_counts_df,
        ["place", KEY_COL],
        {
            "case_rows": "sum(run_rows)",
            "repeated": "sum(run_rows - records)",
            "repeated_primary": "sum(primary_rows - primary_records)",
            "has_primary": "sum(primary_rows) > 0",
        },
    )
    metric_exprs = {
        "row_count": "sum(case_rows)",
        "cases": "count(*)",
        "repeated_rows": "sum(repeated)",
        "repeated_primary_rows": "sum(repeated_primary)",
        "orphan_rows": "sum(IF(known, 0, case_rows))",
        "cases_without_primary": "count_if(NOT has_primary)",
        "max_case_rows": "max(case_rows)",
    }
    # Force a sort-merge join: the keys compress so well that Spark would otherwise broadcast millions of them.
    known_cases_df = derive_columns(dataset.cases(), {"known": "true"}).hint("merge")
    source_metrics_df = aggregate(
        case_counts_df.join(known_cases_df, KEY_COL, "left"), ["place"], metric_exprs
    )
    sources_df = create_small_table(
        dataset.spark, enumerate(SOURCE_TABLES), "place int, source string"
    )
    zero_fill_exprs = {name: f"coalesce({name}, 0)" for name in metric_exprs}
    return project(
        sources_df.join(source_metrics_df, "place", "left"),
        zero_fill_exprs,
        keep=["source"],
    )


def _encode_record_keys(df: DataFrame, source: str) -> DataFrame:
    """Encode each record key's last index as a bit in a 64-bit bitmap bucket, so each bucket shuffles as one row."""
    key_columns = [
        name
        for name in (KEY_COL, REGISTRY_COL, INDEX_COL, SUB_INDEX_COL)
        if name in df.columns
    ]
    last_index = key_columns.pop() if depth(source) else "0L"
    encoding_exprs = {
        "place": str(SOURCE_TABLES.index(source)),
        "run": f"shiftright({last_index}, 6)",
        "record_bit": f"shiftleft(1L, int({last_index} & 63))",
        "is_primary": f"{INDEX_COL} = 0" if depth(source) else "boolean(NULL)",
    }
    return project(df, encoding_exprs, keep=key_columns)


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each feature column's null rate and flag the numeric columns dense enough for feature screening."""
    dataset = Dataset(spark, input_dir).open(SOURCE_TABLES)

    def profile_source(source: str) -> DataFrame:
        df = dataset.table(source)
        is_numeric = (
            f"column_name IN ({', '.join(map(literal, select_numeric(df).columns))})"
        )
        profile_exprs = {
            "source": literal(source),
            "is_numeric": is_numeric,
            "kept": f"{is_numeric} AND NOT too_sparse",
        }
        return derive_columns(
            compute_null_rates(df, get_feature_columns(df)), profile_exprs
        )

    profiles_df = union_all(map_concurrently(spark, profile_source, SOURCE_TABLES))
    return profiles_df.select(
        "source",
        "column_name",
        "row_count",
        "null_rows",
        "null_share",
        "is_numeric",
        "kept",
    )


def source_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each source's coverage of labelled cases and the default rates of covered and uncovered cases."""
    sources = [source for source in SOURCE_TABLES if source != TAX_TABLE] + list(
        TAX_REGISTRIES
    )
    dataset = Dataset(spark, input_dir).open([BASE, *sources])

    def select_covered_cases(source: str) -> DataFrame:
        source_df = dataset.delivered(source).filter(
            f"{INDEX_COL} = 0" if depth(source) == 1 else "true"
        )
        return project(
            source_df, {"source_bit": f"{1 << sources.index(source)}L"}, keep=[KEY_COL]
        )

    def build_coverage_exprs(source: str) -> dict[str, str]:
        is_covered = (
            f"coalesce(getbit(source_bits, {sources.index(source)}) = 1, false)"
        )
        return {
            "source": literal(source),
            "covered_cases": f"count_if({is_covered})",
            "covered_positives": f"count_if({is_covered} AND {LABEL_COL} = 1)",
            "cases": "count(*)",
            "positives": f"count_if({LABEL_COL} = 1)",
        }

    case_coverage_df = aggregate(
        union_all(map(select_covered_cases, sources)),
        [KEY_COL],
        {"source_bits": "bit_or(source_bit)"},
    )
    return project(
        stack(
            dataset.labelled().join(case_coverage_df, KEY_COL, "left"),
            map(build_coverage_exprs, sources),
        ),
        {
            "coverage": "try_divide(covered_cases, cases)",
            "covered_default_rate": "try_divide(covered_positives, covered_cases)",
            "uncovered_default_rate": "try_divide(positives - covered_positives, cases - covered_cases)",
        },
        keep=["source", "covered_cases", "covered_positives"],
    )


def class_counts_by_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count defaulted, repaid and unlabelled cases by week of year, as the baseline for feature rankings."""
    count_exprs = class_counts() | {"unlabelled": f"count_if({LABEL_COL} IS NULL)"}
    weekly_counts_df = aggregate(
        Dataset(spark, input_dir).cases(WEEK_COL, LABEL_COL), [WEEK_COL], count_exprs
    )
    return aggregate(
        with_week_of_year(weekly_counts_df),
        [WEEK_COL],
        {
            "weeks_folded": "count(*)",
            "negatives": "sum(negatives)",
            "positives": "sum(positives)",
            "unlabelled": "sum(unlabelled)",
            "default_rate": "try_divide(sum(positives), sum(positives + negatives))",
        },
    )


def monthly_feature_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model feature's monthly null rate to detect new sources, declining coverage and outages."""
    dataset = Dataset(spark, input_dir)
    names = feature_names(MODEL_FEATURES)
    presence_exprs = {
        name: f"IF({has_feature(PATTERN_COL, index)}, 1, NULL)"
        for index, name in enumerate(names)
    }
    presence_df = project(
        build_model_patterns(dataset, dataset.cases(MONTH, WEEK_COL)),
        presence_exprs,
        keep=[MONTH],
    )
    return compute_null_rates(presence_df, names, [MONTH]).withColumnsRenamed(
        {"column_name": "feature", "row_count": "cases", "null_rows": "null_cases"}
    )


def audit_record_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count records dated after their case's decision, per date column, to detect potential target leakage.

    Only valid dates for known cases are counted. Records are pre-aggregated by case and day to avoid join skew.
    Columns with no such dates are reported with zeros.
    """
    return Dataset(spark, input_dir).summarise(
        [BASE, *SOURCE_TABLES], _count_post_decision_records
    )


def _count_post_decision_records(dataset: Dataset) -> DataFrame:
    def select_record_dates(source: str, column: str) -> DataFrame:
        dates_df = cast_by_suffix(dataset.delivered(source, [KEY_COL, column]))
        return project(
            dates_df,
            {"source": literal(source), "column_name": literal(column), "day": column},
            keep=[KEY_COL],
        )

    date_columns = [
        (source, field.name)
        for source in SOURCE_TABLES
        for field in dataset.delivered(source).schema
        if suffix_type(field) == "date"
    ]
    records_df = union_all(select_record_dates(*column) for column in date_columns)
    daily_counts_df = aggregate(
        records_df, records_df.columns, {"day_rows": "count(day)"}
    ).filter("day_rows > 0")
    joined_df = daily_counts_df.join(
        cast_columns(
            dataset.cases(DECISION_DATE_COL), {DECISION_DATE_COL: "date"}
        ).dropna(),
        KEY_COL,
    )
    metric_exprs = {
        "dated_rows": "sum(day_rows)",
        "rows_after_decision": f"sum(IF(day > {DECISION_DATE_COL}, day_rows, 0))",
        "most_days_after": f"greatest(max(datediff(day, {DECISION_DATE_COL})), 0)",
    }
    date_columns_df = create_small_table(
        dataset.spark, date_columns, "source string, column_name string"
    )
    return date_columns_df.join(
        aggregate(joined_df, date_columns_df.columns, metric_exprs),
        date_columns_df.columns,
        "left",
    ).fillna(0)
