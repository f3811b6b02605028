"""Build the wide feature tables: one row per loan application, with no imputation of missing values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import KEY_COL, LABEL_COL, PATTERN_COL, WEEK_COL
from riskframe.functions.missing import null_pattern_mask
from riskframe.functions.text import literal
from riskframe.operators.patterns import with_patterns
from riskframe.operators.profile import split_by_null
from riskframe.operators.tables import (
    aggregate,
    derive_columns,
    project,
    split_features_label,
    stack,
    union_all,
)
from riskframe.plans.features import (
    APPROVED_APPLICATIONS,
    CURRENT_DEBT,
    DEPOSIT,
    MODEL_FEATURES,
    TEST_FEATURES,
    TRAIN_FEATURES,
    Feature,
    assemble_features,
    passthrough_features,
    feature_names,
)
from riskframe.session import map_concurrently
from riskframe.sources.csv_files import read_features, write_table
from riskframe.sources.dataset import TAX_TABLE, Dataset
from riskframe.sources.schema import to_float32
from riskframe.storage import materialize, resolve_output_folder, subpath

INTEREST_RATE = "eir_270L"
SEGMENTS = ("base", "special")


def split_segments(cases: DataFrame) -> dict[str, DataFrame]:
    """Split cases into ``base`` (with an interest rate) and ``special`` (without one, e.g. revolving loans)."""
    return dict(zip(SEGMENTS, split_by_null(cases, INTEREST_RATE)))


def build_model_inputs(
    dataset: Dataset, cases: DataFrame, features: Sequence[Feature] = MODEL_FEATURES
) -> DataFrame:
    """Add the ``pattern`` and ``features`` model inputs to ``cases``, which must include the week column."""
    return with_patterns(
        assemble_features(dataset, cases, features), feature_names(features)
    )


def build_model_patterns(dataset: Dataset, cases: DataFrame) -> DataFrame:
    """Compute only the null ``pattern`` of the model features for ``cases``, which must include the week column.

    Sources are reduced to bitmasks to avoid shuffling feature values. Totals are non-null for every case their source
    covers, so their input columns are not read.
    """
    masks, bit_offset = [], 1
    for _, group in groupby(
        MODEL_FEATURES,
        key=lambda f: f.name if f.source == TAX_TABLE else (f.source, f.is_total),
    ):
        features = list(group)
        if features[0].is_total:
            inputs = ()
            sql = f"max({null_pattern_mask(['0'] * len(features), bit_offset)})"
        else:
            inputs = tuple(chain(*(f.inputs for f in features)))
            sql = null_pattern_mask([f.sql for f in features], bit_offset)
        masks.append(
            replace(features[0], name=f"bits_from_{bit_offset}", inputs=inputs, sql=sql)
        )
        bit_offset += len(features)
    pattern_expr = " | ".join(
        [
            null_pattern_mask([WEEK_COL]),
            *(f"coalesce({mask.name}, 0L)" for mask in masks),
        ]
    )
    return project(
        assemble_features(dataset, cases, masks),
        {PATTERN_COL: pattern_expr},
        keep=cases.drop(WEEK_COL).columns,
    )


def case_credit_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each application with its week of year, current debt, prior approval count and total deposits."""
    dataset = Dataset(spark, input_dir)
    features = [
        *passthrough_features("static_0", "credamount_770A", INTEREST_RATE),
        CURRENT_DEBT,
        APPROVED_APPLICATIONS,
        DEPOSIT,
    ]
    return assemble_features(dataset, dataset.cases(WEEK_COL, LABEL_COL), features)


def build_train_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features for labelled cases and write ``train_base`` and ``train_special`` (null interest rate)."""
    dataset = Dataset(spark, input_dir)
    output_path = resolve_output_folder(spark, output_dir)
    segments = split_segments(
        materialize(
            assemble_features(dataset, dataset.labelled(WEEK_COL), TRAIN_FEATURES)
        )
    )

    def write_segment(segment: str) -> DataFrame:
        written_df = write_table(
            segments[segment],
            subpath(output_path, f"train_{segment}"),
            order_by=[KEY_COL],
        )
        return derive_columns(written_df, {"segment": literal(segment)})

    return union_all(map_concurrently(spark, write_segment, SEGMENTS))


def build_test_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features for unlabelled cases and write them to ``test``."""
    dataset = Dataset(spark, input_dir)
    test_df = assemble_features(dataset, dataset.unlabelled(WEEK_COL), TEST_FEATURES)
    return write_table(
        test_df, subpath(resolve_output_folder(spark, output_dir), "test")
    )


def build_model_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 38 model features for labelled cases and write them to ``model``, sorted by case ID."""
    dataset = Dataset(spark, input_dir)
    model_df = assemble_features(dataset, dataset.labelled(WEEK_COL), MODEL_FEATURES)
    return write_table(
        model_df,
        subpath(resolve_output_folder(spark, output_dir), "model"),
        order_by=[KEY_COL],
    )


def split_model_table(
    spark: SparkSession, model_table_path: str, output_dir: str
) -> list[DataFrame]:
    """Split a saved model table into ``features`` (cast to float32) and ``labels``, then write and return both."""
    features_df, labels_df = split_features_label(
        read_features(spark, model_table_path)
    )
    outputs = {
        "features": to_float32(features_df, set(features_df.columns) - {KEY_COL}),
        "labels": labels_df,
    }
    return map_concurrently(
        spark,
        lambda name: write_table(outputs[name], subpath(output_dir, name)),
        outputs,
    )


def split_features_and_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the model table, split it into a feature file and a label file, and return the features."""
    output_path = resolve_output_folder(spark, output_dir)
    build_model_table(spark, input_dir, output_path)
    features_df, _ = split_model_table(
        spark, subpath(output_path, "model"), output_path
    )
    return features_df


def compare_train_and_test_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each training feature's null rate and mean between train and test, building both in a single pass."""
    dataset = Dataset(spark, input_dir)
    test_features = {
        f.name: f if f in TRAIN_FEATURES else replace(f, name=f"{f.name}_in_test")
        for f in TEST_FEATURES
    }
    test_column_map = {WEEK_COL: WEEK_COL} | {
        name: feature.name for name, feature in test_features.items()
    }
    features = list(dict.fromkeys([*TRAIN_FEATURES, *test_features.values()]))
    names = feature_names(features)
    features_df = derive_columns(
        assemble_features(dataset, dataset.cases(WEEK_COL, LABEL_COL), features),
        {"is_test": f"{LABEL_COL} IS NULL"},
    )
    null_rate_exprs = {
        f"null_share_{name}": f"(count(*) - count({name})) / count(*)" for name in names
    }
    mean_exprs = {
        f"mean_{name}": f"try_divide(sum(double({name})), count({name}))"
        for name in names
    }

    def build_metric_expr(metric: str, column: str | None, is_test: bool) -> str:
        return (
            f"max(IF(is_test = {is_test}, {metric}_{column}, NULL))"
            if column
            else "double(NULL)"
        )

    comparison_exprs = [
        {
            "feature": literal(name),
            "in_test": str(name in test_column_map),
            "train_null_share": build_metric_expr("null_share", name, is_test=False),
            "test_null_share": build_metric_expr(
                "null_share", test_column_map.get(name), is_test=True
            ),
            "train_mean": build_metric_expr("mean", name, is_test=False),
            "test_mean": build_metric_expr(
                "mean", test_column_map.get(name), is_test=True
            ),
        }
        for name in feature_names(TRAIN_FEATURES)
    ]
    return stack(
        aggregate(features_df, ["is_test"], null_rate_exprs | mean_exprs),
        comparison_exprs,
    )
