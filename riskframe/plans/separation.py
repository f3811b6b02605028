"""Univariate ROC metrics: how well one column separates defaults from repaid loans, as a baseline for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import KEY_COL, LABEL_COL, SCORE_COL, WEEK_COL
from riskframe.operators.metrics import (
    area_under_roc,
    estimate_area_under_roc,
    compute_roc_curve,
)
from riskframe.operators.tables import aggregate, derive_columns, melt, union_all
from riskframe.plans.features import (
    MODEL_FEATURES,
    assemble_features,
    passthrough_features,
    feature_names,
    aggregate_source,
)
from riskframe.plans.screening import ScreeningConfig
from riskframe.session import create_small_table
from riskframe.sources.dataset import Dataset

LATE_PAYMENT_SHARE = "pctinstlsallpaidlate1d_3546856L"
_TOTAL_DECIMALS = 4


def roc_auc(
    spark: SparkSession, input_dir: str, score: str = LATE_PAYMENT_SHARE
) -> DataFrame:
    """Compute the exact ROC AUC of an application column, and count unmatched labels and scores."""
    dataset = Dataset(spark, input_dir)
    labels_df = dataset.labelled()
    scores_df = _scores(dataset, score)
    metric_dfs = [
        area_under_roc(labels_df.join(scores_df, KEY_COL)),
        aggregate(labels_df, [], {"labels": "count(*)"}),
        aggregate(scores_df, [], {"scores": "count(*)"}),
    ]
    agg_exprs = {
        **{name: f"max({name})" for name in metric_dfs[0].columns},
        "unscored_cases": "max(labels) - max(positives + negatives)",
        "unlabelled_scores": "max(scores) - max(positives + negatives)",
    }
    return aggregate(union_all(metric_dfs, fill_missing=True), [], agg_exprs)


def roc_curve(
    spark: SparkSession, input_dir: str, score: str = LATE_PAYMENT_SHARE
) -> DataFrame:
    """Return every point on an application column's ROC curve, for threshold selection."""
    dataset = Dataset(spark, input_dir)
    return compute_roc_curve(dataset.labelled().join(_scores(dataset, score), KEY_COL))


def weekly_auc(
    spark: SparkSession, input_dir: str, score: str = LATE_PAYMENT_SHARE
) -> DataFrame:
    """Compute an application column's exact ROC AUC by sequential week number, to check its stability over time."""
    dataset = Dataset(spark, input_dir)
    return area_under_roc(
        dataset.labelled(WEEK_COL).join(_scores(dataset, score), KEY_COL), [WEEK_COL]
    )


def feature_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each model feature, ignoring missing values."""
    dataset = Dataset(spark, input_dir)
    return _compute_feature_aucs(dataset, dataset.labelled(WEEK_COL))


def feature_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each model feature's drift between the labelled cases and the new cases to be scored.

    ``new_higher_share`` is the fraction of (new, labelled) case pairs in which the new case has the higher value,
    with ties counted as half. It is 0.5 for a feature with no drift.
    """
    dataset = Dataset(spark, input_dir)
    relabelled_df = derive_columns(
        dataset.cases(WEEK_COL, LABEL_COL), {LABEL_COL: f"int({LABEL_COL} IS NULL)"}
    )
    return _compute_feature_aucs(dataset, relabelled_df).toDF(
        "feature", "new_cases", "labelled_cases", "new_higher_share"
    )


def approx_feature_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the ROC AUC of all numeric application columns in one pass, to within 0.004."""
    dataset = Dataset(spark, input_dir)
    config = ScreeningConfig("static_0", all_numeric=True)
    feature_cols = [feature.name for feature in config.candidates(dataset)]
    long_df = melt(
        config.population(dataset, dataset.labelled()),
        [LABEL_COL],
        feature_cols,
        SCORE_COL,
    )
    return _fill_missing_features(
        estimate_area_under_roc(long_df, ["feature"]), feature_cols
    )


def _scores(dataset: Dataset, column: str) -> DataFrame:
    return (
        aggregate_source(dataset, "static_0", passthrough_features("static_0", column))
        .withColumnRenamed(column, SCORE_COL)
        .dropna()
    )


def _compute_feature_aucs(dataset: Dataset, cases_df: DataFrame) -> DataFrame:
    """Compute ROC AUC per feature. Totals are rounded first so equal totals tie regardless of summation order."""
    feature_cols = feature_names(MODEL_FEATURES)
    round_exprs = {
        f.name: f"round({f.name}, {_TOTAL_DECIMALS})"
        for f in MODEL_FEATURES
        if f.is_total
    }
    features_df = derive_columns(
        assemble_features(dataset, cases_df, MODEL_FEATURES), round_exprs
    )
    return _fill_missing_features(
        area_under_roc(
            melt(features_df, [LABEL_COL], feature_cols, SCORE_COL), ["feature"]
        ),
        feature_cols,
    )


def _fill_missing_features(metrics_df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Add a row with zero class counts for each feature that has no values."""
    feature_names_df = create_small_table(
        metrics_df.sparkSession, [(name,) for name in feature_cols], "feature string"
    )
    return feature_names_df.join(metrics_df, "feature", "left").fillna(
        0, ["positives", "negatives"]
    )
