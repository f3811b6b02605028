"""Ablation studies that measure the contribution of each data source and of fitting one model per pattern."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskframe.columns import (
    HOLDOUT_COL,
    KEY_COL,
    LABEL_COL,
    PATTERN_COL,
    SCORE_COL,
    FEATURES_COL,
)
from riskframe.functions.text import literal
from riskframe.learning.by_pattern import fit_and_score
from riskframe.learning.logistic import Logistic
from riskframe.operators.metrics import area_under_roc
from riskframe.operators.patterns import build_pools
from riskframe.operators.tables import aggregate, derive_columns, project, stack
from riskframe.plans.evaluation import load_labelled_inputs, summarise_scores
from riskframe.plans.features import MODEL_FEATURES, TAX_AMOUNTS, feature_names
from riskframe.plans.patterns import build_holdout_pools
from riskframe.plans.single_models import DISTRIBUTED_LOGISTIC
from riskframe.session import map_concurrently, create_small_table
from riskframe.storage import materialize

NO_SOURCE = "none"
_NUM_FEATURES = len(feature_names(MODEL_FEATURES))


def source_masks() -> dict[str, int]:
    """Return the bitmask of model features provided by each source. Each tax registry counts as a separate source."""
    registries = {
        column: f"tax_registry_{registry}" for registry, column in TAX_AMOUNTS.items()
    }
    masks = defaultdict(int, {NO_SOURCE: 0})
    for index, feature in enumerate(MODEL_FEATURES, 1):
        masks[registries.get(feature.name, feature.source)] |= 1 << index
    return masks


def measure_source_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the drop in holdout AUC of the per-pattern logistic models when each source is excluded.

    Excluding a source masks its features out of every pattern. A pattern's pool and model do not depend on why features
    are missing, so all variants share one training run, and a pattern common to several variants is fitted only once.
    """
    labelled_df = load_labelled_inputs(spark, input_dir)
    masks = source_masks()
    variants = [
        {
            "left_out": literal(source),
            PATTERN_COL: f"{PATTERN_COL} & {~mask}L",
            "affected": f"{PATTERN_COL} & {mask}L != 0",
        }
        for source, mask in masks.items()
    ]
    cases = stack(
        labelled_df.filter(HOLDOUT_COL),
        variants,
        keep=[KEY_COL, LABEL_COL, FEATURES_COL],
    )
    pools = build_pools(
        labelled_df.filter(f"NOT {HOLDOUT_COL}"), cases.select(PATTERN_COL)
    )
    scored_df = materialize(fit_and_score(cases, pools, Logistic()))

    feature_counts = [
        (source, _NUM_FEATURES - mask.bit_count()) for source, mask in masks.items()
    ]
    affected_counts = aggregate(
        scored_df, ["left_out"], {"affected_cases": "count_if(affected)"}
    )
    runs = (
        create_small_table(spark, feature_counts, "left_out string, features int")
        .join(affected_counts, "left_out", "left")
        .fillna(0)
    )
    summary = materialize(summarise_scores(runs, scored_df, "left_out"))
    auc_loss = lit(summary.filter(col("left_out") == NO_SOURCE).first().auc).cast(
        "double"
    ) - col("auc")
    return summary.select(
        *runs.columns,
        "models",
        "sample_rows",
        "fallback_cases",
        "auc",
        auc_loss.alias("auc_loss"),
    )


def compare_with_single_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the holdout cases with per-pattern logistic models and with a single model on mean-imputed features.

    Missing values are imputed with the feature's training mean, or with 0 if no training case has the feature.
    """
    labelled_df = load_labelled_inputs(spark, input_dir)
    mean_aggs = {
        f"mean_{index}": f"coalesce(avg({FEATURES_COL}[{index}]), 0)"
        for index in range(_NUM_FEATURES)
    }
    means = ", ".join(
        f"float({mean!r}D)"
        for mean in aggregate(
            labelled_df.filter(f"NOT {HOLDOUT_COL}"), [], mean_aggs
        ).first()
    )
    impute_expr = f"zip_with({FEATURES_COL}, array({means}), (value, mean) -> coalesce(value, mean))"
    imputed_df = derive_columns(
        labelled_df,
        {FEATURES_COL: impute_expr, PATTERN_COL: f"{2**_NUM_FEATURES - 1}L"},
    )

    def evaluate_run(run: tuple[str, DataFrame, Logistic, dict[str, str]]) -> DataFrame:
        name, cases, learner, extra_exprs = run
        scored_df = materialize(
            fit_and_score(
                cases.filter(HOLDOUT_COL), build_holdout_pools(cases), learner
            )
        )
        auc = lit(area_under_roc(scored_df).first().auc).cast("double")
        return project(
            scored_df,
            {f"{name}_score": SCORE_COL, **extra_exprs},
            keep=[KEY_COL, LABEL_COL],
        ).withColumn(f"{name}_auc", auc)

    runs = [
        (
            "pattern",
            labelled_df,
            Logistic(),
            {"missing_features": f"{_NUM_FEATURES} - bit_count({PATTERN_COL})"},
        ),
        (
            "single",
            imputed_df,
            DISTRIBUTED_LOGISTIC,
            {"single_sample_rows": "sample_rows"},
        ),
    ]
    per_pattern_df, single_model_df = map_concurrently(spark, evaluate_run, runs)
    result_cols = [
        "pattern_score",
        "single_score",
        "single_sample_rows",
        "pattern_auc",
        "single_auc",
    ]
    return per_pattern_df.join(single_model_df, [KEY_COL, LABEL_COL]).select(
        KEY_COL, LABEL_COL, "missing_features", *result_cols
    )
