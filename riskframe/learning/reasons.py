"""Reason codes: decompose the score of a per-pattern logistic model into feature contributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.columns import KEY_COL, PATTERN_COL, SCORE_COL, FEATURES_COL
from riskframe.functions.missing import pattern_feature_names, pattern_values
from riskframe.learning.logistic import log_odds, sigmoid_sql
from riskframe.operators.joins import join_lookup
from riskframe.operators.patterns import (
    CASE_PATTERN,
    join_contained_patterns,
    assign_model_pattern,
)
from riskframe.operators.tables import aggregate, derive_columns, project
from riskframe.storage import materialize


def compute_pool_means(
    training_df: DataFrame, patterns_df: DataFrame, num_features: int
) -> DataFrame:
    """Compute each pattern's feature ``means`` over its pool. Cases are pre-aggregated once, by their own pattern."""
    agg_exprs = {
        "sums": f"array({', '.join(f'sum({FEATURES_COL}[{i}])' for i in range(num_features))})",
        "cases": "count(*)",
    }
    sums_df = aggregate(
        training_df.withColumnRenamed(PATTERN_COL, CASE_PATTERN),
        [CASE_PATTERN],
        agg_exprs,
    )
    means_expr = f"array({', '.join(f'sum(sums[{i}]) / sum(cases)' for i in range(num_features))})"
    means_df = aggregate(
        join_contained_patterns(sums_df, patterns_df),
        [PATTERN_COL],
        {"means": means_expr},
    )
    return derive_columns(means_df, {"means": pattern_values("means", PATTERN_COL)})


def compute_reason_codes(
    cases_df: DataFrame,
    models_df: DataFrame,
    training_df: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Return one row per case and feature, using the applicable model with the most features.

    Cases without a model are omitted. Features are ranked within each case's row before it is exploded, by descending
    ``contribution`` with ties broken by feature order.
    """
    models_with_means_df = models_df.join(
        compute_pool_means(training_df, models_df.select(PATTERN_COL), len(features)),
        PATTERN_COL,
    )
    model_exprs = {
        "model_pattern": PATTERN_COL,
        "names": pattern_feature_names(PATTERN_COL, features),
        "base_log_odds": log_odds("means"),
    }
    lookup_df = materialize(
        project(
            models_with_means_df,
            model_exprs,
            keep=["intercept", "coefficients", "means"],
        )
    )
    joined_df = join_lookup(
        assign_model_pattern(cases_df, models_df), lookup_df, ["model_pattern"]
    )
    model_input_df = derive_columns(
        joined_df, {FEATURES_COL: pattern_values(FEATURES_COL, "model_pattern")}
    )
    sort_keys = f"transform({FEATURES_COL}, (value, i) -> struct(coefficients[i] * (means[i] - value) AS fall, i AS place))"
    ranked_df = derive_columns(
        model_input_df, {SCORE_COL: sigmoid_sql(log_odds(FEATURES_COL))}
    ).selectExpr("*", f"posexplode(sort_array({sort_keys}).place) AS (rank, place)")
    output_exprs = {
        "feature": "names[place]",
        "model_pattern": "model_pattern",
        "value": f"{FEATURES_COL}[place]",
        "pool_mean": "means[place]",
        "coefficient": "coefficients[place]",
        "contribution": f"coefficients[place] * ({FEATURES_COL}[place] - means[place])",
        "reason_rank": "rank + 1",
        "base_log_odds": "base_log_odds",
        SCORE_COL: SCORE_COL,
    }
    return project(ranked_df, output_exprs, keep=[KEY_COL])
