"""Train one classifier per missing-value pattern, instead of one classifier on imputed values.

Each model uses exactly its pattern's features, and is fitted on a downsampled pool of the cases that have them.
Input DataFrames must have the ``pattern`` and ``features`` columns added by ``with_patterns``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame

from riskframe.columns import KEY_COL, PATTERN_COL, SCORE_COL, FEATURES_COL
from riskframe.functions.missing import (
    feature_count,
    pattern_feature_names,
    pattern_values,
)
from riskframe.learning.sets import SET_ROWS_COL, Learner, TrainingSets
from riskframe.operators.joins import exclude_keys, join_lookup
from riskframe.operators.patterns import TrainingPools, build_pools
from riskframe.operators.sampling import (
    MIN_CLASS_ROWS,
    NEGATIVES_PER_POSITIVE,
    SEED,
    has_min_class_counts,
    filter_by_quotas,
)
from riskframe.operators.tables import aggregate, derive_columns, project
from riskframe.storage import materialize

FALLBACK_SCORE = 0.0


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling a training set from a pool. ``ratio=None`` disables downsampling.

    Scores are not corrected for the sampling: at 7 negatives per positive they reflect a default rate of one in eight.
    """

    ratio: int | None = NEGATIVES_PER_POSITIVE
    seed: int = SEED
    min_class_rows: int = MIN_CLASS_ROWS


SEVEN_TO_ONE_SAMPLING = SamplingConfig()
NO_SAMPLING = SamplingConfig(ratio=None)


def build_training_pools(
    labelled_df: DataFrame,
    scoring_df: DataFrame,
    holdout: Literal["all", "first"] = "all",
) -> TrainingPools:
    """Build a training pool for each pattern in ``scoring_df``, which may overlap with ``labelled_df``.

    ``holdout="all"`` excludes every scoring case from every pool. ``"first"`` excludes only each pattern's case with
    the smallest key from that pattern's pool, so the other scores are in-sample and overestimate model performance.
    """
    if holdout == "all":
        training_df = materialize(exclude_keys(labelled_df, scoring_df))
        if training_df.isEmpty() and not labelled_df.isEmpty():
            raise ValueError(
                "every labelled case is to be scored, so none is left to train on; use folds instead"
            )
        return build_pools(training_df, scoring_df.select(PATTERN_COL))
    if holdout != "first":
        raise ValueError(f"holdout must be 'all' or 'first', not {holdout!r}")
    pools = build_pools(
        labelled_df, aggregate(scoring_df, [PATTERN_COL], {"_first": f"min({KEY_COL})"})
    )
    return replace(pools, keys=(PATTERN_COL,)).without(f"{KEY_COL} = _first")


def plan_samples(
    pools: TrainingPools, sampling: SamplingConfig = SEVEN_TO_ONE_SAMPLING
) -> DataFrame:
    """Add ``trainable`` and ``sample_negatives`` to pool sizes, using only counts. Training needs at least one feature."""
    has_enough_rows = has_min_class_counts(
        "pool_positives", "pool_negatives", sampling.min_class_rows
    )
    is_trainable = f"({feature_count(PATTERN_COL)} > 0 AND {has_enough_rows})"
    quota = (
        "pool_negatives"
        if sampling.ratio is None
        else f"least(pool_negatives, {sampling.ratio} * pool_positives)"
    )
    return derive_columns(
        pools.sizes,
        {
            "trainable": is_trainable,
            "sample_negatives": f"IF({is_trainable}, {quota}, 0)",
        },
    )


def draw_samples(
    pools: TrainingPools, sampling: SamplingConfig = SEVEN_TO_ONE_SAMPLING
) -> TrainingSets:
    """Sample training sets from all trainable pools at once. Each uses only the features of its pool's pattern."""
    plan_df = plan_samples(pools, sampling).filter("trainable")
    if sampling.ratio is None:
        sampled_df = join_lookup(
            pools.rows, plan_df.select(*pools.keys), pools.keys, at_most=pools.count
        )
    else:
        quotas_df = project(
            plan_df,
            {"negatives": "pool_negatives", "quota": "sample_negatives"},
            keep=pools.keys,
        )
        sampled_df = filter_by_quotas(
            pools.rows, quotas_df, pools.keys, pools.count, sampling.seed
        )
    sizes_df = project(
        plan_df, {SET_ROWS_COL: "pool_positives + sample_negatives"}, keep=pools.keys
    )
    return TrainingSets(
        pools.keys, sampled_df, sizes_df, sampling.min_class_rows, pools.cases
    )


def score_by_pattern(
    cases_df: DataFrame,
    models_df: DataFrame,
    learner: Learner,
    keys: Sequence[str] = (PATTERN_COL,),
) -> DataFrame:
    """Add ``score`` and ``sample_rows`` from the model for each case's pattern. Both are 0 if there is no model."""
    fill_exprs = {
        SCORE_COL: f"coalesce({SCORE_COL}, {FALLBACK_SCORE}D)",
        "sample_rows": "coalesce(fit_rows, 0)",
    }
    observed_df = derive_columns(
        cases_df, {FEATURES_COL: pattern_values(FEATURES_COL, PATTERN_COL)}
    )
    return derive_columns(learner.score(observed_df, models_df, keys), fill_exprs)


def fit_and_score(
    cases_df: DataFrame,
    pools: TrainingPools,
    learner: Learner,
    sampling: SamplingConfig = SEVEN_TO_ONE_SAMPLING,
) -> DataFrame:
    """Fit a model on each pool's sample and score the cases with the fitted models."""
    return score_by_pattern(
        cases_df, learner.fit(draw_samples(pools, sampling)), learner, pools.keys
    )


def build_coefficient_table(models_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode logistic models into one row per ``term``: the intercept at ``position`` 0, then the pattern's features."""
    terms = (
        f"array_prepend({pattern_feature_names(PATTERN_COL, features)}, 'intercept')"
    )
    exploded_df = models_df.selectExpr(
        "*",
        "posexplode(array_prepend(coefficients, intercept)) AS (position, coefficient)",
    )
    return derive_columns(exploded_df, {"term": f"{terms}[position]"}).drop(
        "intercept", "coefficients"
    )
