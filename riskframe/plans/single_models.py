"""Single models fitted on all complete applications, used as baselines for the per-pattern models.

The features are the week of the year and the application-level model features. Cases with missing features are dropped,
and no downsampling is applied. If a class has fewer than four training cases, no model is fitted and every score is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import (
    FOLD_COL,
    HOLDOUT_COL,
    KEY_COL,
    LABEL_COL,
    PATTERN_COL,
    SCORE_COL,
    WEEK_COL,
)
from riskframe.functions.aggregates import class_counts
from riskframe.learning.by_pattern import (
    FALLBACK_SCORE,
    build_coefficient_table,
    score_by_pattern,
)
from riskframe.learning.logistic import Logistic
from riskframe.learning.sets import Learner, TrainingSets
from riskframe.learning.stacking import score_out_of_fold
from riskframe.operators.patterns import with_patterns
from riskframe.operators.profile import complete_cases
from riskframe.operators.sampling import MIN_CLASS_ROWS, assign_folds
from riskframe.operators.tables import aggregate, derive_columns
from riskframe.plans.evaluation import LEARNERS
from riskframe.plans.features import (
    APPLICATION_FEATURES,
    assemble_features,
    feature_names,
)
from riskframe.sources.dataset import Dataset
from riskframe.storage import materialize

_FEATURES = feature_names(APPLICATION_FEATURES)
# There are no other models to train in parallel, so distribute the rows across tasks regardless of data size.
DISTRIBUTED_LOGISTIC = Logistic(task_rows=0)


def fit_logistic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit one regularised logistic regression to all complete applications, and return its coefficients."""
    models = DISTRIBUTED_LOGISTIC.fit(
        TrainingSets.of(
            materialize(_load_complete_applications(spark, input_dir)), [PATTERN_COL]
        )
    )
    return build_coefficient_table(models, _FEATURES).select(
        "term", "coefficient", "objective", "fit_rows", "fit_positives"
    )


def predict_logistic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit one logistic model on the training split and score the complete holdout applications."""
    return _score_holdout(spark, input_dir, DISTRIBUTED_LOGISTIC).select(
        KEY_COL, LABEL_COL, SCORE_COL
    )


def fit_boosted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit one boosted model on the training split and score the complete holdout applications."""
    return _score_holdout(spark, input_dir, LEARNERS["boosted"]).select(
        KEY_COL, LABEL_COL, SCORE_COL, "fit_rows"
    )


def fit_stacked(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit one stacked model on the training split and return both layers' outputs for complete holdout applications."""
    scored_df = _score_holdout(spark, input_dir, LEARNERS["stacked"])
    return scored_df.select(
        KEY_COL,
        LABEL_COL,
        "base_score",
        "meta_slope",
        "meta_intercept",
        SCORE_COL,
        "fit_rows",
    )


def out_of_fold_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every complete application with a boosted model fitted on the other three of four folds."""
    cases_df = materialize(assign_folds(_load_complete_applications(spark, input_dir)))
    if min(aggregate(cases_df, [], class_counts()).first()) < MIN_CLASS_ROWS:
        scored_df = derive_columns(cases_df, {SCORE_COL: f"{FALLBACK_SCORE}D"})
    else:
        scored_df = score_out_of_fold(
            TrainingSets.of(cases_df, [PATTERN_COL]), LEARNERS["boosted"]
        )
    return scored_df.select(KEY_COL, LABEL_COL, FOLD_COL, SCORE_COL)


def _load_complete_applications(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    dataset = Dataset(spark, input_dir)
    features_df = assemble_features(
        dataset, dataset.labelled(WEEK_COL, *columns), APPLICATION_FEATURES
    )
    return with_patterns(complete_cases(features_df, _FEATURES), _FEATURES)


def _score_holdout(spark: SparkSession, input_dir: str, learner: Learner) -> DataFrame:
    cases_df = materialize(_load_complete_applications(spark, input_dir, HOLDOUT_COL))
    train_df = cases_df.filter(f"NOT {HOLDOUT_COL}")
    scored_df = score_by_pattern(
        cases_df.filter(HOLDOUT_COL),
        learner.fit(TrainingSets.of(train_df, [PATTERN_COL])),
        learner,
    )
    return derive_columns(scored_df, {"fit_rows": f"{train_df.count()}L"})
