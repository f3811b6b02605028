"""Out-of-fold scoring and stacking of gradient-boosted trees with a logistic meta-learner."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from riskframe.columns import FOLD_COL, SCORE_COL, FEATURES_COL
from riskframe.learning.boosting import Boosted
from riskframe.learning.logistic import Logistic, sigmoid_sql
from riskframe.learning.sets import Learner, TrainingSets
from riskframe.operators.sampling import NUM_FOLDS, SEED, assign_folds
from riskframe.operators.tables import derive_columns, project
from riskframe.storage import LARGE_ROW_OPTIONS, materialize

NO_FOLD = -1


def leave_folds_out(training_sets: TrainingSets, folds: Sequence[int]) -> TrainingSets:
    """Build a training split for each set and fold, holding out that fold's rows. ``NO_FOLD`` holds out nothing."""
    fold_exprs = {FOLD_COL: f"explode(array({', '.join(map(str, folds))}))"}
    rows = derive_columns(
        training_sets.rows.withColumnRenamed(FOLD_COL, "_own_fold"), fold_exprs
    ).filter(f"{FOLD_COL} != _own_fold")
    sizes = derive_columns(training_sets.sizes, fold_exprs)
    return replace(
        training_sets,
        keys=(*training_sets.keys, FOLD_COL),
        rows=rows,
        sizes=sizes,
        min_class_rows=1,
    )


def score_out_of_fold(
    training_sets: TrainingSets, learner: Learner, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Score each row with a model fitted on the other folds of its set. Requires a ``fold`` column."""
    train_splits = leave_folds_out(training_sets, range(num_folds))
    return learner.score(
        training_sets.narrowed().rows, learner.fit(train_splits), train_splits.keys
    )


@dataclass(frozen=True)
class StackedLearner:
    """Stacked ensemble whose ``meta`` model is trained only on the ``base`` model's out-of-fold probabilities.

    At scoring time, the meta model is applied to the output of a base model refitted on the full set. The fold models
    and refitted models of all sets are trained in the same passes.
    """

    base: Boosted = field(default_factory=Boosted)
    meta: Logistic = field(default_factory=Logistic)
    folds: int = NUM_FOLDS
    seed: int = SEED

    @property
    def sets_per_wave(self) -> int:
        return self.base.sets_per_wave

    def fit(self, training_sets: TrainingSets) -> DataFrame:
        training_sets = training_sets.narrowed()
        folds_df = assign_folds(
            training_sets.examples(),
            training_sets.keys,
            self.folds,
            self.seed,
            purpose="sample",
        )
        training_sets = replace(
            training_sets,
            rows=materialize(
                folds_df.filter(f"class_rows >= {training_sets.min_class_rows}")
            ),
        )
        train_splits = leave_folds_out(training_sets, [NO_FOLD, *range(self.folds)])
        base_models = replace(
            self.base, sets_per_wave=self.sets_per_wave * (self.folds + 1)
        ).fit(train_splits)
        oof_scores = self.base.score(
            training_sets.rows,
            base_models.filter(f"{FOLD_COL} != {NO_FOLD}"),
            train_splits.keys,
        )
        meta_features = derive_columns(
            oof_scores, {FEATURES_COL: f"array({SCORE_COL})"}
        )
        meta_models = self.meta.fit(replace(training_sets, rows=meta_features))
        meta_params = project(
            meta_models,
            {"meta_slope": "coefficients[0]", "meta_intercept": "intercept"},
            training_sets.keys,
        )
        refitted_models = base_models.filter(f"{FOLD_COL} = {NO_FOLD}").drop(FOLD_COL)
        return materialize(
            refitted_models.join(meta_params, list(training_sets.keys)),
            **LARGE_ROW_OPTIONS,
        )

    def score(
        self, rows: DataFrame, models: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Score ``rows``, also adding the ``base_score``, ``meta_slope`` and ``meta_intercept`` columns."""
        score_exprs = {
            "base_score": SCORE_COL,
            SCORE_COL: sigmoid_sql(f"meta_intercept + meta_slope * {SCORE_COL}"),
        }
        return derive_columns(self.base.score(rows, models, keys), score_exprs)

    def settings(self) -> dict:
        layer_settings = {"base": self.base.settings(), "meta": self.meta.settings()}
        return {
            "learner": "stacked",
            "folds": self.folds,
            "seed": self.seed,
            **layer_settings,
        }
