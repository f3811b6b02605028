from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from riskframe.learning import blocks, logistic, sets
from riskframe.learning.arrays import from_bytes
from riskframe.learning.by_pattern import SamplingConfig, fit_and_score
from riskframe.learning.logistic import Logistic
from riskframe.learning.sets import TrainingSets
from riskframe.operators.patterns import build_pools, with_patterns
from riskframe.storage import materialize
from tests.comparing import to_pandas
from tests.made_up import make_training_table


def make_training_sets():
    rng = np.random.default_rng(3)
    amounts = (rng.lognormal(size=(6000, 4)) * [1e5, 1, 1e-3, 50]).astype(np.float32)
    labels = rng.random(6000) < 1 / (
        1 + np.exp(2 - amounts[:, 1] + amounts[:, 0] / 2e5)
    )
    collinear = np.column_stack(
        [amounts[:300, :2], amounts[:300, 0], np.full(300, 7e4), np.zeros(300)]
    )
    with_outlier = np.vstack([amounts[:299], [3e38, 1, 0, 1]])
    return {
        0: (amounts, labels),
        1: (np.arange(8.0)[:, None], np.array([0, 0, 0, 1, 0, 1, 1, 1])),
        2: (collinear, labels[:300]),
        3: (amounts[:40], amounts[:40, 0] > 1e5),
        4: (with_outlier, labels[:300]),
        5: (amounts[:100], np.arange(100) < 3),
    }


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(make_training_table(make_training_sets()))


@pytest.fixture(scope="module")
def models(rows):
    return Logistic().fit(TrainingSets.of(rows, ["model"]))


def collect_models_by_id(models_df):
    return {model.model: model for model in models_df.collect()}


def compute_margins(model, matrix):
    return (
        model.intercept + matrix.astype(np.float32).astype(float) @ model.coefficients
    )


def test_small_dataset_matches_known_solution(models):
    model = collect_models_by_id(models)[1]
    assert [model.intercept, *model.coefficients] == pytest.approx(
        [-3.03732594, 0.86780741], abs=1e-6
    )


def test_skips_training_set_with_too_few_positives(models):
    assert set(collect_models_by_id(models)) == {0, 1, 2, 3, 4}


@pytest.mark.parametrize(
    "number", [0, 2, 3, 4], ids=["raw amounts", "repeating", "separable", "outlier"]
)
def test_perturbing_weights_does_not_improve_objective(models, number):
    model, (matrix, labels) = (
        collect_models_by_id(models)[number],
        make_training_sets()[number],
    )
    design = np.column_stack([np.ones(len(labels)), matrix.astype(np.float32)])

    def objective(weights):
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * (design @ weights)).sum()
            + weights[1:] @ weights[1:] / 2
        )

    fitted_weights = np.array([model.intercept, *model.coefficients])
    assert objective(fitted_weights) == pytest.approx(model.objective, rel=1e-9)
    noise = (
        np.random.default_rng(0).normal(size=(200, len(fitted_weights)))
        * 1e-3
        / (np.abs(design).max(axis=0) + 1)
    )
    assert min(map(objective, fitted_weights + noise)) >= model.objective - 1e-9


def test_coefficients_match_mllib(rows, models):
    train_df = rows.where("model = 0").select(
        "target", array_to_vector("features").alias("features")
    )
    mllib = LogisticRegression(
        labelCol="target",
        regParam=1 / 6000,
        standardization=False,
        tol=1e-14,
        maxIter=500,
    )
    expected = mllib.fit(train_df)
    model = collect_models_by_id(models)[0]
    assert [model.intercept, *model.coefficients] == pytest.approx(
        [expected.intercept, *expected.coefficients], 1e-3
    )


@pytest.mark.parametrize("fan_in", [2, 32])
def test_distributed_fit_matches_single_task_fit(rows, models, monkeypatch, fan_in):
    monkeypatch.setattr(blocks, "FAN_IN", fan_in)
    learner = Logistic(task_rows=50, sets_per_wave=fan_in)
    distributed_models = collect_models_by_id(
        learner.fit(TrainingSets.of(rows.where("model != 4"), ["model"]))
    )
    assert set(distributed_models) == {0, 1, 2, 3}
    for model_id, model in distributed_models.items():
        expected, (matrix, _) = (
            collect_models_by_id(models)[model_id],
            make_training_sets()[model_id],
        )
        assert (model.fit_rows, model.fit_positives) == (
            expected.fit_rows,
            expected.fit_positives,
        )
        assert compute_margins(model, matrix) == pytest.approx(
            compute_margins(expected, matrix), abs=1e-5
        )


def test_fit_raises_when_solver_does_not_converge(rows, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        Logistic(task_rows=0).fit(TrainingSets.of(rows.where("model = 0"), ["model"]))


def test_scores_match_coefficients_and_are_null_without_model(rows, models):
    scored = to_pandas(Logistic().score(rows, models, ["model"])).sort_values("case_id")
    expected = 1 / (
        1
        + np.exp(
            -compute_margins(
                collect_models_by_id(models)[0], make_training_sets()[0][0]
            )
        )
    )
    assert scored[scored.model == 0].score.to_numpy() == pytest.approx(expected)
    assert len(scored) == rows.count() and scored.score.isna().equals(scored.model == 5)


@pytest.fixture(scope="module")
def gappy(spark):
    matrix, labels = make_training_sets()[0]
    missing_mask = np.random.default_rng(4).random(matrix.shape) < [0.2, 0, 0.3, 0.1]
    columns = dict(zip("abcd", np.where(missing_mask, np.nan, matrix).T))
    table = pa.table(
        {"case_id": range(len(labels)), "target": labels.astype(np.int64), **columns}
    )
    return materialize(
        with_patterns(spark.createDataFrame(table).repartition(3), list(columns))
    )


def test_distributed_fit_on_overlapping_pools_matches_single_task_scores(gappy):
    pools = build_pools(gappy, gappy.select("pattern"))
    single_task, distributed = (
        to_pandas(
            fit_and_score(gappy, pools, learner, SamplingConfig(ratio=2))
        ).sort_values("case_id")
        for learner in (Logistic(), Logistic(task_rows=3000))
    )
    assert single_task.sample_rows.min() < 3000 < single_task.sample_rows.max()
    assert list(distributed.sample_rows) == list(single_task.sample_rows)
    assert distributed.score.to_numpy() == pytest.approx(
        single_task.score.to_numpy(), abs=1e-8
    )


def test_case_in_multiple_training_sets_is_stored_once(gappy):
    members_df = gappy.selectExpr(
        "case_id", f"explode(sequence(0, 69)) AS {blocks.SET_NUMBER_COL}"
    ).where(f"case_id >= {blocks.SET_NUMBER_COL}")
    packed = blocks.pack_overlapping_sets(members_df, gappy, used=[0b0010] * 70)
    assert sum(len(from_bytes(block.arrays[0])) for block in packed.collect()) == 6000
    with closing(blocks.Blocks(packed, min_class_rows=1)) as stored_blocks:
        totals = stored_blocks.total(
            stored_blocks.sizes, lambda _, matrix, labels: matrix.sum(dtype=float)
        )
    column = make_training_sets()[0][0][:, 1].astype(float)
    assert [totals[set_id] for set_id in range(70)] == pytest.approx(
        [column[start:].sum() for start in range(70)]
    )


def test_pools_covering_much_of_large_table_are_not_copied(gappy, monkeypatch):
    pools = build_pools(gappy, gappy.select("pattern"))
    copied_scores = to_pandas(fit_and_score(gappy, pools, Logistic())).sort_values(
        "case_id"
    )
    monkeypatch.setattr(sets, "ALWAYS_COPIED_ROWS", 100)
    monkeypatch.delattr(sets.Fitter, "_fit_small")
    shared_scores = to_pandas(fit_and_score(gappy, pools, Logistic())).sort_values(
        "case_id"
    )
    assert list(shared_scores.sample_rows) == list(copied_scores.sample_rows)
    assert shared_scores.score.to_numpy() == pytest.approx(
        copied_scores.score.to_numpy(), abs=1e-8
    )
