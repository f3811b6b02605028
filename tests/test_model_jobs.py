"""Test model training jobs against brute-force training pools and holdout performance."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from riskframe.plans import assembly_sql, evaluation, single_models
from riskframe.session import map_concurrently
from tests.comparing import to_pandas, read_csv_lines, pairwise_auc, run_sql
from tests.made_up import lender_tables, write_csv, write_parquet


@pytest.fixture(scope="module")
def features(odd_tables) -> pd.DataFrame:
    df = (
        to_pandas(run_sql(odd_tables, assembly_sql.FEATURES_OF_ALL_CASES))
        .set_index("case_id")
        .sort_index()
    )
    return (
        df.drop(columns="target")
        .astype(float)
        .clip(upper=np.finfo("f4").max)
        .astype("f4")
        .astype(float)
    )


@pytest.fixture(scope="module")
def cases(features) -> pd.DataFrame:
    case_base = lender_tables()["case_base"].to_pandas().set_index("case_id")
    return case_base.assign(
        pattern=features.notna().astype(np.int64) @ (1 << np.arange(38))
    )


@pytest.fixture(scope="module")
def labelled(cases) -> pd.DataFrame:
    return cases.dropna()


@pytest.fixture(scope="module")
def flipped_tables(tmp_path_factory) -> str:
    """Write the source tables with row order reversed and holdout labels flipped."""
    tables = {name: table[::-1] for name, table in lender_tables().items()}
    flipped_rows = [
        (
            row | {"target": 1 - row["target"]}
            if row["holdout"] and row["target"] is not None
            else row
        )
        for row in tables["case_base"].to_pylist()
    ]
    return write_parquet(
        tables | {"case_base": pa.Table.from_pylist(flipped_rows)},
        tmp_path_factory.mktemp("flipped"),
    )


def index_by_case_id(df) -> pd.DataFrame:
    return to_pandas(df).set_index("case_id").sort_index()


def get_training_pool(train_df: pd.DataFrame, pattern: int) -> pd.DataFrame:
    return train_df[train_df.pattern & pattern == pattern]


def expected_sample_size(pool: pd.DataFrame) -> int:
    positives = int(pool.target.sum())
    negatives = int((pool.target == 0).sum())
    return (
        positives + min(negatives, 7 * positives)
        if min(positives, negatives) >= 4
        else 0
    )


def probability(terms: pd.DataFrame, features: pd.DataFrame) -> pd.Series:
    margins = features.assign(intercept=1.0)[terms.term] @ terms.coefficient.to_numpy()
    return 1 / (1 + np.exp(-margins.clip(-700, 700)))


def assert_scored(scores: pd.DataFrame, expected: pd.DataFrame, get_pool) -> None:
    assert scores.pattern.equals(expected.pattern) and scores.score.between(0, 1).all()
    assert list(scores.sample_rows) == [
        expected_sample_size(get_pool(row)) for row in scores.itertuples()
    ]
    assert (scores[scores.sample_rows == 0].score == 0).all()


def assert_score_file(output_dir, scores: pd.DataFrame) -> None:
    header, *rows = (line.split(",") for line in read_csv_lines(output_dir))
    assert header == ["case_id", "score"]
    assert [(int(case_id), float(score)) for case_id, score in rows] == list(
        scores.score.items()
    )


def assert_auc(scores: pd.DataFrame, min_auc: float) -> None:
    assert scores.auc.to_numpy() == pytest.approx(
        pairwise_auc(scores.score, scores.target)
    )
    assert scores.auc.min() > min_auc


def test_cross_validation_produces_out_of_fold_scores(spark, odd_tables, labelled):
    scores = index_by_case_id(evaluation.cross_validate_patterns(spark, odd_tables))
    sample_sizes = [
        expected_sample_size(
            get_training_pool(labelled[scores.fold != row.fold], row.pattern)
        )
        for row in scores.itertuples()
    ]
    assert (
        scores.pattern.equals(labelled.pattern)
        and (scores.score[np.equal(sample_sizes, 0)] == 0).all()
    )
    assert_auc(scores, 0.8)
    assert (
        np.ptp(pd.crosstab(scores.target, scores.fold).to_numpy(), axis=1) <= 1
    ).all()


def test_out_of_time_evaluation_trains_on_earlier_weeks(spark, odd_tables, labelled):
    scores = index_by_case_id(
        evaluation.evaluate_out_of_time(spark, odd_tables, weeks=30)
    )
    is_recent = labelled.WEEK_NUM > labelled.WEEK_NUM.max() - 30
    assert_scored(
        scores,
        labelled[is_recent],
        lambda row: get_training_pool(labelled[~is_recent], row.pattern),
    )
    assert_auc(scores, 0.6)


def test_full_pool_scores_match_mllib(spark, odd_tables, labelled, features):
    scores = index_by_case_id(evaluation.score_on_full_pools(spark, odd_tables))
    pools = [
        get_training_pool(labelled[~labelled.holdout], pattern)
        for pattern in labelled[labelled.holdout].pattern
    ]
    assert list(zip(scores.pool_rows, scores.pool_positives)) == [
        (len(pool), pool.target.sum()) for pool in pools
    ]
    assert pairwise_auc(scores.score, scores.target) > 0.8

    for pattern in scores.pattern.value_counts().index:
        pool = get_training_pool(labelled[~labelled.holdout], pattern)
        holdout_features = features.loc[scores.index[scores.pattern == pattern]].dropna(
            axis=1
        )
        matrix = features.loc[pool.index, holdout_features.columns].to_numpy()
        if matrix.max() < 1e30:
            break
    train_df = spark.createDataFrame(
        zip(pool.target, map(Vectors.dense, matrix)), ["label", "features"]
    ).coalesce(1)
    model = LogisticRegression(
        regParam=1 / len(pool), standardization=False, tol=1e-14, maxIter=1000
    ).fit(train_df)
    expected = 1 / (
        1
        + np.exp(
            -model.intercept
            - holdout_features.to_numpy() @ model.coefficients.toArray()
        )
    )
    assert scores.score[holdout_features.index].to_numpy() == pytest.approx(
        expected, abs=1e-5
    )


@pytest.fixture(scope="module")
def complete(labelled, features) -> pd.DataFrame:
    return labelled[features.iloc[:, :15].notna().all(axis=1)[labelled.index]]


def test_single_logistic_model_minimizes_objective(spark, sample_tables):
    terms = to_pandas(single_models.fit_logistic(spark, sample_tables))
    train_df = (
        to_pandas(run_sql(sample_tables, assembly_sql.MODEL_TABLE))
        .iloc[:, :17]
        .dropna()
    )
    design = train_df.astype("f4").astype(float).assign(intercept=1.0)[terms.term]
    probs = probability(terms, design)
    penalized_weights = (terms.coefficient * (terms.term != "intercept")).to_numpy()
    loss = -np.log(np.where(train_df.target == 1, probs, 1 - probs)).sum()
    assert len(terms) == 16 and (terms.fit_rows[0], terms.fit_positives[0]) == (
        len(train_df),
        train_df.target.sum(),
    )
    assert terms.objective.to_numpy() == pytest.approx(
        loss + penalized_weights @ penalized_weights / 2
    )
    assert (
        ((probs - train_df.target) @ design + penalized_weights).abs()
        / design.abs().sum()
    ).max() < 1e-7


@pytest.fixture(scope="module")
def single_runs(spark, odd_tables) -> dict[str, pd.DataFrame]:
    job_names = ["predict_logistic", "fit_boosted", "fit_stacked", "out_of_fold_scores"]
    jobs = [getattr(single_models, name) for name in job_names]
    return dict(
        zip(
            job_names,
            map_concurrently(
                spark, lambda job: index_by_case_id(job(spark, odd_tables)), jobs
            ),
        )
    )


@pytest.mark.parametrize("job", ["predict_logistic", "fit_boosted", "fit_stacked"])
def test_single_model_exceeds_auc_threshold_on_complete_holdout_cases(
    single_runs, complete, job
):
    scores = single_runs[job]
    assert (
        scores.index.equals(complete[complete.holdout].index)
        and pairwise_auc(scores.score, scores.target) > 0.8
    )
    assert "fit_rows" not in scores or set(scores.fit_rows) == {
        (~complete.holdout).sum()
    }


def test_out_of_fold_scores_cover_all_complete_cases(single_runs, complete):
    scores = single_runs["out_of_fold_scores"]
    assert (
        scores.index.equals(complete.index)
        and 0.8 < pairwise_auc(scores.score, scores.target) < 0.99
    )


def test_no_model_is_fitted_with_too_few_positives(spark, tmp_path):
    base = lender_tables()["case_base"]
    base = base.drop_columns("target").append_column(
        "target", [[int(20 <= i < 23) for i in range(len(base))]]
    )
    input_dir = write_parquet(lender_tables() | {"case_base": base}, tmp_path)
    assert single_models.fit_logistic(spark, input_dir).isEmpty()
    for job in (
        single_models.out_of_fold_scores,
        single_models.fit_stacked,
        evaluation.evaluate_boosted,
    ):
        scores = to_pandas(job(spark, input_dir))
        assert set(scores.score) == {0} and scores.filter(
            regex="^base|^meta"
        ).isna().all(axis=None)


def test_rejects_model_table_with_case_missing_from_base(spark, odd_tables, tmp_path):
    csv_path = write_csv(
        pa.table({"case_id": [1, 777_777], "target": [0, 1], "x": [1.0, 2.0]}),
        tmp_path / "model.csv",
    )
    with pytest.raises(Exception, match="case_id 777777 in holdout"):
        evaluation.evaluate_logistic(spark, odd_tables, model_table=csv_path)


def test_csv_scoring_writes_score_file_and_handles_unseen_pattern(
    spark, cases, labelled, features, tmp_path
):
    unlabelled = cases[cases.target.isna()].copy()
    modified_id = unlabelled.index[unlabelled.pattern == unlabelled.pattern.mode()[0]][
        0
    ]
    unlabelled.loc[modified_id, "pattern"] &= ~0b110
    for name, table in lender_tables().items():
        df = table.to_pandas().drop(columns=["holdout", "shard"], errors="ignore")
        if name == "static_0":
            df.loc[df.case_id == modified_id, ["price_1097A", "numrejects9m_859L"]] = (
                None
            )
        is_training = df.case_id.isin(labelled.index)
        splits = {
            "train": df[is_training],
            "test": df[~is_training].drop(columns="target", errors="ignore"),
        }
        for split, split_df in splits.items():
            write_csv(
                pa.Table.from_pandas(split_df, preserve_index=False),
                tmp_path / split / f"{split}_{name}.csv",
            )

    dirs = [tmp_path / name for name in ("train", "test", "out")]
    scores = index_by_case_id(
        evaluation.score_test_delivery(spark, *dirs, learner="logistic")
    )
    assert_scored(
        scores, unlabelled, lambda row: get_training_pool(labelled, row.pattern)
    )
    assert (
        scores.pattern[modified_id] not in set(labelled.pattern)
        and scores.sample_rows[modified_id] > 0
    )
    other_ids = unlabelled.index.drop(modified_id)
    pd.testing.assert_frame_equal(
        scores.loc[other_ids, features.columns].astype(float), features.loc[other_ids]
    )
    assert_score_file(tmp_path / "out" / "scores", scores)
    assert "target" not in read_csv_lines(tmp_path / "out" / "test_features")[
        0
    ] and not list(tmp_path.glob("out/auc.json"))
