import numpy as np
import pytest

from riskframe.operators.sampling import (
    assign_folds,
    downsample,
    filter_by_quotas,
    with_random_rank,
    split_by_class,
    thin_independently,
)
from riskframe.operators.tables import union_all
from riskframe.plans import sampling
from riskframe.session import create_small_table
from tests.comparing import to_pandas, read_csv_lines, physical_plan, rows_of


def labelled(spark, positives, negatives):
    return spark.range(positives + negatives).selectExpr(
        "id AS case_id", f"bigint(id < {positives}) AS target"
    )


@pytest.mark.parametrize(
    ("positives", "negatives", "kept"),
    [(4, 100, 28), (4, 20, 20), (50, 3, 3), (0, 10, 0), (5, 0, 0)],
)
def test_downsample_keeps_all_positives_and_up_to_seven_negatives_per_positive(
    spark, positives, negatives, kept
):
    class_dfs = split_by_class(downsample(labelled(spark, positives, negatives)))
    assert [df.select("case_id").distinct().count() for df in class_dfs] == [
        kept,
        positives,
    ]


def test_random_ranks_are_consecutive_within_each_group_and_class(spark):
    cases_df = labelled(spark, 40, 960).selectExpr(
        "*", "IF(case_id % 3 = 0, 'small', 'large') AS pool"
    )
    ranked_df = with_random_rank(cases_df, "sample", ["pool"])
    assert "SinglePartition" not in physical_plan(ranked_df)
    for (_, target), group in to_pandas(ranked_df).groupby(["pool", "target"]):
        assert sorted(group.draw) == list(range(1, len(group) + 1))
        assert set(group.positives if target else group.negatives) == {len(group)}


@pytest.mark.parametrize("draw", [downsample, assign_folds, thin_independently])
def test_sampling_depends_on_seed_but_not_on_partitioning_or_row_order(
    spark, configure, draw
):
    cases_df = labelled(spark, 30, 970)
    baseline_rows = rows_of(draw(cases_df))
    configure("spark.sql.shuffle.partitions", "37")
    assert (
        rows_of(draw(cases_df.orderBy(cases_df.case_id.desc()).repartition(5)))
        == baseline_rows
    )
    assert rows_of(draw(cases_df, seed=11)) != baseline_rows


def test_sampling_is_independent_of_case_ids_and_folds(spark):
    cases_df = labelled(spark, 1000, 27_000)
    sampled_negatives = to_pandas(
        downsample(assign_folds(cases_df)).where("target = 0")
    )
    assert (
        np.abs(np.bincount((sampled_negatives.case_id - 1000) // 2700) - 700).max()
        < 100
    )
    assert np.abs(np.bincount(sampled_negatives.fold) - 1750).max() < 130


@pytest.mark.parametrize(("positives", "negatives"), [(4, 28), (3, 101)])
def test_fold_sizes_differ_by_at_most_one_within_each_class(
    spark, positives, negatives
):
    for _, group in to_pandas(
        assign_folds(labelled(spark, positives, negatives))
    ).groupby("target"):
        assert np.ptp(np.bincount(group.fold, minlength=4)) <= 1
        assert set(group.class_rows) == {len(group)}


@pytest.mark.parametrize(
    ("positives", "negatives", "rate"), [(1000, 28_000, 0.25), (10, 20, 1), (0, 20, 0)]
)
def test_bernoulli_sample_size_is_close_to_expected(spark, positives, negatives, rate):
    flagged_df = to_pandas(thin_independently(labelled(spark, positives, negatives)))
    negatives_df = flagged_df[flagged_df.target == 0]
    assert flagged_df[flagged_df.target == 1].kept.all() and set(
        negatives_df.keep_rate
    ) == {rate}
    assert abs(negatives_df.kept.sum() - rate * negatives) <= 4 * np.sqrt(
        negatives * rate * (1 - rate)
    )


def test_sampling_jobs_cover_every_labelled_case(spark, sample_tables, tmp_path):
    flagged_df = to_pandas(sampling.downsample_majority(spark, sample_tables, tmp_path))
    sample_df = flagged_df[flagged_df.kept]
    assert len(sample_df) == 8 * flagged_df.target.sum() < len(flagged_df)
    assert (
        flagged_df.class_kept == flagged_df.target.map(sample_df.target.value_counts())
    ).all()
    assert set(read_csv_lines(tmp_path / "sample")[1:]) == {
        f"{row.case_id},{row.target}" for row in sample_df.itertuples()
    }
    for job in (sampling.stratified_folds, sampling.approx_downsample_majority):
        assert sorted(to_pandas(job(spark, sample_tables)).case_id) == sorted(
            flagged_df.case_id
        )


@pytest.mark.parametrize("at_most", [5, 10**9], ids=["broadcast", "salted"])
def test_quota_filter_matches_rank_based_downsampling(spark, at_most):
    sizes = {
        "large": (900, 60_000),
        "thin": (1, 30_000),
        "short": (50, 200),
        "even": (3, 21),
        "all repaid": (0, 9),
    }
    cases_df = union_all(
        labelled(spark, *size).selectExpr("*", f"'{pool}' AS pool")
        for pool, size in sizes.items()
    )
    quota_rows = [
        (pool, negatives, min(negatives, 7 * positives))
        for pool, (positives, negatives) in sizes.items()
    ]
    quotas_df = create_small_table(
        spark, quota_rows, "pool string, negatives bigint, quota bigint"
    ).where("quota > 0")
    sample_df = filter_by_quotas(cases_df, quotas_df, ["pool"], at_most)
    assert rows_of(sample_df["pool", "case_id"]) == rows_of(
        downsample(cases_df, ["pool"])["pool", "case_id"]
    )
