from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from riskframe.learning.forest import Forest, _BinnedBlock
from riskframe.learning.gini import class_histograms, build_node_histogram, root_id
from riskframe.learning.quantiles import compute_distinct_cuts
from riskframe.plans.screening import rank_features
from tests.other_cluster import (
    make_continuous_dataset,
    forest_importances,
    on_two_cores,
)


def make_cases_df(spark, target, **features):
    columns = {
        "case_id": np.arange(len(target)),
        "target": np.asarray(target, np.int64),
    }
    return spark.createDataFrame(pa.table(columns | features))


def test_importances_equal_normalized_gini_decrease(spark):
    """Each feature's impurity decrease is proportional to the squared difference between its two default rates."""
    strong = np.arange(8000) % 2
    weak = np.arange(8000) // 2 % 2
    cases_df = make_cases_df(
        spark,
        np.arange(8000) // 4 % 10 < 1 + 6 * strong + 2 * weak,
        large=strong,
        small=weak,
    )
    stump_importances = Forest(trees=1, depth=1).importance(
        cases_df, ["large", "small"], 8000
    )
    assert sorted(stump_importances) == [0, 1]
    importances = Forest(trees=25, depth=2).importance(
        cases_df, ["large", "small"] * 18, 8000
    )
    assert [sum(importances[::2]), sum(importances[1::2])] == pytest.approx(
        [36 / 40, 4 / 40], abs=0.02
    )


def test_continuous_feature_importances_are_independent_of_core_count(spark):
    strong, weak, *noise = importances = forest_importances(spark)
    assert strong > weak > 3 * max(noise)
    assert on_two_cores()["forest_importances"] == importances


def test_ranking_uses_week_baseline_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(2)
    signal = rng.normal(size=900)
    weeks = rng.integers(52, size=900)
    cases_df = make_cases_df(
        spark, signal > 1, WEEK_NUM=weeks, decisive=signal, flat=np.ones(900)
    )
    ranking = rank_features(cases_df)
    assert [(row.feature, row.feature_rank) for row in ranking] == [
        ("decisive", 1),
        ("WEEK_NUM", 2),
        ("flat", 3),
    ]
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert [row.ratio for row in ranking] == [
        ranking[0].importance / ranking[1].importance,
        1,
        0,
    ]
    assert rank_features(cases_df.orderBy("decisive").repartition(3)) == ranking


@pytest.mark.parametrize(
    "target",
    [[], [0, 0, 0], [0, 1, 1]],
    ids=["no cases", "one class", "nothing to split on"],
)
def test_no_split_yields_zero_importances_in_column_order(spark, target):
    ranking = rank_features(
        make_cases_df(
            spark, target, WEEK_NUM=np.ones(len(target)), x=np.ones(len(target))
        )
    )
    counts = (len(target), sum(target))
    assert ranking == [("WEEK_NUM", 0, None, 1, *counts), ("x", 0, None, 2, *counts)]


def make_continuous_cases_df(spark, num_rows):
    matrix, labels = make_continuous_dataset(num_rows, 3)
    return make_cases_df(spark, labels, **dict(zip("abcd", matrix.T)))


def test_only_large_nodes_of_deep_trees_are_collected(spark, monkeypatch):
    original_finish_branches = Forest._finish_branches
    call_stats = []

    def spy_finish_branches(
        forest, blocks, num_features, splits, branches, bundle_rows
    ):
        call_stats.append((len(splits) + len(branches), max(branches.values())))
        return original_finish_branches(
            forest, blocks, num_features, splits, branches, bundle_rows
        )

    monkeypatch.setattr(Forest, "_finish_branches", spy_finish_branches)
    Forest(trees=4).importance(make_continuous_cases_df(spark, 40_000), "abcd", 40_000)
    [(num_nodes, max_subtree_rows)] = call_stats
    assert num_nodes < 4 * 50 and max_subtree_rows <= 10_000


def test_importances_are_independent_of_subtree_row_threshold(spark):
    cases_df = make_continuous_cases_df(spark, 9000)
    forest = Forest(trees=6, depth=7)
    histogram_only_importances = replace(
        forest, branch_rows=0, trees_per_fit=4
    ).importance(cases_df, "abcd", 9000)
    assert forest.importance(cases_df, "abcd", 9000) == pytest.approx(
        histogram_only_importances, rel=1e-12
    )


def test_importances_match_mllib(spark):
    cases_df = make_continuous_cases_df(spark, 3000)
    vectors_df = (
        VectorAssembler(inputCols=list("abcd"), outputCol="features")
        .transform(cases_df)
        .coalesce(1)
    )
    mllib_forest = RandomForestRegressor(
        labelCol="target", numTrees=150, maxDepth=8, maxBins=64, seed=1
    )
    expected = (
        mllib_forest.setFeatureSubsetStrategy("2")
        .fit(vectors_df)
        .featureImportances.toArray()
    )
    assert Forest(depth=8).importance(cases_df, "abcd", 3000) == pytest.approx(
        expected, abs=0.015
    )


def test_cut_points_separate_rare_values_from_dominant_value(spark):
    features = (
        "array(float(id > 3), float(least(id, 100)), float(id), float(7)) AS features"
    )
    df = spark.range(20_000).selectExpr("id AS case_id", "id % 2 AS target", features)
    flag_cuts, capped_cuts, uniform_cuts, constant_cuts = compute_distinct_cuts(
        df, 20_000, bins=8
    )
    assert (
        list(flag_cuts) == [0]
        and list(uniform_cuts) == list(range(2499, 19_999, 2500))
        and not len(constant_cuts)
    )
    assert (
        capped_cuts.searchsorted(99) < capped_cuts.searchsorted(100)
        and len(capped_cuts) == 7
    )


def test_block_evaluates_each_split_once_and_matches_tree_traversal():
    rng, num_rows = np.random.default_rng(0), 5003
    columns = rng.integers(64, size=(3, num_rows), dtype=np.uint8)
    labels = rng.random(num_rows) < 0.3
    block = _BinnedBlock(0, columns, labels, rng.choice([1, 1, 1, 2, 900], num_rows))
    common_mask = columns[0] <= 60
    rare_mask = (columns[0] > 60) & (columns[1] > 9)
    for tree in range(3):
        root = root_id(tree)
        packed_weights = block.marks(10, tree)
        candidates = np.array([2, 0])
        assert (packed_weights >> 1).max() > 900 and np.array_equal(
            packed_weights & 1, labels
        )
        indices_by_node = block.members(
            packed_weights, {root: (0, 60), root + 2: (1, 9)}, [root + 1, root + 6]
        )
        for indices, expected_mask in zip(
            indices_by_node, (common_mask, rare_mask), strict=True
        ):
            assert np.array_equal(
                indices, np.flatnonzero(expected_mask & (packed_weights > 1))
            )
            expected = class_histograms(
                columns,
                indices,
                packed_weights[indices],
                np.zeros_like(indices),
                candidates[None],
                64,
            )[:, 0]
            assert np.array_equal(
                build_node_histogram(
                    columns, indices, packed_weights[indices], candidates, 64
                ),
                expected,
            )
    assert len(block._tests) == 2
