from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from riskframe.llm.neighbours import NeighbourSearch
from riskframe.llm.stable_hashing import LshTables, build_perturbation_sets
from riskframe.session import create_small_table
from tests.comparing import to_pandas, physical_plan, rows_of

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def embeddings(spark, rows):
    return create_small_table(
        spark, [(vec_id, vector, "clashes") for vec_id, vector in rows], SCHEMA
    )


def test_probes_visit_each_adjacent_bucket_once_starting_with_nearest():
    lsh = LshTables.draw(5, tables=1, functions=3, width=1.0, probes=99, seed=0)
    point = np.ones((1, 5))
    position = point[0] @ lsh.projections[0] + lsh.offsets[0]
    cell = np.floor(position).astype(int)
    fraction = position % 1
    distances = {
        int((cell + delta) @ lsh.steps[0]): np.square(
            np.choose(np.add(delta, 1), [fraction, 0, 1 - fraction])
        ).sum()
        for delta in product((-1, 0, 1), repeat=3)
    }
    visited = lsh.probes(0, point)[0].tolist()
    assert (
        sorted(visited) == sorted(distances)
        and visited[:2] == sorted(distances, key=distances.get)[:2]
    )


def test_perturbations_are_sorted_by_mean_squared_distance():
    fractions = np.random.default_rng(0).random((200_000, 6))
    mean_squared_distances = np.square(
        np.sort(np.hstack([fractions, 1 - fractions]))
    ).mean(axis=0)
    assert (
        np.diff(build_perturbation_sets(6, 100) @ mean_squared_distances).min() > -0.002
    )


def test_recall_against_brute_force_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1800, 24)) * rng.uniform(0.5, 2, (1800, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    index = NeighbourSearch(k=10, lane_rows=250).index(vectors_df)
    results = to_pandas(index.search(vectors_df.where("vec_id % 5 = 0")))
    assert index.hashing.projections.shape[2] > 3 and index.sample_recall >= 0.95

    hits = 0
    for query_id, top_k in results.sort_values("rank").groupby("query_id"):
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        assert list(top_k["rank"]) == list(range(1, 11)) and list(top_k.score) == list(
            scores[top_k.vec_id]
        )
        assert list(top_k.vec_id) == sorted(
            top_k.vec_id, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += len(set(top_k.vec_id) & set(np.argsort(-scores, kind="stable")[:10]))
    assert len(results) == 3600 and hits >= 0.9 * len(results)


def test_shard_count_scales_with_input_size_and_does_not_affect_results(spark):
    vectors_df = embeddings(
        spark, enumerate(np.random.default_rng(2).normal(size=(900, 12)).tolist())
    )
    queries_df = vectors_df.where("vec_id % 3 = 0")
    index = NeighbourSearch(k=5, lane_rows=400).index(vectors_df)
    sharded_index = replace(index, settings=replace(index.settings, shards=13))
    assert index.shards_for(300) == 1 and sharded_index.shards_for(300) == 13
    assert replace(index, count=10**9).shards_for(10**7) > 10**6
    assert rows_of(sharded_index.search(queries_df)) == rows_of(
        index.search(queries_df)
    )
    assert "NestedLoop" not in physical_plan(index.nearest(index.rows))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (3, [-4.0, 0.0]),
        (1, [2.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])]
    )
    neighbours_df = (
        NeighbourSearch()
        .index(vectors_df)
        .search(vectors_df.where("vec_id = 0 OR vec_id >= 10"))
    )
    assert rows_of(neighbours_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -4.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no rows", "one row"])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors_df = embeddings(spark, rows)
    assert NeighbourSearch().index(vectors_df).search(vectors_df).collect() == []
