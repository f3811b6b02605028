"""Approximate nearest neighbour search by inner product, using multiprobe 2-stable locality-sensitive hashing (LSH).

An extra dimension maps all vectors onto the unit sphere, where the largest inner product is the smallest distance. The
buckets of all hash tables are partitioned into shards, and each query is routed only to shards with a bucket it probes.
Each shard deduplicates its candidates across tables and scores them exactly. The per-shard results are then ranked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dense_rank, desc, lit, xxhash64

from riskframe.llm.stable_hashing import LshTables
from riskframe.llm.tables import TILE_COLS, assign_join_tiles
from riskframe.llm.texts import concat_ranges
from riskframe.operators.joins import join_lookup
from riskframe.operators.tables import aggregate
from riskframe.storage import materialize

VEC_ID_COL = "vec_id"
EMBEDDING_COL = "embedding"
_SHARDED_SCHEMA = "id bigint, vector array<{}>, shard bigint"
_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), VEC_ID_COL: pa.int64(), "score": pa.float64()}
)
_RESULT_SCHEMA = f"query_id bigint, {VEC_ID_COL} bigint, score double"
_MAX_HASH_FUNCTIONS = 24
_HASH_BATCH_SIZE = 256
_WIDTH_PER_DISTANCE = 3.0


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the ``k`` rows with the largest inner product for each query.

    Inputs have ``vec_id`` and ``embedding`` columns. Rows are dropped if the id is null, or if the vector is null, is
    all zeros, has null or non-finite values or is not of the most common length. Duplicate ids keep the smallest vector.

    The index is tuned on ``sample_queries`` rows, whose exact neighbours in the full dataset are found by brute force.
    Tuning picks the most selective buckets, then the fewest probes, that reach the target ``recall``. Each task gets
    about ``lane_rows`` rows and as many queries, regardless of bucket skew. The number of ``shards`` does not affect
    the result, and by default is chosen to shuffle the fewest vectors.
    """

    k: int = 20
    tables: int = 8
    max_probes: int = 256
    recall: float = 0.95
    sample_queries: int = 200
    lane_rows: int = 20_000
    shards: int | None = None
    seed: int = 0

    def index(self, df: DataFrame) -> NeighbourIndex:
        valid_df = materialize(_filter_valid_vectors(df))
        length_stats_df = aggregate(
            valid_df, ["length"], {"rows": "count(*)", "norm": "max(norm)"}
        )
        dim, count, max_norm = length_stats_df.orderBy(
            desc("rows"), "length"
        ).first() or (1, 0, 1.0)
        vectors_df = valid_df.filter(f"length = {dim}").select("id", "vector")
        exact_index = NeighbourIndex(
            self, vectors_df, count, max_norm, _build_single_bucket_table(dim), 1.0
        )
        sample_df = vectors_df.orderBy(xxhash64("id", lit(self.seed)), "id").limit(
            self.sample_queries
        )
        ground_truth_df = materialize(
            exact_index.nearest_to_few(sample_df.toArrow()).selectExpr(
                "query_id", f"{VEC_ID_COL} AS id"
            )
        )
        queries_df = broadcast(
            ground_truth_df.join(sample_df.toDF("query_id", "query"), "query_id")
        )
        pairs = vectors_df.join(queries_df, "id").toArrow()
        if not pairs.num_rows:
            return exact_index
        lsh, recall = self._tuned(
            _transform_query_vectors(_to_matrix(pairs["query"])),
            _transform_index_vectors(_to_matrix(pairs["vector"]), max_norm),
        )
        return replace(exact_index, hashing=lsh, sample_recall=recall)

    def _tuned(
        self, queries: np.ndarray, neighbours: np.ndarray
    ) -> tuple[LshTables, float]:
        """Return LSH tables that reach the target recall on the query-neighbour pairs, and their measured recall."""
        width = _WIDTH_PER_DISTANCE * max(
            np.quantile(np.linalg.norm(queries - neighbours, axis=1), 0.9), 1e-6
        )
        for num_functions in range(_MAX_HASH_FUNCTIONS, 0, -1):
            lsh = LshTables.draw(
                queries.shape[1],
                self.tables,
                num_functions,
                width,
                self.max_probes,
                self.seed,
            )
            collisions = [
                lsh.probes(t, queries) == lsh.buckets(t, neighbours)[:, None]
                for t in range(self.tables)
            ]
            recalls = np.logical_or.accumulate(np.any(collisions, axis=0), axis=1).mean(
                axis=0
            )
            if (last_probe := recalls.searchsorted(self.recall)) < len(recalls):
                return lsh.with_probes(last_probe + 1), float(recalls[last_probe])
        return _build_single_bucket_table(queries.shape[1] - 1), 1.0


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index of ``count`` valid ``rows``, with their maximum ``norm`` and the recall measured during tuning."""

    settings: NeighbourSearch
    rows: DataFrame
    count: int
    norm: float
    hashing: LshTables
    sample_recall: float

    def search(self, queries_df: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the smaller ``vec_id``.

        Rows with the query's own id are excluded. Queries with fewer than ``k`` candidates fall back to brute force.
        """
        dim = self.hashing.projections.shape[1] - 1
        valid_queries_df = materialize(
            _filter_valid_vectors(queries_df)
            .filter(f"length = {dim}")
            .select("id", "vector")
        )
        results_df = materialize(self.nearest(valid_queries_df))
        complete_ids_df = results_df.filter(f"rank = {self.settings.k}").selectExpr(
            "query_id AS id"
        )
        fallback_queries_df = materialize(
            valid_queries_df.join(complete_ids_df, "id", "left_anti")
        )
        if fallback_queries_df.count() == 0:
            return results_df
        complete_df = results_df.join(
            complete_ids_df.toDF("query_id"), "query_id", "left_semi"
        )
        return complete_df.union(
            replace(self, hashing=_build_single_bucket_table(dim)).nearest(
                fallback_queries_df
            )
        )

    def nearest(self, queries_df: DataFrame) -> DataFrame:
        """Return the top ``k`` rows from each query's probed buckets. Queries have ``id`` and ``vector`` columns."""
        k = self.settings.k
        rows_per_split = self.settings.lane_rows
        num_shards = self.shards_for(queries_df.count())
        searcher = _ShardSearcher(k, self.hashing, self.norm, num_shards)
        probe_df = _assign_shards(queries_df, searcher.probes, num_shards)
        index_df = _assign_shards(self.rows, searcher.buckets, num_shards)
        assignments_df = probe_df.selectExpr("shard", "true AS asks").union(
            index_df.selectExpr("shard", "false AS asks")
        )
        split_exprs = {
            name: f"ceil(count_if({predicate}) / {rows_per_split})"
            for name, predicate in (("left", "asks"), ("right", "!asks"))
        }
        active_shards_df = materialize(
            aggregate(assignments_df, ["shard"], split_exprs).filter(
                "left > 0 AND right > 0"
            )
        )
        join_inputs = (
            join_lookup(df, active_shards_df, ["shard"], "inner", "id", num_shards)
            for df in (probe_df, index_df)
        )
        left, right = (
            df.drop(*split_exprs).groupBy("shard", *TILE_COLS)
            for df in assign_join_tiles(*join_inputs, [*map(col, split_exprs)])
        )

        def search_tile(
            group_key: tuple, query_table: pa.Table, index_table: pa.Table
        ) -> pa.Table:
            return searcher.best(query_table, index_table, shard=group_key[0].as_py())

        return _select_top_k(
            left.cogroup(right).applyInArrow(search_tile, _RESULT_SCHEMA), k
        )

    def nearest_to_few(self, query_table: pa.Table) -> DataFrame:
        """Like ``nearest``, but sends a small query set to every task to avoid shuffling the indexed rows."""
        searcher = _ShardSearcher(self.settings.k, self.hashing, self.norm, shards=1)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from searcher.best(
                    query_table, pa.table(batch), shard=0
                ).to_batches()

        return _select_top_k(
            self.rows.mapInArrow(search_batches, _RESULT_SCHEMA), self.settings.k
        )

    def shards_for(self, num_queries: int) -> int:
        """Unless configured, choose one shard or shards of about ``lane_rows`` rows, whichever replicates fewer vectors.

        With one shard, a row is shuffled once for all tables, but every query is replicated to every split of the shard.
        With many, a row is shuffled once per table, and a query at most once per probe regardless of index size.
        """
        rows_per_split = self.settings.lane_rows
        num_tables = len(self.hashing)

        def estimate_shuffle_rows(num_shards: int) -> int:
            index_rows = self.count * min(num_shards, num_tables)
            query_rows = num_queries * min(
                num_shards, num_tables * len(self.hashing.perturbations)
            )
            return index_rows * math.ceil(
                query_rows / num_shards / rows_per_split
            ) + query_rows * math.ceil(index_rows / num_shards / rows_per_split)

        return self.settings.shards or min(
            1, self.count * num_tables // rows_per_split + 1, key=estimate_shuffle_rows
        )


@dataclass(frozen=True)
class _ShardSearcher:
    """The index state needed on executors. Bucket ``b`` belongs to shard ``b % shards``."""

    k: int
    hashing: LshTables
    norm: float
    shards: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        points = _transform_index_vectors(vectors, self.norm)
        return np.column_stack(
            [self.hashing.buckets(table, points) for table in range(len(self.hashing))]
        )

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        points = _transform_query_vectors(vectors)
        return np.hstack(
            [self.hashing.probes(table, points) for table in range(len(self.hashing))]
        )

    def best(
        self, query_table: pa.Table, index_table: pa.Table, shard: int
    ) -> pa.Table:
        """Return the top ``k`` candidates for each query.

        A fast matrix product prunes the candidates. The rest are rescored by summing in component order, so that a
        pair gets an identical score in every shard and on every machine.
        """
        if not query_table.num_rows or not index_table.num_rows:
            return _RESULT_ARROW_SCHEMA.empty_table()
        ids = index_table["id"].to_numpy()
        vectors = _to_matrix(index_table["vector"])
        queries = _to_matrix(query_table["vector"])
        query_ids = query_table["id"].to_numpy()
        tolerance = 1e-12 * np.abs(vectors).max()
        top_ids, top_scores = [], []
        for query_id, query, candidates in zip(
            query_ids, queries, self._candidates(queries, vectors, shard)
        ):
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates) > self.k:
                approx_scores = vectors.take(candidates, axis=0) @ query
                candidates = candidates[
                    approx_scores
                    >= np.partition(approx_scores, -self.k)[-self.k]
                    - tolerance * np.abs(query).sum()
                ]
            scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
            top_k = np.lexsort((ids[candidates], -scores))[: self.k]
            top_ids.append(ids[candidates[top_k]])
            top_scores.append(scores[top_k])
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in top_ids]
        )
        return pa.table(
            [repeated_query_ids, np.concatenate(top_ids), np.concatenate(top_scores)],
            _RESULT_ARROW_SCHEMA,
        )

    def _candidates(
        self, queries: np.ndarray, vectors: np.ndarray, shard: int
    ) -> Iterator[np.ndarray]:
        """For each query, yield the deduplicated indices of the vectors in the buckets it probes in this shard."""
        buckets = self.buckets(vectors).ravel()
        order = np.argsort(buckets)
        buckets = buckets[order]
        row_indices = order // len(self.hashing)
        last_position = np.zeros(len(vectors), np.intp)
        for batch_start in range(0, len(queries), _HASH_BATCH_SIZE):
            for probes in self.probes(
                queries[batch_start : batch_start + _HASH_BATCH_SIZE]
            ):
                shard_probes = np.sort(probes[probes % self.shards == shard])
                starts = buckets.searchsorted(shard_probes)
                candidates = row_indices[
                    concat_ranges(
                        starts, buckets.searchsorted(shard_probes, "right") - starts
                    )
                ]
                last_position[candidates] = positions = np.arange(len(candidates))
                yield candidates[last_position[candidates] == positions]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = f"forall({EMBEDDING_COL}, value -> value IS NOT NULL AND abs(value) < double('inf'))"
    valid_df = df.filter(
        f"{VEC_ID_COL} IS NOT NULL AND {is_finite} AND exists({EMBEDDING_COL}, value -> value != 0)"
    )
    deduplicated_df = valid_df.groupBy(col(VEC_ID_COL).cast("long").alias("id")).agg(
        F.min(EMBEDDING_COL).alias("vector")
    )
    norm_expr = "aggregate(vector, 0D, (total, value) -> hypot(total, value)) AS norm"
    return deduplicated_df.selectExpr("*", "size(vector) AS length", norm_expr)


def _build_single_bucket_table(dim: int) -> LshTables:
    """Build an LSH table with no hash functions, so that every row is a candidate."""
    return LshTables.draw(dim + 1, tables=1, functions=0, width=1.0, probes=1, seed=0)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), -1)


def _transform_index_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def _transform_query_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            vectors / np.hypot.reduce(vectors, axis=1, initial=0)[:, None],
            np.zeros(len(vectors)),
        ]
    )


def _assign_shards(
    df: DataFrame, bucket_fn: Callable[[np.ndarray], np.ndarray], num_shards: int
) -> DataFrame:
    """Replicate each row once per ``shard`` that holds any of its buckets."""

    def explode_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in filter(len, pa.table(batch).to_batches(_HASH_BATCH_SIZE)):
                shard_ids = np.sort(bucket_fn(_to_matrix(chunk["vector"])) % num_shards)
                is_first = np.diff(shard_ids, prepend=-1) > 0
                yield chunk.take(is_first.nonzero()[0]).append_column(
                    "shard", pa.array(shard_ids[is_first])
                )

    return df.mapInArrow(
        explode_by_shard,
        _SHARDED_SCHEMA.format(df.schema["vector"].dataType.elementType.simpleString()),
    )


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows for each query, deduplicating rows found in multiple shards."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), VEC_ID_COL)
    ranked_df = candidates_df.select(
        "query_id", dense_rank().over(rank_window).alias("rank"), VEC_ID_COL, "score"
    )
    return ranked_df.filter(f"rank <= {k}").distinct()
