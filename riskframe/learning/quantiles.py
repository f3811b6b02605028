"""Exact quantiles of every feature of every training set, computed from counts aggregated across blocks.

Each 32-bit float is encoded as an order-preserving integer. Each pass counts the rows below a few candidates, which
determines four more bits of every quantile. The result does not depend on how rows are partitioned into blocks.

A single DataFrame needs no blocks. It is scanned without repartitioning, and value counts determine 16 bits per pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.columns import FEATURES_COL
from riskframe.learning.arrays import to_feature_matrix
from riskframe.learning.blocks import Blocks
from riskframe.operators.tables import aggregate, derive_columns, project

_BITS_PER_PASS = 4
_HALF_BITS = 16
_BATCHES_PER_COUNT = 16


def compute_quantile_cuts(
    blocks: Blocks, set_ids: Sequence[int], bins: int
) -> dict[int, np.ndarray]:
    """Return, per set, one row per feature with the inclusive upper edges of all but the last equal-frequency bin."""
    ranks = {set_id: _ranks(blocks.sizes[set_id].rows, bins) for set_id in set_ids}
    lower_bounds = dict.fromkeys(set_ids, np.full((1, bins - 1), -(2**31), np.int32))
    for remaining_bits in range(32 - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        step = 2**remaining_bits
        lower_bounds = blocks.total(
            set_ids,
            partial(_count_rows_below, lower_bounds, step),
            partial(_refine_quantile_bounds, lower_bounds, step, ranks),
        )
    return {
        set_id: _flip_negative_bits(bits).view(np.float32)
        for set_id, bits in lower_bounds.items()
    }


def compute_distinct_cuts(df: DataFrame, num_rows: int, bins: int) -> list[np.ndarray]:
    """Return fewer than ``bins`` distinct, ascending cut points for each feature of ``num_rows`` labelled cases.

    A feature with at most ``bins`` distinct values gets one bin per value. Other features are cut at their quantiles.
    A value that spans several bins gets its own bin, and the spare cut points are assigned to the smallest values.
    """
    coarse_quantiles = _get_values_at_ranks(df, _ranks(num_rows, bins), {})
    quantiles = _flip_negative_bits(
        _get_values_at_ranks(
            df, _ranks(num_rows, bins), dict(enumerate(coarse_quantiles))
        )
    ).view(np.float32)
    smallest_df = df.select(FEATURES_COL).mapInArrow(
        partial(_find_smallest_values, bins + 1), "feature long, value float"
    )
    agg_exprs = {"values": f"slice(sort_array(collect_set(value)), 1, {bins + 1})"}
    smallest_by_feature = dict(aggregate(smallest_df, ["feature"], agg_exprs).collect())
    return [
        _deduplicate_cuts(edges, smallest_by_feature[feature])
        for feature, edges in enumerate(quantiles)
    ]


def _ranks(num_rows: int, bins: int) -> np.ndarray:
    return (np.arange(1, bins) * num_rows - 1) // bins


def _get_values_at_ranks(
    df: DataFrame, ranks: np.ndarray, rough: Mapping[int, np.ndarray]
) -> np.ndarray:
    """Return one row per feature with its values at the given ranks, encoded as sortable integers.

    Values are truncated to their upper 16 bits, unless those bits match one of the feature's coarse quantiles in
    ``rough``. This bounds each feature's cardinality regardless of table size.
    """
    partial_counts_df = df.select(FEATURES_COL).mapInArrow(
        partial(_count_values, rough), "feature long, value int, cases long"
    )
    counts_df = aggregate(
        partial_counts_df, ["feature", "value"], {"cases": "sum(cases)"}
    )
    cumulative_df = derive_columns(
        counts_df, {"up_to": "sum(cases) OVER (PARTITION BY feature ORDER BY value)"}
    )
    target_ranks = f"array({', '.join(f'{rank}L' for rank in ranks)})"
    rank_exprs = {
        "rank": f"explode(filter({target_ranks}, rank -> up_to - cases <= rank AND rank < up_to))"
    }
    quantile_rows = sorted(
        project(cumulative_df, rank_exprs, keep=["feature", "value"]).collect()
    )
    return np.int32([row.value for row in quantile_rows]).reshape(-1, len(ranks))


def _count_values(
    rough: Mapping[int, np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = filter(len, batches)
    while group := list(islice(batches, _BATCHES_PER_COUNT)):
        for feature, column in enumerate(
            _to_sortable_ints(to_feature_matrix(pa.Table.from_batches(group)))
        ):
            upper_bits = column >> _HALF_BITS
            keep_exact = np.isin(
                upper_bits, rough.get(feature, column[:0]) >> _HALF_BITS, kind="table"
            )
            values, counts = np.unique(
                np.where(keep_exact, column, upper_bits << _HALF_BITS),
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "feature": np.full(len(values), feature),
                    "value": values,
                    "cases": counts,
                }
            )


def _find_smallest_values(
    count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    smallest_by_feature = {}
    for batch in filter(len, batches):
        for feature, column in enumerate(to_feature_matrix(pa.table(batch)).T):
            smallest_by_feature[feature] = np.union1d(
                smallest_by_feature.get(feature, column[:0]), column
            )[:count]
    return (
        pa.record_batch({"feature": [feature] * len(values), "value": values})
        for feature, values in smallest_by_feature.items()
    )


def _deduplicate_cuts(
    quantiles: np.ndarray, smallest_values: list[float]
) -> np.ndarray:
    if len(smallest_values) <= len(quantiles) + 1:
        return np.float32(smallest_values[:-1])
    values, counts = np.unique(quantiles, return_counts=True)
    lower_edges = np.nextafter(
        values[(counts > 1) & (values > smallest_values[-1])], -np.inf
    )
    candidate_cuts = dict.fromkeys(
        [*values.tolist(), *lower_edges.tolist(), *smallest_values]
    )
    return np.sort(np.float32(list(candidate_cuts)[: len(quantiles)]))


def _flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float bit patterns to order-preserving integers. The conversion is its own inverse."""
    return np.where(bits < 0, bits ^ 0x7FFFFFFF, bits)


def _to_sortable_ints(matrix: np.ndarray) -> np.ndarray:
    """Encode a feature matrix as order-preserving integers, transposed to one row per feature."""
    return _flip_negative_bits(
        np.ascontiguousarray(matrix.T, np.float32).view(np.int32)
    )


def _count_rows_below(
    known: Mapping[int, np.ndarray],
    step: int,
    number: int,
    matrix: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    columns = np.sort(_to_sortable_ints(matrix))
    candidates = (
        known[number][..., None] + step * np.arange(1, 2**_BITS_PER_PASS)
    ).astype(np.int32)
    candidates = np.broadcast_to(candidates, (len(columns), *candidates.shape[1:]))
    return np.array(
        [
            column.searchsorted(thresholds)
            for column, thresholds in zip(columns, candidates)
        ]
    )


def _refine_quantile_bounds(
    known: Mapping[int, np.ndarray],
    step: int,
    ranks: Mapping[int, np.ndarray],
    number: int,
    below: np.ndarray,
) -> np.ndarray:
    return (
        known[number] + step * (below <= ranks[number][:, None]).sum(axis=2)
    ).astype(np.int32)
