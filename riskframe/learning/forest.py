"""Random forest feature importance: each feature's share of the decrease in Gini impurity.

Cases are binned, then deduplicated into weighted rows. Large nodes are split level by level, using class histograms
that Spark aggregates over blocks of rows. For small nodes the histograms would be larger than the data, so each small
node's rows are shuffled to one task, which builds that subtree (a *branch*) and returns only its gains. Full trees are
never collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.columns import KEY_COL, LABEL_COL, FEATURES_COL
from riskframe.functions.missing import to_float_vector
from riskframe.functions.text import quoted
from riskframe.learning.arrays import (
    compressed,
    decompressed,
    to_feature_matrix,
    from_bytes,
    to_bytes,
)
from riskframe.learning.blocks import freeze_gc_objects
from riskframe.learning.gini import (
    TREE_SHIFT,
    NodeSplits,
    find_best_gini_splits,
    child_ids,
    class_histograms,
    left_child_id,
    build_node_histogram,
    gather_bins,
    root_id,
    sample_candidate_features,
)
from riskframe.learning.quantiles import compute_distinct_cuts
from riskframe.operators.sampling import SEED
from riskframe.operators.tables import aggregate, derive_columns, project
from riskframe.storage import materialize, scratch_scope

Splits = Mapping[int, tuple[int, int]]
NodeRows = tuple[int, np.ndarray]

_MIN_BLOCK_ROWS = 4_000
_MAX_BLOCK_ROWS = 500_000
_MIN_BRANCHES = 4
_MIN_BUNDLE_ROWS = 30_000
_GROUP_ROWS = 65_536
_VALUES_PER_TASK = 200_000_000
_MAX_CACHED_SPLIT_BITS = 2**28
# A case's bootstrap count is the number of these thresholds that its random 16-bit value exceeds, which is Poisson(1).
_POISSON_THRESHOLDS = (
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)]) - 0.5
)


@dataclass(frozen=True)
class Forest:
    """Decision trees fitted on bootstrap samples. Each node considers a random subset of sqrt(n) of the n features.

    Split thresholds are the edges of at most ``bins`` equal-frequency bins, regardless of table size. Histograms are
    aggregated in batches of ``trees_per_fit`` trees. A node is small once it has at most ``branch_rows`` rows and at
    most a quarter of the table; if the table has no more than ``branch_rows`` distinct binned rows, only the quarter
    limit applies. Neither ``trees_per_fit`` nor ``branch_rows`` affects the resulting trees.
    """

    trees: int = 250
    depth: int = 15
    bins: int = 64
    trees_per_fit: int = 25
    seed: int = SEED
    branch_rows: int = 500_000

    def __post_init__(self):
        if not 2 <= self.bins <= 256 or self.depth >= TREE_SHIFT:
            raise ValueError(
                f"a forest needs between 2 and 256 bins, and a depth under {TREE_SHIFT}"
            )

    @scratch_scope()
    def importance(
        self, cases: DataFrame, features: Sequence[str], rows: int
    ) -> list[float]:
        """Return importances in feature order for ``rows`` complete, labelled cases. They sum to 1, or are all 0.

        Bootstrap sampling depends on row position, so rows are partitioned and sorted by content alone. This gives the
        same forest on any cluster, and the same samples when a lost block is recomputed.
        """
        features_df = project(
            cases,
            {FEATURES_COL: to_float_vector([quoted(name) for name in features])},
            keep=[KEY_COL, LABEL_COL],
        )
        distinct_df = _aggregate_binned_rows(
            features_df, compute_distinct_cuts(features_df, rows, self.bins)
        )
        distinct_count = distinct_df.count()
        blocks = _build_binned_blocks(
            distinct_df, distinct_count, self.seed, self.trees
        ).persist()
        try:
            max_subtree_rows = min(
                self.branch_rows if distinct_count > self.branch_rows else rows,
                rows // _MIN_BRANCHES,
            )
            gains, splits, subtree_sizes = self._cut_large_nodes(
                blocks, len(features), max_subtree_rows
            )
            if subtree_sizes:
                gains += self._finish_branches(
                    blocks,
                    len(features),
                    splits,
                    subtree_sizes,
                    max(max_subtree_rows, _MIN_BUNDLE_ROWS),
                )
        finally:
            blocks.unpersist()
        nonzero_gains = gains[gains.any(axis=1)]
        importances = (nonzero_gains / nonzero_gains.sum(axis=1, keepdims=True)).sum(
            axis=0
        )
        return (
            importances / importances.sum() if importances.any() else importances
        ).tolist()

    def _cut_large_nodes(
        self, blocks: DataFrame, width: int, small: int
    ) -> tuple[np.ndarray, Splits, dict[int, int]]:
        """Split large nodes, one pass per level. Return gains by tree and feature, splits, and small-node row counts."""
        gains = np.zeros((self.trees, width))
        splits = {}
        subtree_sizes = {}
        nodes = root_id(np.arange(self.trees))
        num_tasks = min(
            blocks.rdd.getNumPartitions(), math.ceil(self.trees / self.trees_per_fit)
        )
        for level in range(1, self.depth + 1):
            fit_ids = (nodes >> TREE_SHIFT) // self.trees_per_fit
            nodes_by_fit = {
                fit_id: nodes[fit_ids == fit_id]
                for fit_id in np.unique(fit_ids).tolist()
            }
            count_classes = partial(
                _count_classes, self.seed, self.bins, splits, nodes_by_fit
            )
            counts_df = blocks.mapInArrow(count_classes, "fit int, counts binary")
            select_splits = partial(_select_best_splits, nodes_by_fit, width, self.seed)
            splits_df = _per_group(
                counts_df,
                "fit",
                num_tasks,
                select_splits,
                "fit long, cuts array<binary>",
            )
            split_arrays = (
                [from_bytes(array) for array in row.cuts]
                for row in sorted(splits_df.collect())
            )
            best_splits = NodeSplits(*map(np.concatenate, zip(*split_arrays)))
            np.add.at(
                gains, (nodes >> TREE_SHIFT, best_splits.features), best_splits.gains
            )
            splits |= zip(
                nodes.tolist(),
                zip(best_splits.features.tolist(), best_splits.thresholds.tolist()),
            )
            children = child_ids(nodes)
            is_splittable = best_splits.mixed_sides() & (level < self.depth)
            is_small = is_splittable & (best_splits.rows <= small)
            subtree_sizes |= zip(
                children[is_small].tolist(),
                best_splits.rows[is_small].astype(int).tolist(),
            )
            if not len(nodes := children[is_splittable & ~is_small]):
                break
        return gains, splits, subtree_sizes

    def _finish_branches(
        self,
        blocks: DataFrame,
        width: int,
        splits: Splits,
        branches: Mapping[int, int],
        bundle_rows: int,
    ) -> np.ndarray:
        """Compute the gains of the subtrees rooted at small nodes, grouped in ID order into evenly sized bundles."""
        spark = blocks.sparkSession
        nodes = sorted(branches)
        offsets = np.cumsum([0, *map(branches.get, nodes)])
        bundle_by_node = dict(zip(nodes, (offsets[:-1] // bundle_rows).tolist()))
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = min(
            bundle_by_node[nodes[-1]] + 1,
            num_cores * math.ceil(offsets[-1] * width / _VALUES_PER_TASK / num_cores),
        )
        extract_rows = partial(_extract_subtree_rows, self.seed, splits, bundle_by_node)
        subtree_rows_df = blocks.mapInArrow(
            extract_rows, "bundle int, arrays array<binary>"
        )
        compute_gains = partial(
            _compute_subtree_gains, self.seed, self.bins, self.depth
        )
        gains_df = _per_group(
            subtree_rows_df,
            "bundle",
            num_tasks,
            compute_gains,
            "tree long, bundle long, gains array<double>",
        )
        sorted_gains = "sort_array(collect_list(struct(bundle, gains))).gains"
        elementwise_sum = "zip_with(a, b, (x, y) -> x + y)"
        agg_exprs = {
            "gains": f"aggregate({sorted_gains}, array_repeat(0D, {width}), (a, b) -> {elementwise_sum})"
        }
        gains_by_tree = dict(aggregate(gains_df, ["tree"], agg_exprs).collect())
        return np.array(
            [gains_by_tree.get(tree, [0.0] * width) for tree in range(self.trees)]
        )


class _BinnedBlock:
    """Binned rows in columnar layout. Each row represents ``copies`` cases with the same bins and label.

    Sampling duplicated rows is slow, so their bootstrap counts can be precomputed per tree and passed as ``drawn``.
    """

    def __init__(
        self,
        number: int,
        columns: np.ndarray,
        labels: np.ndarray,
        copies: np.ndarray,
        drawn: Sequence[bytes] = (),
    ):
        self.columns = columns
        self._number = number
        self._labels = labels
        self._drawn = drawn
        self._repeated = np.flatnonzero(copies > 1)
        self._copies = copies[self._repeated]
        self._tests: dict[tuple[int, int], np.ndarray] = {}

    def marks(self, seed: int, tree: int) -> np.ndarray:
        """Return each row's label and bootstrap weight for a tree, packed as ``2 * weight + label``."""
        weights = _to_poisson_counts(self._lots(seed, tree)[0])
        duplicate_weights = (
            decompressed(self._drawn[tree])
            if self._drawn
            else self.draw_repeated(seed, tree)
        )
        weights = weights.astype(
            np.min_scalar_type(2 * int(duplicate_weights.max(initial=0)) + 1),
            copy=False,
        )
        weights[self._repeated] = duplicate_weights
        return 2 * weights + self._labels.view(np.uint8)

    def draw_repeated(self, seed: int, tree: int) -> np.ndarray:
        """Sample a tree's bootstrap counts for the rows that represent multiple cases."""
        return _downcast_counts(self._lots(seed, tree)[1].poisson(self._copies))

    def _lots(self, seed: int, tree: int) -> tuple[np.ndarray, np.random.Generator]:
        """Return a random 16-bit value per row, and the generator advanced past those values."""
        rng = np.random.default_rng([seed, tree, self._number])
        num_rows = len(self._labels)
        words = rng.bit_generator.random_raw(math.ceil(num_rows / 4)).astype(
            "<u8", copy=False
        )
        return words.view("<u2")[:num_rows], rng

    def members(
        self, packed_labels: np.ndarray, splits: Splits, nodes: list[int]
    ) -> list[np.ndarray]:
        """Return the indices of the sampled rows that reach each node. All nodes must belong to the same tree.

        Row membership is tracked in bitmaps, so a deep node costs little more than one near the root.
        """
        root = root_id(nodes[0] >> TREE_SHIFT)
        heap_indices = [node % 2**TREE_SHIFT for node in nodes]
        path_nodes = {
            root - 1 + (index >> shift)
            for index in heap_indices
            for shift in range(index.bit_length())
        }
        rows_by_node = dict.fromkeys(nodes)
        stack = [(root, np.packbits(packed_labels > 1))]
        while stack:
            node, bitmap = stack.pop()
            if node in rows_by_node:
                rows_by_node[node] = _find_set_bits(bitmap)
                continue
            right_mask = self._goes_right(*splits[node])
            left_child = left_child_id(node)
            child_masks = (left_child, ~right_mask), (left_child + 1, right_mask)
            stack += [
                (child, bitmap & mask)
                for child, mask in child_masks
                if child in path_nodes
            ]
        return list(rows_by_node.values())

    def _goes_right(self, feature: int, threshold: int) -> np.ndarray:
        """Return a bitmap of the rows above the threshold. Many trees share splits, so a bounded cache is used."""
        if (feature, threshold) not in self._tests:
            if len(self._tests) * len(self._labels) > _MAX_CACHED_SPLIT_BITS:
                self._tests.clear()
            self._tests[feature, threshold] = np.packbits(
                self.columns[feature] > threshold
            )
        return self._tests[feature, threshold]


def _to_poisson_counts(random_values: np.ndarray) -> np.ndarray:
    """Map uniform 16-bit values to Poisson(1) counts. Vectorised comparisons are faster than a lookup per value."""
    counts = np.zeros(len(random_values), np.uint8)
    for threshold in _POISSON_THRESHOLDS[_POISSON_THRESHOLDS < random_values.max()]:
        counts += (random_values > int(threshold)).view(np.uint8)
    return counts


def _find_set_bits(bits: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits. For sparse bitmaps, only nonzero bytes are unpacked."""
    if 2 * np.count_nonzero(bits) > len(bits):
        return np.flatnonzero(np.unpackbits(bits).view(bool))
    byte_indices = np.flatnonzero(bits > 0)
    bit_indices = np.flatnonzero(np.unpackbits(bits.take(byte_indices)).view(bool))
    return byte_indices.take(bit_indices >> 3) << 3 | bit_indices & 7


def _aggregate_binned_rows(df: DataFrame, cuts: Sequence[np.ndarray]) -> DataFrame:
    """Bin the features and materialize one row per distinct combination of bins and label, with its count."""
    binned_df = df.select(LABEL_COL, FEATURES_COL).mapInArrow(
        partial(_bin_batches, cuts), "bins binary, positive boolean"
    )
    return materialize(aggregate(binned_df, binned_df.columns, {"copies": "count(*)"}))


def _build_binned_blocks(
    distinct_df: DataFrame, rows: int, seed: int, trees: int
) -> DataFrame:
    """Build one block per partition. Each emits histograms for all large nodes, so block count scales as sqrt(rows)."""
    num_blocks = math.ceil(
        max(math.sqrt(rows / _MIN_BLOCK_ROWS), rows / _MAX_BLOCK_ROWS)
    )
    assigned_df = derive_columns(
        distinct_df, {"block": f"int(pmod(xxhash64(bins), {num_blocks}))"}
    )
    serialize = partial(_serialize_block, seed, trees)
    return _per_group(
        assigned_df,
        "block",
        num_blocks,
        serialize,
        "block long, arrays array<binary>, drawn array<binary>",
    )


def _per_group(
    rows: DataFrame, number: str, tasks: int, work: Callable, schema: str
) -> DataFrame:
    """Apply ``work`` to each group, partitioned round-robin by ID. Spark cannot inspect a partial, hence the lambda."""
    return (
        rows.repartitionById(tasks, number)
        .groupBy(number)
        .applyInArrow(lambda group: work(group), schema)
    )


def _bin_batches(
    cuts: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        columns = to_feature_matrix(pa.table(batch)).T
        bins = np.column_stack(
            [
                edges.searchsorted(column).astype(np.uint8)
                for edges, column in zip(cuts, columns)
            ]
        )
        rows = pa.Array.from_buffers(
            pa.binary(len(cuts)), len(bins), [None, pa.py_buffer(bins.tobytes())]
        )
        yield pa.record_batch(
            {
                "bins": rows.cast(pa.binary()),
                "positive": batch[LABEL_COL].cast(pa.bool_()),
            }
        )


def _serialize_block(seed: int, trees: int, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("bins", "ascending"), ("positive", "ascending")])
    columns = (
        np.frombuffer(b"".join(rows["bins"].to_pylist()), np.uint8)
        .reshape(rows.num_rows, -1)
        .T
    )
    arrays = (
        columns,
        rows["positive"].to_numpy(),
        _downcast_counts(rows["copies"].to_numpy()),
    )
    block_id = rows["block"][0].as_py()
    block = _BinnedBlock(block_id, *arrays)
    duplicate_weights = [
        compressed(block.draw_repeated(seed, tree)) for tree in range(trees)
    ]
    return pa.table(
        {
            "block": [block_id],
            "arrays": [[*map(to_bytes, arrays)]],
            "drawn": [duplicate_weights],
        }
    )


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_BinnedBlock]:
    freeze_gc_objects()
    rows = (row for batch in batches for row in batch.to_pylist())
    return (
        _BinnedBlock(row["block"], *map(from_bytes, row["arrays"]), row["drawn"])
        for row in rows
    )


def _count_classes(
    seed: int,
    bins: int,
    splits: Splits,
    of_fit: Mapping[int, np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _deserialize_blocks(batches):
        for fit_id, nodes in of_fit.items():
            candidates = sample_candidate_features(nodes, len(block.columns), seed)
            histograms = []
            for tree in np.unique(nodes >> TREE_SHIFT).tolist():
                tree_mask = nodes >> TREE_SHIFT == tree
                packed_labels = block.marks(seed, tree)
                for rows, features in zip(
                    block.members(packed_labels, splits, nodes[tree_mask].tolist()),
                    candidates[tree_mask],
                ):
                    histograms.append(
                        build_node_histogram(
                            block.columns,
                            rows,
                            packed_labels.take(rows),
                            features,
                            bins,
                        )
                    )
            payload = compressed(_downcast_counts(np.stack(histograms, axis=1)))
            yield pa.record_batch(
                {"fit": pa.array([fit_id], pa.int32()), "counts": [payload]}
            )


def _extract_subtree_rows(
    seed: int,
    splits: Splits,
    bundles: Mapping[int, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _deserialize_blocks(batches):
        for tree, tree_nodes in groupby(bundles, lambda node: node >> TREE_SHIFT):
            tree_nodes = list(tree_nodes)
            packed_labels = block.marks(seed, tree)
            payloads = {}
            node_rows = zip(
                tree_nodes, block.members(packed_labels, splits, tree_nodes)
            )
            for bundle_id, group in groupby(node_rows, lambda entry: bundles[entry[0]]):
                nodes, row_indices = zip(*group)
                rows = np.concatenate(row_indices)
                node_sizes = np.array([nodes, [*map(len, row_indices)]])
                payloads[bundle_id] = [
                    *map(
                        compressed,
                        (
                            block.columns.take(rows, 1),
                            _downcast_counts(packed_labels[rows]),
                            node_sizes,
                        ),
                    )
                ]
            yield pa.record_batch(
                {
                    "bundle": pa.array(list(payloads), pa.int32()),
                    "arrays": list(payloads.values()),
                }
            )


def _compute_subtree_gains(
    seed: int, bins: int, depth: int, bundle: pa.Table
) -> pa.Table:
    freeze_gc_objects()
    chunks = (
        [decompressed(array) for array in payload]
        for payload in bundle["arrays"].to_pylist()
    )
    columns, packed_labels, (subtree_roots, sizes) = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)
    )
    ranges_by_node = defaultdict(list)
    for node, end, size in zip(
        subtree_roots.tolist(), sizes.cumsum().tolist(), sizes.tolist()
    ):
        ranges_by_node[node].append(np.arange(end - size, end))
    node_rows = [
        (node, np.concatenate(ranges_by_node.pop(node)))
        for node in sorted(ranges_by_node)
    ]
    trees = np.unique(subtree_roots >> TREE_SHIFT)
    gains = np.zeros((len(trees), len(columns)))
    for nodes, best_splits in _SubtreeRows(
        columns, packed_labels, seed, bins, depth
    ).cuts_below(node_rows):
        np.add.at(
            gains,
            (trees.searchsorted(nodes >> TREE_SHIFT), best_splits.features),
            best_splits.gains,
        )
    return pa.table(
        {
            "tree": trees,
            "bundle": [bundle["bundle"][0].as_py()] * len(trees),
            "gains": gains.tolist(),
        }
    )


@dataclass(frozen=True)
class _SubtreeRows:
    """The binned rows of a bundle's subtrees. ``marks`` holds their packed labels and bootstrap weights."""

    columns: np.ndarray
    marks: np.ndarray
    seed: int
    bins: int
    depth: int

    def cuts_below(
        self, node_rows: list[NodeRows]
    ) -> Iterator[tuple[np.ndarray, NodeSplits]]:
        """Yield the given nodes and their descendants in batches, with their splits. Empties ``node_rows`` in place.

        Nodes are split one at a time until they fit into groups whose rows and histograms stay in the CPU cache.
        """
        group, remaining_capacity = [], _GROUP_ROWS
        while node_rows:
            node, rows = node_rows.pop()
            if 2 * len(rows) > _GROUP_ROWS:
                best_splits, child_rows = self._cut_singly(node, rows)
                node_rows += child_rows
                yield np.array([node]), best_splits
                continue
            if len(rows) > remaining_capacity:
                yield from self._cut_by_level(group)
                group, remaining_capacity = [], _GROUP_ROWS
            group.append((node, rows))
            remaining_capacity -= len(rows)
        if group:
            yield from self._cut_by_level(group)

    def _cut_singly(
        self, node: int, rows: np.ndarray
    ) -> tuple[NodeSplits, list[NodeRows]]:
        candidates = sample_candidate_features(
            np.array([node]), len(self.columns), self.seed
        )
        best_splits = find_best_gini_splits(
            build_node_histogram(
                self.columns, rows, self.marks.take(rows), candidates[0], self.bins
            )[:, None],
            candidates,
        )
        right_mask = self.columns[best_splits.features[0]].take(rows) > int(
            best_splits.thresholds[0]
        )
        children = zip(
            *self._children(np.array([node]), best_splits), (~right_mask, right_mask)
        )
        return best_splits, [
            (child, rows.compress(mask))
            for child, is_splittable, mask in children
            if is_splittable
        ]

    def _cut_by_level(
        self, group: list[NodeRows]
    ) -> Iterator[tuple[np.ndarray, NodeSplits]]:
        """Split nodes level by level. Rows in leaves get zero weight until there are enough to justify compaction."""
        nodes, row_indices = zip(*group)
        nodes = np.array(nodes)
        rows = np.concatenate(row_indices)
        columns = self.columns.take(rows, axis=1)
        packed_labels = self.marks.take(rows)
        rows = np.arange(len(rows))
        node_indices = np.arange(len(nodes)).repeat([*map(len, row_indices)])
        while True:
            candidates = sample_candidate_features(nodes, len(columns), self.seed)
            best_splits = find_best_gini_splits(
                class_histograms(
                    columns, rows, packed_labels, node_indices, candidates, self.bins
                ),
                candidates,
            )
            yield nodes, best_splits
            children, is_splittable = self._children(nodes, best_splits)
            if not is_splittable.any():
                return
            thresholds = best_splits.thresholds.astype(np.uint8).take(node_indices)
            child_indices = (
                node_indices
                + node_indices
                + (
                    gather_bins(columns, rows, node_indices, best_splits.features)
                    > thresholds
                )
            )
            nodes = children[is_splittable]
            node_indices = np.maximum(is_splittable.cumsum() - 1, 0).take(child_indices)
            packed_labels *= is_splittable.take(child_indices)
            if 5 * np.count_nonzero(packed_labels) < 4 * len(packed_labels):
                active_indices = np.flatnonzero(packed_labels > 0)
                rows = rows.take(active_indices)
                packed_labels = packed_labels.take(active_indices)
                node_indices = node_indices.take(active_indices)

    def _children(
        self, nodes: np.ndarray, cuts: NodeSplits
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return both child IDs of every node, and a mask of the children that can be split further."""
        children = child_ids(nodes).ravel()
        return children, cuts.mixed_sides().ravel() & (
            children % 2**TREE_SHIFT < 2**self.depth
        )


def _select_best_splits(
    of_fit: Mapping[int, np.ndarray], width: int, seed: int, counts: pa.Table
) -> pa.Table:
    fit_id = counts["fit"][0].as_py()
    histograms = sum(
        decompressed(payload.as_py()).astype(float) for payload in counts["counts"]
    )
    best_splits = find_best_gini_splits(
        histograms, sample_candidate_features(of_fit[fit_id], width, seed)
    )
    return pa.table({"fit": [fit_id], "cuts": [[*map(to_bytes, best_splits)]]})


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
