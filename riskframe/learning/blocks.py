"""Training sets distributed across the cluster as blocks of rows.

An iterative learner makes repeated passes over the blocks. In each pass, every block produces partial sums, Spark
aggregates them, and only the per-set results return to the driver. A single pass covers all training sets.

There are two packing strategies. ``pack_by_set`` shuffles rows so that each block holds many rows of one set, which
suits learners with large aggregates or per-row state. ``pack_overlapping_sets`` shuffles and stores each case once,
regardless of how many sets it belongs to.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, GroupedData, Row

from riskframe.columns import KEY_COL, LABEL_COL, FEATURES_COL
from riskframe.learning.arrays import (
    compressed,
    decompressed,
    examples,
    to_feature_matrix,
    from_bytes,
    get_feature_indices,
    to_bytes,
)
from riskframe.operators.tables import aggregate, derive_columns, project
from riskframe.storage import Location, ScratchFolder, subpath

MeasureFn = Callable[..., np.ndarray]
FinalizeFn = Callable[[int, np.ndarray], np.ndarray]
Block = tuple[list[dict], list[np.ndarray]]
# (set number, source partition index, number of blocks covered, compressed sum)
PartialSum = tuple[int, int, int, bytes]

SET_NUMBER_COL = "set_number"
FAN_IN = 32
_MIN_BLOCK_ROWS = 1_000
_MAX_BLOCK_ROWS = 200_000
_MAX_TASK_ROWS = 2_000_000
# Approximate fixed cost of processing a block, expressed as an equivalent number of rows.
_BLOCK_OVERHEAD_ROWS = 5_000
_MIN_SHARED_BLOCK_ROWS = 20_000
_MAX_SHARED_BLOCK_ROWS = 65_000
_SETS_PER_PAGE = 1024
_GC_FREEZE_THRESHOLD = 10_000
_BLOCK_SCHEMA = f"contents array<struct<{SET_NUMBER_COL} long, rows long, positives long, used array<long>>>, arrays array<binary>"


class SetSize(NamedTuple):
    rows: int
    positives: int
    blocks: int
    tasks: int


class Blocks:
    """Checkpointed and cached blocks. Each set's data in a block starts as two arrays: features and labels.

    ``sizes`` is keyed by set number and includes only sets with at least ``min_class_rows`` rows of each class.

    Blocks are held in an RDD so that tasks read them one at a time. A cached DataFrame would buffer all blocks of a
    partition together and copy them several times per pass. Until a learner rewrites them, blocks are cached on disk
    only: Spark checks memory usage every 16 records, and that many blocks of floats can exhaust the heap.
    """

    def __init__(self, packed_df: DataFrame, min_class_rows: int):
        self._spark = packed_df.sparkSession
        self._folder = None
        self._blocks = None
        self._outdated: list[RDD] = []
        self._store(packed_df.rdd.map(_block_from_row), StorageLevel.DISK_ONLY)
        counts_by_set = (
            self._blocks.mapPartitions(_compute_partition_set_sizes)
            .reduceByKey(add, 1, int)
            .collectAsMap()
        )
        self.sizes = {
            set_number: SetSize(int(rows), int(positives), int(blocks), int(tasks))
            for set_number, (rows, positives, blocks, tasks) in counts_by_set.items()
            if min(positives, rows - positives) >= min_class_rows
        }

    def total(
        self, sets: Iterable[int], measure: MeasureFn, finish: FinalizeFn | None = None
    ) -> dict[int, np.ndarray]:
        """Sum ``measure(set, *arrays)`` over each set's blocks in one pass and return ``finish(set, sums)`` per set.

        Each task sums its own blocks, and the partial sums are merged by tree aggregation, ``FAN_IN`` at a time. A sum
        is finalized as soon as it is complete, so only the much smaller result is sent downstream.
        """
        block_counts = {
            set_number: self.sizes[set_number].blocks for set_number in sets
        }
        finish = finish or _identity_finalize
        num_tasks = self._blocks.getNumPartitions()
        num_cores = self._spark.sparkContext.defaultParallelism
        sums_rdd = self._blocks.mapPartitionsWithIndex(
            partial(_measure_blocks, block_counts, measure, finish)
        )
        task_counts = [
            self.sizes[set_number].tasks
            for set_number in block_counts
            if self.sizes[set_number].tasks > 1
        ]
        num_salts = (
            1
            if sum(task_counts) <= FAN_IN
            else num_tasks if max(task_counts) > FAN_IN else FAN_IN
        )
        while num_salts > 1:
            num_salts = math.ceil(num_salts / FAN_IN)
            salted_rdd = sums_rdd.keyBy(
                partial(_get_salted_partition, num_salts)
            ).partitionBy(min(num_cores, len(task_counts) * num_salts), int)
            sums_rdd = salted_rdd.values().mapPartitionsWithIndex(
                partial(_merge_partial_sums, block_counts, finish)
            )
        results = _merge_partial_sums(block_counts, finish, 0, sums_rdd.collect())
        self._release_outdated()
        return {
            set_number: decompressed(payload) for set_number, _, _, payload in results
        }

    def refresh(
        self, sets: Iterable[int], change: Callable[..., Sequence[np.ndarray]]
    ) -> None:
        """Like ``rewrite``, but only update the cache. Lost blocks are recomputed from the last checkpoint."""
        transformed_rdd = self._blocks.mapPartitions(
            partial(_transform_blocks, frozenset(sets), change)
        )
        self._outdated.append(self._blocks)
        self._blocks = transformed_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def rewrite(
        self, sets: Iterable[int], change: Callable[..., Sequence[np.ndarray]]
    ) -> None:
        """Keep only ``sets``, replace their arrays with ``change(set, *arrays)``, and checkpoint to truncate lineage."""
        transformed_rdd = self._blocks.mapPartitions(
            partial(_transform_blocks, frozenset(sets), change)
        )
        self._store(transformed_rdd, StorageLevel.MEMORY_AND_DISK_DESER)

    def close(self) -> None:
        if self._folder:
            self._outdated.append(self._blocks)
            self._release_outdated()
            self._folder.remove()

    def _release_outdated(self) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()

    def _store(self, blocks: RDD, storage_level: StorageLevel) -> None:
        """Checkpoint the blocks, reading each file back as one partition to keep tasks balanced."""
        scratch_dir = ScratchFolder(self._spark)
        sc = self._spark.sparkContext
        path = subpath(scratch_dir.path, "blocks")
        blocks.mapValues(lambda arrays: [*map(compressed, arrays)]).saveAsPickleFile(
            path, batchSize=1
        )
        file_rdds = [
            sc.pickleFile(subpath(path, name), 1).coalesce(1)
            for name in Location(self._spark, path).names()
        ]
        stored_rdd = sc.union(file_rdds or [sc.emptyRDD()]).mapValues(
            lambda arrays: [*map(decompressed, arrays)]
        )
        self.close()
        self._folder, self._blocks = scratch_dir, stored_rdd.persist(storage_level)


def pack_by_set(rows: DataFrame, set_rows: Sequence[int]) -> DataFrame:
    """Shuffle rows into single-set blocks. ``set_rows[i]`` is the expected row count of set ``i``.

    Blocks are assigned to tasks by splitting their cumulative estimated cost into equal ranges, one per task.
    Each task emits its largest blocks first. Spark sizes each record batch based on the previous one, so a run of
    small blocks would otherwise cause it to buffer dozens of large ones together.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_core = math.ceil(sum(set_rows) / num_cores)
    block_counts = np.ceil(
        np.divide(set_rows, min(max(rows_per_core, _MIN_BLOCK_ROWS), _MAX_BLOCK_ROWS))
    ).astype(int)
    block_costs = np.floor_divide(set_rows, block_counts) + _BLOCK_OVERHEAD_ROWS
    cost_offsets = np.cumsum([0, *(block_counts * block_costs)])
    num_tasks = min(
        int(block_counts.sum()), num_cores * math.ceil(rows_per_core / _MAX_TASK_ROWS)
    )

    def lookup_by_set(values: Iterable[int]) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[{SET_NUMBER_COL}]"

    block_expr = f"({lookup_by_set(cost_offsets[:-1] + block_costs // 2)} + {lookup_by_set(block_costs)} * pmod(xxhash64({KEY_COL}), {lookup_by_set(block_counts)}))"
    group_exprs = {
        "_turn": lookup_by_set(-block_costs),
        "_block": block_expr,
        "_task": f"CAST({block_expr} * {num_tasks} DIV {cost_offsets[-1]} AS INT)",
    }
    partitioned_df = derive_columns(rows, group_exprs).repartitionById(
        num_tasks, "_task"
    )
    return partitioned_df.groupBy(*group_exprs).applyInArrow(
        _build_single_set_block, _BLOCK_SCHEMA
    )


def pack_overlapping_sets(
    membership_df: DataFrame, cases: DataFrame, used: Sequence[int | str]
) -> DataFrame:
    """Pack cases with one membership bit per set. ``membership_df`` maps cases to sets; set ``i`` has pattern ``used[i]``.

    Membership bitmaps are shuffled separately from the features, in pages of consecutive sets, skipping empty pages.
    Every task emits partial sums for all sets in each pass, so the task count is only as high as cores and rows require.
    """
    num_cores = cases.sparkSession.sparkContext.defaultParallelism
    num_rows = max(cases.count(), 1)
    num_tasks = min(
        math.ceil(num_rows / _MIN_SHARED_BLOCK_ROWS),
        num_cores * math.ceil(num_rows / num_cores / _MAX_TASK_ROWS),
    )
    num_blocks = num_tasks * math.ceil(num_rows / num_tasks / _MAX_SHARED_BLOCK_ROWS)

    def group_by_block(df: DataFrame, key_col: str) -> GroupedData:
        group_exprs = {
            "_task": f"int(pmod(xxhash64({key_col}), {num_tasks}))",
            "_block": f"pmod(xxhash64({key_col}), {num_blocks})",
        }
        return (
            derive_columns(df, group_exprs)
            .repartitionById(num_tasks, "_task")
            .groupBy(*group_exprs)
        )

    words_per_page = math.ceil(min(len(used), _SETS_PER_PAGE) / 64)
    word_exprs = [
        f"bit_or(IF(_word = {word_index}, _bit, 0))"
        for word_index in range(words_per_page)
    ]
    bit_exprs = {
        "member": KEY_COL,
        "page": f"{SET_NUMBER_COL} DIV {_SETS_PER_PAGE}",
        "_word": f"{SET_NUMBER_COL} % {_SETS_PER_PAGE} DIV 64",
        "_bit": f"shiftleft(1L, {SET_NUMBER_COL})",
    }
    pages_df = aggregate(
        project(membership_df, bit_exprs),
        ["member", "page"],
        {"member_of": f"array({', '.join(word_exprs)})"},
    )
    build_block = partial(
        _build_shared_block, [get_feature_indices(pattern) for pattern in used]
    )
    cogrouped = group_by_block(
        cases.select(KEY_COL, LABEL_COL, FEATURES_COL), KEY_COL
    ).cogroup(group_by_block(pages_df, "member"))
    return cogrouped.applyInArrow(
        lambda block_cases, block_pages: build_block(block_cases, block_pages),
        _BLOCK_SCHEMA,
    )


def freeze_gc_objects() -> None:
    """Exclude loaded objects from GC. Python workers collect after every task, and scanning libraries is slower than a pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _identity_finalize(_: int, sums: np.ndarray) -> np.ndarray:
    return sums


def _block(contents: list[dict], arrays: Iterable[np.ndarray]) -> pa.RecordBatch:
    metadata_type = pa.struct(
        dict.fromkeys((SET_NUMBER_COL, "rows", "positives"), pa.int64())
        | {"used": pa.list_(pa.int64())}
    )
    return pa.record_batch(
        {
            "contents": pa.array([contents], pa.list_(metadata_type)),
            "arrays": [[*map(to_bytes, arrays)]],
        }
    )


def _build_set_metadata(
    set_number: int, labels: np.ndarray, used: list[int] | None = None
) -> dict:
    return {
        SET_NUMBER_COL: set_number,
        "rows": len(labels),
        "positives": int(labels.sum()),
        "used": used,
    }


def _build_single_set_block(rows: pa.Table) -> pa.Table:
    matrix, labels = examples(rows)
    return pa.table(
        _block(
            [_build_set_metadata(rows[SET_NUMBER_COL][0].as_py(), labels)],
            [matrix, labels],
        )
    )


def _build_shared_block(
    used: list[list[int]], cases: pa.Table, pages: pa.Table
) -> pa.Table:
    """Build a block of features, labels, the concatenated compressed bitmaps of all sets, and their offsets."""
    if not (cases.num_rows and pages.num_rows):
        return pa.table(_block([], [np.zeros(0)])).slice(0, 0)
    cases = cases.sort_by(KEY_COL)
    labels = cases[LABEL_COL].to_numpy().astype(np.uint8)
    contents = []
    bitmaps = [b""] * len(used)
    for set_number, is_member in _iter_memberships(cases[KEY_COL], pages):
        contents.append(
            _build_set_metadata(
                set_number, labels.compress(is_member), used[set_number]
            )
        )
        bitmaps[set_number] = compressed(np.packbits(is_member))
    bitmap_arrays = np.frombuffer(b"".join(bitmaps), np.uint8), np.cumsum(
        [0, *map(len, bitmaps)]
    )
    return pa.table(
        _block(contents, [to_feature_matrix(cases), labels, *bitmap_arrays])
    )


def _iter_memberships(
    keys: pa.ChunkedArray, pages: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the set number and a boolean membership mask for each set that contains any of ``keys``."""
    for page in sorted(pages["page"].unique().to_pylist()):
        page_rows = pages.filter(pc.equal(pages["page"], page))
        words = (
            page_rows["member_of"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(page_rows.num_rows, -1)
        )
        row_indices = (
            pc.index_in(keys, value_set=page_rows["member"], skip_nulls=True)
            .fill_null(page_rows.num_rows)
            .to_numpy()
        )
        for word_index, member_words in enumerate(words.T):
            case_words = (
                np.append(member_words, 0).take(row_indices).astype("<i8", copy=False)
            )
            case_bytes = case_words.view(np.uint8).reshape(-1, 8).T.copy()
            for bit in range(64):
                if (is_member := case_bytes[bit // 8] & 1 << bit % 8 > 0).any():
                    yield page * _SETS_PER_PAGE + word_index * 64 + bit, is_member


def _decode_member_indices(
    bits: np.ndarray, offsets: np.ndarray, set_number: int
) -> np.ndarray:
    bitmap = decompressed(bits[offsets[set_number] : offsets[set_number + 1]].tobytes())
    return np.flatnonzero(np.unpackbits(bitmap).view(bool))


def _block_from_row(row: Row) -> Block:
    return [metadata.asDict() for metadata in row.contents], [
        *map(from_bytes, row.arrays)
    ]


def _compute_partition_set_sizes(
    blocks: Iterable[Block],
) -> Iterable[tuple[int, np.ndarray]]:
    """Compute one partition's contribution to the ``SetSize`` of each set it contains."""
    sizes = defaultdict(
        lambda: np.array(SetSize(rows=0, positives=0, blocks=0, tasks=1))
    )
    for contents, _ in blocks:
        for metadata in contents:
            sizes[metadata[SET_NUMBER_COL]] += (
                metadata["rows"],
                metadata["positives"],
                1,
                0,
            )
    return sizes.items()


def _iter_set_arrays(
    sets: Container[int], blocks: Iterable[Block]
) -> Iterator[tuple[dict, list[np.ndarray]]]:
    """Yield the metadata and arrays of each requested set in each block."""
    for contents, arrays in blocks:
        for metadata in (
            metadata for metadata in contents if metadata[SET_NUMBER_COL] in sets
        ):
            if metadata["used"] is None:
                yield metadata, arrays
            else:
                matrix, labels, bitmaps, offsets = arrays
                row_indices = _decode_member_indices(
                    bitmaps, offsets, metadata[SET_NUMBER_COL]
                )
                yield metadata | {"used": None}, [
                    matrix.take(row_indices, axis=0).take(metadata["used"], axis=1),
                    labels[row_indices],
                ]


def _transform_blocks(
    sets: Container[int], change: Callable, blocks: Iterable[Block]
) -> Iterator[Block]:
    return (
        ([metadata], list(change(metadata[SET_NUMBER_COL], *arrays)))
        for metadata, arrays in _iter_set_arrays(sets, blocks)
    )


def _measure_blocks(
    needed: Mapping[int, int],
    measure: MeasureFn,
    finish: FinalizeFn,
    task: int,
    blocks: Iterable[Block],
) -> Iterator[PartialSum]:
    freeze_gc_objects()
    block_sums = (
        (metadata[SET_NUMBER_COL], 1, measure(metadata[SET_NUMBER_COL], *arrays))
        for metadata, arrays in _iter_set_arrays(needed, blocks)
    )
    return _sum_by_set(needed, finish, task, block_sums)


def _merge_partial_sums(
    needed: Mapping[int, int], finish: FinalizeFn, task: int, sums: Iterable[PartialSum]
) -> Iterator[PartialSum]:
    pending_sums = []
    for set_number, _, num_blocks, payload in sums:
        if num_blocks == needed[set_number]:
            yield set_number, task, num_blocks, payload
        else:
            pending_sums.append((set_number, num_blocks, payload))
    yield from _sum_by_set(
        needed,
        finish,
        task,
        (
            (set_number, num_blocks, decompressed(partial_sum))
            for set_number, num_blocks, partial_sum in pending_sums
        ),
    )


def _sum_by_set(
    needed: Mapping[int, int],
    finish: FinalizeFn,
    task: int,
    partial_sums: Iterable[tuple[int, int, np.ndarray]],
) -> Iterator[PartialSum]:
    """Aggregate partial sums by set, finalizing each total once it covers the set's ``needed`` number of blocks."""
    totals = {}
    for set_number, num_blocks, sums in partial_sums:
        blocks_seen, total = totals.pop(set_number, (0, None))
        num_blocks, total = blocks_seen + num_blocks, (
            total + sums if blocks_seen else sums
        )
        if num_blocks == needed[set_number]:
            yield set_number, task, num_blocks, compressed(finish(set_number, total))
        else:
            totals[set_number] = num_blocks, total
    yield from (
        (set_number, task, num_blocks, compressed(total))
        for set_number, (num_blocks, total) in totals.items()
    )


def _get_salted_partition(lanes: int, part: PartialSum) -> int:
    set_number, task, *_ = part
    return set_number * lanes + task % lanes
