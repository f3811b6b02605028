"""Vectorized text processing within a Spark task.

Texts arrive as Arrow arrays, are tokenized with array operations and are then dictionary-encoded, so Python code runs
once per distinct token and all per-occurrence work stays in NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

GAP, WORD, MARK = 0, 1, 2
SLICE_BYTES = 1024 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``batch_fn`` to arrays of whole texts, about ``SLICE_BYTES`` at a time. Nulls become empty strings.

    By default, Spark passes 10,000 texts per batch and holds several copies of them off-heap. To bound memory use, this
    sets the session's Arrow batch byte limit unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 4 * SLICE_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in batch_ranges(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                yield batch_fn(texts[start:end].cast(pa.string()))
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)(
        coalesce(make_valid_utf8(text), lit(""))
    )


def batch_ranges(sizes: np.ndarray, target_size: int) -> Iterable[tuple[int, int]]:
    """Split items into consecutive index ranges, each exceeding ``target_size`` by less than its last item's size."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` values starting at each position. Trailing windows are zero-padded."""
    padded = np.concatenate([values.astype(np.uint64), np.zeros(width, np.uint64)])
    hashes = np.full(len(values), width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(values)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def full_window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of all windows of ``width`` items that fit within a single group."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def hash_char_ngrams(
    strings: list[str], widths: Iterable[int], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source string index and hash bucket of every character n-gram of the given widths."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    offsets = sizes_to_offsets([len(string) for string in strings])
    starts_by_width = {width: full_window_starts(offsets, width) for width in widths}
    hashes = np.concatenate(
        [
            window_hashes(code_points, width)[starts]
            for width, starts in starts_by_width.items()
        ]
    )
    return (
        offsets_to_group_ids(offsets)[np.concatenate(list(starts_by_width.values()))],
        hashes % num_buckets,
    )


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. Token ``i`` is ``vocabulary[codes[i]]``; text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    vocabulary: list[str]
    codes: np.ndarray
    bounds: np.ndarray


class CodePoints:
    """Concatenated code points of a batch of texts. Text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    def __init__(self, texts: pa.StringArray):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self._bytes = (texts.buffers()[2] or pa.py_buffer(b""))[
            offsets[0] : offsets[-1]
        ]
        is_char_start = np.frombuffer(self._bytes, np.int8) >= -64
        self._byte_offsets = np.flatnonzero(np.append(is_char_start, True))
        self.points = np.frombuffer(
            str(self._bytes, "utf-8").encode("utf-32-le"), np.uint32
        )
        self.bounds = self._byte_offsets.searchsorted(offsets - offsets[0])

    def kinds(self, classify_char: Callable[[str], int]) -> np.ndarray:
        """Return the class of every character, calling ``classify_char`` once per distinct character."""
        code_points = self.points.astype(np.intp)
        counts = np.bincount(code_points)
        class_lookup = np.zeros(len(counts), np.uint8)
        class_lookup[counts > 0] = [
            classify_char(chr(code_point)) for code_point in np.flatnonzero(counts)
        ]
        return class_lookup.take(code_points)

    def spans(
        self, classify_char: Callable[[str], int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets. A token is a run of ``WORD`` characters or a single ``MARK``."""
        char_classes = self.kinds(classify_char)
        in_word = char_classes == WORD
        in_token = char_classes != GAP
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[self.bounds] = True
        return (
            np.flatnonzero(in_token & is_boundary[:-1]),
            np.flatnonzero(in_token & is_boundary[1:]) + 1,
        )

    def tokens(self, starts: np.ndarray, ends: np.ndarray) -> Tokens:
        """Extract the tokens at the given spans, which must be sorted and non-overlapping."""
        byte_offsets = self._byte_offsets[
            np.append(0, np.column_stack([starts, ends]))
        ].astype(np.int32)
        gaps_and_tokens = pa.StringArray.from_buffers(
            len(byte_offsets) - 1, pa.py_buffer(byte_offsets), self._bytes
        )
        encoded = gaps_and_tokens.take(
            np.arange(1, len(gaps_and_tokens), 2)
        ).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return Tokens(
            vocabulary,
            encoded.indices.to_numpy().astype(np.intp),
            starts.searchsorted(self.bounds),
        )


def tokenize(texts: pa.StringArray, classify_char: Callable[[str], int]) -> Tokens:
    code_points = CodePoints(texts)
    return code_points.tokens(*code_points.spans(classify_char))


def between_spaces(character: str) -> int:
    """Classify a character for whitespace tokenization."""
    return GAP if character.isspace() else WORD


class BoundedCache(dict):
    """Memoization cache for a single-argument function. It is cleared when full to bound a task's memory use."""

    def __init__(self, function: Callable, max_entries: int = 200_000):
        super().__init__()
        self._function = function
        self._entries = max_entries

    def __missing__(self, key):
        if len(self) >= self._entries:
            self.clear()
        self[key] = result = self._function(key)
        return result
