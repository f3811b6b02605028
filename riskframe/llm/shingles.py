"""Word shingle sets and their document frequencies."""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from riskframe.llm.texts import (
    GAP,
    WORD,
    map_text_batches,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    hash_strings,
    tokenize,
    full_window_starts,
    window_hashes,
)
from riskframe.session import parallelism

SHINGLES_PER_TASK = 1_000_000
_SHINGLE_SET_SCHEMA = "struct<size: bigint, digest: binary, shingles: array<bigint>>"
_PARTIAL_COUNTS_SCHEMA = (
    "block bigint, bucket bigint, keys array<int>, counts array<int>"
)
_TOTAL_COUNTS_SCHEMA = "asker bigint, bucket bigint, totals array<int>"
_ASCII_WHITESPACE = " \t\n\v\f\r"


def shingle_set(text: Column | str, width: int, share: float = 1.0) -> Column:
    """Return a text's shingle set as a struct of ``size``, 128-bit ``digest`` and ``shingles`` (sorted 64-bit hashes).

    Words are split on ASCII whitespace and only ASCII letters are lowercased. A text with fewer than ``width`` words
    yields one shingle, and a null text or one without words yields none. ``shingles`` is sampled to the lowest
    ``share`` of the hash range; the size and digest always cover the full set.
    """
    return map_text_batches(
        partial(_build_shingle_sets, width, share), text, _SHINGLE_SET_SCHEMA
    )


def with_document_frequencies(
    sets_df: DataFrame, expected_shingles: float
) -> DataFrame:
    """Deduplicate rows and add ``frequencies``, the number of sets containing each of a row's ``shingles``.

    Sets are hash-partitioned into blocks and shingles into buckets. Each block pre-aggregates its counts by 32-bit
    key, so even a hot key shuffles only one entry per block. Each bucket sums the partial counts and returns the totals
    in the same key order. Shingles with colliding keys share a total, so frequencies may be overestimated but are
    never underestimated.
    """
    num_partitions = max(
        parallelism(sets_df.sparkSession),
        math.ceil(expected_shingles / SHINGLES_PER_TASK),
    )
    partitioned_df = sets_df.withColumn(
        "block", pmod(xxhash64("id", "digest"), num_partitions)
    ).repartition(num_partitions, "block")
    blocks = partitioned_df.dropDuplicates(["block", "id", "digest"]).groupBy("block")
    partial_counts_df = blocks.applyInArrow(
        lambda block: _count_block_shingles(num_partitions, block),
        _PARTIAL_COUNTS_SCHEMA,
    ).repartition(num_partitions, "bucket")
    totals_by_block = (
        partial_counts_df.groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _TOTAL_COUNTS_SCHEMA)
        .repartition(num_partitions, "asker")
        .groupBy("asker")
    )
    schema = f"{sets_df.schema.toNullable().toDDL()}, frequencies array<int>"
    return blocks.cogroup(totals_by_block).applyInArrow(
        lambda block, block_totals: _attach_frequencies(
            num_partitions, block, block_totals
        ),
        schema,
    )


def _classify_char(character: str) -> int:
    return GAP if character in _ASCII_WHITESPACE else WORD


def _build_shingle_sets(width: int, share: float, texts: pa.Array) -> pa.Array:
    vocabulary, token_ids, token_offsets = tokenize(
        pc.ascii_lower(texts), _classify_char
    )
    word_counts = np.diff(token_offsets)
    pad_lengths = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded_hashes = np.insert(
        hash_strings(vocabulary)[token_ids],
        np.repeat(token_offsets[1:], pad_lengths),
        0,
    )
    shingle_hashes = window_hashes(padded_hashes, width)[
        full_window_starts(sizes_to_offsets(word_counts + pad_lengths), width)
    ]
    shingle_offsets = sizes_to_offsets(
        np.maximum(word_counts + pad_lengths - width + 1, 0)
    ).tolist()
    shingle_sets = [
        _deduplicate_sorted(shingle_hashes[start:end])
        for start, end in pairwise(shingle_offsets)
    ]
    max_hash = int(min(share, 1) * 2**64) - 2**63 - 1
    sampled_sets = [
        shingles[: shingles.searchsorted(max_hash, "right")]
        for shingles in shingle_sets
    ]
    return to_struct_array(
        size=np.array([len(shingles) for shingles in shingle_sets]),
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        ),
        shingles=to_list_array(
            sizes_to_offsets([len(shingles) for shingles in sampled_sets]),
            np.concatenate(sampled_sets),
        ),
    )


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _pack_bucket_keys(num_buckets: int, block: pa.Table) -> np.ndarray:
    """Pack each shingle in the block into an int64, with its bucket in the high 32 bits and its key in the low 32."""
    shingles = block["shingles"].combine_chunks().flatten().to_numpy()
    return (shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF


def _reshape_like(lists: pa.ChunkedArray, values: np.ndarray) -> pa.Array:
    return to_list_array(
        sizes_to_offsets(pc.list_value_length(lists).to_numpy()), values
    )


def _count_block_shingles(num_buckets: int, block: pa.Table) -> pa.Table:
    packed_keys, counts = np.unique(
        _pack_bucket_keys(num_buckets, block), return_counts=True
    )
    bucket_starts = np.flatnonzero(np.diff(packed_keys >> 32, prepend=-1))
    offsets = np.append(bucket_starts, len(packed_keys))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bucket_starts)),
            "bucket": packed_keys[bucket_starts] >> 32,
            "keys": to_list_array(offsets, packed_keys.astype(np.int32)),
            "counts": to_list_array(offsets, counts.astype(np.int32)),
        }
    )


def _sum_bucket_counts(asked: pa.Table) -> pa.Table:
    key_indices = (
        asked["keys"].combine_chunks().flatten().dictionary_encode().indices.to_numpy()
    )
    totals = np.bincount(
        key_indices, asked["counts"].combine_chunks().flatten().to_numpy()
    ).clip(max=2**31 - 1)
    aligned_totals = _reshape_like(asked["keys"], totals.astype(np.int32)[key_indices])
    return pa.table(
        {"asker": asked["block"], "bucket": asked["bucket"], "totals": aligned_totals}
    )


def _attach_frequencies(
    num_buckets: int, block: pa.Table, block_totals: pa.Table
) -> pa.Table:
    totals = (
        block_totals.sort_by("bucket")["totals"].combine_chunks().flatten().to_numpy()
    )
    _, key_indices = np.unique(
        _pack_bucket_keys(num_buckets, block), return_inverse=True
    )
    return block.drop_columns("block").append_column(
        "frequencies", _reshape_like(block["shingles"], totals[key_indices])
    )
