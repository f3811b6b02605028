"""Arrow-to-NumPy conversion and array serialization helpers used within Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from riskframe.columns import KEY_COL, LABEL_COL, USED_FEATURES_COL, FEATURES_COL

_HEADER_BYTES = 48
_ROWS_PER_CHUNK = 16_384


def get_feature_indices(pattern: int | str) -> list[int]:
    """Return the indices of the pattern's features."""
    flags = pattern if isinstance(pattern, str) else f"{pattern:b}"[::-1]
    return [index for index, flag in enumerate(flags) if flag == "1"]


def to_feature_matrix(table: pa.Table) -> np.ndarray:
    """Stack one training set's equal-length feature arrays into a matrix, selecting ``used_features`` if present."""
    num_features = len(table[FEATURES_COL][0])
    used_indices = (
        get_feature_indices(table[USED_FEATURES_COL][0].as_py())
        if USED_FEATURES_COL in table.column_names
        else range(num_features)
    )
    chunks = (
        chunk.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features)
        for chunk in table[FEATURES_COL].chunks
    )
    return np.concatenate([chunk.take(used_indices, axis=1) for chunk in chunks])


def examples(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels sorted by key, so results do not depend on row order after a shuffle."""
    order = np.argsort(table[KEY_COL].to_numpy())
    return (
        to_feature_matrix(table)[order],
        table[LABEL_COL].to_numpy().astype(np.uint8)[order],
    )


def iter_chunk_slices(num_rows: int) -> Iterator[slice]:
    """Yield row slices small enough for intermediate results to fit in the CPU cache."""
    return (
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, num_rows, _ROWS_PER_CHUNK)
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def to_bytes(array: np.ndarray) -> bytes:
    """Serialize an array with a dtype and shape header, padded to keep the data aligned."""
    return (
        f"{array.dtype.str} {' '.join(map(str, array.shape))}".ljust(
            _HEADER_BYTES
        ).encode()
        + array.tobytes()
    )


def from_bytes(payload: bytes) -> np.ndarray:
    dtype, *shape = payload[:_HEADER_BYTES].decode().split()
    return np.frombuffer(payload, dtype, offset=_HEADER_BYTES).reshape(
        [int(size) for size in shape]
    )


def compressed(array: np.ndarray) -> bytes:
    """Serialize and compress with zstd. Bins and counts use few bits, but Spark's shuffle codec barely shrinks them."""
    payload = to_bytes(array)
    return len(payload).to_bytes(8, "little") + pa.compress(
        payload, "zstd", asbytes=True
    )


def decompressed(payload: bytes) -> np.ndarray:
    return from_bytes(
        pa.decompress(
            payload[8:], int.from_bytes(payload[:8], "little"), "zstd", asbytes=True
        )
    )
