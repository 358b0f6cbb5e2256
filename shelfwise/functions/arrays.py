"""Executor-side helpers for Arrow/NumPy conversion and top-k selection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Relative tolerance for ties: scores equal to nine significant digits differ by less than this fraction.
TIE_MARGIN = 2e-8


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_matrix(lists: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return flatten_values(lists).astype(dtype).reshape(len(lists), -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list column by splitting ``values`` into consecutive slices of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), pa.array(values)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_row_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to a binary value, which Spark transfers much faster than a numeric array."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def from_row_bytes(rows: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Deserialize the output of :func:`to_row_bytes` into a read-only matrix."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize vectors along the last axis, leaving zero vectors unchanged."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def nine_digit_keys(values: np.ndarray) -> np.ndarray:
    """Compute the NumPy equivalent of :func:`shelfwise.functions.numeric.nine_digit_key`."""
    magnitudes = np.abs(values)
    exponents = np.floor(np.log10(np.maximum(magnitudes, 1e-299)))
    return np.sign(values) * (
        (exponents + 300) * 9e8 + np.rint(magnitudes * 10.0 ** (8 - exponents))
    )


def top_k_threshold(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on the top ``k`` scores along the last axis, allowing for ties."""
    if scores.shape[-1] < k:
        return np.full(scores.shape[:-1], -np.inf)
    kth_best = np.partition(scores, -k, axis=-1)[..., -k]
    return kth_best - TIE_MARGIN * np.abs(kth_best)


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, tie_breakers: np.ndarray, k: int
):
    """Return the indices and 1-based ranks of the top ``k`` entries in each group."""
    order = np.lexsort((tie_breakers, -nine_digit_keys(scores), groups))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(groups[order], groups[order])
    return order[ranks <= k], ranks[ranks <= k].astype(np.int32)
