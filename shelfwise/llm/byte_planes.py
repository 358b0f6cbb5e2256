"""Byte-plane encoding for arrays, which improves Spark shuffle compression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_byte_planes(values: np.ndarray) -> bytes:
    """Serialize an array with its bytes grouped by position, so the high bytes of small numbers compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_byte_planes(planes: bytes | pa.Buffer, dtype: np.dtype) -> np.ndarray:
    """Decode the output of :func:`to_byte_planes` into a flat, read-only array."""
    return np.frombuffer(
        np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1).T.tobytes(), dtype
    )
