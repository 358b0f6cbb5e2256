"""Tests for selecting the nearest inverted-file (IVF) index cells for a batch of vectors."""

import tracemalloc

import numpy as np

from shelfwise.functions.arrays import from_matrix, to_matrix
from shelfwise.operators import ivf


def test_nearest_cells_does_not_materialize_full_similarity_matrix(monkeypatch):
    vectors, centroids = np.split(
        np.random.default_rng(0).normal(size=(10_256, 64)), [10_000]
    )
    batch = from_matrix(vectors)
    monkeypatch.setattr(
        ivf.F, "arrow_udf", lambda _: lambda func: lambda _: func(batch)
    )
    tracemalloc.start()
    try:
        cells = ivf._nearest_cells(centroids, 32)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(to_matrix(cells), np.argsort(-vectors @ centroids.T)[:, :32])
    assert peak_bytes < 8 << 20
