"""Tests for vectorized array summation over Arrow batches."""

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.operators import sums


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_vectorized_sums_match_row_wise_sums_for_any_batch_size(batch_rows):
    rng, rows, terms = np.random.default_rng(0), [], []
    for key in [
        (None, 0),
        *[(part, idx) for part in ("article", "loss") for idx in range(20)],
    ]:
        for _ in range(rng.integers(1, 9)):
            values = rng.normal(size=2 if key[0] == "loss" else 5).astype(np.float32)
            scales = rng.random(rng.integers(3), np.float32)
            rows.append(
                {
                    "part": key[0],
                    "idx": key[1],
                    "sums": values.tobytes(),
                    "scales": scales.tolist(),
                }
            )
            terms += [
                (*key, np.float32(scale) * values) for scale in scales.tolist() or [1]
            ]
    batches = pa.Table.from_pylist(rows).to_batches(batch_rows)
    actual = [
        (tuple(key.values()), total.astype(np.float32).tobytes())
        for keys, totals in sums._sum_sorted_batches(
            batches, ["part", "idx"], np.float32
        )
        for key, total in zip(keys.to_pylist(), totals, strict=True)
    ]
    assert actual == [
        (key, total.tobytes())
        for key, total in sums._sum_sorted_rows(terms, np.float32)
    ]
