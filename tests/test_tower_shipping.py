"""Tests for the state exchanged between shards during tower model training."""

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.functions import tower_network as network
from shelfwise.operators import towers
from shelfwise.operators.sums import sum_arrays_by_key
from shelfwise.sources.workspace import create_local_dataframe


def test_scaled_row_sum_equals_sum_of_idle_shard_merge_terms(spark):
    state = np.random.default_rng(0).random(7, np.float32)
    shard_weights = np.array([0.1, 0.2, 0.3], np.float32)
    idle_optimizer = network.Adam(np.tile(state, (3, 1)), 0.1, 0)
    terms = towers._compute_merge_terms(
        idle_optimizer,
        idle_optimizer,
        pa.table({"share": shard_weights, "change_weight": shard_weights}),
    )
    rows = [(0, term.tobytes(), []) for term in terms] + [
        (1, state.tobytes(), shard_weights.tolist())
    ]
    df = create_local_dataframe(
        spark, rows, "idx int, sums binary, scales array<float>"
    )
    totals = dict(sum_arrays_by_key(df, ["idx"], np.float32).collect())
    assert totals[0] == totals[1]
