"""Mix sources to target weights using hash thresholds, without sorting or shuffling documents.

Every document has a deterministic pseudo-random sampling key. A source sampled at 1.4 times its size contributes all
its documents once, plus an extra copy of those whose key is below a threshold. The threshold is found with histograms
of size by key: each level aggregates on the next few key bits, and only the bucket that exhausts the budget is refined.
Since keys never change, mixtures are nested: a larger budget yields a superset of a smaller one.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from shelfwise.llm.expressions import text_or_empty, split_on_whitespace
from shelfwise.llm.staging import stage
from shelfwise.sources.workspace import create_local_dataframe

KEY_BITS = 60
BUCKET_BITS = 12
MAX_SOURCES = 200_000

Source = str | None


@dataclass(frozen=True)
class SourceQuota:
    """A source's sampling quota: ``passes`` copies of each document, plus one if its key is below ``threshold``."""

    source_size: int
    target: float
    passes: int
    threshold: int


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan for a mixture. ``sizes`` holds each document's ``doc_id``, ``source``, ``size`` and ``key``."""

    sizes: DataFrame
    quotas: dict[Source, SourceQuota]
    seed: int

    def shares(self) -> DataFrame:
        """Return each document's contribution to the mixture.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies``.
        """
        sampled_size = (col("size") * col("copies")).alias("taken")
        copies_df = self._with_copies(self.sizes)
        return copies_df.select(
            "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return each row, with all its columns, once per planned copy. Copies of a row are in different partitions."""
        copies_df = self._with_copies(
            documents.select(
                struct("*").alias("row"),
                "source",
                _sampling_key(self.seed).alias("key"),
            )
        )
        max_copies = max(
            (quota.passes + (quota.threshold > 0) for quota in self.quotas.values()),
            default=0,
        )
        pass_dfs = [
            copies_df.filter(col("copies") > pass_index)
            for pass_index in range(max(max_copies, 1))
        ]
        return reduce(DataFrame.union, pass_dfs).select("row.*")

    def _with_copies(self, keyed_df: DataFrame) -> DataFrame:
        quota_rows = [
            (source, q.source_size, q.target, q.passes, q.threshold)
            for source, q in self.quotas.items()
        ]
        schema = (
            "name string, source_size long, target double, passes long, threshold long"
        )
        copies = col("passes") + (col("key") < col("threshold")).cast("long")
        return _join_source_values(keyed_df, quota_rows, schema).withColumn(
            "copies", copies
        )


def plan_mixture(
    documents: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    *,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``budget`` times the word count of a DataFrame with ``doc_id``, ``text`` and ``source``.

    ``weights`` maps sources to weights (0 if absent), or is a sequence cycled over the sources in code point order,
    nulls last. Null is treated as a regular source; up to 200,000 sources are supported. Documents are never split, so
    a source deviates from its target by at most half a document. Null and empty texts have size 0. Rows with the same
    id and text share a key and count as one document for that bound. The result does not depend on partitioning.
    """
    word_count = size(split_on_whitespace(text_or_empty())).cast("long").alias("size")
    sizes_df = stage(
        documents.select(
            "doc_id", "source", word_count, _sampling_key(seed).alias("key")
        )
    )
    totals_df = sizes_df.groupBy("source").sum("size").orderBy(asc_nulls_last("source"))
    source_sizes = dict(totals_df.limit(MAX_SOURCES + 1).collect())
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"expected at most {MAX_SOURCES} sources")
    if not isinstance(weights, Mapping):
        weights = dict(zip(source_sizes, itertools.cycle(weights)))

    targets = allocate_budget(source_sizes, weights, budget, max_repeats)
    passes = {
        source: target // max(source_sizes[source], 1)
        for source, target in targets.items()
    }
    thresholds = _find_key_thresholds(
        sizes_df,
        {s: target - passes[s] * source_sizes[s] for s, target in targets.items()},
    )
    quotas = {
        s: SourceQuota(source_sizes[s], float(target), passes[s], thresholds[s])
        for s, target in targets.items()
    }
    return MixturePlan(sizes_df, quotas, seed)


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: float,
) -> dict[Source, Fraction]:
    """Return a target size for each source, in proportion to its weight.

    Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed.
    """
    if min(budget, max_repeats, *weights.values()) < 0:
        raise ValueError("weights, budget and max_repeats must not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(budget) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_words * positive_weights[source] / remaining_weight,
            Fraction(max_repeats) * sizes[source],
        )
        remaining_words -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def _sampling_key(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - KEY_BITS)


def _join_source_values(
    keyed_df: DataFrame, rows: list[tuple], schema: str
) -> DataFrame:
    """Broadcast join a local lookup table with one row per source, matching ``source`` to its ``name`` column."""
    lookup_df = broadcast(create_local_dataframe(keyed_df.sparkSession, rows, schema))
    return keyed_df.join(lookup_df, col("source").eqNullSafe(col("name")))


def _find_key_thresholds(
    sizes_df: DataFrame, budgets: Mapping[Source, Fraction]
) -> dict[Source, int]:
    """Return, for each source, the key threshold below which the total size is closest to its budget.

    Each budget must be less than the source's size.
    """
    thresholds = dict.fromkeys(budgets, 0)
    pending = {source: (0, budget) for source, budget in budgets.items() if budget > 0}
    shift = KEY_BITS
    while pending:
        shift -= BUCKET_BITS
        key_ranges = [
            (source, prefix, int(budget))
            for source, (prefix, budget) in pending.items()
        ]
        next_pending = {}
        for bucket in _find_boundary_buckets(sizes_df, key_ranges, shift).collect():
            remaining_budget = pending[bucket.source][1] - bucket.before
            if bucket.lowest == bucket.highest:
                thresholds[bucket.source] = bucket.lowest + (
                    2 * remaining_budget > bucket.size
                )
            else:
                next_pending[bucket.source] = bucket.bucket, remaining_budget
        pending = next_pending
    return thresholds


def _find_boundary_buckets(
    sizes_df: DataFrame, key_ranges: list[tuple], shift: int
) -> DataFrame:
    """Return one row per source: the first bucket within its key prefix whose cumulative size exceeds its budget."""
    in_range_df = _join_source_values(
        sizes_df, key_ranges, "name string, prefix long, budget long"
    ).filter(shiftright("key", shift + BUCKET_BITS) == col("prefix"))
    histogram_df = in_range_df.groupBy(
        "source", "budget", shiftright("key", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("key").alias("lowest"),
        F.max("key").alias("highest"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("size")
    remaining_budget = col("budget") - col("before")
    return histogram_df.withColumn("before", preceding_size).filter(
        (remaining_budget >= 0) & (remaining_budget < col("size"))
    )
