"""License detection: MinHash LSH over sliding windows retrieves candidate templates, and shingle containment verifies them.

Texts and templates are shingled over lowercased words and numbers, so punctuation, line breaks and comment markers are
ignored. Only the templates and their band keys are broadcast. Retrieval and verification use built-in functions and run
in the same stage as the document scan, so only verified matches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfwise.llm.expressions import (
    let,
    shingle_hashes,
    split_non_empty,
    text_or_empty,
)
from shelfwise.llm.license_templates import TEMPLATES
from shelfwise.llm.staging import fits_broadcast
from shelfwise.sources.workspace import create_local_dataframe

# Whitespace and punctuation from ASCII, Latin-1 and the Unicode General Punctuation block.
SEPARATOR_PATTERN = r"[\x00-/:-`{-\xBF\u2000-\u206F]"
# A notice is confusable with another license's notice that contains at least this fraction of its shingles.
CONFUSABLE_SHARE = 0.5
BAND_BYTES = 32


@dataclass(frozen=True)
class LicenseScanSettings:
    """Match criteria and the acceptable false negative rate of candidate retrieval."""

    shingle_tokens: int = 2
    containment: float = 0.85
    # Sliding window size and stride, both in shingles.
    window: int = 8
    stride: int = 6
    rows_per_band: int = 1
    miss_probability: float = 1e-4

    def bands(self, min_chunk_size: int) -> int:
        """Return the number of LSH bands needed to keep the false negative rate below ``miss_probability``.

        A template's distinct shingles are split into chunks no larger than a window. If a text contains the required
        fraction of the template, it contains that fraction of some chunk. The MinHashes of a chunk and a window collide
        when the minimum of their union is in both; a match that spans several windows can collide in any of them.
        """
        sizes = range(min_chunk_size, self.window + 1)
        collision_prob = min(
            math.ceil(self.containment * size) / (self.window + size - 1)
            for size in sizes
        )
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(collision_prob**self.rows_per_band))
        )


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    settings: LicenseScanSettings = LicenseScanSettings(),
) -> DataFrame:
    """Detect the licenses in each (``doc_id``, ``text``) document, given (license, notice) templates.

    Returns one row per ``doc_id`` with ``licenses``, the sorted names, and ``matches``, with each license's
    ``containment`` (the largest fraction of a notice's shingles found close together) and ``token`` (the 0-based start of
    that match; the earliest on ties). A match must contain every shingle that distinguishes its notice from a similar
    notice of another license, such as the version. If matches of two licenses overlap, only the higher-scoring one is
    reported, or both on a tie. Null and empty texts yield empty arrays, and long texts are not truncated. Rows with the
    same id, including null, are aggregated together. Raises ValueError if a notice is shorter than one shingle or the
    templates are too large to broadcast.
    """
    index, notices, num_bands = _build_template_index(
        documents.sparkSession, templates, settings
    )
    last_start = greatest(F.size("shingles") - 1, lit(0))
    windows = documents.select(
        "doc_id", _shingles(settings).alias("shingles")
    ).withColumn("start", explode(sequence(lit(0), last_start, lit(settings.stride))))
    candidates = (
        _band_keys(windows, num_bands, settings)
        .join(index, "key")
        .join(notices, "template")
    )
    scored = candidates.select(
        "doc_id", "license", inline(array(_score_containment(settings)))
    )
    best_matches = (
        scored.filter(col("is_distinct") & (col("containment") >= settings.containment))
        .groupBy("doc_id", "license")
        .agg(
            min_by(
                struct("license", "containment", "token", "last"),
                struct(-col("containment"), "token"),
            )
        )
        .toDF("doc_id", "license", "match")
    )
    all_docs = best_matches.unionByName(
        documents.select("doc_id"), allowMissingColumns=True
    )
    result = all_docs.groupBy("doc_id").agg(
        let(sort_array(collect_list("match")), _suppress_overlapping_matches).alias(
            "matches"
        )
    )
    return result.select(
        "doc_id", col("matches")["license"].alias("licenses"), "matches"
    )


def _shingles(settings: LicenseScanSettings) -> Column:
    return shingle_hashes(
        split_non_empty(lower(text_or_empty()), SEPARATOR_PATTERN),
        settings.shingle_tokens,
    )


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    settings: LicenseScanSettings,
) -> tuple[DataFrame, DataFrame, int]:
    """Return two size-checked broadcast tables and the number of LSH bands.

    The first has each band ``key`` of the evenly sized chunks of each ``template``. The second has one row per template,
    with its ``license``, its full ``notice`` as distinct shingles, and the ``decisive`` shingles that distinguish it
    from confusable notices.
    """
    texts = create_local_dataframe(
        spark, list(templates), "license string, text string"
    )
    shingled = texts.select("license", array_distinct(_shingles(settings))).collect()
    if not shingled or not all(notice for _, notice in shingled):
        raise ValueError(
            f"templates are needed, each of at least {settings.shingle_tokens} tokens"
        )
    chunks, notices = [], []
    for template_id, (name, notice) in enumerate(shingled):
        num_chunks, size = math.ceil(len(notice) / settings.window), len(notice)
        chunks += [
            (
                template_id,
                0,
                notice[i * size // num_chunks : (i + 1) * size // num_chunks],
            )
            for i in range(num_chunks)
        ]
        differences = [
            set(notice).difference(other_notice)
            for other_name, other_notice in shingled
            if other_name != name
        ]
        distinguishing = set().union(
            *[
                diff
                for diff in differences
                if len(diff) <= (1 - CONFUSABLE_SHARE) * size
            ]
        )
        notices.append((template_id, name, notice, sorted(distinguishing)))
    num_bands = settings.bands(min(len(shingles) for *_, shingles in chunks))
    if not fits_broadcast(
        len(chunks) * (num_bands * BAND_BYTES + 16 * settings.window)
    ):
        raise ValueError(
            "these templates are too large to broadcast; scan for a part of them at a time"
        )
    keys = _band_keys(
        create_local_dataframe(
            spark, chunks, "template int, start int, shingles array<long>"
        ),
        num_bands,
        settings,
    )
    notices_df = create_local_dataframe(
        spark,
        notices,
        "template int, license string, notice array<long>, decisive array<long>",
    )
    return (
        broadcast(keys.select("key", "template").distinct()),
        broadcast(notices_df),
        num_bands,
    )


def _band_keys(
    windows: DataFrame, num_bands: int, settings: LicenseScanSettings
) -> DataFrame:
    """Return one row per LSH band, with its ``key``, for the window that begins at ``start`` in ``shingles``.

    Expanding a window's shingles into columns and its bands into rows keeps the hashing in a small code-generated loop.
    """
    first_shingle = coalesce(get("shingles", col("start")), lit(0))
    slots = {
        f"slot_{i}": coalesce(get("shingles", col("start") + i), first_shingle)
        for i in range(settings.window)
    }
    banded = windows.withColumns(slots).withColumn(
        "band", explode(lit(list(range(num_bands))))
    )

    def minhash(row: int) -> Column:
        seed = xxhash64("band", lit(row))
        return least(*[xxhash64(col(slot).bitwiseXOR(seed)) for slot in slots])

    return banded.withColumn(
        "key", xxhash64(*map(minhash, range(settings.rows_per_band)))
    ).drop(*slots)


def _score_containment(settings: LicenseScanSettings) -> Column:
    """Return the fraction of the notice found within twice its length of the window, and the match's start and end."""
    margin = 2 * F.size("notice")
    context_start = greatest(col("start") - margin, lit(0))

    def build_match(context: Column, positions: Column) -> Column:
        return struct(
            forall("decisive", lambda shingle: array_contains(context, shingle)).alias(
                "is_distinct"
            ),
            (F.size(positions) / F.size("notice")).alias("containment"),
            (context_start + get(positions, 0) - 1).alias("token"),
            (context_start + array_max(positions) - 1).alias("last"),
        )

    def score_context(context: Column) -> Column:
        hits = transform(
            array_intersect("notice", context),
            lambda shingle: array_position(context, shingle),
        )
        return let(hits, lambda positions: build_match(context, positions))

    return let(
        F.slice(
            "shingles",
            context_start + 1,
            col("start") - context_start + settings.window + margin,
        ),
        score_context,
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a higher-scoring one, as happens with notices for two versions of a license."""

    def is_local_best(match: Column) -> Column:
        def suppresses_match(other: Column) -> Column:
            overlaps = (other["token"] <= match["last"]) & (
                match["token"] <= other["last"]
            )
            return overlaps & (other["containment"] > match["containment"])

        return ~exists(matches, suppresses_match)

    return transform(
        F.filter(matches, is_local_best), lambda match: match.dropFields("last")
    )
