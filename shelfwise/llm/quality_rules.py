"""Rule-based quality filter on the divergence of a text's character and word distributions from a language reference.

All rules are column expressions, so scoring a corpus takes a single scan with no shuffle and no Python UDFs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from shelfwise.llm.expressions import let, text_or_empty, split_on_whitespace
from shelfwise.llm.language_references import (
    NEUTRAL_SHARES,
    LanguageReference,
    class_shares,
    fit_references,
    jensen_shannon_distance,
    to_script_neutral_shares,
    word_shares,
)
from shelfwise.llm.text_statistics import (
    COUNT_COLUMNS,
    is_short_or_repetitive,
    text_counts,
)


@dataclass(frozen=True)
class DivergenceLimits:
    """Maximum Jensen-Shannon distances (0 to 1) for long texts, with adjustments for short ones."""

    class_distance: float = 0.18
    word_distance: float = 0.25
    # Below these word counts the histogram is unreliable, so the corresponding check is skipped.
    min_words_for_classes: int = 20
    min_words_for_words: int = 50
    # The limits are widened by this multiple of the divergence expected from sampling noise at the text's word count.
    noise_allowance: float = 2.5

    def excess(
        self,
        distance: Column,
        limit: float,
        n_bins: Column,
        n_words: Column,
        min_words: int,
    ) -> Column:
        """Return the ratio of ``distance`` to its limit adjusted for ``n_words``, or 0 for texts below ``min_words``."""
        sampling_noise = (n_bins - 1) / (8 * math.log(2) * n_words)
        adjusted_limit = sqrt(limit**2 + self.noise_allowance * sampling_noise)
        return when(n_words >= max(min_words, 1), distance / adjusted_limit).otherwise(
            0.0
        )


def assess_quality(
    documents: DataFrame,
    references: list[LanguageReference] | None = None,
    limits: DivergenceLimits = DivergenceLimits(),
) -> DataFrame:
    """Assess the quality of each row of ``doc_id``, ``text`` and ``lang``.

    Returns ``doc_id``, the counts from :func:`text_counts`, ``base_failed`` (short or repetitive, including null and
    empty texts), ``kept``, and the ``reference`` language with its ``class_distance`` and ``word_distance``.

    A text is first compared with its labelled language. If it exceeds the limits, or ``lang`` is null, the nearest
    reference is used (ties broken by name), so good texts are not dropped for being mislabelled. A text whose language
    has no reference is checked against script-neutral character class frequencies, and gets a null ``reference`` and
    ``word_distance``. Long texts are not truncated, and duplicate rows each get the same result. ``references`` are
    fitted on ``documents`` unless provided.
    """
    return documents.select(
        "doc_id", inline(array(_build_assessment(documents, references, limits)))
    )


def filter_by_quality(
    documents: DataFrame,
    references: list[LanguageReference] | None = None,
    limits: DivergenceLimits = DivergenceLimits(),
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns unchanged."""
    return documents.filter(_build_assessment(documents, references, limits)["kept"])


def _build_assessment(
    documents: DataFrame,
    references: list[LanguageReference] | None,
    limits: DivergenceLimits,
) -> Column:
    references = fit_references(documents) if references is None else references
    text = text_or_empty()
    common_words = sorted(
        {word for reference in references for word in reference.common_words}
    )

    def build_profile(words: Column) -> Column:
        return struct(
            *text_counts(text, words),
            class_shares(text, words).alias("classes"),
            F.filter(words, lambda word: word.isin(common_words)).alias("candidates"),
        )

    def assess_profile(profile: Column) -> Column:
        base_failed = is_short_or_repetitive(
            profile["n_words"], profile["n_repeat_words"]
        )
        return let(
            _select_best_comparison(profile, base_failed, references, limits),
            lambda comparison: struct(
                *[profile[name].alias(name) for name in COUNT_COLUMNS],
                base_failed.alias("base_failed"),
                (~base_failed & coalesce(comparison["excess"] <= 1, lit(True))).alias(
                    "kept"
                ),
                *[
                    comparison[name].alias(name)
                    for name in ("reference", "class_distance", "word_distance")
                ],
            ),
        )

    return let(let(split_on_whitespace(text), build_profile), assess_profile)


def _compare_to_reference(
    profile: Column, reference: Column, limits: DivergenceLimits
) -> Column:
    """Return the class and word distances to a reference, with the larger distance-to-limit ratio as ``excess``."""
    n_words = profile["n_words"]

    def build_comparison(distances: Column) -> Column:
        class_distance = distances[0]
        word_distance = distances[1]
        class_bins = size(reference["classes"])
        word_bins = size(reference["shares"])
        max_excess = greatest(
            limits.excess(
                class_distance,
                limits.class_distance,
                class_bins,
                n_words,
                limits.min_words_for_classes,
            ),
            limits.excess(
                word_distance,
                limits.word_distance,
                word_bins,
                n_words,
                limits.min_words_for_words,
            ),
        )
        return struct(
            max_excess.alias("excess"),
            reference["language"].alias("reference"),
            class_distance.alias("class_distance"),
            word_distance.alias("word_distance"),
        )

    histograms = [
        (profile["classes"], reference["classes"]),
        (
            word_shares(profile["candidates"], n_words, reference["words"]),
            reference["shares"],
        ),
    ]
    return let(
        array(*[jensen_shannon_distance(p, q) for p, q in histograms]), build_comparison
    )


def _compare_script_neutral(profile: Column, limits: DivergenceLimits) -> Column:
    """Fallback for :func:`_compare_to_reference` when the language's common words and script are unknown."""

    def build_comparison(distance: Column) -> Column:
        n_bins = lit(len(NEUTRAL_SHARES))
        n_words = profile["n_words"]
        return struct(
            limits.excess(
                distance,
                limits.class_distance,
                n_bins,
                n_words,
                limits.min_words_for_classes,
            ).alias("excess"),
            lit(None).cast("string").alias("reference"),
            distance.alias("class_distance"),
            lit(None).cast("double").alias("word_distance"),
        )

    return let(
        jensen_shannon_distance(
            to_script_neutral_shares(profile["classes"]), lit(NEUTRAL_SHARES)
        ),
        build_comparison,
    )


def _select_best_comparison(
    profile: Column,
    base_failed: Column,
    references: list[LanguageReference],
    limits: DivergenceLimits,
) -> Column:
    """Return the comparison used to assess a text. Other languages are not tried if ``base_failed`` is true."""
    if not references:
        return _compare_script_neutral(profile, limits)

    def compare(reference: Column) -> Column:
        return _compare_to_reference(profile, reference, limits)

    all_references = array(*map(_reference_to_literal, references))
    label_references = F.filter(
        all_references, lambda reference: reference["language"] == col("lang")
    )

    def apply_fallback(label_comparison: Column) -> Column:
        needs_fallback = ~base_failed & (
            col("lang").isNull() | (label_comparison["excess"] > 1)
        )
        other_references = F.filter(
            all_references,
            lambda reference: ~reference["language"].eqNullSafe(col("lang")),
        )
        return when(
            needs_fallback,
            least(label_comparison, array_min(transform(other_references, compare))),
        ).otherwise(label_comparison)

    neutral_comparison = when(
        col("lang").isNotNull(), _compare_script_neutral(profile, limits)
    )
    return let(
        coalesce(array_min(transform(label_references, compare)), neutral_comparison),
        apply_fallback,
    )


def _reference_to_literal(reference: LanguageReference) -> Column:
    return struct(
        lit(reference.language).alias("language"),
        lit(reference.class_shares).alias("classes"),
        lit(reference.common_words).cast("array<string>").alias("words"),
        lit(reference.word_shares).alias("shares"),
    )
