"""Per-language reference distributions of character classes and common words, fitted on a corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_replace,
    rint,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfwise.llm.expressions import array_sum, let, text_or_empty, split_on_whitespace
from shelfwise.llm.staging import stage
from shelfwise.llm.text_statistics import MIN_WORDS
from shelfwise.operators.ordering import collect_bounded, top_k
from shelfwise.operators.tiles import hash_block
from shelfwise.sources.workspace import create_local_dataframe

# Applied in order, each to the characters not matched so far: a to z, other lowercase or caseless letters,
# uppercase letters, digits and sentence punctuation. Whitespace and the remaining symbols are two more classes.
CLASS_PATTERNS = [
    r"[a-z]+",
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"\p{L}+",
    r"\p{N}+",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}。、，]+""",
]
# Typical shares in prose of any script: whitespace plus non-uppercase letters, uppercase letters, digits, sentence
# punctuation, and symbols.
NEUTRAL_SHARES = [0.945, 0.02, 0.006, 0.027, 0.002]
# Duplicates of one text that exceed this share of a language's documents count as a single document.
MASS_COPY_SHARE = 0.01
RECENTERING_STEPS = 3
SHORT_WORD_LENGTH = 5
LONG_WORD_BUCKETS = 1024


@dataclass(frozen=True)
class LanguageReference:
    """Typical per-document shares for a language. Each list of shares ends with the remainder, so it sums to 1."""

    language: str
    class_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


def class_shares(text: Column, words: Column) -> Column:
    """Return the shares of whitespace, each class in ``CLASS_PATTERNS`` and symbols. All are 0 for an empty text."""

    def count_classes(remaining: Column, patterns: list[str]) -> Column:
        if not patterns:
            return array(length(remaining))
        return let(
            regexp_replace(remaining, patterns[0], ""),
            lambda after: count_removed(remaining, after, patterns[1:]),
        )

    def count_removed(before: Column, after: Column, patterns: list[str]) -> Column:
        return concat(
            array(length(before) - length(after)), count_classes(after, patterns)
        )

    return let(
        let(
            concat_ws("", words),
            lambda joined: count_removed(text, joined, CLASS_PATTERNS),
        ),
        _normalize_counts,
    )


def to_script_neutral_shares(shares: Column) -> Column:
    """Convert :func:`class_shares` output to the ``NEUTRAL_SHARES`` layout by merging the script-dependent classes."""
    return concat(
        array(shares[0] + shares[1] + shares[2]),
        F.slice(shares, 4, len(NEUTRAL_SHARES) - 1),
    )


def word_shares(candidates: Column, n_words: Column, common_words: Column) -> Column:
    """Return each common word's share of a text, then the share of all other words, which ``candidates`` may omit."""

    def remove_word(acc: Column, word: Column) -> Column:
        remaining = array_remove(acc["rest"], word).alias("rest")
        return struct(
            remaining, concat(acc["sizes"], array(F.size(acc["rest"]))).alias("sizes")
        )

    def to_counts(acc: Column) -> Column:
        sizes = acc["sizes"]
        n_remaining = F.size(acc["rest"])
        common_counts = transform(
            sizes, lambda size, i: size - coalesce(get(sizes, i + 1), n_remaining)
        )
        return concat(common_counts, array(n_words - F.size(candidates) + n_remaining))

    # Removing the most frequent words first shrinks the array that is scanned for the later ones.
    initial = struct(
        candidates.alias("rest"), array().cast("array<int>").alias("sizes")
    )
    return let(
        aggregate(common_words, initial, remove_word, to_counts), _normalize_counts
    )


def _normalize_counts(counts: Column) -> Column:
    total = greatest(array_sum(counts), lit(1.0))
    return let(
        total, lambda denominator: transform(counts, lambda count: count / denominator)
    )


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the square root of the Jensen-Shannon divergence, in bits, between two probability arrays."""

    def kl_term(a: Column, b: Column) -> Column:
        return when(a > 0, a * log2(2 * a / (a + b))).otherwise(0.0)

    terms = zip_with(p, q, lambda a, b: kl_term(a, b) + kl_term(b, a))
    return sqrt(greatest(array_sum(terms) / 2, lit(0.0)))


def fit_references(
    documents: DataFrame,
    *,
    common_words: int = 24,
    min_documents: int = 10,
    max_languages: int = 500,
) -> list[LanguageReference]:
    """Fit one reference per ``lang`` value from all of its texts with at least 20 words.

    Documents are weighted equally regardless of length, and a large group of exact or near duplicates counts as one
    document, so neither long nor duplicated texts can dominate a reference. A language needs at least ``min_documents``
    distinct texts. Raises ValueError if more than ``max_languages`` languages qualify.
    """
    texts = documents.filter(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    texts = texts.withColumn("words", split_on_whitespace(col("text")))
    texts = texts.withColumn(
        "family", when(F.size("words") >= MIN_WORDS, _near_duplicate_key(col("words")))
    )

    shares = texts.select(
        "lang", "family", class_shares(col("text"), col("words")).alias("shares")
    )
    dup_groups = shares.groupBy("lang", "family").agg(
        F.count("*").alias("copies"), _weighted_mean_shares(lit(1))
    )
    dup_groups = stage(dup_groups).dropna(subset="family")
    stats = dup_groups.groupBy("lang").agg(
        F.sum("copies"), _weighted_mean_shares(lit(1)), F.count("*").alias("families")
    )
    eligible = collect_bounded(
        stats.filter(col("families") >= min_documents), max_languages, "languages"
    )
    doc_counts = create_local_dataframe(
        documents.sparkSession,
        [row[:2] for row in eligible],
        "lang string, documents long",
    )
    languages, centroids = broadcast(doc_counts), {
        row.lang: row.shares for row in eligible
    }
    for _ in range(RECENTERING_STEPS):
        centroids = _recenter_means(dup_groups, centroids)

    dup_groups = dup_groups.join(languages, "lang")
    large_groups = dup_groups.filter(
        col("copies") > MASS_COPY_SHARE * col("documents")
    ).select("lang", "family", "copies")
    weighted = texts.join(languages, "lang", "left_semi").join(
        broadcast(large_groups), ["lang", "family"], "left"
    )
    vocabulary = _find_common_words(weighted, common_words)
    return [
        LanguageReference(lang, _round_shares(centroids[lang]), *vocabulary[lang])
        for lang in sorted(centroids)
    ]


def _near_duplicate_key(words: Column) -> Column:
    """Hash the few words around the word with the minimum hash. Exact and most near duplicates share this key."""
    anchor = let(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: array_position(hashes, array_min(hashes)),
    )
    return xxhash64(F.slice(words, greatest(anchor - 1, lit(1)), 4))


def _recenter_means(
    dup_groups: DataFrame, centroids: dict[str, list[float]]
) -> dict[str, list[float]]:
    """Recompute the means, upweighting texts near ``centroids``. Iterating converges on the majority and ignores outliers."""
    previous = broadcast(
        create_local_dataframe(
            dup_groups.sparkSession,
            list(centroids.items()),
            "lang string, centre array<double>",
        )
    )
    weight = 1 / (0.001 + jensen_shannon_distance(col("shares"), col("centre")) ** 2)
    weighted = dup_groups.join(previous, "lang").withColumn("weight", weight)
    return dict(
        weighted.groupBy("lang").agg(_weighted_mean_shares(col("weight"))).collect()
    )


def _weighted_mean_shares(weight: Column) -> Column:
    means = [
        F.sum(weight * col("shares")[i]) / F.sum(weight)
        for i in range(len(CLASS_PATTERNS) + 2)
    ]
    return array(*means).alias("shares")


def _find_common_words(
    texts: DataFrame, top_n: int, pooled: bool = True
) -> dict[str, tuple[list[str], list[float]]]:
    """Return each language's most frequent alphabetic words and their shares, followed by the share of all other words.

    Long words make up most of a vocabulary but are rarely common, so they are first aggregated into hash buckets. If no
    bucket ranks among the top words, none of its words can; otherwise all words are recounted individually.
    """
    weight = when(col("family").isNotNull(), 1 / coalesce("copies", lit(1))).otherwise(
        0.0
    )
    # Words are never empty, so the empty string is a sentinel that carries the total document weight and ranks first.
    occurrences = texts.select(
        "lang", weight.alias("weight"), F.size("words").alias("n"), "words"
    ).select("lang", "weight", "n", explode(concat("words", lit([""]))).alias("word"))
    share = when(col("word") == "", col("weight")).otherwise(col("weight") / col("n"))
    is_long = length("word") > SHORT_WORD_LENGTH if pooled else lit(False)
    bucketed = occurrences.select(
        "lang",
        when(is_long, "").otherwise(col("word")).alias("word"),
        when(is_long, 1 + hash_block("word", LONG_WORD_BUCKETS))
        .otherwise(0)
        .alias("pool"),
        share.alias("share"),
    )
    mass = when(
        col("word").rlike(r"\A[\p{L}\p{M}]*\z"), rint(1e6 * F.sum("share"))
    ).alias("mass")
    frequencies = bucketed.groupBy("lang", "word", "pool").agg(mass)
    ranked = (
        top_k(frequencies, ["lang"], [desc("mass"), "word"], top_n + 1)
        .dropna()
        .collect()
    )
    if any(row.pool for row in ranked):
        return _find_common_words(texts, top_n, pooled=False)
    by_language: dict[str, list] = {}
    for row in sorted(ranked, key=lambda row: row["rank"]):
        by_language.setdefault(row.lang, []).append(row)
    vocabulary = {}
    for language, (total_row, *word_rows) in by_language.items():
        shares = [row.mass / total_row.mass for row in word_rows]
        vocabulary[language] = [row.word for row in word_rows], _round_shares(
            [*shares, max(0.0, 1.0 - sum(shares))]
        )
    return vocabulary


def _round_shares(shares: list[float]) -> list[float]:
    """Round off the floating-point noise that depends on Spark's summation order."""
    return [round(share, 6) for share in shares]
