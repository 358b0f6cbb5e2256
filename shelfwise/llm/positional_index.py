"""A positional inverted index of a corpus, with phrase and proximity search. Uses only built-in Spark functions.

The index is partitioned by document: each task inverts its own texts and writes their postings grouped by term.
Building it therefore needs no shuffle, and even the most frequent term's posting list is spread across all files.

Phrase search starts from the rarest term. Each posting of that term, minus the term's offset in the phrase, is a
candidate start position. The candidates are intersected with the offset-adjusted posting list of the next rarest term,
and the few that remain with the posting lists of all terms. Intersections join on document and position, never on the
term alone.

Postings pass through a bounded-size Bloom filter before every shuffle, which avoids shuffling posting lists that a step
does not need, even when there are too many phrases to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from shelfwise.llm.expressions import ascii_lower, split_non_empty, text_or_empty
from shelfwise.llm.key_filter import prefilter_by_join_key
from shelfwise.llm.staging import fits_broadcast, stage
from shelfwise.operators.lookup import salted_join_with_counts

# Every ASCII character except digits and lower-case letters.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Estimated size of a broadcast row, excluding its term.
SLOT_BYTES = 64
# Postings near candidates are prefiltered in blocks of 2 ** POSITION_BLOCK_BITS words, so a passage needs few keys.
POSITION_BLOCK_BITS = 6
CANDIDATE_COLUMNS = ["phrase_id", "row", "origin"]
POSTING_COLUMNS = ["row", "position", "term"]


def extract_terms(text: Column) -> Column:
    """Split a text into index terms: runs of digits, letters and non-ASCII characters, with A to Z lower-cased."""
    return split_non_empty(ascii_lower(text), SEPARATOR_PATTERN)


@dataclass(frozen=True)
class PositionalIndex:
    """``entries`` has one (term, row, position) row per word, plus a null-term sentinel at the end of each document."""

    entries: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index every word of ``text``, writing to the new directory ``path`` if given.

        Without a ``path``, the index is staged for the lifetime of the application. Each input row gets a surrogate key
        ``row``, so positions from rows with duplicate or null ids are never mixed.
        """
        terms_with_sentinel = array_append(
            extract_terms(text_or_empty()), lit(None).cast("string")
        )
        entries = (
            documents.select(
                "doc_id", "text", monotonically_increasing_id().alias("row")
            )
            .select(
                "doc_id",
                "row",
                posexplode(terms_with_sentinel).alias("position", "term"),
            )
            .select(
                "term",
                "row",
                "position",
                when(col("term").isNull(), col("doc_id")).alias("doc_id"),
            )
            # A single numeric sort key enables radix sort, which clusters each term's postings in text order.
            .sortWithinPartitions(F.hash("term"))
        )
        if path is None:
            return cls(stage(entries))
        entries.write.parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an index written by :meth:`build`, so it can be searched without rereading the texts."""
        return cls(spark.read.parquet(path))

    @property
    def postings(self) -> DataFrame:
        """The (row, position, term) postings; positions are zero-based word offsets."""
        return self.entries.filter(col("term").isNotNull()).select(*POSTING_COLUMNS)

    @property
    def documents(self) -> DataFrame:
        """One (row, doc_id, n_words) row per document, including those without words."""
        return self.entries.filter(col("term").isNull()).select(
            "row", "doc_id", col("position").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return (phrase_id, row, start, end) for every occurrence of each phrase; ``end`` is exclusive.

        ``phrases`` holds materialised (phrase_id, terms) rows with unique ids. With ``slop``, the terms must still
        appear in order, but up to that many other words in total may occur between them. Each start is reported once,
        with its earliest end; a match is exact if it is as long as the phrase. An empty phrase has no matches.
        """
        if slop < 0:
            raise ValueError(f"slop must not be negative, but is {slop}")
        search = _PhraseSearch(self.postings, phrases, slop)
        return search.complete(stage(search.narrowed(search.anchors())))


def _slot_at_rank(rank: int) -> Column:
    return col("slots")[least(lit(rank), size("slots") - 1)]


def _slots_fit_broadcast(phrases: DataFrame) -> bool:
    estimated_bytes = F.sum(octet_length("term") + SLOT_BYTES)
    return fits_broadcast(
        phrases.select(inline("slots")).agg(estimated_bytes).first()[0] or 0
    )


class _PhraseSearch:
    """The steps of one search. A candidate's ``origin`` is the position of its rarest term minus that term's offset."""

    def __init__(self, postings: DataFrame, phrases: DataFrame, slop: int):
        self._postings, self._slop = postings, slop
        slots = phrases.select("phrase_id", posexplode("terms").alias("offset", "term"))
        term_counts = stage(self._lists_of(slots).groupBy("term").count())
        slots_with_counts = salted_join_with_counts(
            slots,
            term_counts,
            ["term"],
            "phrase_id",
            slots.groupBy("term").count(),
            "left",
        )
        slots_by_frequency = sort_array(collect_list(struct("count", "offset", "term")))
        phrase_slots = slots_with_counts.groupBy("phrase_id").agg(
            slots_by_frequency.alias("slots")
        )
        # A null count sorts first and means the term is not in the index, so its phrase cannot match.
        self._phrases = stage(phrase_slots.filter(col("slots")[0]["count"].isNotNull()))

    def _lists_of(self, query_terms: DataFrame) -> DataFrame:
        """Return the postings for ``query_terms`` without a shuffle. May include a few false positives."""
        return prefilter_by_join_key(self._postings, query_terms, "term")

    def _slot(self, rank: int) -> DataFrame:
        """Return (count, offset, term) for each phrase's term at ``rank``, rarest first, clamped to the last rank."""
        return self._phrases.select(_slot_at_rank(rank).alias("slot")).select("slot.*")

    def _probes(self, candidates: DataFrame) -> DataFrame:
        """Explode candidates into the allowed positions of the term at ``offset``, ``shift`` words from the exact one."""
        shifted = candidates.withColumn(
            "shift", explode(sequence(lit(-self._slop), lit(self._slop)))
        )
        return shifted.withColumn(
            "position", col("origin") + col("offset") + col("shift")
        )

    def anchors(self) -> DataFrame:
        """Return a candidate per posting of each phrase's rarest term, with the next rarest ``offset`` and ``term``."""
        rarest_columns = [
            _slot_at_rank(0)[name].alias(name) for name in ("offset", "term")
        ]
        anchor_terms = self._phrases.select(
            "phrase_id", *rarest_columns, _slot_at_rank(1).alias("next")
        )
        rarest_slots = self._slot(0)
        if _slots_fit_broadcast(
            self._phrases.select(F.slice("slots", 1, 2).alias("slots"))
        ):
            hits = self._postings.join(broadcast(anchor_terms), "term")
        else:
            hits = salted_join_with_counts(
                self._lists_of(rarest_slots),
                anchor_terms,
                ["term"],
                "row",
                rarest_slots.drop("offset").distinct(),
            )
        origin = col("position") - col("offset")
        return hits.select(
            "phrase_id", "row", origin.alias("origin"), "next.offset", "next.term"
        )

    def narrowed(self, anchors: DataFrame) -> DataFrame:
        """Return the candidates that also match a posting of their second rarest term."""
        matched_probes = self._probes(anchors).join(
            self._lists_of(self._slot(1)), POSTING_COLUMNS, "left_semi"
        )
        return matched_probes.select(*CANDIDATE_COLUMNS).distinct()

    def complete(self, candidates: DataFrame) -> DataFrame:
        """Verify staged candidates against all their terms' postings in their position blocks and return the matches."""
        candidate_counts = candidates.groupBy("phrase_id").count()
        # Most phrases have no candidates left, so the rest can often be broadcast even when the full set cannot.
        phrases = stage(self._phrases.join(candidate_counts, "phrase_id", "left_semi"))
        if _slots_fit_broadcast(phrases):
            candidates_with_slots = candidates.join(broadcast(phrases), "phrase_id")
        else:
            candidates_with_slots = salted_join_with_counts(
                candidates, phrases, ["phrase_id"], "row", candidate_counts
            )
        probes = self._probes(
            candidates_with_slots.select(
                *CANDIDATE_COLUMNS, size("slots").alias("length"), inline("slots")
            )
        )
        postings = self._lists_of(phrases.select(inline("slots")))
        hits = (
            probes.join(
                prefilter_by_join_key(
                    postings, probes, "row", shiftright("position", POSITION_BLOCK_BITS)
                ),
                POSTING_COLUMNS,
            )
            .groupBy(*CANDIDATE_COLUMNS, "length")
            .agg(sort_array(collect_list(struct("offset", "shift"))).alias("found"))
            .filter(size("found") >= col("length"))
        )

        def extend_match(last_hit: Column, hit: Column) -> Column:
            is_next_term = (hit["offset"] == last_hit["offset"] + 1) & (
                hit["shift"] >= last_hit["shift"]
            )
            return when(is_next_term, hit).otherwise(last_hit)

        first_term_hits = F.filter(
            "found", lambda hit: (hit["offset"] == 0) & (hit["shift"] <= 0)
        )
        first = col("first")
        last = col("last")
        length = col("length")
        matches = (
            hits.withColumn("first", explode(first_term_hits))
            .withColumn("last", aggregate("found", first, extend_match))
            .filter(
                (last["offset"] == length - 1)
                & (last["shift"] - first["shift"] <= self._slop)
            )
            .select(
                "phrase_id",
                "row",
                (col("origin") + first["shift"]).alias("start"),
                (col("origin") + last["shift"] + length).alias("end"),
            )
        )
        # Deduplicate only with slop, where several postings of the rarest term can produce the same start.
        return matches.distinct() if self._slop else matches
