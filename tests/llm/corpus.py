"""Helpers for building small test corpora. All text is synthetic."""

import random

from shelfwise.sources.workspace import materialize, create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row words count key size kept spans start end shard bucket version component_id template name copies label score "
    "family shares band license host verdict fingerprint ids"
).split()
FUNCTION_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu das".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences that mix frequent function words with rare random words."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        (function_word,) = rng.choices(
            FUNCTION_WORDS[lang], [1 / rank for rank in range(1, 9)]
        )
        word = (
            function_word
            if rng.random() < 0.35
            else "".join(rng.choices("ghijklmnoprstu", k=rng.randint(4, 9)))
        )
        words.append({0: word.title(), 11: f"{word}."}.get(position % 12, word))
    return " ".join(words)


def replace_words(text: str, positions, prefix: str = "changed") -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate rows and ids, and unusual characters."""
    text = generate_text(1, 80)
    long_text = generate_text(2, 30_000)
    unicode_text = (
        "naïve\u00a0Ünï 漢字 😀 e\u0301 a\u2003b \x1c\x00 \u0085 <|endoftext|> #*$ it's"
    )
    return [
        (1, text, "en", "web"),
        (1, text, "en", "web"),
        (2, text.upper(), None, None),
        (3, None, "en", "web"),
        (4, "", "en", "books"),
        (5, " \t\n\v\f\r", None, "books"),
        (6, "one", "xx", ""),
        (7, "One\n", "xx", "Ω"),
        (8, long_text, "en", "books"),
        (9, f"{generate_text(3, 20)}\r\n{long_text}", "en", "web"),
        (10, "x" * 100_000, "en", "web"),
        (11, "again " * 5000, "en", "web"),
        (12, f"{unicode_text}\n\nline\nline\n \n ", "fr", "Ω"),
        (13, generate_text(4, 60), "en", "web"),
        (13, generate_text(5, 70), "en", "books"),
        (14, generate_text(5, 70), "en", None),
        (-(2**63), generate_text(6, 40), "en", "web"),
        (2**63 - 1, generate_text(6, 40), "en", "web"),
        (None, text, "en", "web"),
        (None, None, None, None),
    ]


def create_corpus_df(spark, rows: list[tuple], partitions: int = 3):
    """Create a materialized documents DataFrame. Rows with only an id and text get a default lang and source."""
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    return materialize(
        create_local_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(
            partitions
        )
    )


def rows_equal(actual, expected) -> bool:
    return sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, map(tuple, expected))
    )
