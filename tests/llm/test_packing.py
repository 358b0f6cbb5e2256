import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm import jobs, tokenizing
from shelfwise.llm.packing import (
    BestFitPacker,
    PackingSettings,
    DocumentPiece,
    pack_documents,
)
from shelfwise.llm.text_arrays import chunks
from shelfwise.llm.tokenizing import TextEncoder
from tests.llm.corpus import create_corpus_df, generate_text, rows_equal
from tests.support import group_rows, collect_as_dicts

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def definition(filename: str = "word_bpe_49k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    return TextEncoder(definition(request.param)), Tokenizer.from_str(
        definition(request.param)
    )


def validate_and_unpack(
    pieces: list[dict], packing_settings: PackingSettings
) -> list[tuple]:
    """Assert that sequences are contiguous and nearly full, then return (doc_id, token IDs) for each input row."""
    paddings = []
    for sequence in group_rows(pieces, "sequence_id", "offset").values():
        *offsets, used_tokens = accumulate(
            (piece["length"] for piece in sequence), initial=0
        )
        assert [
            piece["offset"] for piece in sequence
        ] == offsets and used_tokens <= packing_settings.capacity
        paddings.append(packing_settings.capacity - used_tokens)
    assert sum(padding > packing_settings.max_padding for padding in paddings) <= 1
    documents = []
    for doc_pieces in group_rows(pieces, "row_id", "start").values():
        *starts, total_tokens = accumulate(
            (piece["length"] for piece in doc_pieces), initial=0
        )
        assert [(piece["start"], piece["doc_tokens"]) for piece in doc_pieces] == [
            (start, total_tokens) for start in starts
        ]
        documents.append(
            (
                doc_pieces[0]["doc_id"],
                np.frombuffer(
                    b"".join(piece["ids"] for piece in doc_pieces), "<u4"
                ).tolist(),
            )
        )
    return documents


TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\u00a0",
    "\u0301",
    "'s",
    "'",
    ".",
    "!",
    "The",
    "ÉTÉ",
    "İ",
    "Σ",
    "7",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_cached_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_full_cache_preserves_token_ids_and_stays_bounded(monkeypatch, ids_of):
    monkeypatch.setattr(tokenizing, "CACHED_BYTES", 10_000)
    encoder = TextEncoder(definition())
    for text in [generate_text(seed % 9, 200) for seed in range(18)]:
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)[:-1]
        assert sum(part.nbytes for part in encoder._cache[:-1]) <= 10_000


def test_packer_uses_best_fit_window_and_emits_fullest_first():
    packer = BestFitPacker(
        PackingSettings(capacity=10, open_windows=2, max_padding=1), 0, 0
    )
    for doc_id, length in enumerate([5, 7, 2, 6, 8]):
        packer.add(DocumentPiece(doc_id, doc_id, length, 0, bytes(4 * length)))
    emitted = [
        (row["sequence_id"], row["doc_id"], row["length"])
        for row in packer.take().to_pylist()
    ]
    assert emitted == [(0, 1, 7), (0, 2, 2), (1, 3, 6), (1, 4, 4)]


def test_partial_sequences_are_merged_hierarchically_across_partitions(spark, ids_of):
    rows = [(i, generate_text(i, i % 37)) for i in range(300)]
    packing_settings = PackingSettings(64, 1, 3, 2, fan_in=2)
    pieces = collect_as_dicts(
        pack_documents(
            create_corpus_df(spark, rows).repartition(7, "doc_id"),
            settings=packing_settings,
        )
    )
    assert rows_equal(
        validate_and_unpack(pieces, packing_settings),
        [(doc_id, ids_of(text)) for doc_id, text in rows],
    )


def test_edge_case_rows_round_trip(odd, odd_texts, ids_of):
    expected = [(doc_id, ids_of(text)) for doc_id, text in odd_texts]
    assert rows_equal(
        validate_and_unpack(collect_as_dicts(pack_documents(odd)), PackingSettings()),
        expected,
    )


def test_empty_table(empty):
    assert pack_documents(empty).isEmpty()


def test_sample_data(spark, sample_dir, sample_texts, ids_of):
    token_ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in sample_texts}
    pieces = jobs.packed_pieces(spark, sample_dir("sf0.01")).collect()
    assert all(
        zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in pieces
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
    )


def test_tokenizer_input_batch_size_is_bounded(spark, monkeypatch):
    def size_checked_chunks(batches, size):
        for batch in batches:
            if batch.nbytes > 1.2e6:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from chunks([batch], size)

    monkeypatch.setattr("shelfwise.llm.packing.chunks", size_checked_chunks)
    documents_df = spark.range(0, 1000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('the ', 1000) AS text"
    )
    assert (
        pack_documents(documents_df).groupBy().sum("length").first()[0] == 1000 * 1001
    )
