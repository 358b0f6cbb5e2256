"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def reference_text_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = sliding_windows(tokens, 8)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def shingles(text: str | None, length: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(sliding_windows(tokens, min(length, len(tokens)))) if tokens else set()


def components(ids, edges) -> dict[int, int]:
    parents = {doc_id: doc_id for doc_id in ids}

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {doc_id: find_root(doc_id) for doc_id in parents}


def reference_near_duplicate_groups(rows: list[tuple], length: int) -> list[tuple]:
    """Return (id, shingle count, component id, kept) rows by comparing every pair of texts that shares a shingle."""
    shingle_sets = [shingles(text, length) for _, text in rows]
    inverted_index, edges = defaultdict(list), []
    for row_index, ((doc_id, _), doc_shingles) in enumerate(zip(rows, shingle_sets)):
        if doc_id is not None:
            for other, overlap in Counter(
                other for shingle in doc_shingles for other in inverted_index[shingle]
            ).items():
                if 100 * overlap >= 80 * (
                    len(doc_shingles) + len(shingle_sets[other]) - overlap
                ):
                    edges.append((doc_id, rows[other][0]))
            for shingle in doc_shingles:
                inverted_index[shingle].append(row_index)
    component_ids = components([doc_id for doc_id, _ in rows], edges)
    return [
        (
            doc_id,
            len(doc_shingles),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for (doc_id, _), doc_shingles in zip(rows, shingle_sets)
    ]


def reference_remove_repeated_spans(rows: list[tuple], length: int) -> list[tuple]:
    """Return (id, word count, removed word count, remaining text) rows."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in sliding_windows(words(text), length):
            first_doc_ids.setdefault(window, doc_id)
    results = []
    for doc_id, text in rows:
        tokens = words(text)
        windows = [] if doc_id is None else sliding_windows(tokens, length)
        starts = [
            start
            for start, window in enumerate(windows)
            if first_doc_ids[window] < doc_id
        ]
        removed_positions = {start + i for start in starts for i in range(length)}
        remaining_text = " ".join(
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        )
        results.append((doc_id, len(tokens), len(removed_positions), remaining_text))
    return results


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(match[2]) >= 12
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 18
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 16
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])
