"""Compact adjacency lists for one tile (12 bytes per link) and per-query top-k search over them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.functions.arrays import (
    TIE_MARGIN,
    top_k_threshold,
    flatten_values,
    list_lengths,
)
from shelfwise.functions.prefix_filter import PrefixFilter, ListTraversal

# Parallel arrays of (target indices, scores).
ScoredTargets = tuple[np.ndarray, np.ndarray]


class _RaggedArray(Sequence):
    """Variable-length lists stored contiguously in a few arrays, each located by (array index, start, end)."""

    def __init__(self, arrays: list[np.ndarray], spans: np.ndarray):
        self._arrays, self._places = arrays, spans

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, index: int) -> np.ndarray:
        array_idx, start, end = self._places[index].tolist()
        return self._arrays[array_idx][start:end]


class AdjacencyLists(NamedTuple):
    """Per-key ``targets`` (indices into ``target_ids``) and ``strengths``. ``keys`` and ``target_ids`` are sorted."""

    keys: pa.Array
    target_ids: pa.Array
    lengths: np.ndarray
    targets: Sequence[np.ndarray]
    strengths: Sequence[np.ndarray]

    @classmethod
    def gather(cls, tables: Iterable[pa.Table]) -> AdjacencyLists:
        """Build from (key, target_id list, strength list) tables, holding one table's raw string ids at a time."""
        keys, ids, targets, strengths, spans = [], pa.array([], pa.string()), [], [], []
        for i, table in enumerate(tables):
            flat_ids = pc.list_flatten(table["target_id"]).cast(pa.string())
            encoded = pa.concat_arrays([ids, *flat_ids.chunks]).dictionary_encode(
                null_encoding="encode"
            )
            targets.append(encoded.indices[len(ids) :].to_numpy().copy())
            strengths.append(flatten_values(table["strength"]).astype(np.float64))
            ids, lengths = encoded.dictionary, list_lengths(table["target_id"])
            spans.append(
                np.column_stack(
                    [
                        np.full(len(table), i),
                        lengths.cumsum() - lengths,
                        lengths.cumsum(),
                    ]
                )
            )
            keys += table["key"].chunks
        keys = pa.concat_arrays(keys)
        by_key, by_id = (pc.sort_indices(values).to_numpy() for values in (keys, ids))
        code_to_index = np.argsort(by_id).astype(np.int32)
        spans = np.concatenate(spans)[by_key]
        for codes in targets:
            codes[:] = code_to_index[codes]
        lengths = spans[:, 2] - spans[:, 1]
        return cls(
            keys.take(by_key),
            ids.take(by_id),
            lengths,
            _RaggedArray(targets, spans),
            _RaggedArray(strengths, spans),
        )


class ThresholdTopKSearch:
    """Exact top-k search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

    For a hub (a list with more than ``hub_links`` links), only the ``head_links`` strongest links are scanned. The
    weakest of these is the hub's ceiling: no remaining link is stronger, which gives an upper bound on every score.
    Candidates with a high enough bound are then scored exactly by looking up their hub links. If the k-th best score
    exceeds the bound for all unseen targets, the result is final. Otherwise the search falls back to prefix filtering,
    with that k-th score as the lower bound. Setting ``head_links`` to 0 disables hub pruning.
    """

    def __init__(
        self, lists: AdjacencyLists, k: int, head_links: int, hub_links: float
    ):
        self._lists = lists
        self._k = k
        self._prefix = PrefixFilter(lists.targets, lists.strengths)
        self._last_seen = np.zeros(len(lists.target_ids) + 1, np.intp)
        self._heads: dict[int, ScoredTargets] = {}
        self._ceilings: dict[int, float] = {}
        for hub in (
            np.flatnonzero(lists.lengths > max(hub_links, head_links)).tolist()
            if head_links
            else []
        ):
            strengths = lists.strengths[hub]
            head_idx = np.argpartition(strengths, -head_links)[-head_links:]
            self._ceilings[hub] = strengths[head_idx].min()
            self._heads[hub] = (
                lists.targets[hub][head_idx],
                strengths[head_idx] - self._ceilings[hub],
            )

    def contenders(
        self,
        terms: list[ListTraversal],
        skipped: np.ndarray,
        floor: float | None = None,
    ) -> ScoredTargets:
        """Return a query's top k targets and ties, excluding ``skipped``. ``floor`` is a lower bound on their score."""
        if floor is None:
            candidates, scores = self._walk(
                [self._gains(*term, self._heads) for term in terms], skipped
            )
            hub_terms = [term for term in terms if term[0] in self._heads]
            if not hub_terms:
                return self._best(candidates, scores)
            # A target's exact score lies between its partial score and its partial score plus the slack.
            slack = sum(weight * self._ceilings[hub] for hub, weight in hub_terms)
            candidates, scores = self._best(candidates, scores, slack)
            scores += self._prefix.gains(hub_terms, candidates, self._ceilings)
            floor = max(top_k_threshold(scores, self._k), 0)
            if floor > slack * (1 + TIE_MARGIN):
                return candidates[scores >= floor], scores[scores >= floor]
        terms, lookup_terms, extra_targets = self._prefix.plan(terms, floor)
        contributions = [
            (extra_targets, np.zeros(len(extra_targets))),
            *[self._gains(*term, {}) for term in terms],
        ]
        candidates, scores = self._walk(contributions, skipped)
        return self._best(
            candidates, scores + self._prefix.gains(lookup_terms, candidates)
        )

    def _gains(
        self, list_idx: int, weight: float, heads: dict[int, ScoredTargets]
    ) -> ScoredTargets:
        targets, strengths = heads.get(list_idx) or (
            self._lists.targets[list_idx],
            self._lists.strengths[list_idx],
        )
        return targets, weight * strengths

    def _walk(
        self, contributions: list[ScoredTargets], skipped: np.ndarray
    ) -> ScoredTargets:
        """Sum each target's contributions at one of its occurrences, so cost scales with link count, not tile size."""
        targets, values = zip(*contributions)
        candidates = np.concatenate(targets, dtype=np.intp)
        last_seen = self._last_seen
        positions = np.arange(len(candidates))
        last_seen[candidates] = positions
        last_seen[skipped] = len(candidates)
        group_ids = last_seen[candidates]
        unique_idx = np.flatnonzero(group_ids == positions)
        return (
            candidates[unique_idx],
            np.bincount(group_ids, np.concatenate(values))[unique_idx],
        )

    def _best(
        self, candidates: np.ndarray, scores: np.ndarray, slack: float = 0
    ) -> ScoredTargets:
        top_idx = np.flatnonzero(scores >= top_k_threshold(scores, self._k) - slack)
        return candidates[top_idx], scores[top_idx]
