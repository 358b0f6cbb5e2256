"""Prefix filtering for sparse scoring within a tile (Bayardo, Ma and Srikant, 2007; Anastasiu and Karypis, 2014)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np

from shelfwise.functions.arrays import TIE_MARGIN

# A query term: (adjacency list index, query weight for that list).
ListTraversal = tuple[int, float]
NO_TARGETS = np.empty(0, np.intp)


class PrefixFilter:
    """Avoids scanning a query's longest lists, given a lower bound (``floor``) on its k-th best score.

    The contribution of a set of lists to any score is bounded both by the weighted sum of their maximum strengths and
    by the norm of their query weights times the maximum target norm. While that bound is below the floor, a target
    found only in those lists cannot reach the top k. They are therefore not scanned, only probed for the candidates
    generated by the other lists.
    """

    def __init__(self, targets: Sequence[np.ndarray], strengths: Sequence[np.ndarray]):
        self._targets = targets
        self._strengths = strengths
        self._extremes: tuple[np.ndarray, float] | None = None
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._weakest_first: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _measure(self) -> tuple[np.ndarray, float]:
        """Compute each list's maximum strength and the maximum target norm, without copying the lists."""
        max_strengths = np.array(
            [strengths.max(initial=0) for strengths in self._strengths]
        )
        squared_norms = np.zeros(
            1 + max(neighbors.max(initial=0) for neighbors in self._targets)
        )
        for neighbors, strengths in zip(self._targets, self._strengths):
            np.add.at(squared_norms, neighbors, strengths**2)
        return max_strengths, max(np.sqrt(squared_norms.max()), max_strengths.max())

    def _bounds(self, terms: list[ListTraversal]) -> np.ndarray:
        """Return an upper bound on the score contribution of each prefix of ``terms``, including the tie tolerance."""
        max_strengths, max_norm = self._extremes = self._extremes or self._measure()
        list_indices, weights = map(np.array, zip(*terms))
        strength_bounds = np.cumsum(weights * max_strengths[list_indices])
        prefix_norms = np.hypot.accumulate(weights)
        return np.minimum(strength_bounds, prefix_norms * max_norm) * (
            1 + 2 * TIE_MARGIN
        )

    def split(
        self, terms: list[ListTraversal], floor: float
    ) -> tuple[list[ListTraversal], list[ListTraversal]]:
        """Split the query terms into those to scan and those to look up."""
        weight_by_list = Counter()
        for list_idx, weight in terms:
            weight_by_list[list_idx] += weight
        longest_first = sorted(
            weight_by_list.items(), key=lambda term: -len(self._targets[term[0]])
        )
        n_pruned = np.searchsorted(self._bounds(longest_first), floor)
        return longest_first[n_pruned:], longest_first[:n_pruned]

    def plan(
        self, terms: list[ListTraversal], floor: float
    ) -> tuple[list[ListTraversal], list[ListTraversal], np.ndarray]:
        """Return the terms to scan, the terms to look up, and extra candidate targets for the lookups.

        In the longest list that cannot be fully pruned, only links strong enough to close the gap between the pruned
        lists' bound and ``floor`` can yield new candidates. If there are few, their targets replace the full scan.
        """
        scan_terms, lookup_terms = self.split(terms, floor)
        if not scan_terms or scan_terms[0][1] <= 0:
            return scan_terms, lookup_terms, NO_TARGETS
        list_idx, weight = scan_terms[0]
        if list_idx not in self._weakest_first:
            order = np.argsort(self._strengths[list_idx])
            self._weakest_first[list_idx] = (
                self._targets[list_idx][order],
                self._strengths[list_idx][order],
            )
        neighbors, strengths = self._weakest_first[list_idx]
        gap = floor * (1 - 2 * TIE_MARGIN) - (
            self._bounds(lookup_terms)[-1] if lookup_terms else 0
        )
        extra_targets = neighbors[np.searchsorted(strengths, gap / weight) :]
        if 2 * len(extra_targets) > len(neighbors):
            return scan_terms, lookup_terms, NO_TARGETS
        return scan_terms[1:], [*lookup_terms, scan_terms[0]], extra_targets

    def gains(
        self,
        lookup_terms: list[ListTraversal],
        targets: np.ndarray,
        ceilings: dict[int, float] | None = None,
    ) -> np.ndarray:
        """Return the unscanned lists' contribution to each target's score, capping strengths at any ``ceilings``."""
        totals = np.zeros(len(targets))
        for list_idx, weight in lookup_terms:
            if list_idx not in self._sorted:
                order = np.argsort(self._targets[list_idx])
                self._sorted[list_idx] = (
                    self._targets[list_idx][order],
                    self._strengths[list_idx][order],
                )
            neighbors, strengths = self._sorted[list_idx]
            positions = np.minimum(
                np.searchsorted(neighbors, targets.astype(neighbors.dtype)),
                len(neighbors) - 1,
            )
            link_strengths = (
                np.minimum(strengths[positions], ceilings[list_idx])
                if ceilings
                else strengths[positions]
            )
            totals += np.where(
                neighbors[positions] == targets, weight * link_strengths, 0
            )
        return totals
