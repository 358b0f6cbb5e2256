"""Least-squares solvers for one half-iteration of implicit-feedback ALS."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PAIRS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ImplicitAlsObjective:
    """Weighted least-squares objective for implicit feedback.

    Unobserved pairs have target 0 and weight 1; purchases have target 1 and weight ``1 + alpha * confidence``.
    ``gram`` is Y'Y over all fixed-side factors Y. An id's L2 penalty is ``regularization`` times its interaction count.
    """

    gram: np.ndarray
    alpha: float
    regularization: float

    def terms(self, factors: np.ndarray, confidence: np.ndarray) -> np.ndarray:
        """Return partial normal equations for some of an id's interactions. The last column is the right-hand side."""
        extra_weight = self.alpha * confidence
        sums = factors.T @ np.column_stack(
            [factors * extra_weight[:, None], 1 + extra_weight]
        )
        return sums + self.regularization * len(factors) * np.eye(*sums.shape)

    def solve(self, terms: np.ndarray) -> np.ndarray:
        """Solve for one id's factors, given the :meth:`terms` summed over all its interactions."""
        augmented = terms.reshape(len(self.gram), -1)
        return np.linalg.solve(self.gram + augmented[:, :-1], augmented[:, -1])

    def solve_each(
        self,
        factors: np.ndarray,
        rows: np.ndarray,
        confidence: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Solve for many ids. Each id's interactions are contiguous, and interaction i uses ``factors[rows[i]]``.

        Most ids have far fewer interactions than latent factors. In the eigenbasis of ``gram`` their system is diagonal
        plus a rank-one update per interaction, so the Woodbury identity reduces it to one equation per interaction.
        """
        eigvals, eigvecs = np.linalg.eigh(self.gram)
        rotated = factors @ eigvecs
        solutions = np.empty((len(starts), len(eigvecs)))
        for n in np.unique(counts):
            ids = np.flatnonzero(counts == n)
            if n >= len(eigvecs) or not self.regularization:
                spans = [slice(start, start + n) for start in starts[ids]]
                solutions[ids] = [
                    self.solve(self.terms(factors[rows[span]], confidence[span]))
                    for span in spans
                ]
                continue
            for batch_ids in np.array_split(ids, 1 + len(ids) * n // PAIRS_PER_BATCH):
                pair_idx = starts[batch_ids, None] + np.arange(n)
                batch_factors = rotated[rows[pair_idx]]
                extra_weight = self.alpha * confidence[pair_idx][..., None]
                scaled = (batch_factors / (eigvals + self.regularization * n)).mT
                dual_coefs = np.linalg.solve(
                    np.eye(n) + extra_weight * (batch_factors @ scaled),
                    1 + extra_weight,
                )
                solutions[batch_ids] = (scaled @ dual_coefs)[..., 0] @ eigvecs.T
        return solutions
