"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging (Lafferty et al., 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfwise.llm.text_arrays import indices_within_groups

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class Crf:
    """Emission weights per feature and tag, and transition weights per tag pair.

    Every sequence is padded with an outside tag at both ends. Tokens from multiple sequences are concatenated:
    ``features`` holds one array of feature indices per template, and ``sequence_ids`` maps each token to its sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: list[np.ndarray]) -> np.ndarray:
        """Return the emission score of every tag for every token."""
        scores = self.weights.take(features[0], axis=0)
        for indices in features[1:]:
            scores += self.weights.take(indices, axis=0)
        return scores

    def decode(self, emissions: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return the most probable tags. Viterbi skips tokens that are provably tagged outside on the best path."""
        tags = np.full(len(sequence_ids), OUTSIDE, np.int8)
        candidates = np.flatnonzero(self._may_be_tagged(emissions))
        boundaries = (
            np.flatnonzero(
                (np.diff(candidates) > 1) | (np.diff(sequence_ids[candidates]) > 0)
            )
            + 1
        )
        for span in np.split(candidates, boundaries):
            tags[span] = self.viterbi(emissions[span])
        return tags

    def viterbi(self, emissions: np.ndarray) -> list[int]:
        """Return the highest-scoring tags for one sequence, breaking ties by lowest tag."""
        incoming_transitions = self.transitions.T.tolist()
        best_scores, backpointers = [0.0, -np.inf, -np.inf], []
        for token_scores in [*emissions.tolist(), [0.0] * len(TAGS)]:
            path_scores = [
                [score + transition for score, transition in zip(best_scores, incoming)]
                for incoming in incoming_transitions
            ]
            backpointers.append([scores.index(max(scores)) for scores in path_scores])
            best_scores = [
                max(scores) + emission
                for scores, emission in zip(path_scores, token_scores)
            ]
        path = [OUTSIDE]
        for previous_tags in reversed(backpointers[1:]):
            path.append(previous_tags[path[-1]])
        return path[:0:-1]

    def _may_be_tagged(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask of tokens in any span that could score higher as begin/inside tags than as outside tags."""
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_inner_gain = relative_transitions[BEGIN:, BEGIN:].max()
        max_boundary_gain = (
            relative_transitions[OUTSIDE, BEGIN:].max()
            + relative_transitions[BEGIN:, OUTSIDE].max()
            - max_inner_gain
        )
        gains = (
            np.maximum(emissions[:, BEGIN], emissions[:, INSIDE])
            - emissions[:, OUTSIDE]
            + max_inner_gain
        )
        prefix_sums = np.r_[0, np.cumsum(gains, dtype=np.float64)]
        max_span_gain = (
            np.maximum.accumulate(prefix_sums[::-1])[::-1][1:]
            - np.minimum.accumulate(prefix_sums)[:-1]
        )
        return max_span_gain + max_boundary_gain > -1e-3

    def loss_and_gradients(
        self, features: list[np.ndarray], sequence_ids: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood of ``tags`` and its emission and transition gradients by forward-backward."""
        lengths = np.bincount(sequence_ids)
        positions = indices_within_groups(lengths) + 1
        emissions = self.emissions(features)
        emissions -= emissions.max(axis=1, keepdims=True)
        # Pad sequences to equal length with forced outside tags, which cancel out of the likelihood.
        padded_tags = np.full((lengths.max() + 2, len(lengths)), OUTSIDE)
        potentials = np.eye(len(TAGS))[padded_tags]
        padded_tags[positions, sequence_ids], potentials[positions, sequence_ids] = (
            tags,
            np.exp(emissions),
        )

        exp_transitions = np.exp(self.transitions)
        forward = potentials.copy()
        scales = np.ones((*padded_tags.shape, 1))
        for position in range(1, len(padded_tags)):
            unnormalized = (
                forward[position - 1] @ exp_transitions * potentials[position]
            )
            scales[position] = unnormalized @ np.ones((len(TAGS), 1))
            forward[position] = unnormalized / scales[position]
        backward = np.ones_like(forward)
        expected_counts = np.zeros_like(exp_transitions)
        for position in range(len(padded_tags) - 1, 0, -1):
            message = backward[position] * potentials[position] / scales[position]
            backward[position - 1] = message @ exp_transitions.T
            expected_counts += forward[position - 1].T @ message * exp_transitions

        observed_counts = np.bincount(
            (padded_tags[:-1] * len(TAGS) + padded_tags[1:]).ravel(),
            minlength=exp_transitions.size,
        ).reshape(exp_transitions.shape)
        errors = (
            forward[positions, sequence_ids] * backward[positions, sequence_ids]
            - np.eye(len(TAGS))[tags]
        ).T.copy()
        tag_gradients = [
            sum(np.bincount(indices, error, len(self.weights)) for indices in features)
            for error in errors
        ]
        loss = (
            np.log(scales).sum()
            - emissions[np.arange(len(tags)), tags].sum()
            - (observed_counts * self.transitions).sum()
        )
        return loss, np.column_stack(tag_gradients), expected_counts - observed_counts


def fit_crf(
    features: list[np.ndarray],
    sequence_ids: np.ndarray,
    tags: np.ndarray,
    num_features: int,
    *,
    steps: int = 60,
    l2: float = 0.1,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized likelihood using full-batch AdaGrad with momentum."""
    model = Crf(np.zeros((num_features, len(TAGS))), np.zeros((len(TAGS), len(TAGS))))
    optimizer_state = [
        (params, np.zeros_like(params), np.ones_like(params))
        for params in (model.weights, model.transitions)
    ]
    for _ in range(steps):
        _, *gradients = model.loss_and_gradients(features, sequence_ids, tags)
        for (params, velocity, squared_grad_sum), gradient in zip(
            optimizer_state, gradients
        ):
            gradient += l2 * params
            squared_grad_sum += gradient**2
            velocity[:] = 0.85 * velocity - 0.5 * gradient / np.sqrt(squared_grad_sum)
            params += velocity
    return Crf(model.weights.astype(np.float32), model.transitions)
