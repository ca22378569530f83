"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The model labels whole segments of a token sequence. The score of a labelling is the sum of each
entity's feature weights under its label, plus a transition weight for each pair of consecutive
labels. Label 0 marks single tokens outside any entity, and also serves as the start state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LOG_ZERO = -1e9

Segment = tuple[int, int]


class Lattice(NamedTuple):
    """Candidate segments (start, end) over `size` tokens, each with the same number of features."""

    size: int
    candidates: Mapping[Segment, Sequence[str]]


Example = tuple[Lattice, Mapping[Segment, int]]


def _logsumexp(scores: np.ndarray, axis: int) -> np.ndarray:
    max_score = scores.max(axis, keepdims=True)
    return np.log(np.exp(scores - max_score).sum(axis)) + max_score.squeeze(axis)


@dataclass
class SemiCrf:
    """A semi-Markov CRF. `weights` has one row per feature, plus a zero row 0 for unknown ones."""

    max_length: int
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @staticmethod
    def fit(
        examples: Sequence[Example],
        n_labels: int,
        max_length: int,
        epochs: int = 6,
        batch_size: int = 48,
    ) -> SemiCrf:
        """Train with AdaGrad, maximising the L2-regularised log-likelihood of the examples."""
        names = set().union(
            *(feats for x, _ in examples for feats in x.candidates.values())
        )
        features = {name: index for index, name in enumerate(sorted(names), 1)}
        shapes = (len(features) + 1, n_labels), (n_labels, n_labels)
        parameters = [np.zeros(shape) for shape in shapes]
        model = SemiCrf(max_length, features, *parameters)
        grad_sq_sums = [np.full(shape, 0.01) for shape in shapes]
        for _ in range(epochs):
            for start in range(0, len(examples), batch_size):
                grads = model.gradient(examples[start : start + batch_size])
                for param, grad, grad_sq_sum in zip(parameters, grads, grad_sq_sums):
                    grad -= 0.001 * param
                    grad_sq_sum += grad**2
                    param += 0.5 * grad / np.sqrt(grad_sq_sum)
        return model

    def decode(self, lattice: Lattice) -> dict[Segment, int]:
        """Return the entities on the Viterbi path, choosing boundaries and labels jointly."""
        scores = self._scores([lattice])[0][0]
        labels = np.arange(len(self.transitions))
        # Best score of each token prefix, including the transition into each next label.
        incoming = np.tile(self.transitions[0], (lattice.size + 1, 1))
        lengths, backpointers = np.zeros((2, lattice.size + 1, len(labels)), int)
        best_scores = np.zeros(len(labels))
        for end in range(1, lattice.size + 1):
            lookback = min(end, self.max_length)
            path_scores = incoming[end - lookback : end][::-1] + scores[end, :lookback]
            lengths[end], best_scores = path_scores.argmax(0) + 1, path_scores.max(0)
            next_scores = best_scores[:, None] + self.transitions
            backpointers[end], incoming[end] = next_scores.argmax(0), next_scores.max(0)
        entities = {}
        end = lattice.size
        label = int(best_scores.argmax())
        while end:
            start = end - int(lengths[end, label])
            if label:
                entities[start, end] = label
            end = start
            label = int(backpointers[start, label])
        return entities

    def gradient(self, examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and the transitions.

        Each gradient is the observed counts minus the expected counts.
        """
        lattices = [lattice for lattice, _ in examples]
        scores, indices, feature_ids = self._scores(lattices)
        segment_counts, transition_counts = self._expected(
            scores, np.array([lattice.size for lattice in lattices])
        )
        for i, (lattice, entities) in enumerate(examples):
            end_by_start = {start: end for start, end in entities}
            start, prev_label = 0, 0
            while start < lattice.size:
                end = end_by_start.get(start, start + 1)
                label = entities.get((start, end), 0)
                segment_counts[i, end, end - start - 1, label] -= 1
                transition_counts[prev_label, label] -= 1
                start, prev_label = end, label
        weight_grad = np.zeros_like(self.weights)
        for label in range(1, len(self.transitions)):
            residuals = np.repeat(
                segment_counts[(*indices, label)], feature_ids.shape[1]
            )
            weight_grad[:, label] = -np.bincount(
                feature_ids.ravel(), residuals, len(weight_grad)
            )
        return weight_grad, -transition_counts

    def _scores(
        self, lattices: Sequence[Lattice]
    ) -> tuple[np.ndarray, tuple, np.ndarray]:
        """Return the segment scores, the candidates' indices into them, and their feature ids.

        Scores are indexed by (lattice, end, length - 1, label).
        """
        indices, feature_ids = [], []
        for i, lattice in enumerate(lattices):
            for (start, end), names in lattice.candidates.items():
                indices.append((i, end, end - start - 1))
                feature_ids.append([self.features.get(name, 0) for name in names])
        indices = tuple(np.array(indices, int).reshape(-1, 3).T)
        feature_ids = (
            np.array(feature_ids, int) if feature_ids else np.empty((0, 0), int)
        )
        size = max(lattice.size for lattice in lattices) + 1
        scores = np.full(
            (len(lattices), size, self.max_length, len(self.transitions)), _LOG_ZERO
        )
        scores[indices] = self.weights[feature_ids].sum(axis=1)
        scores[..., 0] = _LOG_ZERO
        for i, lattice in enumerate(lattices):
            scores[i, 1 : lattice.size + 1, 0, 0] = 0
        return scores, indices, feature_ids

    def _expected(
        self, scores: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts with forward-backward."""
        batch_size, n_positions, _, n_labels = scores.shape
        forward, incoming, backward, outgoing = np.full(
            (4, batch_size, n_positions, n_labels), _LOG_ZERO
        )
        forward[:, 0, 0], incoming[:, 0] = 0, self.transitions[0]
        segment_forward = np.full_like(scores, _LOG_ZERO)
        for end in range(1, n_positions):
            lookback = min(end, self.max_length)
            prefix_scores = incoming[:, end - lookback : end][:, ::-1]
            segment_forward[:, end, :lookback] = (
                prefix_scores + scores[:, end, :lookback]
            )
            forward[:, end] = _logsumexp(segment_forward[:, end], 1)
            incoming[:, end] = _logsumexp(
                forward[:, end, :, None] + self.transitions, 1
            )
        log_z = _logsumexp(forward[np.arange(batch_size), sizes], 1)
        for start in reversed(range(n_positions)):
            length_idx = np.arange(min(self.max_length, n_positions - 1 - start))
            if len(length_idx):
                ends = start + 1 + length_idx
                outgoing[:, start] = _logsumexp(
                    scores[:, ends, length_idx] + backward[:, ends], 1
                )
                backward[:, start] = _logsumexp(
                    self.transitions + outgoing[:, start, None], 2
                )
            backward[sizes == start, start] = -log_z[sizes == start, None]
        transition_counts = np.exp(
            forward[..., None] + self.transitions + outgoing[:, :, None]
        ).sum((0, 1))
        return np.exp(segment_forward + backward[:, :, None]), transition_counts
