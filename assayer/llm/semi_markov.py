"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed span features.

A token sequence is segmented into labelled entities of bounded length and single non-entity tokens.
A segmentation's score is the sum of its entities' feature weights, plus a transition weight for
each pair of directly adjacent entities. Non-entity tokens score 0.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np

N_FEATURES = 1 << 18

_get_score = itemgetter(0)


class Candidates(NamedTuple):
    """Candidate token spans (end exclusive), each with a row of feature indices."""

    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


class TrainingBatch(NamedTuple):
    """A mini-batch of short sequences for one gradient step.

    Candidate offsets are relative to the start of their `sequence`; `label` is -1 for negatives.
    """

    candidates: Candidates
    sequence: np.ndarray
    label: np.ndarray


@dataclass(frozen=True)
class SemiMarkovCRF:
    """Feature weights per label, and transition weights between labels of adjacent entities."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, candidates: Candidates) -> np.ndarray:
        """Return the score of each candidate for each label."""
        return sum(
            self.weights.take(column, axis=0) for column in candidates.features.T
        )

    def decode(self, blocks: Iterable[Candidates]) -> list[tuple[int, int, int]]:
        """Return (start, end, label) for each entity in the best (Viterbi) segmentation.

        Candidates in `blocks` must be sorted by start. An entity that scores below 0 even with the
        best transitions on both sides is worse than leaving its tokens unlabelled, so it is pruned
        before the dynamic programming step.
        """
        positive_transitions = self.transitions.clip(min=0)
        min_scores = -(
            positive_transitions.max(axis=0) + positive_transitions.max(axis=1)
        )
        transitions = self.transitions.tolist()
        # A path is (score, entity, backpointer). `best_path` is the best ending before `position`.
        best_path = (0.0, None, None)
        position = 0
        paths_by_end = defaultdict(list)
        for block in blocks:
            scores = self.scores(block)
            rows, labels = (scores > min_scores).nonzero()
            columns = (block.start[rows], block.end[rows], labels, scores[rows, labels])
            for start, end, label, score in zip(
                *(column.tolist() for column in columns)
            ):
                if start > position:
                    ended_paths = [
                        path
                        for e in list(paths_by_end)
                        if e < start
                        for path in paths_by_end.pop(e)
                    ]
                    best_path = max([best_path, *ended_paths], key=_get_score)
                    position = start
                predecessors = [
                    (p[0] + transitions[p[1][2]][label], p)
                    for p in paths_by_end.get(start, ())
                ]
                prefix_score, path = max(
                    [(best_path[0], best_path), *predecessors], key=_get_score
                )
                paths_by_end[end].append(
                    (prefix_score + score, (start, end, label), path)
                )
        path = max(
            [best_path, *(path for paths in paths_by_end.values() for path in paths)],
            key=_get_score,
        )
        entities = []
        while path[1]:
            entities.append(path[1])
            path = path[2]
        return entities[::-1]

    def marginals(self, batch: TrainingBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's probability for each label, and expected transition counts."""
        start, end, _ = batch.candidates
        n_sequences = batch.sequence.max() + 1
        n_tokens = end.max()
        max_length = (end - start).max()
        n_labels = len(self.transitions)
        exp_transitions = np.exp(self.transitions, dtype=float)
        exp_scores = np.exp(self.scores(batch.candidates), dtype=float)
        potentials = np.zeros((n_tokens, max_length, n_sequences, n_labels))
        potentials[start, end - start - 1, batch.sequence] = exp_scores

        # Forward (alpha) and backward (beta) sums for entities ending or starting at each boundary.
        alpha_end, alpha_start, beta_end, beta_start = np.zeros(
            (4, n_tokens + max_length, n_sequences, n_labels)
        )
        alpha_outside = np.ones((n_sequences, 1))
        for t in range(n_tokens):
            alpha_start[t] = alpha_outside + alpha_end[t] @ exp_transitions
            alpha_end[t + 1 : t + 1 + max_length] += alpha_start[t] * potentials[t]
            alpha_outside = alpha_outside + alpha_end[t].sum(axis=1, keepdims=True)
        total_mass = beta_end[n_tokens] = np.ones((n_sequences, 1))
        for t in reversed(range(n_tokens)):
            beta_start[t] = (potentials[t] * beta_end[t + 1 : t + 1 + max_length]).sum(
                axis=0
            )
            beta_end[t] = total_mass + beta_start[t] @ exp_transitions.T
            total_mass = total_mass + beta_start[t].sum(axis=1, keepdims=True)

        span_mass = (
            alpha_start[start, batch.sequence]
            * exp_scores
            * beta_end[end, batch.sequence]
        )
        pair_mass = (alpha_end / total_mass).reshape(
            -1, n_labels
        ).T @ beta_start.reshape(-1, n_labels)
        return span_mass / total_mass[batch.sequence], pair_mass * exp_transitions


def fit_crf(
    batches: Sequence[TrainingBatch],
    n_labels: int,
    n_epochs: int = 3,
    learning_rate: float = 0.5,
) -> SemiMarkovCRF:
    """Fit a CRF by maximising the conditional likelihood of the gold segmentations with AdaGrad."""
    weights = np.zeros((N_FEATURES, n_labels))
    transitions = np.zeros((n_labels, n_labels))
    model = SemiMarkovCRF(weights, transitions)
    weight_sq_grads = np.full_like(weights, 0.01)
    transition_sq_grads = np.full_like(transitions, 0.01)
    for batch in [batch for batch in batches if len(batch.label)] * n_epochs:
        errors, transition_errors = model.marginals(batch)
        gold_idx = (batch.label >= 0).nonzero()[0]
        errors[gold_idx, batch.label[gold_idx]] -= 1
        start, end, features = batch.candidates
        left, right = gold_idx[:-1], gold_idx[1:]
        is_adjacent = (end[left] == start[right]) & (
            batch.sequence[left] == batch.sequence[right]
        )
        np.subtract.at(
            transition_errors,
            (batch.label[left[is_adjacent]], batch.label[right[is_adjacent]]),
            1,
        )

        has_error = np.abs(errors).max(axis=1) > 1e-4
        active_features, inverse_idx = np.unique_inverse(features[has_error].ravel())
        feature_errors = errors[has_error].repeat(features.shape[1], axis=0)
        gradient = np.stack(
            [np.bincount(inverse_idx, column) for column in feature_errors.T], axis=1
        )
        weight_sq_grads[active_features] += gradient**2
        weights[active_features] -= (
            learning_rate * gradient / np.sqrt(weight_sq_grads[active_features])
        )
        transition_sq_grads += transition_errors**2
        transitions -= learning_rate * transition_errors / np.sqrt(transition_sq_grads)
    return SemiMarkovCRF(weights.astype(np.float32), transitions.astype(np.float32))
