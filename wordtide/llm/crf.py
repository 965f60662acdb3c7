"""A linear-chain conditional random field with forward-backward training and batched Viterbi decoding.

Sequences are concatenated into one array. Both algorithms iterate over timesteps and are vectorized
across sequences.
"""

from dataclasses import dataclass

import numpy as np

from wordtide.llm.arrays import lengths_to_offsets

_SEQUENCES_PER_BATCH = 32
_LEARNING_RATE = 0.4


@dataclass
class Crf:
    """CRF weights: ``emissions`` indexed by (feature, state) and ``transitions`` by (previous state, state).

    Every sequence has an implicit start state of 0.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores per token and state, given one row of feature IDs per template."""
        scores = self.emissions.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.emissions.take(template, axis=0)
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's state on the Viterbi path of its sequence."""
        scores = self.scores(features)
        steps = _indices_by_timestep(lengths)
        trellis: list[np.ndarray] = []
        for tokens in steps:
            if trellis:
                incoming_scores = (
                    trellis[-1][:, None, : len(tokens)] + self.transitions[:, :, None]
                ).max(axis=0)
            else:
                incoming_scores = self.transitions[0][:, None]
            trellis.append(np.ascontiguousarray(incoming_scores + scores[tokens].T))

        states = np.zeros(len(scores), np.intp)
        next_states = np.zeros(0, np.intp)
        for tokens, path_scores in zip(reversed(steps), reversed(trellis)):
            path_scores[:, : len(next_states)] += self.transitions[:, next_states]
            states[tokens] = next_states = path_scores.argmax(axis=0)
        return states

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token state marginals and expected transition counts."""
        scores = self.scores(features).astype(np.float64)
        steps = _indices_by_timestep(lengths)
        unary = np.exp(scores - scores.max(axis=1, keepdims=True))
        pairwise = np.exp(self.transitions.astype(np.float64))
        prev_forward = np.empty_like(unary)
        forward = np.empty_like(unary)
        normalizers = np.empty((len(unary), 1))
        for timestep, tokens in enumerate(steps):
            prev_forward[tokens] = (
                forward[tokens - 1] if timestep else np.eye(len(pairwise))[0]
            )
            unnormalized = prev_forward[tokens] @ pairwise * unary[tokens]
            normalizers[tokens] = unnormalized.sum(axis=1, keepdims=True)
            forward[tokens] = unnormalized / normalizers[tokens]

        backward = np.ones_like(unary)
        unary = unary / normalizers
        for tokens in reversed(steps[1:]):
            backward[tokens - 1] = (backward[tokens] * unary[tokens]) @ pairwise.T
        return forward * backward, pairwise * (prev_forward.T @ (backward * unary))


def train_crf(
    features: np.ndarray,
    states: np.ndarray,
    lengths: np.ndarray,
    feature_count: int,
    allowed: np.ndarray,
    epochs: int,
) -> Crf:
    """Fit a CRF by maximizing the likelihood of ``states`` with AdaGrad, using only ``allowed`` transitions."""
    emissions = np.zeros((feature_count, len(allowed)), np.float32)
    crf = Crf(emissions, np.where(allowed, 0, -np.inf).astype(np.float32))
    emission_sum_sq = np.full(emissions.shape, 0.1)
    transition_sum_sq = np.full(allowed.shape, 0.1)
    offsets = lengths_to_offsets(lengths)
    rng = np.random.default_rng(0)

    for _ in range(epochs):
        order = rng.permutation(len(lengths))
        for start in range(0, len(order), _SEQUENCES_PER_BATCH):
            batch = order[start : start + _SEQUENCES_PER_BATCH]
            tokens = np.concatenate(
                [np.arange(offsets[i], offsets[i + 1]) for i in batch]
            )
            score_grad, transition_grad = crf.expectations(
                features[:, tokens], lengths[batch]
            )
            prev_states = np.where(
                np.isin(tokens, offsets[batch]), 0, states[tokens - 1]
            )
            score_grad[np.arange(len(tokens)), states[tokens]] -= 1
            np.subtract.at(transition_grad, (prev_states, states[tokens]), 1)

            feature_ids, inverse = np.unique(
                features[:, tokens].ravel(), return_inverse=True
            )
            emission_grad = np.stack(
                [
                    np.bincount(inverse, np.tile(grad, len(features)))
                    for grad in score_grad.T
                ],
                axis=1,
            )
            emission_sum_sq[feature_ids] += emission_grad**2
            crf.emissions[feature_ids] -= (
                _LEARNING_RATE * emission_grad / np.sqrt(emission_sum_sq[feature_ids])
            )
            transition_sum_sq += transition_grad**2
            crf.transitions -= (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_sum_sq)
            )
    return crf


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return token indices per timestep, longest sequence first, so active sequences always form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + timestep for timestep, count in enumerate(active_counts)]
