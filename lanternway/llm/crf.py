"""A linear-chain conditional random field (Lafferty et al., 2001) over a window of token types.

The input is a single stream of integer token types, with each sequence padded on both sides by
`WINDOW_SIZE` boundary tokens. Each type maps to a few features, which it shares with similar types.
Label 0 means "outside" and is always assigned to boundary tokens.
"""

from dataclasses import dataclass

import numpy as np

WINDOW_SIZE = 4
BOUNDARY_TYPE = 0
OUTSIDE_LABEL = 0
IMPOSSIBLE_SCORE = -1e4
# Initial weight for label transitions that never occur in the training data.
UNSEEN_TRANSITION_SCORE = -30.0


@dataclass(frozen=True)
class Crf:
    """CRF log weights: `emissions[offset, type, label]` and `transitions[previous label, label]`."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, stream: np.ndarray) -> np.ndarray:
        """Return each label's emission score over each token's window, relative to "outside"."""
        padded = np.pad(stream, WINDOW_SIZE, constant_values=BOUNDARY_TYPE)
        relative_emissions = (self.emissions - self.emissions[:, :, :1]).astype(
            np.float32
        )
        relative_emissions[WINDOW_SIZE, BOUNDARY_TYPE, 1:] = IMPOSSIBLE_SCORE
        scores = np.zeros((len(stream), len(self.transitions)), np.float32)
        for offset, table in enumerate(relative_emissions):
            scores += table.take(padded[offset : offset + len(stream)], axis=0)
        return scores

    def decode(self, stream: np.ndarray) -> np.ndarray:
        """Return the most probable label sequence.

        Tokens that are provably "outside" split the stream into independent spans. The spans are
        bucketed by length, and each bucket is Viterbi-decoded as one batch.
        """
        scores = self.scores(stream)
        is_candidate = self._may_be_inside(scores) & (stream != BOUNDARY_TYPE)
        span_bounds = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        starts = span_bounds[::2]
        lengths = span_bounds[1::2] - span_bounds[::2]
        labels = np.full(len(stream), OUTSIDE_LABEL, np.int8)
        length_buckets = np.frexp(lengths)[1]
        for bucket in np.unique(length_buckets):
            in_bucket = length_buckets == bucket
            steps = np.arange(lengths[in_bucket].max())[:, None]
            mask = steps < lengths[in_bucket]
            positions = np.where(mask, starts[in_bucket] + steps, 0)
            batch = scores[positions]
            batch[~mask, 1:] = IMPOSSIBLE_SCORE
            labels[positions[mask]] = viterbi(batch, self.transitions)[mask]
        return labels

    def _may_be_inside(self, scores: np.ndarray) -> np.ndarray:
        """Return False for tokens where even the best labelled span scores below "outside"."""
        relative_transitions = (
            self.transitions - self.transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
        )
        max_incoming = relative_transitions[:, 1:].max(axis=0)
        entry_exit_bound = (
            relative_transitions[OUTSIDE_LABEL, 1:] - max_incoming
        ).max() + relative_transitions[1:, OUTSIDE_LABEL].max()
        gain = np.full(len(scores), -np.inf)
        for label, transition_score in enumerate(max_incoming, start=1):
            np.maximum(gain, scores[:, label] + transition_score, out=gain)
        prefix_sums = np.concatenate([[0], np.cumsum(gain)])
        max_span_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return max_span_gain + entry_exit_bound > -1e-3


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best label path for each chain in `scores[step, chain, label]`.

    Each chain is assumed to be preceded and followed by the "outside" label.
    """
    n_steps, n_chains, _ = scores.shape
    trellis = np.empty(scores.shape)
    trellis[0] = transitions[OUTSIDE_LABEL] + scores[0]
    for step in range(1, n_steps):
        trellis[step] = (trellis[step - 1, :, :, None] + transitions).max(
            axis=1
        ) + scores[step]
    path = np.empty((n_steps, n_chains), np.int8)
    next_labels = np.full(n_chains, OUTSIDE_LABEL)
    for step in reversed(range(n_steps)):
        next_labels = path[step] = (trellis[step] + transitions.T[next_labels]).argmax(
            axis=1
        )
    return path


def fit_crf(
    sequences: list[tuple[np.ndarray, np.ndarray]],
    features: np.ndarray,
    n_labels: int,
    *,
    epochs: int = 6,
    batch_size: int = 64,
    learning_rate: float = 0.35,
    l2_penalty: float = 0.05,
    seed: int = 0,
) -> Crf:
    """Maximize the L2-regularized likelihood of `(types, labels)` sequences with AdaGrad.

    `features[type, feature]` is 1 where a type has a feature.
    """
    weights = np.zeros((2 * WINDOW_SIZE + 1, features.shape[1], n_labels))
    transitions = np.full((n_labels, n_labels), UNSEEN_TRANSITION_SCORE)
    np.fill_diagonal(transitions, 0)
    for _, labels in sequences:
        transitions[np.r_[OUTSIDE_LABEL, labels], np.r_[labels, OUTSIDE_LABEL]] = 0
    accumulators = [np.full(weights.shape, 0.01), np.full(transitions.shape, 0.01)]
    by_length = sorted(
        (pair for pair in sequences if len(pair[0])), key=lambda pair: len(pair[0])
    )
    batches = [
        _pad_sequences(by_length[i : i + batch_size])
        for i in range(0, len(by_length), batch_size)
    ]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch_idx in rng.permutation(len(batches)):
            types, labels = batches[batch_idx]
            gradients = _compute_gradients(
                types, labels, features, weights, transitions
            )
            for params, gradient, accumulator in zip(
                (weights, transitions), gradients, accumulators
            ):
                gradient += l2_penalty / len(batches) * params
                accumulator += gradient**2
                params -= learning_rate * gradient / np.sqrt(accumulator)
            # Clip to the outside-to-outside weight, or any sufficiently long span could be tagged.
            np.minimum(
                transitions, transitions[OUTSIDE_LABEL, OUTSIDE_LABEL], out=transitions
            )
    return Crf(features @ weights, transitions)


def _pad_sequences(
    sequences: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return types and labels as `[step, chain]` arrays, padded at both ends with boundaries."""
    n_steps = max(len(types) for types, _ in sequences) + 2
    padded = np.zeros((2, n_steps, len(sequences)), np.intp)
    for chain, pair in enumerate(sequences):
        padded[:, 1 : 1 + len(pair[0]), chain] = pair
    return np.pad(padded[0], [(WINDOW_SIZE, WINDOW_SIZE), (0, 0)]), padded[1]


def _compute_gradients(
    types: np.ndarray,
    labels: np.ndarray,
    features: np.ndarray,
    weights: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed feature and transition counts using forward-backward."""
    n_steps, n_labels = len(labels), len(transitions)
    unique_types, type_indices = np.unique(types, return_inverse=True)
    windows = [
        type_indices[offset : offset + n_steps] for offset in range(len(weights))
    ]
    scores = sum(
        table[window]
        for table, window in zip(features[unique_types] @ weights, windows)
    )
    scores[types[WINDOW_SIZE:-WINDOW_SIZE] == BOUNDARY_TYPE, 1:] = IMPOSSIBLE_SCORE
    exp_scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)

    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    for step in range(1, n_steps):
        forward[step] *= forward[step - 1] @ exp_transitions
        forward[step] /= forward[step].sum(axis=1, keepdims=True)
        backward[-1 - step] = (backward[-step] * exp_scores[-step]) @ exp_transitions.T
        backward[-1 - step] /= backward[-1 - step].sum(axis=1, keepdims=True)

    observed = np.eye(n_labels)[labels]
    marginals = forward * backward
    residuals = marginals / marginals.sum(axis=2, keepdims=True) - observed
    flat_indices = (
        window[:, :, None] * n_labels + np.arange(n_labels) for window in windows
    )
    type_gradients = [
        np.bincount(idx.ravel(), residuals.ravel(), len(unique_types) * n_labels)
        for idx in flat_indices
    ]
    next_backward = (backward * exp_scores)[1:]
    next_backward /= (forward[:-1] @ exp_transitions * next_backward).sum(
        axis=2, keepdims=True
    )
    sum_axes = ([0, 1], [0, 1])
    return (
        features[unique_types].T
        @ np.reshape(type_gradients, (len(weights), len(unique_types), n_labels)),
        exp_transitions * np.tensordot(forward[:-1], next_backward, sum_axes)
        - np.tensordot(observed[:-1], observed[1:], sum_axes),
    )
