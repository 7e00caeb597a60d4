"""A linear-chain conditional random field (CRF) over binary features, for batches of sequences.

The sequences in a batch are concatenated, and `starts` is true at the first position of each. See
Lafferty, McCallum and Pereira, "Conditional random fields" (2001).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Performance tuning only: the chunk size in labels times positions, and the algorithm threshold.
_CELLS_AT_ONCE = 1 << 21
_FEW_LABELS = 12


@dataclass(frozen=True)
class Sequences:
    """A batch where position `p` holds item `item_at[p]` and item `items[i]` has `features[i]`.

    A repeated item, such as a common word, has its features stored and scored only once.
    """

    starts: np.ndarray
    item_at: np.ndarray
    items: np.ndarray
    features: np.ndarray

    def parts(self, n_labels: int) -> Iterator[tuple[slice, Sequences]]:
        """Yield (positions, chunk) pairs of whole sequences, each small enough to label at once."""
        start_offsets = np.flatnonzero(self.starts)
        boundaries = start_offsets[
            np.diff(start_offsets * n_labels // _CELLS_AT_ONCE, prepend=-1) > 0
        ]
        if len(boundaries) < 2:
            yield slice(None), self
            return
        for positions in map(slice, boundaries, [*boundaries[1:], None]):
            unique_items, item_at = np.unique(
                self.item_at[positions], return_inverse=True
            )
            in_chunk = np.isin(self.items, unique_items)
            items = unique_items.searchsorted(self.items[in_chunk])
            yield positions, Sequences(
                self.starts[positions], item_at, items, self.features[in_chunk]
            )


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with log-space `weights[label, feature]` and `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        data: Sequences,
        labels: np.ndarray,
        shape: tuple[int, int],
        *,
        penalty: float = 1.0,
        iterations: int = 40,
    ) -> ChainCrf:
        """Maximise the log likelihood of `labels` with an L2 `penalty`, using Rprop.

        `shape` is (number of labels, number of features). Unseen features keep a weight of zero.
        """
        n_labels = shape[0]
        seen_features = np.unique(data.features)
        chunks = []
        for positions, chunk in data.parts(n_labels):
            feature_ids, features = np.unique(chunk.features, return_inverse=True)
            chunk = Sequences(chunk.starts, chunk.item_at, chunk.items, features)
            chunks.append(
                (chunk, labels[positions], seen_features.searchsorted(feature_ids))
            )
        params = np.zeros((n_labels, n_labels + len(seen_features)))
        model = cls(weights=params[:, n_labels:], transitions=params[:, :n_labels])
        step_sizes = np.full(params.shape, 0.05)
        prev_direction = np.zeros(params.shape)
        for _ in range(iterations if len(labels) else 0):
            gradient = -penalty * params
            for chunk, chunk_labels, feature_ids in chunks:
                submodel = cls(
                    model.weights.take(feature_ids, axis=1), model.transitions
                )
                gradient[
                    :, np.r_[:n_labels, n_labels + feature_ids]
                ] += submodel._gradient(chunk, chunk_labels)
            direction = np.sign(gradient, out=gradient)
            agreement = direction * prev_direction
            step_sizes = np.minimum(
                step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
            )
            prev_direction = np.where(agreement < 0, 0, direction)
            params += step_sizes * prev_direction
        weights = np.zeros(shape, np.float32)
        weights[:, seen_features] = model.weights
        return cls(weights, model.transitions.copy())

    def posteriors(self, data: Sequences) -> np.ndarray:
        """Compute marginal probabilities by [label, position] using forward-backward."""
        marginals = np.empty((len(self.transitions), len(data.starts)))
        for positions, chunk in data.parts(len(marginals)):
            forward, local, backward = self._messages(chunk)
            marginals[:, positions] = _normalise(forward * local * backward)
        return marginals

    def best_labels(self, data: Sequences) -> np.ndarray:
        """Return the most probable labelling of each sequence using Viterbi decoding."""
        best_scores = self._scores(data)
        backpointers = np.zeros(best_scores.shape, np.int64)
        has_next = np.append(~data.starts[1:], False)
        steps = [np.flatnonzero(data.starts)]
        while len(positions := steps[-1][has_next[steps[-1]]]):
            path_scores = best_scores[:, None, positions] + self.transitions[:, :, None]
            backpointers[:, positions + 1] = path_scores.argmax(axis=0)
            best_scores[:, positions + 1] += path_scores.max(axis=0)
            steps.append(positions + 1)
        labels = best_scores.argmax(axis=0)
        for positions in reversed(steps[1:]):
            labels[positions - 1] = backpointers[labels[positions], positions]
        return labels

    def _scores(self, data: Sequences) -> np.ndarray:
        n_items = data.item_at.max(initial=-1) + 1
        item_scores = [
            np.bincount(data.items, row[data.features], n_items) for row in self.weights
        ]
        return np.array(item_scores, float).take(data.item_at, axis=1)

    def _messages(self, data: Sequences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the forward messages, local potentials and backward messages."""
        scores = self._scores(data)
        local = np.exp(scores - scores.max(axis=0))
        transition_potentials = np.exp(self.transitions)
        ends = np.roll(data.starts, -1)
        propagate = (
            _propagate_messages
            if len(transition_potentials) <= _FEW_LABELS
            else _propagate_messages_stepwise
        )
        backward = propagate(local[:, ::-1], ends[::-1], transition_potentials.T)[
            :, ::-1
        ]
        return propagate(local, data.starts, transition_potentials), local, backward

    def _gradient(self, data: Sequences, labels: np.ndarray) -> np.ndarray:
        """Return observed minus expected counts, with transition columns before feature columns."""
        forward, local, backward = self._messages(data)
        one_hot = np.eye(len(self.transitions))[:, labels]
        residuals = one_hot - _normalise(forward * local * backward)
        n_items = data.items.max() + 1
        n_features = self.weights.shape[1]
        item_residuals = (np.bincount(data.item_at, row, n_items) for row in residuals)
        feature_grad = [
            np.bincount(data.features, row[data.items], n_features)
            for row in item_residuals
        ]

        non_starts = np.flatnonzero(~data.starts)
        transition_potentials = np.exp(self.transitions)
        left = (forward * local)[:, non_starts - 1]
        right = (local * backward)[:, non_starts]
        left /= (left * (transition_potentials @ right)).sum(axis=0)
        transition_grad = one_hot[:, non_starts - 1] @ one_hot[
            :, non_starts
        ].T - transition_potentials * (left @ right.T)
        return np.hstack([transition_grad, feature_grad])


def sequence_starts(lengths: np.ndarray) -> np.ndarray:
    """Build the `starts` mask from sequence lengths, which may be zero."""
    starts = np.zeros(np.sum(lengths, dtype=np.int64) + 1, bool)
    starts[np.cumsum(lengths, dtype=np.int64) - np.asarray(lengths, np.int64)] = True
    return starts[:-1]


def _propagate_messages(
    local: np.ndarray, starts: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Compute forward messages from the `local` potentials and the transition potentials `moves`.

    A Python loop over every position would be too slow, so the work is vectorised across blocks of
    positions: one pass computes each block's transfer matrix, and a second propagates the messages.
    The result is exact, and the cost per position is cubic in the number of labels.
    """
    n_labels, n_positions = local.shape
    block_size = math.isqrt(n_positions) // 2 + 1
    n_blocks = n_positions // block_size + 1
    padding = n_blocks * block_size - n_positions
    local = np.pad(local, ((0, 0), (0, padding)), constant_values=1)
    local = np.ascontiguousarray(
        local.reshape(n_labels, n_blocks, block_size).transpose(2, 0, 1)
    )
    ends = np.pad(starts, (0, padding + 1))[1:].reshape(n_blocks, block_size).T

    def advance(messages: np.ndarray, step: int) -> np.ndarray:
        weighted = messages * local[step]
        outgoing = moves.T @ weighted
        reset_blocks = np.flatnonzero(ends[step])
        outgoing[:, :, reset_blocks] = weighted[:, :, reset_blocks].sum(
            axis=1, keepdims=True
        )
        return outgoing * (1 / outgoing.sum(axis=(0, 1)))

    transfer_matrices = np.repeat(np.eye(n_labels)[:, :, None], n_blocks, axis=2)
    for step in range(block_size):
        transfer_matrices = advance(transfer_matrices, step)
    messages = np.ones((block_size, 1, n_labels, n_blocks))
    incoming = messages[0, 0]
    for block in range(1, n_blocks):
        incoming[:, block] = _normalise(
            incoming[:, block - 1] @ transfer_matrices[:, :, block - 1]
        )
    for step in range(1, block_size):
        messages[step] = advance(messages[step - 1], step - 1)
    return messages[:, 0].transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]


def _propagate_messages_stepwise(
    local: np.ndarray, starts: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Like `_propagate_messages`, but vectorised across sequences: more steps, no cubic cost."""
    local = np.ascontiguousarray(local.T)
    messages = np.ones(local.shape)
    has_next = np.append(~starts[1:], False)
    positions = np.flatnonzero(starts)
    while len(positions := positions[has_next[positions]]):
        outgoing = (messages[positions] * local[positions]) @ moves
        positions = positions + 1
        messages[positions] = outgoing / outgoing.sum(axis=1, keepdims=True)
    return messages.T


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)
