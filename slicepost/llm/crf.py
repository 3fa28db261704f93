"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

from typing import NamedTuple

import numpy as np

from slicepost.llm.arrays import counts_to_offsets, counts_to_segment_ids, concat_ranges


class ForwardBackwardResult(NamedTuple):
    """Scaled ``forward`` and ``backward`` messages for each position and label.

    ``evidence`` holds the emission potentials and ``moves`` the transition potentials.
    """

    evidence: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    moves: np.ndarray
    offsets: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the probability of each label at each position, given the whole sequence."""
        return _normalise_rows(self.forward * self.backward)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        positions = non_initial_positions(self.offsets)
        prev_forward = self.forward[positions - 1]
        weighted_backward = (self.evidence * self.backward)[positions]
        normalizers = (prev_forward @ self.moves * weighted_backward).sum(
            axis=1, keepdims=True
        )
        return prev_forward.T @ (weighted_backward / normalizers) * self.moves


def non_initial_positions(offsets: np.ndarray) -> np.ndarray:
    """Return all positions except the first of each sequence."""
    return concat_ranges(offsets[:-1] + 1, np.maximum(np.diff(offsets) - 1, 0))


def compute_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate label ``scores``, scaling each row so that its maximum is 1."""
    return np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float32)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> ForwardBackwardResult:
    """Run forward-backward on the sequences delimited by ``offsets``.

    ``emissions`` holds each position's potentials. Positions are packed in time-major order,
    longest sequence first, so that one matrix product advances all active sequences.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    pack_indices = offsets[
        longest_first[concat_ranges(0, batch_sizes)]
    ] + counts_to_segment_ids(batch_sizes)
    step_offsets = counts_to_offsets(batch_sizes).tolist()
    step_slices = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, start, stop in zip(
            step_offsets, step_offsets[1:], step_offsets[2:]
        )
    ]
    transition_potentials = np.exp(transitions - transitions.max(), dtype=np.float32)
    packed_emissions = emissions.take(pack_indices, axis=0)
    forward = packed_emissions.copy()
    backward = np.ones_like(packed_emissions)
    for prev, curr in step_slices:
        forward[curr] = _normalise_rows(
            forward[prev] @ transition_potentials * packed_emissions[curr]
        )
    for prev, curr in reversed(step_slices):
        backward[prev] = _normalise_rows(
            (packed_emissions[curr] * backward[curr]) @ transition_potentials.T
        )
    unpack_indices = np.empty_like(pack_indices)
    unpack_indices[pack_indices] = np.arange(len(pack_indices))
    return ForwardBackwardResult(
        emissions,
        forward.take(unpack_indices, 0),
        backward.take(unpack_indices, 0),
        transition_potentials,
        offsets,
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.einsum("ij->i", matrix)[:, None]
    return matrix
