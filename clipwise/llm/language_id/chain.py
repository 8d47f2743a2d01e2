"""Forward-backward algorithm over concatenated label sequences (Lafferty et al. 2001)."""

import math

import numpy as np


class ChainPosterior:
    """Posterior distribution over the labels of a batch of sequences.

    ``emissions`` has a score per label and position, ``transitions`` has a score per label and next
    label, and ``is_start`` marks the first position of each sequence.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ) -> None:
        self._potentials = np.exp(emissions - emissions.max(axis=0))
        self._moves = np.exp(transitions - transitions.max())
        self._opens = is_start
        self._forward = _compute_forward_messages(
            self._potentials, self._moves, is_start
        )
        is_end = np.roll(is_start, -1)
        self._backward = _compute_forward_messages(
            self._potentials[:, ::-1], self._moves.T, is_end[::-1]
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        beliefs = self._forward * self._potentials * self._backward
        return beliefs / beliefs.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        next_positions = np.flatnonzero(~self._opens)
        left = (self._forward * self._potentials)[:, next_positions - 1]
        right = (self._potentials * self._backward)[:, next_positions]
        normalizers = (self._moves.T @ left * right).sum(axis=0)
        return self._moves * (left @ (right / normalizers).T)


def _compute_forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position of each sequence, up to a scale factor.

    Positions are reshaped into lanes that are processed in parallel, so a long text takes no more
    steps than many short ones. Each lane starts from the preceding lane's final message in the
    previous pass. Iteration stops at convergence, which takes two or three passes because the
    influence of earlier positions decays quickly.
    """
    num_labels, num_positions = potentials.shape
    num_steps = math.isqrt(num_positions) // 2 + 1
    num_lanes = num_positions // num_steps + 1
    padding = num_lanes * num_steps - num_positions
    padded = np.pad(potentials, [(0, 0), (0, padding)], constant_values=1)
    lane_potentials = (
        padded.reshape(num_labels, num_lanes, num_steps).transpose(2, 0, 1).copy()
    )
    reset_mask = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    messages = np.zeros_like(lane_potentials)
    current = np.ones_like(lane_potentials[0])
    tolerance = 64 * np.finfo(lane_potentials.dtype).eps
    while True:
        for step in range(num_steps):
            np.copyto(current, 1, where=reset_mask[step])
            if (
                step % 8 == 0
                and (abs(current - messages[step]) <= tolerance * current).all()
            ):
                return messages.transpose(1, 2, 0).reshape(num_labels, -1)[
                    :, :num_positions
                ]
            messages[step] = current
            current *= lane_potentials[step]
            current = transitions.T @ (current / current.sum(axis=0))
        current = np.roll(current, 1, axis=1)
