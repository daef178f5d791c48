"""Scaled forward and backward recursions over many state sequences at once.

Sequences lie one after the other in a flat array of state weights.  Each step of
the recursion handles one position of all sequences that are still running, longest
first.  The recursions work on columns laid out step by step, a row per state, so a step is a
small matrix product over one run of columns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Layout:
    """Positions of the sequences; ``running[t]`` of them are longer than ``t``.

    ``order`` lists the positions step by step.
    """

    starts: np.ndarray
    lengths: np.ndarray

    def __post_init__(self):
        order = np.argsort(-self.lengths, kind="stable")
        order = order[self.lengths[order] > 0]
        longest = int(self.lengths.max(initial=0))
        ends = np.bincount(self.lengths[order], minlength=longest + 1)
        self.running = (len(order) - np.cumsum(ends))[:longest]
        self.steps = np.concatenate([[0], np.cumsum(self.running)])
        place = np.arange(self.steps[-1]) - np.repeat(self.steps[:-1], self.running)
        self.order = self.starts[order][place] + np.repeat(np.arange(longest), self.running)


def layout(lengths: np.ndarray) -> Layout:
    lengths = np.asarray(lengths, dtype=np.int64)
    return Layout(np.cumsum(lengths) - lengths, lengths)


def forward_steps(weights: np.ndarray, seqs: Layout, start: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`forward`, with positions as columns in the layout's ``order``."""
    alpha, scale = np.empty_like(weights), np.empty(weights.shape[1])
    onward = move.T.copy()
    before = None
    for a, b in zip(seqs.steps[:-1].tolist(), seqs.steps[1:].tolist()):
        now = weights[:, a:b] * (start[:, None] if before is None else onward @ before[:, :b - a])
        now /= np.add.reduce(now, 0, out=scale[a:b])
        alpha[:, a:b] = before = now
    return alpha, scale


def backward_steps(weights: np.ndarray, seqs: Layout, move: np.ndarray, alpha: np.ndarray,
                   scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`backward`, with positions as columns in the layout's ``order``."""
    marginal, moves = alpha.copy(), np.zeros_like(move)
    weights = weights / scale
    ahead = None
    for a, b in zip(seqs.steps[-2::-1].tolist(), seqs.steps[:0:-1].tolist()):
        after = weights[:, a:b]
        if ahead is not None:
            going_on = ahead.shape[1]
            moves += alpha[:, a:a + going_on] @ ahead.T
            beta = move @ ahead
            marginal[:, a:a + going_on] *= beta
            after[:, :going_on] *= beta
        ahead = after
    return marginal, moves * move


def forward(weights: np.ndarray, seqs: Layout, start: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State distribution after each position, and the factor by which it was scaled.

    The logarithms of a sequence's factors add up to the logarithm of its total weight.
    """
    alpha, scale = np.empty_like(weights), np.empty(len(weights))
    found = forward_steps(weights.T[:, seqs.order], seqs, start, move)
    alpha[seqs.order], scale[seqs.order] = found[0].T, found[1]
    return alpha, scale


def backward(weights: np.ndarray, seqs: Layout, move: np.ndarray, alpha: np.ndarray,
             scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal of each state at each position, and the expected moves between states."""
    marginal = np.empty_like(alpha)
    found, moves = backward_steps(weights.T[:, seqs.order], seqs, move, alpha.T[:, seqs.order], scale[seqs.order])
    marginal[seqs.order] = found.T
    return marginal, moves


def per_sequence(values: np.ndarray, seqs: Layout) -> np.ndarray:
    """Sum of ``values`` over each sequence; 0 for empty ones."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[seqs.starts + seqs.lengths] - sums[seqs.starts]
