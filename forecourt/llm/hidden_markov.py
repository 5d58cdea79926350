"""Scaled forward and backward recursions for a hidden Markov model, vectorised over a batch of sequences.

Scaling follows Rabiner, "A Tutorial on Hidden Markov Models" (1989): the forward variables are normalised at each
step, and the logs of the scaling factors sum to the exact log-likelihood, regardless of sequence length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from forecourt.llm.words import lengths_to_bounds, segment_ids


class HmmParameters(NamedTuple):
    """Probabilities or expected counts: ``start[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all parameters into a single vector."""
        return np.vstack(self).ravel()

    @classmethod
    def from_flat(cls, values: np.ndarray, n_states: int) -> HmmParameters:
        """Rebuild the parameters from a vector produced by ``flat``."""
        rows = values.reshape(-1, n_states)
        return cls(rows[0], rows[1 : n_states + 1], rows[n_states + 1 :])


class _PackedSequences:
    """Non-empty sequences in time-major layout, longest first, so the active ones form a prefix at each step."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        lengths = np.diff(bounds)
        longest_first = np.argsort(-lengths, kind="stable")
        step_bounds = lengths_to_bounds(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        steps = segment_ids(step_bounds)
        self.sequences = longest_first[np.arange(len(steps)) - step_bounds[steps]]
        self.symbols = symbols[bounds[self.sequences] + steps].astype(np.intp)
        self.edges = step_bounds.tolist()

    def step(self, timestep: int) -> tuple[slice, slice]:
        """Return the row slices for ``timestep`` (at least 1) and for the same sequences at the previous step."""
        prev_start, start, stop = self.edges[timestep - 1 : timestep + 2]
        return slice(start, stop), slice(prev_start, prev_start + stop - start)


def log10_likelihoods(
    model: HmmParameters, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each sequence, marginalised over all state paths."""
    batch = _PackedSequences(symbols, bounds)
    return np.bincount(batch.sequences, np.log10(_forward(model, batch)[1].ravel()))


def expected_counts(
    model: HmmParameters, symbols: np.ndarray, bounds: np.ndarray
) -> HmmParameters:
    """Compute the expected start, transition and emission counts (the Baum-Welch E-step)."""
    batch = _PackedSequences(symbols, bounds)
    occupancy, scales = _forward(model, batch)
    backward = np.ones((batch.edges[1], len(model.start)))
    transition_sums = np.zeros_like(model.transition)
    for timestep in range(len(batch.edges) - 2, 0, -1):
        rows, prev_rows = batch.step(timestep)
        active_backward = backward[: rows.stop - rows.start]
        occupancy[rows] *= active_backward
        weighted_backward = model.emission.take(batch.symbols[rows], axis=0)
        weighted_backward *= active_backward
        weighted_backward /= scales[rows]
        transition_sums += occupancy[prev_rows].T @ weighted_backward
        np.dot(weighted_backward, model.transition.T, out=active_backward)
    occupancy[: len(backward)] *= backward
    emission_counts = [
        np.bincount(batch.symbols, column, len(model.emission))
        for column in occupancy.T
    ]
    return HmmParameters(
        occupancy[: len(backward)].sum(axis=0),
        transition_sums * model.transition,
        np.column_stack(emission_counts),
    )


def _forward(
    model: HmmParameters, batch: _PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    forward = model.emission.take(batch.symbols, axis=0)
    scales = np.empty((len(forward), 1))
    ones = np.ones((len(model.start), 1))

    def forward_step(rows: slice, predicted: np.ndarray) -> None:
        current = forward[rows]
        current *= predicted
        current /= np.dot(current, ones, out=scales[rows])

    forward_step(slice(0, batch.edges[1]), model.start)
    for timestep in range(1, len(batch.edges) - 1):
        rows, prev_rows = batch.step(timestep)
        forward_step(rows, forward[prev_rows] @ model.transition)
    return forward, scales
