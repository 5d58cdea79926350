"""Vector bin packing by the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence limits on ``tokens``, ``segments`` and ``loss_tokens``, all of which must be satisfied.

    By default, an example is split only if it does not fit in an empty sequence. If ``max_padding`` is set, a
    sequence that would need more padding than that is filled with a prefix of another example.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    max_padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in an example. The last ``loss_tokens`` count toward the loss."""

    example: int
    start: int
    length: int
    loss_tokens: int

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Piece, Piece]:
        """Split into the longest prefix that satisfies both limits and the remainder."""
        masked_tokens = self.length - self.loss_tokens
        prefix_length = min(self.length, max_tokens, masked_tokens + max_loss_tokens)
        prefix_loss_tokens = max(prefix_length - masked_tokens, 0)
        remainder = Piece(
            self.example,
            self.start + prefix_length,
            self.length - prefix_length,
            self.loss_tokens - prefix_loss_tokens,
        )
        return (
            Piece(self.example, self.start, prefix_length, prefix_loss_tokens),
            remainder,
        )


def fill_sequences(
    lengths: list[int], loss_tokens: list[int], limits: PackingLimits
) -> Iterator[list[Piece]]:
    """Pack all examples without dropping any tokens, yielding one sequence at a time.

    Demand and remaining capacity are vectors normalized by the limits. Among the pieces that fit, each step picks
    the one whose demand has the largest dot product with the remaining capacity. Ties are broken by input order.
    """
    pieces = list(_split_examples_to_fit(lengths, loss_tokens, limits))
    capacity = np.array(
        [limits.tokens, limits.segments, limits.loss_tokens], np.float64
    )
    demands = np.array(
        [
            [p.length for p in pieces],
            [1.0] * len(pieces),
            [p.loss_tokens for p in pieces],
        ]
    )
    is_pending = np.ones(len(pieces), bool)
    while is_pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1]:
            scores = (remaining / capacity**2) @ demands * is_pending
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if feasible_scores[best_index := feasible_scores.argmax()]:
                piece, is_pending[best_index] = pieces[best_index], False
            elif (
                limits.max_padding is not None
                and remaining[0] > limits.max_padding
                and is_pending.any()
            ):
                best_index = np.where(is_pending, scores, np.inf).argmin()
                piece, pieces[best_index] = pieces[best_index].cut(
                    int(remaining[0]), int(remaining[2])
                )
                demands[:, best_index] -= (piece.length, 0, piece.loss_tokens)
            else:
                break
            if not piece.length:
                break
            sequence.append(piece)
            remaining -= (piece.length, 1, piece.loss_tokens)
        yield sequence


def _split_examples_to_fit(
    lengths: list[int], loss_tokens: list[int], limits: PackingLimits
) -> Iterator[Piece]:
    for example_index, (length, num_loss_tokens) in enumerate(
        zip(lengths, loss_tokens, strict=True)
    ):
        remainder = Piece(example_index, 0, length, num_loss_tokens)
        while remainder.length:
            prefix, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            yield prefix
