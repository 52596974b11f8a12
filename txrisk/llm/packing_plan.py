"""Histogram packing by non-negative least squares (Krell, Kosec, Perez and Fitzgibbon, 2021).

The plan is computed from the histogram of piece lengths alone, so its cost and size depend on the window size rather
than the corpus size.
"""

import logging
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

# Lengths are binned into at most this many classes, which bounds the number of combinations for any window size.
_NUM_LENGTH_CLASSES = 256


class Slot(NamedTuple):
    """The placement of ``count`` pieces of one ``length``, starting at piece index ``first``.

    Positions are token offsets into the concatenation of all sequences. Pieces are placed in runs of ``run``
    consecutive pieces, starting at ``position`` and repeating every ``stride`` tokens.
    """

    length: int
    first: int
    count: int
    position: int
    run: int
    stride: int
    method: str


def integer_partitions(
    total: int, max_depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into at most ``max_depth`` descending parts no larger than ``max_part``."""
    if total == 0:
        yield ()
    elif max_depth:
        for part in range(min(total, max_part), math.ceil(total / max_depth) - 1, -1):
            yield from (
                (part, *rest)
                for rest in integer_partitions(total - part, max_depth - 1, part)
            )


def solve_repeat_counts(
    combinations: np.ndarray, histogram: np.ndarray, tolerance: float = 0.05
) -> np.ndarray:
    """Return the repeat count per zero-padded row of ``combinations`` that best fits ``histogram`` in squared error.

    Uses the Lawson-Hanson active-set method. The solution has no more combinations than there are lengths, so the
    rounding error is small.
    """
    selected, counts, columns = (
        np.zeros(0, np.int64),
        np.zeros(0),
        np.zeros((0, len(histogram))),
    )
    for _ in range(8 * len(histogram)):
        gains = (histogram - counts @ columns)[combinations.T].sum(axis=0)
        if gains.max() <= tolerance:
            break
        best = combinations[gains.argmax()]
        selected, counts = np.append(selected, gains.argmax()), np.append(counts, 0)
        columns = np.vstack(
            [columns, np.bincount(best[best > 0], minlength=len(histogram))]
        )
        while (
            (unconstrained := np.linalg.solve(columns @ columns.T, columns @ histogram))
            < 0
        ).any():
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = counts[negative] / (counts[negative] - unconstrained[negative])
            counts = counts + step_sizes.min() * (unconstrained - counts)
            selected, counts, columns = (
                np.delete(array, negative[step_sizes.argmin()], 0)
                for array in (selected, counts, columns)
            )
        counts = unconstrained
    else:
        logger.warning(
            "the least-squares plan had not settled, so more pieces are packed greedily"
        )
    return np.bincount(selected, counts, len(combinations))


class _Layout:
    """Packing state: the ``unplaced`` piece count per length, and the ``slots`` assigned so far."""

    def __init__(self, histogram: dict[int, int], window: int):
        self.histogram, self.window = histogram, window
        self.unplaced = +Counter(histogram)
        self.slots = []
        self.position = 0

    def longest(
        self, min_length: int, max_length: int, reserved: Counter
    ) -> int | None:
        """Return the largest length in the inclusive range with more unplaced than ``reserved`` pieces, or None."""
        lengths = sorted(self.unplaced)
        in_range = lengths[
            bisect_right(lengths, min_length - 1) : bisect_right(lengths, max_length)
        ]
        return next(
            (
                length
                for length in reversed(in_range)
                if self.unplaced[length] > reserved[length]
            ),
            None,
        )

    def _take(
        self, length: int, count: int, position: int, run: int, stride: int, method: str
    ) -> None:
        first = self.histogram[length] - self.unplaced[length]
        self.slots.append(Slot(length, first, count, position, run, stride, method))
        self.unplaced[length] -= count
        if not self.unplaced[length]:
            del self.unplaced[length]

    def pack(self, pattern: Counter, max_sequences: float, method: str) -> int:
        """Fill up to ``max_sequences`` sequences with ``pattern`` while pieces remain, and return the number filled."""
        num_sequences = min(
            max_sequences, *(self.unplaced[n] // run for n, run in pattern.items())
        )
        position = self.position
        for length, run in pattern.items():
            self._take(length, num_sequences * run, position, run, self.window, method)
            position += length * run
        self.position += num_sequences * self.window
        return num_sequences

    def lay_end_to_end(self, length: int, count: int) -> None:
        self.unplaced[length] = count
        self._take(length, count, self.position, 1, length, "cut")
        self.position += length * count


def _pack_least_squares(layout: _Layout, max_depth: int) -> None:
    bin_width = math.ceil(layout.window / _NUM_LENGTH_CLASSES)
    num_bins = layout.window // bin_width
    combinations = np.array(
        [
            (*parts, *[0] * (max_depth - len(parts)))
            for parts in integer_partitions(num_bins, max_depth, num_bins)
        ]
    )
    lengths = np.fromiter(layout.unplaced, np.int64)
    histogram = np.bincount(
        -(-lengths // bin_width), list(layout.unplaced.values()), num_bins + 1
    )[: num_bins + 1]
    counts = np.rint(solve_repeat_counts(combinations, histogram))
    for index in sorted(np.flatnonzero(counts), key=lambda i: -counts[i]):
        remaining = int(counts[index])
        sizes = [size for size in combinations[index].tolist() if size]
        while remaining:
            pattern = Counter()
            for size in sizes:
                pattern[
                    layout.longest(
                        (size - 1) * bin_width + 1, size * bin_width, pattern
                    )
                ] += 1
            if None in pattern:
                break
            remaining -= layout.pack(pattern, remaining, "least_squares")


def _pack_greedily(layout: _Layout, max_gap: int) -> None:
    """Pack by first-fit decreasing, concatenating and splitting lengths that would pad more than ``max_gap``."""
    deferred_counts = {}
    while layout.unplaced:
        pattern, capacity = Counter(), layout.window
        while length := layout.longest(1, capacity, pattern):
            pattern[length] = min(capacity // length, layout.unplaced[length])
            capacity -= length * pattern[length]
        if capacity <= max_gap:
            layout.pack(pattern, math.inf, "greedy")
        else:
            deferred_counts[max(pattern)] = layout.unplaced.pop(max(pattern))
    for length, count in deferred_counts.items():
        layout.lay_end_to_end(length, count)


def plan_packing(
    histogram: dict[int, int], window: int, max_depth: int, max_gap: int
) -> list[Slot]:
    """Assign all pieces to slots, given a histogram of their lengths from 1 to ``window``.

    Combinations of up to ``max_depth`` lengths that fill the window get rounded least-squares repeat counts, and the
    remaining pieces are packed greedily. Only the last sequence can have more than ``max_gap`` tokens of padding.
    """
    layout = _Layout(histogram, window)
    if layout.unplaced[window]:
        layout.pack(Counter([window]), math.inf, "whole")
    _pack_least_squares(layout, max_depth)
    _pack_greedily(layout, max_gap)
    return layout.slots
