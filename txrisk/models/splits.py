"""Splitting tree nodes inside a task, from histograms of binned rows.

Nodes are numbered as in a heap: the root is 1, and the children of k are 2k and 2k + 1. A payment's *pull* is the
descent of its loss plus i times the curvature; as one complex number, both are summed by one scatter.
"""

import math
import sys
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from txrisk.models.tiles import MIN_HESSIAN, Tile

_CELLS_PER_STEP = 1 << 14
# A gain below this share of the children's scores is rounding noise.
_NOISE_TOLERANCE = 1e-10


class Split(NamedTuple):
    """Rows up to ``last_bin`` turn left. ``left`` and ``right`` are each side's descent, curvature and rows."""

    feature: int
    last_bin: int
    gain: float
    left: list[float]
    right: list[float]


class Bud(NamedTuple):
    """A node that may still be split. ``path`` has the feature, last bin and side of each turn that leads to it."""

    fit_no: int
    fraud_weight: float
    seed: int
    row_share: float
    feature_count: int
    min_leaf_rows: int
    max_depth: int
    node: int = 1
    path: tuple[tuple[int, int, bool], ...] = ()

    def packing(self, in_use: np.ndarray, size: int) -> "Packing":
        """The features that its tree may test, among all with these bins ``in_use``, packed below ``size``."""
        drawn = np.random.default_rng(self.seed).permutation(len(in_use))[
            : self.feature_count
        ]
        return Packing(np.sort(drawn), in_use, size)

    def members(self, tile: Tile) -> np.ndarray:
        """The places of the payments that its tree draws and that reach it."""
        kept = (tile.draws * np.uint64(self.seed | 1)) >> 32 < math.ceil(
            self.row_share * 2**32
        )
        for feature, last_bin, is_left in self.path:
            kept &= (tile.bins[feature] <= last_bin) == is_left
        return np.flatnonzero(kept)

    def children(self, split: Split) -> Iterator[tuple["Bud", int]]:
        """The children that depth and size allow to be split in turn, each with its number of rows."""
        for side, (_, _, rows) in enumerate((split.left, split.right)):
            if len(self.path) + 1 < self.max_depth and rows >= 2 * self.min_leaf_rows:
                path = (*self.path, (split.feature, split.last_bin, not side))
                yield self._replace(node=2 * self.node + side, path=path), int(rows)


class Packing:
    """How a tree's ``features`` share the columns of its rows, given the bins that each feature has ``in_use``.

    Features with few bins become the digits of one code below ``size``, so one addition counts a payment for all.
    """

    def __init__(self, features: np.ndarray, in_use: np.ndarray, size: int):
        self.features = features
        self.size = size
        self._bases = in_use[features]
        self.starts = self._bases.cumsum() - self._bases
        self._digits, self._spans = {}, []
        for base, feature in sorted(zip(self._bases.tolist(), features.tolist())):
            if not self._spans or self._spans[-1] * base > size:
                self._spans.append(1)
            self._digits[feature] = len(self._spans) - 1, self._spans[-1], base
            self._spans[-1] *= base
        self.width = len(self._spans)

    def codes(self, tile: Tile, members: np.ndarray) -> np.ndarray:
        """One row of codes for each of the tile's ``members``."""
        columns = np.zeros((self.width, tile.bins.shape[1]), tile.bins.dtype)
        for feature, (column, unit, _) in self._digits.items():
            columns[column] += tile.bins[feature] * unit
        return columns.T[members]

    def _bins(self, feature: int) -> tuple[int, np.ndarray]:
        """A feature's column, and its bin under each code of that column."""
        column, unit, base = self._digits[feature]
        return column, np.arange(self._spans[column]) // unit % base

    def turns_left(
        self, codes: np.ndarray, members: np.ndarray, split: Split
    ) -> np.ndarray:
        column, bins = self._bins(split.feature)
        return (bins <= split.last_bin).take(codes[:, column][members])

    @cached_property
    def _routes(self) -> tuple[np.ndarray, np.ndarray]:
        """The cells of a histogram, once for each of their features, and the bins to which they add."""
        coded = list(map(self._bins, self.features.tolist()))
        cells = [column * self.size + np.arange(len(bins)) for column, bins in coded]
        return np.concatenate(cells), np.concatenate(
            [start + bins for start, (_, bins) in zip(self.starts, coded)]
        )

    def by_bin(self, sums: np.ndarray) -> np.ndarray:
        """A histogram of codes as one of bins, in which the features follow each other from their ``starts``."""
        cells, bins = self._routes
        return np.array([np.bincount(bins, part.take(cells)) for part in sums])


def histogram(
    bins: np.ndarray, pulls: np.ndarray, members: np.ndarray, size: int
) -> np.ndarray:
    """The descent, curvature and rows of the ``members``, each by column and by ``size`` bins.

    ``bins`` has one row per payment. A member is then fetched in one piece, and successive additions go to different
    columns, so none has to wait for the one before it.
    """
    width = bins.shape[1]
    sums = np.zeros(width * size, complex)
    counts = np.zeros(width * size)
    step = _CELLS_PER_STEP // width + 1
    offsets = np.tile(size * np.arange(width), min(step, len(members)))
    for first in range(0, len(members), step):
        some = members[first : first + step]
        cells = bins.take(some, axis=0).ravel().astype(np.intp)
        cells += offsets[: len(cells)]
        np.add.at(sums, cells, pulls[some].repeat(width))
        np.add.at(counts, cells, 1.0)
    return np.array([sums.real, sums.imag, counts]).reshape(3, width, size)


def histogram_totals(sums: np.ndarray) -> list[float]:
    """The descent, curvature and rows of a whole histogram."""
    return sums[:, 0].sum(axis=1).tolist()


def find_best_split(
    sums: np.ndarray, packing: Packing, min_leaf_rows: int
) -> Split | None:
    """The split of a histogram of codes that lowers the weighted squared error most, if any does."""

    def score(descent, curvature):
        return descent * descent / np.maximum(curvature, MIN_HESSIAN)

    descent, curvature, rows = whole = histogram_totals(sums)
    steps = packing.by_bin(sums)
    is_filled = steps[2] > 0
    # Taking off the total of the feature before starts the running sums anew, and keeps their rounding small.
    steps[:, packing.starts[1:]] -= np.add.reduceat(steps, packing.starts, axis=1)[
        :, :-1
    ]
    lefts = steps.cumsum(axis=1)
    cells = np.flatnonzero(
        is_filled & (lefts[2] >= min_leaf_rows) & (lefts[2] <= rows - min_leaf_rows)
    )
    descents = lefts[0, cells]
    curvatures = lefts[1, cells]
    scores = score(descents, curvatures) + score(
        descent - descents, curvature - curvatures
    )
    good_enough = scores.max(initial=0) * (1 - _NOISE_TOLERANCE)
    if good_enough <= score(descent, curvature):
        return None
    best = np.argmax(scores >= good_enough)
    place = np.searchsorted(packing.starts, cells[best], "right") - 1
    left = lefts[:, cells[best]]
    last_bin = int(cells[best] - packing.starts[place])
    gain = float(scores[best] - score(descent, curvature))
    return Split(
        int(packing.features[place]),
        last_bin,
        gain,
        left.tolist(),
        (whole - left).tolist(),
    )


def grow_subtree(
    bud: Bud, codes: np.ndarray, pulls: np.ndarray, packing: Packing, sums: np.ndarray
) -> Iterator[tuple[int, Split]]:
    """All splits at and below a bud, by node, from its rows and their histogram.

    Only the smaller child of a split is counted; the histogram of the other is what remains of its parent's.
    """
    pending = [(bud, np.arange(len(pulls)), sums)]
    while pending:
        bud, members, sums = pending.pop()
        if split := find_best_split(sums, packing, bud.min_leaf_rows):
            yield bud.node, split
            if children := [child for child, _ in bud.children(split)]:
                is_left = packing.turns_left(codes, members, split)
                sides = members[is_left], members[~is_left]
                smaller = int(len(sides[1]) < len(sides[0]))
                counted = histogram(codes, pulls, sides[smaller], packing.size)
                for child in children:
                    side = child.node % 2
                    pending.append(
                        (
                            child,
                            sides[side],
                            counted if side == smaller else sums - counted,
                        )
                    )


# Tasks receive this module's code with their closure, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
