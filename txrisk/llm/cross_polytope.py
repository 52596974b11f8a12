"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash function applies a pseudo-random rotation and returns the nearest signed axis. The rotation is three
rounds of random sign flips and a fast Hadamard transform. A hash table combines several functions into one bucket ID.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from txrisk.llm.arrays import splitmix64

_MIN_WIDTH = 16
_NUM_RUNNERS_UP = 2
_NUM_TRIAL_PAIRS = 2000


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    half = len(values) // 2
    for _ in range(half.bit_length()):
        even = values[0::2]
        odd = values[1::2]
        values = np.empty(values.shape, values.dtype)
        np.add(even, odd, out=values[:half])
        np.subtract(even, odd, out=values[half:])
    return values


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Hashes vectors padded to ``width`` into ``tables`` of ``functions`` each, with ``probes`` extra buckets per table."""

    width: int
    functions: int
    tables: int
    probes: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the primary bucket followed by the nearest probe buckets for each vector and table."""
        num_hashes = self.tables * self.functions
        rotated = np.ascontiguousarray(vectors.T, np.float32)[:, None, :]
        for signs in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (3, self.width, num_hashes, 1)
        ):
            rotated = hadamard_transform(rotated * signs)
        rotated = np.ascontiguousarray(rotated.T).reshape(-1, self.width)
        magnitudes = np.abs(rotated)
        rows = np.arange(len(rotated))
        top_magnitudes = np.empty((len(rotated), 1 + _NUM_RUNNERS_UP))
        vertices = np.empty(top_magnitudes.shape, np.uint64)
        for rank in range(1 + _NUM_RUNNERS_UP):
            axes = magnitudes.argmax(axis=1)
            vertices[:, rank] = ((rows % num_hashes + 1) * self.width + axes) * 2 + (
                rotated[rows, axes] < 0
            )
            top_magnitudes[:, rank], magnitudes[rows, axes] = magnitudes[rows, axes], -1
        # A bucket ID is the sum of its functions' hashed vertices, so a probe only has to replace one term.
        vertices = splitmix64(vertices)
        table_shape = (len(vectors), self.tables, -1)
        primary = vertices[:, 0].reshape(table_shape).sum(axis=2, keepdims=True)
        deltas = (vertices[:, 1:] - vertices[:, :1]).reshape(table_shape)
        probe_order = (
            (top_magnitudes[:, :1] - top_magnitudes[:, 1:])
            .reshape(table_shape)
            .argsort(axis=2, kind="stable")
        )
        return np.concatenate(
            [
                primary,
                primary
                + np.take_along_axis(deltas, probe_order[..., : self.probes], axis=2),
            ],
            axis=2,
        )


def tune_lsh(
    num_rows: int, dimensions: int, cosine: float, miss_rate: float, probes: int
) -> CrossPolytopeLSH:
    """Choose enough hash functions for far more buckets than ``num_rows``, and enough tables to miss at most
    ``miss_rate`` of the pairs with similarity ``cosine``. Per-table recall is estimated on random pairs at that angle.
    """
    width = max(1 << (dimensions - 1).bit_length(), _MIN_WIDTH)
    num_functions = max(math.ceil(math.log(16 * max(num_rows, 1), 2 * width)), 2)
    single_table = CrossPolytopeLSH(
        width, num_functions, 1, min(probes, num_functions * _NUM_RUNNERS_UP)
    )
    bases = np.linalg.qr(
        np.random.default_rng(0).normal(size=(_NUM_TRIAL_PAIRS, width, 2))
    ).Q
    left = single_table.buckets(bases[..., 0])
    right = single_table.buckets(bases @ [cosine, math.sqrt(1 - cosine**2)])
    collisions = ((left == right[..., :1]) | (right == left[..., :1])).any(axis=2).sum()
    return replace(
        single_table,
        tables=math.ceil(
            math.log(miss_rate) / math.log1p(-(collisions + 1) / (_NUM_TRIAL_PAIRS + 2))
        ),
    )
