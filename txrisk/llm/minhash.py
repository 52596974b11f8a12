"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txrisk.llm.arrays import lengths_to_offsets, distinct_per_row, ranges, splitmix64
from txrisk.llm.words import LOWER_CASE, ngram_hashes, split_words


@dataclass(frozen=True)
class MinHash:
    """Sketches for finding sets whose Jaccard similarity is at least ``percent``.

    The number of bands is derived from ``miss_rate``, the probability that a pair exactly at the threshold shares
    no band.
    """

    percent: int = 80
    shingle_words: int = 5
    band_samples: int = 8
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 50 <= self.percent < 100:
            raise ValueError(
                "odd sketches are made for similarities from 50 to 99 percent"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.band_samples))
        )

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def sketch_bits(self) -> int:
        """Sketch size, with at least four bits per sample in the symmetric difference of a pair at the threshold."""
        return 64 * math.ceil(8 * self.samples * (1 - self.percent / 100) / 64)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes and their offsets. A text with too few words is one shingle."""
        words = split_words(texts, LOWER_CASE)
        # Zero-pad after each text so that short texts still fill a whole shingle.
        padded_offsets = words.bounds + np.arange(len(texts) + 1) * self.shingle_words
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return distinct_per_row(
            ngram_hashes(padded_hashes, self.shingle_words)[
                ranges(padded_offsets[:-1], counts)
            ],
            lengths_to_offsets(counts),
        )

    def sample(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature: one hash of (permutation index, minimum value) per permutation."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.samples, dtype=np.uint32
            )
            | 1
        )
        values = shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        permuted = np.empty_like(values)
        starts = offsets[non_empty]
        min_hashes = np.zeros((len(offsets) - 1, self.samples), np.uint64)
        minima = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        min_hashes[non_empty] = np.transpose(minima)
        return splitmix64(min_hashes | np.arange(self.samples, dtype=np.uint64) << 32)

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        return (
            samples.reshape(len(samples), self.bands, self.band_samples)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        """Build bitmaps in which each sample flips one bit, so shared samples cancel when two sketches are XORed."""
        bits = (samples % self.sketch_bits).view(np.int64) + np.arange(len(samples))[
            :, None
        ] * self.sketch_bits
        parity = (
            np.bincount(bits.ravel(), minlength=len(samples) * self.sketch_bits) & 1
        )
        return (
            np.packbits(parity.astype(bool)).view(np.uint64).reshape(len(samples), -1)
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of odd sketches."""
        odd_fraction = np.bitwise_count(left ^ right).sum(axis=1) / self.sketch_bits
        return 1 + self.sketch_bits / (4 * self.samples) * np.log(
            np.maximum(1 - 2 * odd_fraction, 1e-9)
        )

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return False for pairs whose estimate is more than six MinHash standard errors below the threshold."""
        threshold = self.percent / 100
        return self.estimate(left, right) >= threshold - 6 * math.sqrt(
            threshold * (1 - threshold) / self.samples
        )
