"""An FM-index: a compressed full-text index over the passages of one shard (Ferragina and Manzini, 2000).

Queries are batched as NumPy arrays, so each tree level takes a few vectorized operations for the whole batch.
"""

import numpy as np

from txrisk.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    find_run_starts,
)

_LOW_BIT_MASKS = np.array([(1 << num_bits) - 1 for num_bits in range(64)], np.uint64)


class WaveletTree:
    """Stores a sequence of symbols in ``[0, alphabet_size)`` in roughly as many bits as its entropy.

    Each node splits its symbols into halves of similar total frequency, so frequent symbols have short paths. A node's
    ID is the first symbol of its right half, and its edge IDs are twice that plus 0 or 1. All nodes share one bit
    vector; ``shift`` converts a rank in a node to a position in its child or, at a leaf, in the sorted sequence.
    """

    def __init__(self, sequence: np.ndarray, alphabet_size: int):
        cum_counts = lengths_to_offsets(np.bincount(sequence, minlength=alphabet_size))

        def find_splits(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return np.clip(
                np.searchsorted(cum_counts, (cum_counts[low] + cum_counts[high]) // 2),
                low + 1,
                high - 1,
            )

        low, high = np.array([0]), np.array([alphabet_size])
        nodes = find_splits(low, high)
        node_offsets = np.array([0])
        levels = []
        num_bits = 0
        num_ones = 0
        self.root = nodes[0]
        self.child, self.shift = np.zeros((2, 2 * alphabet_size), np.int64)
        while len(nodes):
            is_right = sequence >= np.repeat(nodes, cum_counts[high] - cum_counts[low])
            levels.append(is_right)
            ones_before = num_ones + lengths_to_offsets(
                cum_counts[high] - cum_counts[nodes]
            )
            num_bits = num_bits + len(is_right)
            num_ones = ones_before[-1]
            edges = np.concatenate([2 * nodes, 2 * nodes + 1])
            ranks_before = np.concatenate(
                [node_offsets - ones_before[:-1], ones_before[:-1]]
            )
            low, high = np.concatenate([low, nodes]), np.concatenate([nodes, high])
            is_internal = high - low > 1
            sizes = cum_counts[high] - cum_counts[low]
            child_offsets = cum_counts[low]
            sequence = np.concatenate(
                [sequence.compress(~is_right), sequence.compress(is_right)]
            )[np.repeat(is_internal, sizes)]
            low, high = low[is_internal], high[is_internal]
            nodes = find_splits(low, high)
            node_offsets = num_bits + lengths_to_offsets(sizes[is_internal])[:-1]
            child_offsets[is_internal] = node_offsets
            self.child[edges[is_internal]], self.shift[edges] = (
                nodes,
                child_offsets - ranks_before,
            )
        levels.append(np.zeros(64 - num_bits % 64, bool))
        self.words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words))

    def _descend(
        self, nodes: np.ndarray, spans: np.ndarray, is_right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_index = spans >> 6
        rank1 = self.ones_before.take(word_index) + np.bitwise_count(
            self.words.take(word_index) & _LOW_BIT_MASKS.take(spans & 63)
        )
        edges, rank0 = 2 * nodes + is_right, spans - rank1
        return (
            self.child.take(edges),
            self.shift.take(edges) + rank0 + (rank1 - rank0) * is_right,
        )

    def sorted_spans(self, symbols: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Map each symbol's occurrences within its span (a ``[start, end)`` column) to a span of the sorted sequence."""
        result = np.empty_like(spans)
        query_ids = np.arange(len(symbols))
        nodes = np.full(len(symbols), self.root)
        while len(query_ids):
            nodes, spans = self._descend(nodes, spans, symbols >= nodes)
            if len(done := np.flatnonzero(nodes == 0)):
                result[:, query_ids[done]], active = spans.take(
                    done, axis=1
                ), np.flatnonzero(nodes != 0)
                query_ids = query_ids[active]
                nodes = nodes[active]
                symbols = symbols[active]
                spans = spans.take(active, axis=1)
        return result

    def any_below(self, limits: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Return whether each span contains a symbol less than its limit."""
        result = np.zeros(len(limits), bool)
        query_ids = np.arange(len(limits))
        nodes = np.full(len(limits), self.root)
        while len(query_ids):
            is_right = limits >= nodes
            sizes = spans[1] - spans[0]
            nodes, spans = self._descend(nodes, spans, is_right)
            child_sizes = spans[1] - spans[0]
            result[query_ids] = found = is_right & (child_sizes < sizes)
            active = np.flatnonzero(~found & (child_sizes > 0) & (nodes != 0))
            query_ids = query_ids[active]
            nodes = nodes[active]
            limits = limits[active]
            spans = spans.take(active, axis=1)
        return result


def _build_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The text must end in a unique symbol."""
    step = 1
    while True:
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        order = np.argsort(keys)
        dense_ranks = lengths_to_offsets(np.diff(keys[order]) != 0)
        if dense_ranks[-1] == len(ranks) - 1:
            return order
        ranks[order], step = dense_ranks, 2 * step


class FMIndex:
    """An index of numbered passages of non-negative symbols, stored only as two wavelet trees in suffix array order.

    One tree stores the Burrows-Wheeler transform for backward search. The other stores each suffix's passage ID, so
    that a search can be restricted to passages with IDs below a given limit.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        num_passages = len(offsets) - 1
        # End each passage with a unique sentinel that sorts before all symbols, so no match crosses a passage boundary.
        text = np.insert(
            symbols.astype(np.int64) + num_passages,
            offsets[1:],
            np.arange(num_passages),
        )
        suffix_array = _build_suffix_array(text.copy())
        self.size = len(text)
        self.transform = WaveletTree(
            np.maximum(text[suffix_array - 1] - num_passages + 1, 0),
            int(symbols.max()) + 2,
        )
        self.passages = WaveletTree(
            offsets_to_row_indices(offsets + np.arange(num_passages + 1))[suffix_array],
            num_passages + 1,
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``symbols[start:end]`` found in a passage below its ID limit."""
        lengths = np.zeros(len(ends), np.int64)
        query_ids = np.flatnonzero(ends > starts)
        spans = np.repeat([[0], [self.size]], len(query_ids), axis=1)
        while len(query_ids):
            positions = ends[query_ids] - lengths[query_ids] - 1
            spans = self.transform.sorted_spans(symbols[positions] + 1, spans)
            found = self.passages.any_below(limits[query_ids], spans)
            lengths[query_ids] += found
            active = np.flatnonzero(found & (positions > starts[query_ids]))
            query_ids = query_ids[active]
            spans = spans.take(active, axis=1)
        return lengths

    def long_matches(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        limits: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query passages against the index and return the row, start and end of each maximal match of at least
        ``min_length`` symbols with an indexed passage whose ID is below the row's limit.
        """
        starts, sizes = offsets[:-1], np.diff(offsets)
        suffix_lengths = self.matching_statistics(symbols, starts, offsets[1:], limits)
        # If the whole row matches, its other matching statistics are implied and need not be computed.
        query_counts = np.where(
            suffix_lengths == sizes, 1, np.maximum(sizes - min_length, 0) + 1
        )
        rows = np.repeat(np.arange(len(sizes)), query_counts)
        ends = ranges(offsets[1:] - query_counts + 1, query_counts)
        lengths = suffix_lengths[rows]
        is_interior = ends < offsets[rows + 1]
        lengths[is_interior] = self.matching_statistics(
            symbols,
            starts[rows[is_interior]],
            ends[is_interior],
            limits[rows[is_interior]],
        )
        candidates = np.flatnonzero(lengths >= min_length)[::-1]
        maximal = candidates[find_run_starts((ends - lengths)[candidates])][::-1]
        return rows[maximal], (ends - lengths)[maximal], ends[maximal]
