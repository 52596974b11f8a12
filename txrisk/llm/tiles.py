"""Tiled pairwise comparison within hash buckets of any size, without materialising a row per pair.

A bucket has hosts, which are compared with all its members, and guests, which are compared with hosts only.
Both are split into blocks of bounded size, and each pair of blocks to compare forms a tile: one unit of work.
This spreads a hot bucket over many tasks without skipping any comparison.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from txrisk.llm.arrays import lengths_to_offsets, chunk_by_size, ranges

# The side of a tile that a block is on; a block compared with itself is on both.
LEFT, RIGHT, BOTH = 0, 1, 2

_PAIR_BATCH_SIZE = 1 << 13


def deal_tiles(members_df: DataFrame, id_col: str, block_rows: int) -> DataFrame:
    """Replicate each member to every tile of its block, adding ``tile`` and ``side``.

    ``members_df`` must have ``bucket``, ``is_guest`` and the per-bucket counts ``hosts`` and ``guests``.
    """
    host_blocks = f"ceil(hosts / {block_rows})"
    guest_blocks = f"ceil(guests / {block_rows})"
    id_hash = f"xxhash64({id_col})"
    block = f"IF(is_guest, {host_blocks} + pmod({id_hash}, {guest_blocks}), pmod({id_hash}, {host_blocks}))"
    last_partner = f"{host_blocks} + IF(is_guest, 0, {guest_blocks}) - 1"
    return (
        members_df.selectExpr(
            "*",
            f"{block} AS block",
            f"explode(sequence(0L, {last_partner})) AS partner",
        )
        .where("block != partner OR hosts > 1")
        .selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            f"CASE WHEN block < partner THEN {LEFT} WHEN block > partner THEN {RIGHT} ELSE {BOTH} END AS side",
            "* EXCEPT (is_guest, hosts, guests, block, partner)",
        )
    )


def iter_tile_pairs(
    tiles: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare, a few thousand at a time. Rows must be sorted by tile and side."""
    indices = np.arange(len(tiles))
    tile_ends = np.searchsorted(tiles, tiles, "right")
    right_offsets = lengths_to_offsets(sides == RIGHT)
    pair_counts = np.select(
        [sides == BOTH, sides == LEFT],
        [tile_ends - indices - 1, right_offsets[tile_ends] - right_offsets[indices]],
    )
    for chunk in chunk_by_size(pair_counts, _PAIR_BATCH_SIZE):
        yield np.repeat(indices[chunk], pair_counts[chunk]), ranges(
            tile_ends[chunk] - pair_counts[chunk], pair_counts[chunk]
        )
