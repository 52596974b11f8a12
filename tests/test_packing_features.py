import numpy as np
import pytest

from txrisk.models.splits import Bud, Packing, find_best_split, histogram, grow_subtree
from txrisk.models.tiles import Tile

BINS_PER_FEATURE = np.array([2, 255, 6, 1, 6, 7, 3, 16, 15, 128, 2, 40])


def make_random_tile(seed: int, num_rows: int = 3_000) -> tuple[Tile, np.ndarray]:
    rng = np.random.default_rng(seed)
    bins = (
        rng.random((len(BINS_PER_FEATURE), num_rows)) ** 2 * BINS_PER_FEATURE[:, None]
    ).astype(np.uint8)
    grad_hess = (
        rng.normal(size=num_rows)
        + (bins[2] > 1) * (bins[7] > 4)
        - 0.5 * bins[0]
        + 1j * (rng.random(num_rows) + 0.1)
    )
    return Tile(0, bins, None, None, None, None), grad_hess


def brute_force_splits(
    bins: np.ndarray, grad_hess: np.ndarray, features: np.ndarray, node_id: int = 1
) -> dict:
    """Return the feature and threshold bin of every split down to depth 3, using exhaustive search."""

    def leaf_score(leaf_grad_hess):
        return leaf_grad_hess.real.sum() ** 2 / leaf_grad_hess.imag.sum()

    left_masks = {
        (feature, threshold): bins[feature] <= threshold
        for feature in features
        for threshold in np.unique(bins[feature])
    }
    candidates = {
        split: left_mask
        for split, left_mask in left_masks.items()
        if 50 <= left_mask.sum() <= len(grad_hess) - 50
    }
    if node_id >= 8 or not candidates:
        return {}
    best_split = max(
        candidates,
        key=lambda split: leaf_score(grad_hess[candidates[split]])
        + leaf_score(grad_hess[~candidates[split]]),
    )
    splits = {node_id: best_split}
    for child_id, mask in enumerate(
        (candidates[best_split], ~candidates[best_split]), 2 * node_id
    ):
        splits |= brute_force_splits(bins[:, mask], grad_hess[mask], features, child_id)
    return splits


def test_low_cardinality_features_share_column_and_keep_separate_histograms():
    (tile, grad_hess), row_indices = make_random_tile(1), np.arange(0, 3_000, 2)
    packing = Packing(np.arange(len(BINS_PER_FEATURE)), BINS_PER_FEATURE, 255)
    codes = packing.codes(tile, row_indices)
    assert codes.shape == (1_500, 6) and codes.dtype == np.uint8
    bin_sums = packing.by_bin(
        histogram(codes, grad_hess[row_indices], np.arange(1_500), 255)
    )
    for actual, weights in zip(
        bin_sums, (grad_hess.real, grad_hess.imag, np.ones(3_000))
    ):
        expected = [
            np.bincount(bins[row_indices], weights[row_indices], num_bins)
            for bins, num_bins in zip(tile.bins, BINS_PER_FEATURE)
        ]
        assert actual == pytest.approx(np.concatenate(expected))


@pytest.mark.parametrize("feature_count", [1, 7, 12])
def test_splits_on_packed_features_match_brute_force(feature_count):
    (tile, grad_hess), row_indices = make_random_tile(2), np.arange(3_000)
    subtree_spec = Bud(0, 1.0, 5, 1.0, feature_count, min_leaf_rows=50, max_depth=3)
    packing = subtree_spec.packing(BINS_PER_FEATURE, 255)
    codes = packing.codes(tile, row_indices)
    splits = dict(
        grow_subtree(
            subtree_spec,
            codes,
            grad_hess,
            packing,
            histogram(codes, grad_hess, row_indices, 255),
        )
    )
    assert {
        node_id: split[:2] for node_id, split in splits.items()
    } == brute_force_splits(tile.bins, grad_hess, packing.features)


def test_empty_or_zero_gain_node_is_not_split():
    (tile, _), packing = make_random_tile(3), Packing(
        np.arange(len(BINS_PER_FEATURE)), BINS_PER_FEATURE, 255
    )
    for row_indices in (np.arange(0), np.arange(3_000)):
        hist = histogram(
            packing.codes(tile, row_indices),
            np.full(len(row_indices), 0.3 + 0.1j),
            row_indices,
            255,
        )
        assert find_best_split(hist, packing, 1) is None
