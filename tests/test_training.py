import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.support import settings
from txrisk.models.growing import TreeSettings
from txrisk.models.splits import histogram
from txrisk.session import create_df_from_tuples

FEATURE_NAMES = ["signal", "gappy", "noise", "absent"]
SMALL_TREES = TreeSettings(
    learning_rate=0.3, max_leaves=8, min_leaf_rows=10, feature_share=0.75
)


def make_labelled_vectors(spark, num_rows: int, seed: int):
    """Generate labelled feature vectors where fraud depends on one feature's value and whether another is missing."""
    rng = np.random.default_rng(seed)
    signal = rng.normal(size=num_rows)
    is_missing = rng.random(num_rows) < 0.3
    is_fraud = rng.random(num_rows) < 1 / (1 + np.exp(3 - 2 * signal - 3 * is_missing))
    rows = [
        (
            i,
            int(is_fraud[i]),
            [signal[i], None if is_missing[i] else rng.normal(9), rng.normal(), None],
        )
        for i in range(num_rows)
    ]
    return create_df_from_tuples(
        spark, rows, "transaction_id bigint, is_fraud int, features array<float>"
    )


@pytest.fixture(scope="module")
def train(spark):
    return make_labelled_vectors(spark, 800, seed=1)


@pytest.fixture(scope="module")
def valid(spark):
    return make_labelled_vectors(spark, 400, seed=2)


@pytest.mark.parametrize("share", [0.0, 0.01, 0.8])
def test_histogram_matches_row_by_row_sums(share):
    rng = np.random.default_rng(4)
    bins = rng.integers(0, 9, (7_000, 5), np.uint8)
    grad_hess = rng.normal(size=7_000) + 1j * rng.random(7_000)
    row_indices = np.flatnonzero(rng.random(7_000) < share)
    expected = np.zeros((3, 5, 9))
    for row_index in row_indices:
        for feature_index, bin_index in enumerate(bins[row_index]):
            expected[:, feature_index, bin_index] += (
                grad_hess[row_index].real,
                grad_hess[row_index].imag,
                1,
            )
    assert np.array_equal(histogram(bins, grad_hess, row_indices, 9), expected)
