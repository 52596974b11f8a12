"""Training data binned once and stored as *tiles*: blocks of a few thousand payments held as arrays in one Spark row.

Each value takes one byte and each tile moves between Spark and Python as a single block, so repeated passes are cheap.
"""

import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import double, uniform
from txrisk.models.trees import to_feature_matrix, to_list_array

# Missing values sort below all real values, so they always go to the left child.
_MISSING_SENTINEL = -3e38
# Cap on the Newton response, in log-odds. Badly misclassified rows get a larger weight instead of a larger step.
_MAX_RESPONSE = 4
MIN_HESSIAN = 1e-12
_MIN_EDGE_SAMPLE = 10_000


class Tile(NamedTuple):
    """A block of binned payments. ``bins`` has one row per feature, ``margins`` one per fit; ``draws`` are ID hashes."""

    number: int
    bins: np.ndarray
    draws: np.ndarray
    is_fraud: np.ndarray
    weights: np.ndarray
    margins: np.ndarray

    def newton_steps(
        self, fit_no: int, fraud_weight: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each payment's Newton response and hessian for the given fit."""
        sign = np.where(self.is_fraud, 1.0, -1.0)
        label_prob = 1 / (1 + np.exp(-sign * self.margins[fit_no]))
        clipped_prob = np.maximum(label_prob, 1 / _MAX_RESPONSE)
        weights = self.weights * np.where(self.is_fraud, fraud_weight, 1)
        return sign / clipped_prob, np.fmax(
            weights * (1 - label_prob) * clipped_prob, MIN_HESSIAN
        )

    def pulls(self, fit_no: int, fraud_weight: float) -> np.ndarray:
        """Return each payment's negative gradient (real part) and hessian (imaginary part) for the given fit."""
        responses, hessians = self.newton_steps(fit_no, fraud_weight)
        return hessians * (responses + 1j)

    def matrix(self, edges: np.ndarray) -> np.ndarray:
        """Return each value's upper bin edge, which trees grown on these bins route the same way as the raw value."""
        return np.array(
            [upper_edges.take(bins) for upper_edges, bins in zip(edges, self.bins)]
        )


def read_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    for batch in batches:
        for tile_no, payments, margins in zip(
            batch["tile_no"].to_pylist(), batch["payments"], batch["margins"]
        ):
            (bins, *other_arrays), fit_margins = pickle.loads(
                payments.as_buffer()
            ), pickle.loads(margins.as_buffer())
            yield Tile(
                tile_no,
                bins,
                *other_arrays,
                np.broadcast_to(fit_margins, (len(fit_margins), bins.shape[1])),
            )


def _fill_missing_features(batch: pa.RecordBatch) -> np.ndarray:
    return np.nan_to_num(
        to_feature_matrix(batch["features"]), nan=_MISSING_SENTINEL
    ).clip(_MISSING_SENTINEL)


def _compute_upper_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    cut_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        # A frequent value fills at most one bin. The lowest value, which may be the missing sentinel, gets its own.
        cum_counts = np.minimum(counts, len(values) / max_bins).cumsum()
        quantile_indices = np.searchsorted(
            cum_counts, cum_counts[-1] * np.arange(max_bins - 1) / (max_bins - 1)
        )
        cut_indices = np.unique(quantile_indices.clip(max=cut_indices[-1]))
    below = distinct[cut_indices]
    above = distinct[cut_indices + 1]
    midpoints = below / 2 + above / 2
    return np.where(midpoints < above, midpoints, below)


def compute_bin_edges(
    df: DataFrame, n_rows: int, n_features: int, max_bins: int
) -> np.ndarray:
    """Compute each feature's inclusive upper bin edges from a sample of the ``n_rows`` rows in ``df``.

    The edges of the last used bin and of all unused bins are infinite.
    """

    def transpose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "feature": np.arange(n_features),
                    "sampled": to_list_array(_fill_missing_features(batch)),
                }
            )

    def compute_feature_edges(key: tuple, group: pa.Table) -> pa.Table:
        upper_edges = _compute_upper_edges(
            pc.list_flatten(group["sampled"]).to_numpy(), max_bins
        )
        return pa.table(
            {"feature": [key[0]], "edges": to_list_array(upper_edges[None])}
        )

    fraction = max(max_bins * max_bins, _MIN_EDGE_SAMPLE) / max(n_rows, 1)
    sample_df = df.where(f"{uniform('draw', 0)} < {double(fraction)}").select(
        "features"
    )
    grouped = sample_df.mapInArrow(
        transpose_batches, "feature bigint, sampled array<float>"
    ).groupBy("feature")
    edges = np.full((n_features, max_bins), np.inf, np.float32)
    for feature, upper_edges in grouped.applyInArrow(
        compute_feature_edges, "feature bigint, edges array<float>"
    ).collect():
        edges[feature, : len(upper_edges)] = upper_edges
    return edges


def build_tiles(df: DataFrame, edges: np.ndarray) -> DataFrame:
    """Bin rows of ``features``, ``draw``, ``is_fraud`` and ``weight`` into tiles, preserving partitioning and order."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = np.array(
                list(map(np.searchsorted, edges, _fill_missing_features(batch))),
                np.min_scalar_type(edges.shape[1] - 1),
            )
            id_hashes, *other_arrays = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("draw", "is_fraud", "weight")
            )
            yield pa.record_batch(
                {
                    "payments": [
                        pickle.dumps((bins, id_hashes.view(np.uint64), *other_arrays))
                    ]
                }
            )

    return df.mapInArrow(pack_batches, "payments binary").withColumn(
        "tile_no", F.monotonically_increasing_id()
    )


def with_initial_margins(tiles: DataFrame, priors: Sequence[float]) -> DataFrame:
    """Add a ``margins`` column initialised to each fit's prior."""
    return tiles.withColumn("margins", F.lit(pickle.dumps(np.array(priors)[:, None])))


# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
