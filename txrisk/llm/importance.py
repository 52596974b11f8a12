"""Quality filtering by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models over hashed features are fitted, one to high-quality target text and one to the raw corpus.
A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import uniform
from txrisk.llm.arrays import offsets_to_row_indices, splitmix64
from txrisk.llm.examples import sample_labelled_examples
from txrisk.llm.tasks import Batches, chunk_batches, apply_text_udf, tree_sum_partitions
from txrisk.llm.words import ngram_hashes, split_words
from txrisk.operators.ordered import cumulative_value_counts
from txrisk.sources.scratch import Scratch

# A word shape is the first and last byte, with lowercase letters, uppercase letters and digits each mapped to one class.
_WORD_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_WORD_SHAPE_TABLE[list(string.ascii_lowercase.encode())] = _WORD_SHAPE_TABLE[128:] = (
    ord("a")
)
_WORD_SHAPE_TABLE[list(string.ascii_uppercase.encode())] = ord("A")
_WORD_SHAPE_TABLE[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class ResamplingSettings:
    """Importance resampling settings.

    ``prior_count`` smooths the ratio of rare buckets towards 1. ``max_examples`` caps the number of labelled
    documents used to fit the target model and choose the sample size; the raw model is fitted on every document.
    """

    buckets: int = 1 << 16
    prior_count: float = 50.0
    max_examples: int = 100_000
    seed: int = 0


def hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram of words and of word shapes.

    A shape also encodes whether the word repeats the previous one. Shapes have low cardinality, so all-caps text,
    symbol noise and repeated words remain detectable however many words collide in a bucket.
    """
    words = split_words(texts)
    hashes = words.hashes()
    row_indices = offsets_to_row_indices(words.bounds)
    bigram_starts = np.flatnonzero(row_indices[1:] == row_indices[:-1])
    shapes = (
        _WORD_SHAPE_TABLE[words.data[words.starts]] << 9
        | _WORD_SHAPE_TABLE[words.data[words.ends - 1]] << 1
    )
    shapes[bigram_starts + 1] += hashes[bigram_starts + 1] == hashes[bigram_starts]
    shapes = splitmix64(shapes)
    ngrams = np.concatenate(
        [
            hashes,
            shapes,
            ngram_hashes(hashes, 2)[bigram_starts],
            ngram_hashes(shapes, 2)[bigram_starts],
        ]
    )
    return ((ngrams >> 32) * num_buckets >> 32).view(np.int64), np.concatenate(
        [row_indices] * 2 + [row_indices[bigram_starts]] * 2
    )


def _count_buckets(documents: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches: Batches):
        for batch in chunk_batches(batches):
            yield np.bincount(
                hash_ngrams(batch["text"], num_buckets)[0], minlength=num_buckets
            )

    return tree_sum_partitions(documents.select("text"), count_partition, num_buckets)


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, settings: ResamplingSettings
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to its probability in ``raw``.

    All log ratios are 0 if either input has no words.
    """
    target_counts = _count_buckets(target, settings.buckets)
    raw_counts = _count_buckets(raw, settings.buckets)
    if not target_counts.any() or not raw_counts.any():
        return np.zeros(settings.buckets)
    # Rescale to the raw corpus total so that both models have the same normaliser, which cancels out.
    target_counts *= raw_counts.sum() / target_counts.sum()
    return np.log(
        (target_counts + settings.prior_count) / (raw_counts + settings.prior_count)
    )


def _compute_log_weights(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    buckets, row_indices = hash_ngrams(texts, len(log_ratios))
    return pa.array(
        np.bincount(row_indices, log_ratios[buckets], len(texts)), pa.float64()
    )


def add_sample_keys(
    documents: DataFrame, log_ratios: np.ndarray, seed: int = 0
) -> DataFrame:
    """Add ``log_weight`` and ``sample_key``, the log weight plus deterministic Gumbel noise based on id and text."""
    gumbel_noise = f"-ln(-ln({uniform('xxhash64(doc_id, text)', seed)}))"
    weighted_df = documents.withColumn(
        "log_weight",
        apply_text_udf(partial(_compute_log_weights, log_ratios), "double"),
    )
    return weighted_df.withColumn("sample_key", F.expr(f"log_weight + {gumbel_noise}"))


def _find_kth_largest_key(keyed_df: DataFrame, k: int) -> float:
    if k <= 0:
        return math.inf
    cumulative_counts = cumulative_value_counts(
        keyed_df.select("sample_key"), "sample_key"
    )
    key = (
        cumulative_counts.where(f"n_total - n_before >= {k}")
        .agg(F.max("sample_key"))
        .first()[0]
    )
    return -math.inf if key is None else key


def _find_key_threshold(examples: DataFrame) -> float:
    """Return the lowest ``sample_key`` threshold that minimises the number of misclassified examples."""
    table = (
        examples.selectExpr("sample_key", "quality > 0 AS good")
        .distinct()
        .toArrow()
        .sort_by("sample_key")
    )
    keys = table["sample_key"].to_numpy()
    is_positive = table["good"].to_numpy()
    if not is_positive.any():
        return -math.inf
    extra_errors = np.concatenate([[0], np.cumsum(np.where(is_positive, 1, -1))[:-1]])
    split_index = extra_errors.argmin()
    return (
        float(keys[split_index - 1] + keys[split_index]) / 2
        if split_index
        else -math.inf
    )


def importance_resample(
    documents: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Add ``log_weight``, ``sample_key`` and ``kept``, which flags the ``size`` documents with the largest keys.

    The target texts are those with ``labels.quality`` equal to 1. If ``size`` is None, the threshold is the key that
    best separates positive from negative examples, so the sample size matches the high-quality part of the corpus.
    The text column is never shuffled.

    - Null or empty text has log weight 0. Long texts are not truncated.
    - Null labels are ignored. With no positive examples, all weights are equal. If ``size`` is None and there are
      no positive or no negative examples, every row is kept. Empty input returns an empty result.
    - Rows with the same id (including null) and text share a key, and all rows tied at the threshold are kept.
    - Other columns are passed through; existing columns with the output names are overwritten.
    """
    with Scratch(documents.sparkSession) as scratch:
        examples = sample_labelled_examples(
            documents, labels, ["quality"], settings.max_examples, scratch
        )
        log_ratios = fit_log_ratios(examples.where("quality > 0"), documents, settings)
        keyed_df = add_sample_keys(documents, log_ratios, settings.seed)
        if size is None:
            threshold = _find_key_threshold(
                add_sample_keys(examples, log_ratios, settings.seed)
            )
        else:
            threshold = _find_kth_largest_key(keyed_df, size)
    return keyed_df.withColumn("kept", F.col("sample_key") >= threshold)
