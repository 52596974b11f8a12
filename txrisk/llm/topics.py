"""Topic clustering for an unlabelled corpus: spherical k-means over hashed content-word vectors."""

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import (
    binary_array_to_matrix,
    offsets_to_row_indices,
    to_binary_array,
)
from txrisk.llm.tasks import (
    Batches,
    fields,
    apply_text_udf,
    tree_sum_partitions,
    with_struct_fields,
)
from txrisk.llm.words import WITHOUT_PUNCTUATION, split_words
from txrisk.sources.scratch import Scratch

logger = logging.getLogger(__name__)

_DIMENSIONS = 256
_CONVERGENCE_COSINE = 0.999
_CONTENT_WORD_BYTES = 4


def _vectorize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the centred square roots of its hashed content-word counts (int8, norm 127)."""
    words = split_words(texts, WITHOUT_PUNCTUATION)
    flat_indices = offsets_to_row_indices(words.bounds) * _DIMENSIONS + (
        words.hashes() % _DIMENSIONS
    ).view(np.int64)
    counts = np.bincount(
        flat_indices,
        words.ends - words.starts >= _CONTENT_WORD_BYTES,
        len(texts) * _DIMENSIONS,
    )
    sqrt_counts = np.sqrt(counts.reshape(len(texts), _DIMENSIONS))
    sqrt_counts -= sqrt_counts.mean(axis=1, keepdims=True)
    return words.counts, np.rint(127 * _l2_normalize(sqrt_counts)).astype(np.int8)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _cluster_sums(centres: np.ndarray, batches: Batches):
    for batch in batches:
        vectors = binary_array_to_matrix(batch["profile"], np.int8).astype(np.float64)
        yield (
            np.eye(len(centres))[:, (vectors @ centres.T).argmax(axis=1)] @ vectors
        ).ravel()


def _assign_topics(centres: np.ndarray, texts: pa.Array) -> pa.Array:
    word_counts, vectors = _vectorize_texts(texts)
    return fields(
        n_tokens=word_counts,
        topic=(vectors @ centres.T).argmax(axis=1).astype(np.int32),
    )


def with_topics(
    documents_df: DataFrame, topics: int = 8, max_iterations: int = 12
) -> DataFrame:
    """Add ``topic``, a cluster id learned from all documents, and the word count ``n_tokens``.

    Null texts and texts without content words get topic 0. Existing columns with these names are replaced. Fitting
    stops when the centres converge; a warning is logged if they have not converged after ``max_iterations``.
    """
    vector_col = apply_text_udf(
        lambda texts: to_binary_array(_vectorize_texts(texts)[1]), "binary"
    )
    with Scratch(documents_df.sparkSession) as scratch:
        vectors_df = scratch.table(
            documents_df.select(vector_col.alias("profile")), "profiles"
        )
        # Hash the non-zero vectors into one bucket per topic, and seed each centre with its bucket's min-hash vector.
        buckets = vectors_df.where(F.col("profile") != bytes(_DIMENSIONS)).groupBy(
            F.pmod(F.hash("profile"), topics)
        )
        seeds = sorted(
            bytes(row[1])
            for row in buckets.agg(F.min_by("profile", F.xxhash64("profile"))).collect()
        )
        centres = _l2_normalize(
            binary_array_to_matrix(pa.array(seeds or [bytes(_DIMENSIONS)]), np.int8)
        )
        for _ in range(max_iterations):
            sums = tree_sum_partitions(
                vectors_df, partial(_cluster_sums, centres), centres.size
            )
            prev_centres, sums = centres, sums.reshape(centres.shape)
            centres = _l2_normalize(sums)
            if (prev_centres * sums).sum() >= _CONVERGENCE_COSINE * (
                centres * sums
            ).sum():
                break
        else:
            logger.warning(
                "the topics' centres were still moving after %d passes", max_iterations
            )
    return with_struct_fields(
        documents_df,
        apply_text_udf(partial(_assign_topics, centres), "n_tokens long, topic int"),
    )
