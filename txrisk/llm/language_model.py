"""Document scoring with a GRU language model trained on the full corpus.

The network predicts symbols: frequent words have their own symbol, and other words fall back to their suffix. A word's
probability is P(symbol) * P(word | symbol), with the latter estimated from corpus-wide word counts. The vocabulary
is therefore open and grows with the corpus, while the network stays small enough to process every token.

Training is data-parallel. Each phase shards a new slice of the documents and averages the weights trained on the
shards (McDonald, Hall and Mann, 2010). Slices double in size and together cover the corpus once, so a larger corpus
needs more phases. Slices, shards and row order are hash-based and independent of the input partitioning.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.sql import double
from txrisk.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    to_binary_array,
    to_list_array,
)
from txrisk.llm.gru import END, Gru, Trainer
from txrisk.llm.tasks import (
    Batches,
    chunk_batches,
    tree_sum_partitions,
    rebatch_by_group,
)
from txrisk.llm.words import LOWER_CASE, WordOffsets, split_words
from txrisk.sources.scratch import Scratch, materialize_as_parquet

_UNKNOWN_SUFFIX = 1
_SUFFIX_BYTES = 3
_COUNT_BUFFER_SIZE = 1 << 21
_WEIGHT_QUANTIZATION_SCALE = 1 << 16
_FINAL_LEARNING_RATE_RATIO = 1 / 8


@dataclass(frozen=True)
class LanguageModelSettings:
    """Language model hyperparameters.

    ``words`` and ``endings`` cap the number of words and suffixes with their own symbol. Tasks keep the counts of the
    ``held_words`` most frequent words in memory, which covers all hot keys; the rest are looked up with a join.
    ``smoothing`` is added to every count. Training runs for at least ``phases`` phases, on shards of about
    ``shard_tokens`` tokens.
    """

    words: int = 800
    endings: int = 798
    hidden: int = 24
    phases: int = 4
    shard_tokens: int = 1 << 21
    learning_rate: float = 0.02
    smoothing: float = 0.1
    held_words: int = 1 << 18


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased words, the hashes of their suffixes, and the per-text offsets."""
    words = split_words(texts, LOWER_CASE)
    suffixes = WordOffsets(
        words.data,
        np.maximum(words.starts, words.ends - _SUFFIX_BYTES),
        words.ends,
        words.bounds,
    )
    return (
        words.hashes().view(np.int64),
        suffixes.hashes().astype(np.int32),
        words.bounds,
    )


def _count_words(batches: Batches) -> Batches:
    def aggregate_counts(buffer: list) -> pa.RecordBatch:
        hashes, suffixes = map(np.concatenate, zip(*buffer))
        codes, words = pd.factorize(hashes)
        word_suffixes = np.empty(len(words), np.int32)
        word_suffixes[codes] = suffixes
        return pa.record_batch(
            {"word": words, "ending": word_suffixes, "count": np.bincount(codes)}
        )

    buffer = []
    for batch in chunk_batches(batches):
        buffer.append(_tokens(batch["text"])[:2])
        if sum(len(hashes) for hashes, _ in buffer) >= _COUNT_BUFFER_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


@dataclass(frozen=True)
class _Vocabulary:
    """The in-memory ``words`` in descending count order, and the suffixes (``endings``) that have a symbol.

    Symbol ids are assigned in order: end token, unknown suffix, known suffixes, then the first ``modelled`` words.
    """

    words: pd.Index
    endings: pd.Index
    modelled: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the symbols (with ``END`` after each text), word hashes, word ranks and per-text word offsets.

        Words that are not in ``words`` have rank -1.
        """
        hashes, suffixes, offsets = _tokens(texts)
        ranks = self.words.get_indexer(hashes)
        symbols = ranks + len(self.endings) + 2
        fallback_indices = np.flatnonzero((ranks < 0) | (ranks >= self.modelled))
        symbols[fallback_indices] = (
            self.endings.get_indexer(suffixes[fallback_indices]) + 1 + _UNKNOWN_SUFFIX
        )
        return (
            np.insert(symbols.astype(np.int32), offsets[1:], END),
            hashes,
            ranks,
            offsets,
        )


def _encode_batches(
    vocabulary: _Vocabulary, dtype: np.dtype, batches: Batches
) -> Batches:
    for batch in chunk_batches(batches):
        symbols, _, _, offsets = vocabulary.encode(batch["text"])
        blobs = to_binary_array(
            symbols.astype(dtype), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"draw": batch["draw"], "symbols": blobs})


def _train_shards(network: Gru, flat: np.ndarray, rate: float, batches: Batches):
    """Train on each shard and yield its token count followed by the trained weights scaled by that count."""
    for shard in rebatch_by_group(batches, "shard", rows=1):
        trainer, (symbols, _) = Trainer(network, flat, rate), from_binary_array(
            shard["symbols"], _get_symbol_dtype(network)
        )
        trainer.learn(symbols)
        # Quantize the weights so that their floating-point sum does not depend on the summation order.
        yield len(symbols) * np.concatenate(
            [
                [1.0],
                np.rint(trainer.flat * _WEIGHT_QUANTIZATION_SCALE)
                / _WEIGHT_QUANTIZATION_SCALE,
            ]
        )


def _get_symbol_dtype(network: Gru) -> np.dtype:
    return np.min_scalar_type(network.symbols)


def _fit_weights(
    documents: DataFrame,
    vocabulary: _Vocabulary,
    network: Gru,
    masses: np.ndarray,
    settings: LanguageModelSettings,
) -> np.ndarray:
    total_shards = masses.sum() / settings.shard_tokens
    weights = network.initial_weights(masses / masses.sum())
    num_phases = max(settings.phases, math.ceil(total_shards).bit_length())
    num_buckets = (1 << num_phases) - 1
    texts_df = documents.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    with Scratch(documents.sparkSession) as scratch:
        encoded_df = texts_df.mapInArrow(
            partial(_encode_batches, vocabulary, _get_symbol_dtype(network)),
            "draw long, symbols binary",
        )
        encoded_df = scratch.table(encoded_df, "symbols")
        for phase in range(num_phases):
            num_shards = math.ceil(total_shards * (1 << phase) / num_buckets)
            phase_df = encoded_df.where(
                f"length(bin(pmod(draw, {num_buckets}) + 1)) = {phase + 1}"
            )
            phase_df = phase_df.selectExpr(
                "*", f"int(pmod(xxhash64(draw), {num_shards})) AS shard"
            ).repartitionById(num_shards, "shard")
            learning_rate = settings.learning_rate * _FINAL_LEARNING_RATE_RATIO ** (
                phase / max(num_phases - 1, 1)
            )
            train_fn = partial(_train_shards, network, weights, learning_rate)
            weighted_sum = tree_sum_partitions(
                phase_df.sortWithinPartitions("shard", "draw"),
                train_fn,
                len(weights) + 1,
            )
            weights = (
                (weighted_sum[1:] / weighted_sum[0]).astype(np.float32)
                if weighted_sum[0]
                else weights
            )
    return weights


def _score_batches(
    vocabulary: _Vocabulary,
    log_counts,
    log_masses,
    network: Gru,
    flat,
    batches: Batches,
) -> Batches:
    """Yield each document's locally computable score terms and the ``rare`` words whose counts require a join."""
    for batch in batches:
        symbol_chunks, result_chunks = [], []
        for chunk in chunk_batches([batch]):
            symbols, hashes, ranks, offsets = vocabulary.encode(chunk["text"])
            frequent = np.flatnonzero(ranks >= 0)
            rare = np.flatnonzero(ranks < 0)
            symbol_chunks.append(symbols)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets) + 1,
                "held_logs": np.bincount(
                    offsets_to_row_indices(offsets)[frequent],
                    log_counts[ranks[frequent]],
                    len(chunk),
                ).astype(float),
                "mass_logs": np.add.reduceat(
                    log_masses[symbols], offsets[:-1] + np.arange(len(chunk))
                ),
                "rare": to_list_array(hashes[rare], np.searchsorted(rare, offsets)),
            }
            result_chunks.append(pa.record_batch(columns))
        result = pa.concat_batches(result_chunks)
        log_probs = network.log_likelihoods(
            flat,
            np.concatenate(symbol_chunks),
            lengths_to_offsets(result["n_tokens"].to_numpy()),
        )
        yield result.append_column("symbol_logs", pa.array(log_probs / math.log(10)))


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its word counts: frequent words in memory, the rest in ``rare_counts``.

    ``masses`` holds the smoothed count of each symbol. Each suffix's mass includes a pseudocount for one unseen word.
    """

    vocabulary: _Vocabulary
    held_counts: np.ndarray
    rare_counts: DataFrame
    masses: np.ndarray
    network: Gru
    weights: np.ndarray
    smoothing: float
    train_documents: int
    train_tokens: int
    distinct_tokens: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

        Tokens are the ASCII-lowercased words plus one end token. Both scores are log10 probabilities of the full
        text: ``score`` under the network, ``base_score`` under the smoothed unigram model.

        - Null or empty text is scored as just the end token. The hidden state is never reset within a text.
        - Each row is scored by its own text, including duplicate rows and rows with a null id.
        - Empty input returns an empty result. Other columns are ignored.
        """
        log_tables = (
            np.log10(self.held_counts + self.smoothing),
            np.log10(self.masses),
        )
        score_fn = partial(
            _score_batches, self.vocabulary, *log_tables, self.network, self.weights
        )
        schema = "doc_id long, n_tokens long, held_logs double, mass_logs double, rare array<long>, symbol_logs double"
        partial_scores = documents.selectExpr(
            "bigint(doc_id) AS doc_id", "text"
        ).mapInArrow(score_fn, schema)
        log_normaliser = math.log10(
            self.train_tokens + self.smoothing * (self.distinct_tokens + 1)
        )
        log_count_sum = f"held_logs + coalesce(rare_logs, 0) + {double(math.log10(self.train_documents + self.smoothing))}"
        smoothed_count = f"coalesce(count, 0) + {double(self.smoothing)}"
        rare_aggs = (
            "count(count) AS rare_known",
            f"sum(log10({smoothed_count})) AS rare_logs",
        )
        with Scratch(documents.sparkSession) as scratch:
            partial_scores = scratch.table(
                partial_scores.withColumn("row_id", F.monotonically_increasing_id()),
                "scored",
            )
            rare_words = partial_scores.selectExpr(
                "row_id", "explode(rare) AS word"
            ).join(self.rare_counts, "word", "left")
            scores = partial_scores.join(
                rare_words.groupBy("row_id").agg(*map(F.expr, rare_aggs)),
                "row_id",
                "left",
            ).selectExpr(
                "doc_id",
                "n_tokens",
                f"n_tokens - size(rare) + coalesce(rare_known, 0) - {int(not self.train_documents)} AS n_known",
                f"{log_count_sum} - n_tokens * {double(log_normaliser)} AS base_score",
                f"symbol_logs + {log_count_sum} - mass_logs AS score",
            )
            return materialize_as_parquet(scores, "language-model-scores")


def _find_count_cutoff(counts: DataFrame, max_words: int) -> tuple[int, int, int]:
    """Return the count cutoff that at most ``max_words`` words exceed, and the total and distinct word counts.

    A corpus of N words has fewer than sqrt(2 N) distinct counts, which bounds the data collected to the driver.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies = histogram["count"].to_numpy()
    num_words = histogram["words"].to_numpy()
    return (
        int(frequencies[num_words.cumsum() > max_words].max(initial=0)),
        int(frequencies @ num_words),
        int(num_words.sum()),
    )


def fit_language_model(
    documents: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Fit the word counts and the network on every token of ``documents``.

    Null text is treated as empty, and rows are not deduplicated. With empty input, the model contains only the end
    token and the unknown word, with equal probability.
    """
    counts = documents.select("text").mapInArrow(
        _count_words, "word long, ending int, count long"
    )
    counts = materialize_as_parquet(
        counts.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    num_documents, (cutoff, num_words, num_distinct) = (
        documents.count(),
        _find_count_cutoff(counts, settings.held_words),
    )
    frequent = (
        counts.where(F.col("count") > cutoff)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    frequent_words = frequent["word"].to_numpy()
    frequent_counts = frequent["count"].to_numpy()
    num_modelled = min(settings.words, int((frequent_counts > 1).sum()))

    by_suffix = counts.where(
        ~F.col("word").isin(frequent_words[:num_modelled].tolist())
    ).groupBy("ending")
    suffixes = by_suffix.agg(
        (F.sum("count") + settings.smoothing * F.count("*")).alias("mass")
    )
    suffixes = (
        suffixes.orderBy(F.desc("mass"), "ending").limit(settings.endings).toArrow()
    )
    word_masses = frequent_counts[:num_modelled] + settings.smoothing
    suffix_masses = suffixes["mass"].to_numpy()
    unknown_mass = max(
        num_words
        + settings.smoothing * num_distinct
        - word_masses.sum()
        - suffix_masses.sum(),
        0,
    )
    masses = np.concatenate(
        [
            np.array([num_documents, unknown_mass, *suffix_masses])
            + settings.smoothing,
            word_masses,
        ]
    )

    suffixes = pd.Index(suffixes["ending"].to_numpy())
    train_vocabulary = _Vocabulary(
        pd.Index(frequent_words[:num_modelled]), suffixes, num_modelled
    )
    network = Gru(len(masses), settings.hidden)
    weights = _fit_weights(documents, train_vocabulary, network, masses, settings)
    return LanguageModel(
        _Vocabulary(pd.Index(frequent_words), suffixes, num_modelled),
        frequent_counts,
        counts.where(F.col("count") <= cutoff).select("word", "count"),
        masses,
        network,
        weights,
        settings.smoothing,
        train_documents=num_documents,
        train_tokens=num_words + num_documents,
        distinct_tokens=num_distinct + bool(num_documents),
    )
