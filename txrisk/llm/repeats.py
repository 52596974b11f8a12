"""Exact substring deduplication of word sequences, using matching statistics against sharded FM-indexes.

Searching every document against every shard would be quadratic, so text is partitioned by content. A window's anchor
(minimizer) is its word n-gram with the smallest hash, and consecutive windows with the same anchor form a passage.
Identical windows have identical anchors, so a passage is only searched in its anchor's shard, and is skipped if the
anchor is unique. Each shard indexes its distinct passages in corpus order and searches all its passages in that index.

Hot anchors are salted across several shards to limit skew. Windows with no earlier match in their shard go through
another pass, keyed by their own words and with far fewer salts, until each key maps to a single shard. This keeps
shard sizes bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    offsets_to_row_indices,
    ranges,
    find_run_starts,
    to_binary_array,
    to_list_array,
)
from txrisk.llm.fm_index import FMIndex
from txrisk.llm.tasks import Batches, fields, chunk_batches, map_groups, apply_text_udf
from txrisk.llm.words import ngram_hashes, split_words
from txrisk.sources.scratch import Scratch, materialize_as_parquet

# A span of words in a document. `version` distinguishes different texts with the same id. Segments still to be
# searched also carry their word hashes (`words`) and the number of segments that may share their key (`rivals`).
_SEGMENT_SCHEMA = (
    "doc_id long, version int, start int, end int, rivals long, words binary"
)
_CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start long, end long>>, text string"


@dataclass(frozen=True)
class RepeatSettings:
    """Deduplication settings. A shard holds about ``shard_passages`` passages, up to about ``key_passages`` per key."""

    window_words: int = 20
    anchor_words: int = 8
    shard_passages: int = 8192
    key_passages: int = 2048

    def __post_init__(self):
        if not 0 < self.anchor_words <= self.window_words or self.key_passages < 2:
            raise ValueError(
                "an anchor must fit in a window, and a shard must take two passages of a key"
            )


def _extract_passages(
    hashes: np.ndarray, offsets: np.ndarray, settings: RepeatSettings
) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, start position and length of every passage."""
    ngrams = ngram_hashes(hashes, settings.anchor_words)
    # Pack the position into the low 32 bits so the minimum also gives its location. Ties go to the leftmost n-gram.
    rolling_min = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
    width = 1
    ngrams_per_window = settings.window_words - settings.anchor_words + 1
    while step := min(width, ngrams_per_window - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    window_starts = ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - settings.window_words + 1, 0)
    )
    anchor_positions = rolling_min[window_starts].astype(np.uint32)
    run_starts = find_run_starts(anchor_positions)
    lengths = np.diff(run_starts, append=len(window_starts)) + settings.window_words - 1
    return (
        ngrams[anchor_positions[run_starts]].view(np.int64),
        window_starts[run_starts],
        lengths,
    )


def _compute_anchors(settings: RepeatSettings, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    anchors, passage_starts, _ = _extract_passages(
        words.hashes(), words.bounds, settings
    )
    return to_list_array(anchors, np.searchsorted(passage_starts, words.bounds))


def _build_span_batch(
    source: pa.RecordBatch, rows, starts, lengths, key_counts=None, word_hashes=None
) -> pa.RecordBatch:
    """Build a ``_SEGMENT_SCHEMA`` batch of spans for the documents at the given ``rows`` of ``source``."""
    columns = {name: source[name].take(rows) for name in ("doc_id", "version")}
    columns |= {
        "start": starts.astype(np.int32),
        "end": (starts + lengths).astype(np.int32),
    }
    if word_hashes is None:
        return pa.record_batch(
            columns
            | {"rivals": np.zeros_like(rows), "words": pa.nulls(len(rows), pa.binary())}
        )
    return pa.record_batch(
        columns
        | {
            "rivals": key_counts,
            "words": to_binary_array(word_hashes, lengths_to_offsets(lengths)),
        }
    )


def _extract_shared_passages(settings: RepeatSettings, documents: Batches) -> Batches:
    """Yield the passages whose anchor is one of the document's shared ``anchors``."""
    for batch in chunk_batches(documents):
        words = split_words(batch["text"])
        hashes = words.hashes()
        anchors, passage_starts, lengths = _extract_passages(
            hashes, words.bounds, settings
        )
        shared_anchors, first_indices = np.unique(
            from_list_array(batch["anchors"])[0], return_index=True
        )
        indexer = pd.Index(shared_anchors).get_indexer(anchors)
        anchors, passage_starts, lengths, indexer = (
            column[indexer >= 0]
            for column in (anchors, passage_starts, lengths, indexer)
        )
        rows = np.searchsorted(words.bounds, passage_starts, "right") - 1
        starts = passage_starts - words.bounds[rows]
        key_counts = from_list_array(batch["counts"])[0][first_indices[indexer]]
        passages = _build_span_batch(
            batch,
            rows,
            starts,
            lengths,
            key_counts,
            hashes[ranges(passage_starts, lengths)],
        )
        yield passages.append_column("key", pa.array(anchors))


def _interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _find_earlier_matches(
    symbols: np.ndarray, offsets: np.ndarray, passage_ids: np.ndarray, window: int
) -> tuple:
    """Index the distinct passages and search each passage against those that precede it. ``passage_ids`` must be
    assigned in order of first occurrence. Later duplicates of a passage have the same result, so they share a query.
    """
    lengths = np.diff(offsets)
    distinct_before = np.concatenate([[0], np.maximum.accumulate(passage_ids) + 1])
    is_new = np.diff(distinct_before) > 0
    index = FMIndex(
        symbols[np.repeat(is_new, lengths)], lengths_to_offsets(lengths[is_new])
    )
    _, query_rows, query_ids = np.unique(
        2 * passage_ids + is_new, return_index=True, return_inverse=True
    )
    query_symbols = symbols[ranges(offsets[query_rows], lengths[query_rows])]
    query_offsets = lengths_to_offsets(lengths[query_rows])
    matched_queries, starts, ends = index.long_matches(
        query_symbols, query_offsets, distinct_before[query_rows], window
    )
    match_offsets = np.searchsorted(matched_queries, np.arange(len(query_rows) + 1))
    match_counts = np.diff(match_offsets)[query_ids]
    rows = offsets_to_row_indices(lengths_to_offsets(match_counts))
    match_indices = ranges(match_offsets[query_ids], match_counts)
    shift = offsets[rows] - query_offsets[query_ids[rows]]
    return rows, starts[match_indices] + shift, ends[match_indices] + shift


def _search_shard(window: int, shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield spans that match earlier text in the shard, then unmatched windows that may occur under another salt."""
    shard = shard.take(
        np.lexsort([shard[name].to_numpy() for name in ("start", "version", "doc_id")])
    )
    dedup_keys = np.stack(
        [shard[name].to_numpy() for name in ("doc_id", "version", "start")]
    )
    shard = shard.filter(
        np.concatenate([[True], (dedup_keys[:, 1:] != dedup_keys[:, :-1]).any(axis=0)])
    )
    hashes, offsets = from_binary_array(shard["words"], np.uint64)
    passage_lengths = np.diff(offsets)
    passage_ids = shard["words"].dictionary_encode().indices.to_numpy()
    rows, starts, ends = _find_earlier_matches(
        pd.factorize(hashes)[0], offsets, passage_ids, window
    )
    doc_shifts = shard["start"].to_numpy() - offsets[:-1]
    salt_counts = shard["salts"].to_numpy()
    yield _build_span_batch(shard, rows, starts + doc_shifts[rows], ends - starts)

    salted_rows = np.flatnonzero(salt_counts > 1)
    if len(salted_rows):
        window_starts = ranges(
            offsets[salted_rows], passage_lengths[salted_rows] - window + 1
        )
        window_starts = window_starts[
            ~_interval_mask(len(hashes), starts, ends - window + 1)[window_starts]
        ]
        rows = np.searchsorted(offsets, window_starts, "right") - 1
        lengths = np.full(len(window_starts), window)
        yield _build_span_batch(
            shard,
            rows,
            window_starts + doc_shifts[rows],
            lengths,
            salt_counts[rows],
            hashes[ranges(window_starts, lengths)],
        )


def _find_shared_anchors(
    texts: DataFrame, settings: RepeatSettings, scratch: Scratch
) -> DataFrame:
    """Return each document's non-unique anchors with their corpus counts. Other anchors are deleted from disk."""
    anchors = texts.select(
        "doc_id",
        apply_text_udf(partial(_compute_anchors, settings), "array<long>").alias(
            "anchors"
        ),
    )
    with Scratch(texts.sparkSession) as local_scratch:
        anchors = local_scratch.table(anchors, "anchors").selectExpr(
            "doc_id", "explode(anchors) AS anchor"
        )
        counts = local_scratch.table(
            anchors.groupBy("anchor").count().where("count > 1"), "counts"
        )
        shared_anchors = (
            anchors.join(counts, "anchor")
            .groupBy("doc_id")
            .agg(F.expr("collect_list((anchor, count)) AS shared"))
        )
        return scratch.table(shared_anchors, "shared-anchors")


def _find_duplicate_spans(
    texts: DataFrame, settings: RepeatSettings, scratch: Scratch
) -> DataFrame:
    """Return possibly overlapping word spans that cover every window with an earlier occurrence."""
    shared_anchors = _find_shared_anchors(texts, settings, scratch)
    candidates = texts.join(
        shared_anchors.selectExpr(
            "doc_id", "shared.anchor AS anchors", "shared.count AS counts"
        ),
        "doc_id",
    )
    pending = candidates.mapInArrow(
        partial(_extract_shared_passages, settings), f"{_SEGMENT_SCHEMA}, key long"
    )
    matches_by_pass = []
    while True:
        salted = pending.withColumn(
            "salts", F.ceil(F.col("rivals") / settings.key_passages)
        ).selectExpr(
            f"xxhash64(key, pmod(xxhash64(doc_id, start, {len(matches_by_pass)}), salts)) AS shard_key",
            "* EXCEPT (key, rivals, end)",
        )
        search_fn = partial(_search_shard, settings.window_words)
        results = scratch.table(
            map_groups(
                salted, "shard_key", search_fn, _SEGMENT_SCHEMA, settings.shard_passages
            ),
            "matches",
        )
        matches_by_pass.append(results.where("rivals = 0"))
        pending = results.where("rivals > 0").withColumn("key", F.xxhash64("words"))
        if pending.isEmpty():
            return reduce(lambda acc, df: acc.union(df), matches_by_pass)


def _remove_matched_spans(documents: Batches) -> Batches:
    for batch in chunk_batches(documents):
        words = split_words(batch["text"])
        starts, match_offsets = from_list_array(batch["starts"])
        rows = offsets_to_row_indices(match_offsets)
        # Pad each document with one unused position so intervals from adjacent documents do not merge.
        padded_offsets = words.bounds + np.arange(len(batch) + 1)
        is_removed = _interval_mask(
            padded_offsets[-1],
            starts + padded_offsets[rows],
            from_list_array(batch["ends"])[0] + padded_offsets[rows],
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).T
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        rows = offsets_to_row_indices(span_offsets)
        text_bytes, text_offsets = from_binary_array(
            batch["text"].fill_null(""), np.uint8
        )
        byte_starts = words.starts[starts - rows]
        byte_ends = np.minimum(
            np.append(words.starts, len(text_bytes))[ends - rows],
            text_offsets[rows + 1],
        )
        cleaned_offsets = (
            text_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        cleaned_texts = to_binary_array(
            np.delete(text_bytes, ranges(byte_starts, byte_ends - byte_starts)),
            cleaned_offsets,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "removed": to_list_array(
                    fields(
                        start=starts - padded_offsets[rows],
                        end=ends - padded_offsets[rows],
                    ),
                    span_offsets,
                ),
                "text": cleaned_texts.view(pa.string()),
            }
        )


def remove_repeated_spans(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans and the deduplicated ``text`` per row.

    A word and its trailing whitespace are removed if it lies in a window of ``window_words`` words that also starts
    earlier, either in a document with a smaller id or in the same document. Windows are matched against the original
    input, words are compared without normalization, and the first occurrence is kept.

    - Null text is treated as empty. Texts shorter than a window are unchanged, and long texts are searched without
      truncation.
    - Rows with the same id and text count as one document, and each gets the same result. Different texts with the
      same id are ordered by hash. Rows with a null id cannot be ordered, so they are unchanged and affect no others.
    - Empty input returns an empty result. Other columns are ignored.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "hash(text) AS version", "text"
    )
    with Scratch(documents.sparkSession) as scratch:
        matches = _find_duplicate_spans(
            texts.where("doc_id IS NOT NULL"), settings, scratch
        )
        matches = matches.groupBy("doc_id", "version").agg(
            F.expr("collect_list((start, end)) AS matches")
        )
        matches = materialize_as_parquet(matches, "repeats")
    joined = texts.join(matches, ["doc_id", "version"], "left")
    joined = joined.selectExpr(
        "doc_id", "text", "matches.start AS starts", "matches.end AS ends"
    )
    return joined.mapInArrow(_remove_matched_spans, _CLEANED_SCHEMA)
