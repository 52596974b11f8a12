"""Pack tokenised documents into fixed-length sequences.

Documents are tokenised once and split into full windows and a remainder. The planner only receives the histogram of
piece lengths. Pieces are then indexed within each length, and each piece's position is computed from its index.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import lengths_to_offsets, ranges, to_binary_array
from txrisk.llm.packing_plan import plan_packing
from txrisk.llm.tasks import Batches, broadcast_if_small, chunk_batches
from txrisk.llm.tokenizer import ByteLevelBpe
from txrisk.session import create_df_from_tuples
from txrisk.sources.scratch import materialize_as_parquet

DEFAULT_SEQUENCE_LENGTH = 1024

_TOKEN_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary, task int, number long"
_SLOT_SCHEMA = "length long, first long, count long, position long, run long, stride long, method string"


def _split_into_pieces(
    tokenizer: ByteLevelBpe, window: int, end_id: int, documents: Batches
) -> Batches:
    """Tokenise documents, split them into pieces and index the pieces of each length within this partition."""
    encode = tokenizer.encoder()
    end_token = np.array([end_id], "<u4")
    length_counts = Counter()
    for batch in chunk_batches(documents):
        token_ids = [
            np.concatenate([encode(text or ""), end_token], dtype="<u4")
            for text in batch["text"].to_pylist()
        ]
        doc_lengths = np.array([len(document) for document in token_ids])
        piece_counts = -(-doc_lengths // window)
        rows = np.repeat(np.arange(len(token_ids)), piece_counts)
        starts = ranges(0, piece_counts) * window
        lengths = np.minimum(doc_lengths[rows] - starts, window)
        piece_indices = []
        for length in lengths.tolist():
            piece_indices.append(length_counts[length])
            length_counts[length] += 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[rows],
                "token_ids": to_binary_array(
                    np.concatenate(token_ids), lengths_to_offsets(lengths)
                ),
                "task": np.full(len(rows), TaskContext.get().partitionId(), np.int32),
                "number": piece_indices,
            }
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    max_depth: int = 3,
    max_padding: float = 1 / 64,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` within the document's tokens, ``doc_tokens``,
    little-endian 32-bit ``token_ids``, and the ``sequence_id`` and ``offset`` the piece is assigned to.

    ``end_id`` is appended to every document. Sequences are numbered from 0 and filled contiguously from offset 0.
    A remainder is split again only if keeping it whole would pad more than ``max_padding`` of a sequence.

    - A null or empty text yields only ``end_id``. A long text spans as many sequences as it needs.
    - Every row is packed, including duplicates and rows with a null id. Pieces of equal length are interchangeable;
      their assignment to positions depends on the partitioning and order of the input.
    - Empty input gives an empty result, and other columns are ignored.
    """
    split_fn = partial(
        _split_into_pieces, ByteLevelBpe.from_file(tokenizer_path), window, end_id
    )
    pieces = materialize_as_parquet(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
            split_fn, _PIECE_SCHEMA
        ),
        "pieces",
    )
    task_offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY task) - count AS earlier"
    )
    task_counts = materialize_as_parquet(
        pieces.groupBy("task", "length").count().selectExpr("*", task_offset_expr),
        "piece-counts",
    )
    histogram = dict(task_counts.groupBy("length").sum("count").collect())
    plan = plan_packing(histogram, window, max_depth, max_gap=int(max_padding * window))
    slots = create_df_from_tuples(documents.sparkSession, plan, _SLOT_SCHEMA)

    head_length_expr = f"least(length, {window} - place % {window})"
    parts_expr = f"array((0L AS skip, {head_length_expr} AS size), ({head_length_expr} AS skip, length - {head_length_expr} AS size))"
    return (
        pieces.join(broadcast_if_small(task_counts.drop("count")), ["task", "length"])
        .join(F.broadcast(slots), "length")
        .withColumn("turn", F.expr("earlier + number - first"))
        .where("turn >= 0 AND turn < count")
        .withColumn(
            "place", F.expr("position + turn div run * stride + turn % run * length")
        )
        .selectExpr("*", f"inline({parts_expr})")
        .where("size > 0")
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "size AS length",
            "doc_tokens",
            f"substring(token_ids, int({_TOKEN_ID_BYTES} * skip + 1), int({_TOKEN_ID_BYTES} * size)) AS token_ids",
            f"(place + skip) div {window} AS sequence_id",
            f"(place + skip) % {window} AS offset",
        )
    )


def assemble_sequences(
    pieces: DataFrame, window: int = DEFAULT_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus piece ``doc_ids`` and ``lengths`` for attention masks.

    Sequences are padded to ``window``, except those whose length is a power of two.
    """
    pad_token = F.lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little"))
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_ids = F.when(F.bit_count("n_tokens") == 1, token_ids).otherwise(
        F.rpad(token_ids, _TOKEN_ID_BYTES * window, pad_token)
    )
    mask_cols = (
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )
    return sequences.select(
        "sequence_id", "n_tokens", padded_ids.alias("token_ids"), *mask_cols
    )
