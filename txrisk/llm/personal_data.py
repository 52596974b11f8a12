"""Pseudonymize personal data (PII) with surrogates that are consistent and unique across a corpus.

Surrogates are assigned on the deduplicated entity table. A candidate that collides with a real entity in the corpus
or with another entity's surrogate is rejected and regenerated. Only texts that may contain an entity are shuffled.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.entities import find_mentions, may_hold_entities
from txrisk.llm.surrogates import propose, format_surrogate
from txrisk.llm.tasks import (
    Batches,
    chunk_batches,
    apply_text_udf,
    temp_column_name,
    with_struct_fields,
)
from txrisk.sources.scratch import Scratch, materialize_as_parquet

_MAX_ATTEMPTS = 64
_ENTITY_KEY_COLUMNS = ["kind", "value"]
_SPANS_TYPE = "array<struct<start long, end long, kind string>>"


def _extract_mentions(documents: Batches) -> Batches:
    for batch in chunk_batches(documents):
        if matches := list(find_mentions(batch["text"])):
            mentions = pa.RecordBatch.from_pylist(
                [mention._asdict() for _, mention in matches]
            )
            yield mentions.append_column(
                "document", batch["document"].take([row for row, _ in matches])
            )


def _propose_surrogates(key: bytes, attempt: int, entities: Batches) -> Batches:
    for batch in entities:
        candidates = [
            propose(key, attempt=attempt, **entity) for entity in batch.to_pylist()
        ]
        yield batch.append_column("surrogate", pa.array(candidates))


def assign_surrogates(entities: DataFrame, key: bytes, scratch: Scratch) -> DataFrame:
    """Assign a ``surrogate`` to each distinct entity (``kind``, ``value``, ``gender``). Within a kind, surrogates are
    unique and never equal a real value. If several entities generate the same candidate, the smallest value gets it.
    """
    pending = entities
    reserved = entities.selectExpr("kind", "value AS surrogate")
    assigned = None
    schema = f"{entities.schema.toDDL()}, surrogate string"
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.mapInArrow(
            partial(_propose_surrogates, key, attempt), schema
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted = scratch.table(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value")),
            "surrogates",
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        if accepted.count() == pending.count():
            return assigned
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = scratch.table(
            pending.join(accepted, _ENTITY_KEY_COLUMNS, "left_anti"), "waiting"
        )
    raise RuntimeError(
        "the corpus has more entities of one kind than that kind has surrogates"
    )


def _apply_replacements(texts: pa.Array, replacements: pa.Array) -> pa.Array:
    results = []
    for text, edits in zip(texts, replacements):
        text = text.as_py()
        parts = []
        spans = []
        input_pos = 0
        output_pos = 0
        for edit in edits.as_py() or ():
            surrogate = format_surrogate(
                edit["kind"], edit["surrogate"], text[edit["start"] : edit["end"]]
            )
            start = output_pos + edit["start"] - input_pos
            parts += [text[input_pos : edit["start"]], surrogate]
            input_pos = edit["end"]
            output_pos = start + len(surrogate)
            spans.append((start, output_pos, edit["kind"]))
        results.append(("".join(parts) + text[input_pos:], spans))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
    return pa.array(
        results, pa.struct({"text": pa.string(), "replaced": pa.list_(span_type)})
    )


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize ``text`` and add ``replaced``, the ``start``, ``end`` and ``kind`` of each surrogate in the output.

    Detects person names, email addresses, phone, card, bank account and social security numbers, IP addresses, keys,
    tokens and passwords. An entity maps to the same surrogate regardless of location or formatting, and distinct
    entities map to distinct surrogates. Keep ``key`` secret: anyone who has it can test guesses against the surrogates.

    - Once a name is detected in a text, all its mentions in that text are replaced. Texts that contain the word
      without any supporting context keep it, since it may have another meaning there.
    - If a kind runs out of surrogates (an entity collides 64 times), the job fails rather than leak or merge entities.
    - Texts without entities, including null and empty ones, are unchanged. Long texts are scanned without truncation.
    - When mentions overlap, the more specific kind takes precedence. Numbers with an invalid checksum are unchanged.
    - Duplicate rows and rows with a null id are processed normally. Empty input returns an empty result.
    - Other columns are passed through. An existing ``replaced`` column is overwritten.
    """
    doc_hash = F.xxhash64("doc_id", "text")
    edits_col = temp_column_name()
    schema = (
        "start long, end long, kind string, value string, gender string, document long"
    )
    with Scratch(documents.sparkSession) as scratch:
        mentions = documents.select(doc_hash.alias("document"), "text").mapInArrow(
            _extract_mentions, schema
        )
        mentions = scratch.table(mentions, "mentions")
        entities = scratch.table(
            mentions.groupBy(*_ENTITY_KEY_COLUMNS).agg(F.max("gender").alias("gender")),
            "entities",
        )
        mapped_mentions = mentions.join(
            assign_surrogates(entities, key, scratch), _ENTITY_KEY_COLUMNS
        )
        sorted_edits = F.sort_array(
            F.collect_set(F.struct("start", "end", "kind", "surrogate"))
        )
        # Only this table persists after scratch cleanup, and it contains none of the original values.
        replacements = materialize_as_parquet(
            mapped_mentions.groupBy("document").agg(sorted_edits.alias(edits_col)),
            "replacements",
        )

    may_contain_pii = apply_text_udf(may_hold_entities, "boolean")
    joined = documents.where(may_contain_pii).join(
        replacements, doc_hash == replacements["document"], "left"
    )
    rewritten = F.arrow_udf(
        _apply_replacements, f"text string, replaced {_SPANS_TYPE}"
    ).asNondeterministic()("text", edits_col)
    pseudonymized = with_struct_fields(
        joined.drop(replacements["document"]), rewritten
    ).drop(edits_col)
    return pseudonymized.unionByName(
        documents.where(~may_contain_pii).withColumn(
            "replaced", F.array().cast(_SPANS_TYPE)
        )
    )
