"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.session import create_df_from_records, create_df_from_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """kept log_weight sample_key probability topic n_tokens quality toxic p_toxic replaced document count first
    bucket component node other start end length offset version key value kind score rank shard a.b""".split()

_SYLLABLES = "ka lo mi tu re sa no vi de pu".split()
WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]


def prose(rng: Random, num_words: int, vocabulary: list[str] = WORDS) -> str:
    return " ".join(rng.choices(vocabulary, k=num_words))


def tokenize_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, ...)`` tuples, adding columns that conflict with operator columns."""
    return add_conflicting_columns(
        create_df_from_records(
            spark,
            (dict(zip(("doc_id", "text", "lang", "source"), r)) for r in rows),
            DOCUMENTS_SCHEMA,
        )
    )


def labels(spark: SparkSession, rows) -> DataFrame:
    return add_conflicting_columns(create_df_from_tuples(spark, rows, LABELS_SCHEMA))


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null, empty, blank, very long and non-ASCII text, a duplicate row, and rows with null ids."""
    rng = Random(first_id)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "x" * 100_000,
        prose(rng, 120_000),
        "Ünï cödé \0 漢字 🙂",
        prose(rng, 30),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, prose(rng, 30)), (None, None)]


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
