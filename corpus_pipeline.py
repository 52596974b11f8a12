"""Pipeline from raw documents to packed training sequences: filter, deduplicate, pseudonymise, mix and pack.

Each stage takes a Spark session, the previous stage's output and the table directory. All stages except the last
return only the ``documents`` columns. Empty input produces empty output. See the operator docstrings for how null,
empty, long, tied and duplicate rows are handled; the stage docstrings below describe the effect on the corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.importance import importance_resample
from txrisk.llm.minhash import MinHash
from txrisk.llm.mixing import mix_sources
from txrisk.llm.near_duplicates import drop_near_duplicates
from txrisk.llm.packing import pack_documents
from txrisk.llm.personal_data import replace_personal_data
from txrisk.llm.queries import get_surrogate_key, get_tokenizer_path
from txrisk.llm.topics import with_topics
from txrisk.sources.scratch import Scratch, materialize_as_parquet
from txrisk.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled high quality as the target distribution. Null
    and empty texts get a neutral weight."""
    return (
        importance_resample(docs, read_table(spark, sf_dir, "labels"))
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (80% Jaccard similarity on five-word shingles). Duplicate rows
    are kept once; texts with no words never match other texts and are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), MinHash(percent=80))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with surrogates and recompute ``n_chars`` for modified texts. No rows are dropped."""
    pseudonymised_df = replace_personal_data(
        docs.select(*DOCUMENT_COLUMNS), get_surrogate_key(spark)
    )
    n_chars = F.expr("IF(size(replaced) > 0, length(text), n_chars)")
    return pseudonymised_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, smoothing the source, language and topic distributions. A null source or language is
    treated as its own category."""
    return mix_sources(with_topics(docs)).where("kept").select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk with its token ids, checksum and position."""
    return pack_documents(docs, get_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", deduplicate),
    ("personal_data", pseudonymise),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs, (*cleaning_stages, (final_name, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with Scratch(spark) as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return materialize_as_parquet(final_stage(spark, docs, sf_dir), final_name)
