"""Queries that run the corpus operators with production settings. Each takes a SparkSession and an input folder.

The folder contains the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic)
and ``embeddings`` (vec_id, embedding, label).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.filter_audit import audit_filters, build_cleaning_filters
from txrisk.llm.importance import importance_resample
from txrisk.llm.language_model import fit_language_model
from txrisk.llm.manifest import (
    FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
)
from txrisk.llm.minhash import MinHash
from txrisk.llm.mixing import mix_sources
from txrisk.llm.near_duplicates import find_near_duplicate_groups
from txrisk.llm.packing import pack_documents
from txrisk.llm.personal_data import replace_personal_data
from txrisk.llm.repeats import remove_repeated_spans
from txrisk.llm.search import quantize_embeddings, top_k_by_inner_product
from txrisk.llm.similar_vectors import near_duplicate_vectors
from txrisk.llm.topics import with_topics
from txrisk.llm.toxicity import classify_toxicity
from txrisk.sources.tables import read_table, spread

SURROGATE_SECRET_CONF = "spark.txrisk.surrogateSecret"


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the secret key used to generate surrogates. The default is public and only suitable for testing."""
    return spark.conf.get(SURROGATE_SECRET_CONF, "public trial key").encode()


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Resample documents for quality and return each one's importance weight, Gumbel key and selection flag."""
    sampled = importance_resample(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return sampled.select("doc_id", "log_weight", "sample_key", "kept")


def metric_tree_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th vector, quantized to 10 fractional bits."""
    vectors = quantize_embeddings(read_table(spark, folder, "embeddings"), scale=1024)
    return top_k_by_inner_product(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def raked_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample half the tokens with flattened source, language and topic distributions, and return each document's
    cell, sampling probability and selection flag."""
    mixed = mix_sources(with_topics(read_table(spark, folder, "documents")))
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept"
    )


def toxicity_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's per-category and overall toxicity probabilities and its toxicity flag."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return classify_toxicity(documents, read_table(spark, folder, "labels")).drop(
        "text"
    )


def odd_sketch_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 over five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHash(percent=85)
    )


def least_squares_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        spread(read_table(spark, folder, "documents")), get_tokenizer_path()
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def recurrent_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 90% of the corpus, and under the
    model's unigram baseline."""
    documents = read_table(spark, folder, "documents")
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 10 = 0, true)")
    model = fit_language_model(documents.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(spread(documents)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with personal data and secrets replaced by surrogates, and the replaced spans."""
    pseudonymized = replace_personal_data(
        read_table(spark, folder, "documents"), get_surrogate_key(spark)
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "size(replaced) AS n_replaced", "replaced"
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in duplicate 20-word windows, and the SHA-256 of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    cleaned = remove_repeated_spans(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def cross_polytope_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count and group within its label, using a cosine threshold of 0.98."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), cosine=0.98)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-language kept, removed and loss counts at each step of all 120 orderings of five cleaning filters."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return audit_filters(documents, labels, build_cleaning_filters())


def merkle_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hashes in the corpus Merkle tree and whether its proof verifies after simulated tampering.

    Tampering is simulated by stripping line breaks from documents whose id has an even checksum.
    """
    is_altered = F.expr(r"crc32(string(doc_id)) % 2 = 0 AND contains(text, '\n')")
    stripped_text = F.replace(F.col("text"), F.lit("\n"))
    altered_leaf = F.when(
        is_altered,
        leaf_digest([stripped_text if field == "text" else field for field in FIELDS]),
    )
    manifest = build_manifest(
        read_table(spark, folder, "documents"), carry={"altered_leaf": altered_leaf}
    )
    return manifest.select(
        *("doc_id", "leaf", "subroot", "root"),
        proof_digest(manifest.proof).alias("proof_sha256"),
        compute_root_from_proof(
            F.coalesce("altered_leaf", "leaf"), manifest.proof
        ).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
