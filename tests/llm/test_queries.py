import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import collect_as_dicts, tokenize_words
from tests.support import assert_same_table, get_data_dir, keyed, run_sql
from txrisk.llm import queries, queries_sql
from txrisk.sources.tables import read_table

SQL_BY_QUERY = {
    queries.metric_tree_search: queries_sql.HIGHEST_INNER_PRODUCTS,
    queries.odd_sketch_duplicates: queries_sql.SHINGLE_DUPLICATE_GROUPS,
    queries.repeated_substrings: queries_sql.WORDS_IN_REPEATED_WINDOWS,
    queries.cross_polytope_duplicates: queries_sql.COSINE_DUPLICATE_GROUPS,
    queries.filter_interactions: queries_sql.FILTER_ORDER_COUNTS,
}


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_table(
        query(spark, folder).toArrow(), run_sql(SQL_BY_QUERY[query], folder)
    )


def test_chunk_checksums_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    chunks = collect_as_dicts(queries.least_squares_packing(spark, folder))
    for chunk in chunks:
        chunk_token_ids = token_ids[chunk["doc_id"]][chunk["start"] :][
            : chunk["length"]
        ]
        assert chunk["ids_crc32"] == zlib.crc32(np.array(chunk_token_ids, "<u4"))
    total_tokens = sum(chunk["length"] for chunk in chunks)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 0.99 * 1024 * len({chunk["sequence_id"] for chunk in chunks})
    )


def test_language_model_beats_count_baseline_on_held_out_documents(
    spark, folder, texts
):
    scores = keyed(queries.recurrent_model_scores(spark, folder), "doc_id")
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 10 == 0}
    assert {n for n, row in scores.items() if row["held_out"]} == held_out and set(
        scores
    ) == set(texts)
    assert scores[0]["train_tokens"] == sum(
        len(tokenize_words(text)) + 1 for n, text in texts.items() if n not in held_out
    )
    assert sum(scores[n]["score"] for n in held_out) > 0.97 * sum(
        scores[n]["base_score"] for n in held_out
    )


def test_filters_match_labels_and_mixture_samples_half_of_tokens(spark, folder, texts):
    labels_pdf = read_table(spark, folder, "labels").toPandas()
    quality_pdf = queries.quality_resampling(spark, folder).toPandas()
    toxicity_pdf = (
        queries.toxicity_chain(spark, folder)
        .withColumnRenamed("toxic", "flagged")
        .toPandas()
    )
    labelled_pdf = labels_pdf.merge(quality_pdf).merge(toxicity_pdf)
    mixture_pdf = queries.raked_mixture(spark, folder).toPandas()
    assert len(quality_pdf) == len(toxicity_pdf) == len(mixture_pdf) == len(texts)
    assert (labelled_pdf.kept == labelled_pdf.quality).mean() > 0.95 and (
        labelled_pdf.flagged == labelled_pdf.toxic
    ).mean() > 0.95
    assert mixture_pdf.probability @ mixture_pdf.n_tokens == pytest.approx(
        mixture_pdf.n_tokens.sum() / 2, rel=0.01
    )
