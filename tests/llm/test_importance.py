import math
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    labels,
    make_edge_case_rows,
    prose,
    collect_as_dicts,
)
from txrisk.llm.importance import hash_ngrams, importance_resample, add_sample_keys


def make_low_quality_text(rng: Random, kind: int) -> str:
    """Generate low-quality text: all caps (``kind`` 0), symbol noise (1) or repeated words (2)."""
    words = prose(rng, 60).split()
    return " ".join(
        [
            [w.upper() + "!" for w in words],
            [w + "#%" for w in words],
            sorted(words[:3] * 20),
        ][kind]
    )


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    return [
        (
            n,
            (
                make_low_quality_text(rng, n % 3)
                if n % 5 == 0
                else prose(rng, rng.randint(1, 200))
            ),
        )
        for n in range(400)
    ]


def test_drops_unlabelled_low_quality_text_and_keeps_clean_text(spark, corpus):
    label_rows = [(n, int(n % 5 > 0), None) for n in range(150)] + [
        (None, 0, 0),
        (151, None, 1),
        (1, 0, 0),
    ]
    result = collect_as_dicts(
        importance_resample(documents(spark, corpus), labels(spark, label_rows))
    )
    assert {row["doc_id"] for row in result if not row["kept"]} == set(range(0, 400, 5))
    assert {row["count"] for row in result} == {"clash"}


def test_log_weights_match_unhashed_reference(spark):
    def extract_ngrams(text: str) -> list:
        words = text.split()
        shapes = [
            (word[0].isupper(), word[-1].isalpha(), word == prev_word)
            for prev_word, word in pairwise(["", *words])
        ]
        return [*words, *shapes, *pairwise(words), *pairwise(shapes)]

    rng = Random(2)
    texts = [
        prose(rng, 30, ["the", "cat", "Sat", "on!"][: 3 + i % 2]) for i in range(40)
    ]
    target_counts, raw_counts = (
        Counter(ngram for text in subset for ngram in extract_ngrams(text))
        for subset in (texts[:20:2], texts)
    )
    ratios = {
        ngram: (target_counts[ngram] * raw_counts.total() / target_counts.total() + 50)
        / (raw_counts[ngram] + 50)
        for ngram in raw_counts
    }
    labels_df = labels(spark, [(n, 1 - n % 2, 0) for n in range(20)])
    result_df = importance_resample(documents(spark, enumerate(texts)), labels_df)
    expected = [
        sum(math.log(ratios[ngram]) for ngram in extract_ngrams(text)) for text in texts
    ]
    assert [
        row["log_weight"] for row in collect_as_dicts(result_df.orderBy("doc_id"))
    ] == pytest.approx(expected)


def test_fixed_size_sample_keeps_top_keys_regardless_of_partitioning(spark, corpus):
    labels_df = labels(spark, [(n, 1, 0) for n in range(1, 100, 5)])
    result = collect_as_dicts(
        importance_resample(documents(spark, corpus), labels_df, size=37)
    )
    assert [
        row["kept"] for row in sorted(result, key=lambda row: -row["sample_key"])
    ] == [True] * 37 + [False] * 363
    repartitioned_df = importance_resample(
        documents(spark, corpus).repartition(3), labels_df, size=37
    ).where("kept")
    assert {row["doc_id"] for row in collect_as_dicts(repartitioned_df)} == {
        row["doc_id"] for row in result if row["kept"]
    }


def test_top_k_sampling_is_proportional_to_weights(spark):
    log_ratios = np.zeros(1024)
    log_ratios[hash_ngrams(pa.array(["good"]), 1024)[0][0]] = np.log(3)
    df = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'good', 'poor') AS text"
    )
    sample_pdf = add_sample_keys(df, log_ratios).toPandas().nlargest(2000, "sample_key")
    assert (sample_pdf.text == "good").mean() == pytest.approx(0.75, abs=0.03)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows(0)
    result = collect_as_dicts(
        importance_resample(documents(spark, rows), labels(spark, [(6, 1, 0)]), size=1)
    )
    assert len(result) == len(rows)
    assert all(
        row["log_weight"] == 0 for row in result if not (row["text"] or "").strip()
    )
    assert len({row["sample_key"] for row in result if row["doc_id"] == 6}) == 1
    assert [row["kept"] for row in result if row["doc_id"] == 6] == [True, True]


def test_keeps_all_rows_without_labels_and_handles_empty_input(spark, corpus):
    assert (
        importance_resample(documents(spark, corpus), labels(spark, []))
        .where("kept")
        .count()
        == 400
    )
    assert (
        importance_resample(documents(spark, []), labels(spark, [(1, 1, 0)])).collect()
        == []
    )
