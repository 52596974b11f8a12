import math
import time
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    WORDS,
    documents,
    make_edge_case_rows,
    prose,
    collect_as_dicts,
    add_conflicting_columns,
)
from tests.support import settings
from txrisk.llm.mixing import Mixture, calibrate, mix_sources
from txrisk.llm.raking import rake
from txrisk.llm.topics import with_topics
from txrisk.session import BROADCAST_BYTES_KEY, create_df_from_tuples


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a skewed corpus: one source has over a third of the rows, and each topic occurs in only one language."""
    df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "IF(id % 3 = 0, 'web', element_at(array('web', 'books', 'code', NULL), int(pmod(hash(id), 4)) + 1)) AS source",
        "int(pmod(hash(id, 1), IF(id % 3 = 0, 3, 4))) AS topic",
        "IF(topic < 3, 'en', 'de') AS lang",
        "10 + id % 90 AS n_tokens",
    )
    return add_conflicting_columns(df)


def test_raking_matches_all_marginals_with_one_factor_per_category():
    rng = np.random.default_rng(0)
    token_counts = rng.uniform(50, 100, 24)
    codes = np.indices((4, 3, 2)).reshape(3, -1)
    target_marginals = [100 * rng.dirichlet([20] * size) for size in (4, 3, 2)]
    probabilities = rake(token_counts, codes, target_marginals)
    for dimension_codes, marginal in zip(codes, target_marginals):
        assert np.bincount(
            dimension_codes, token_counts * probabilities
        ) == pytest.approx(marginal, rel=1e-4)
    assert np.linalg.matrix_rank(probabilities.reshape(4, 6), tol=1e-9) == 1


def test_raking_caps_probability_at_one_when_target_exceeds_available_tokens():
    assert rake(
        np.array([10.0, 100.0]), [np.array([0, 1])], [np.array([40.0, 40.0])]
    ) == pytest.approx([1, 0.4])


def test_sample_matches_target_shares(corpus):
    targets = {
        "source": {"web": 2, "books": 1, None: 1},
        "lang": {"en": 0.6, "de": 0.4},
    }
    calibration = calibrate(corpus, Mixture(targets=targets, token_share=0.2))
    report = calibration.report().toPandas()
    mixed_pdf = calibration.sample(corpus).toPandas()
    assert report.expected.tolist() == pytest.approx(report.wanted.tolist(), rel=1e-4)
    sample_pdf = mixed_pdf[mixed_pdf.kept].fillna({"source": "none"})
    assert sample_pdf.n_tokens.sum() / mixed_pdf.n_tokens.sum() == pytest.approx(
        0.2, abs=0.01
    )
    for dimension, expected_shares in (
        ("source", {"web": 0.5, "books": 0.25, "none": 0.25}),
        ("lang", targets["lang"]),
    ):
        actual_shares = (
            sample_pdf.groupby(dimension).n_tokens.sum() / sample_pdf.n_tokens.sum()
        )
        assert actual_shares.to_dict() == pytest.approx(expected_shares, abs=0.015)


def test_smoothed_targets_are_consistent_across_dimensions(corpus):
    calibration = calibrate(corpus, Mixture(exponent=0.5, token_share=0.3))
    report = calibration.report().toPandas()
    assert report.expected.tolist() == pytest.approx(report.wanted.tolist(), rel=1e-4)
    sources = report[(report.dimension == "source") & (report.available > 0)]
    assert (sources.wanted / sources.available**0.5).std() == pytest.approx(0, abs=1e-6)
    assert (
        len(sources) == 4
        and calibration.sample(corpus).where("probability > 0").count() == 60_000
    )


def test_table_backed_calibration_matches_in_memory_probabilities(corpus):
    mixture = Mixture(
        targets={"lang": {"en": 0.6, "de": 0.4}}, exponent=0.5, token_share=0.2
    )
    in_memory = calibrate(corpus, mixture)
    with settings(corpus.sparkSession, {BROADCAST_BYTES_KEY: 2_000}):
        table_backed = calibrate(corpus, mixture)
    assert (
        in_memory.rare_up_to == 0
        and table_backed.cells.where(f"documents > {table_backed.rare_up_to}").count()
        == 3
    )
    expected, actual = (
        calibration.sample(corpus)
        .select("doc_id", "probability")
        .toPandas()
        .sort_values("doc_id")
        .to_numpy()
        for calibration in (in_memory, table_backed)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-6)
    report = table_backed.report().toPandas()
    assert len(report) == 10 and report.expected.tolist() == pytest.approx(
        report.wanted.tolist(), rel=1e-4
    )


def test_high_cardinality_sources_each_get_their_target_share(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "'' AS text", "nullif(id, 7) AS source", "id + 100 AS n_tokens"
    )
    mixed_pdf = mix_sources(
        add_conflicting_columns(df), Mixture(["source"], token_share=0.1, exponent=0.5)
    ).toPandas()
    expected_tokens = mixed_pdf.n_tokens * mixed_pdf.probability
    assert len(mixed_pdf) == 3000 and expected_tokens.sum() == pytest.approx(
        0.1 * mixed_pdf.n_tokens.sum()
    )
    assert (expected_tokens / mixed_pdf.n_tokens**0.5).std() == pytest.approx(
        0, abs=1e-9
    )


@pytest.mark.parametrize("budget", [1 << 20, 100], ids=["in memory", "as a table"])
def test_saturated_cells_match_reference_and_non_convergence_is_logged(
    spark, budget, caplog
):
    token_counts = {
        ("a", "en"): 900,
        ("a", "de"): 40,
        ("b", "en"): 100,
        ("b", "de"): 10,
        ("c", "de"): 200,
        ("c", "en"): 50,
    }
    targets = {"source": {"a": 4, "b": 1, "c": 2}, "lang": {"en": 4.5, "de": 2.5}}
    factors = defaultdict(lambda: 1.0)

    def compute_probability(cell: tuple) -> float:
        return min(math.prod(factors[category] for category in cell), 1)

    for weights in [*reversed(targets.values())] * 5:
        marginals = Counter()
        for cell, count in token_counts.items():
            marginals.update(dict.fromkeys(cell, count * compute_probability(cell)))
        for category, weight in weights.items():
            factors[category] *= 650 * weight / 7 / marginals[category]

    df = create_df_from_tuples(
        spark,
        [(*cell, n) for cell, n in token_counts.items()],
        "source string, lang string, n_tokens long",
    )
    with settings(spark, {BROADCAST_BYTES_KEY: budget}):
        cells = calibrate(
            df, Mixture(list(targets), targets, max_sweeps=5)
        ).cells.collect()
    assert [row.probability for row in cells] == pytest.approx(
        [compute_probability(row.names) for row in cells], abs=1e-9
    )
    assert (
        max(row.probability for row in cells) == 1
        and "after 5 sweeps the marginals are missed" in caplog.text
    )


def test_raking_thousands_of_sources_by_language_and_topic_finishes_within_a_minute(
    spark,
):
    df = spark.range(96_000).selectExpr(
        "id % 3000 AS source",
        "id div 3000 % 4 AS lang",
        "id div 12000 AS topic",
        "1 + 90000 div (1 + source) AS size",
    )
    start_time = time.monotonic()
    calibration = calibrate(
        df.selectExpr(
            "*", "size * (1 + pmod(hash(source, lang, topic), 9)) AS n_tokens"
        )
    )
    assert (
        time.monotonic() - start_time < 60
        and calibration.cells.where("probability = 1").count() > 0
    )
    assert calibration.report().count() == 3_012


def test_topics_cluster_documents_by_vocabulary(spark):
    rng = Random(0)
    rows = [(n, prose(rng, 80, WORDS[50 * (n % 2) :][:50])) for n in range(100)]
    result = collect_as_dicts(with_topics(documents(spark, rows), topics=2))
    assert (
        len({(row["doc_id"] % 2, row["topic"]) for row in result})
        == len({row["topic"] for row in result})
        == 2
    )
    assert {row["n_tokens"] for row in result} == {80}


def test_handles_edge_case_rows_and_empty_input(spark):
    result = collect_as_dicts(
        mix_sources(with_topics(documents(spark, make_edge_case_rows(0))))
    )
    assert len(result) == len(make_edge_case_rows(0)) and all(
        0 <= row["probability"] <= 1 for row in result
    )
    assert (
        len({(row["probability"], row["kept"]) for row in result if row["doc_id"] == 6})
        == 1
    )
    assert {row["a.b"] for row in result} == {"clash"}
    assert mix_sources(with_topics(documents(spark, []))).collect() == []
