import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    WORDS,
    documents,
    make_edge_case_rows,
    collect_as_dicts,
    tokenize_words,
)
from txrisk.llm.arrays import lengths_to_offsets
from txrisk.llm.gru import END, Gru
from txrisk.llm.language_model import LanguageModelSettings, fit_language_model

NETWORK = Gru(symbols=11, hidden=5, embedding=3, window=4)


@pytest.fixture
def weights() -> np.ndarray:
    initial_weights = NETWORK.initial_weights(np.full(11, 1 / 11)).astype(np.float64)
    return initial_weights + np.random.default_rng(0).normal(
        0, 0.5, len(initial_weights)
    )


def make_cyclic_text(rng: Random, num_words: int) -> str:
    """Generate text from a fixed 20-word cycle, replacing about 5% of the words with random ones."""
    start = rng.randrange(20)
    return " ".join(
        WORDS[(start + n) % 20] if rng.random() < 0.95 else rng.choice(WORDS)
        for n in range(num_words)
    )


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    batch = (*rng.integers(11, size=(2, 6, 4)), rng.normal(size=(5, 4)))
    _, gradient, _ = NETWORK.backpropagate(weights, *batch)
    for i, step in enumerate(1e-6 * np.eye(len(weights))):
        loss_delta = (
            NETWORK.backpropagate(weights + step, *batch)[0]
            - NETWORK.backpropagate(weights - step, *batch)[0]
        )
        assert gradient[i] == pytest.approx(loss_delta / 2e-6, abs=1e-5)


def test_factored_softmax_sums_to_one(weights):
    losses = [
        NETWORK.backpropagate(
            weights, np.array([[3]]), np.array([[s]]), np.ones((5, 1))
        )[0]
        for s in range(11)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_scores_are_independent_of_window_size_and_batching(weights):
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, 11, length), END)
        for length in [3000, 0, *rng.integers(40, size=500)]
    ]
    stream = (np.concatenate(texts), lengths_to_offsets(list(map(len, texts))))
    unbatched_scores = [
        -NETWORK.backpropagate(
            weights, np.roll(t, 1)[:, None], t[:, None], np.ones((5, 1))
        )[0]
        for t in texts[:9]
    ]
    assert NETWORK.log_likelihoods(weights, *stream)[:9] == pytest.approx(
        unbatched_scores
    )
    assert replace(NETWORK, window=1).log_likelihoods(weights, *stream)[
        :9
    ] == pytest.approx(unbatched_scores)


def test_gru_matches_reference_equations(weights):
    def softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp(logits) / np.exp(logits).sum()

    params = NETWORK.view(weights)
    text = [3, 9, 9, 1, 10, 4, END]
    state = np.zeros(5)
    log_likelihood = 0.0
    for symbol, next_symbol in zip([END, *text], text):
        input_proj = np.split(
            params.from_input @ params.embedding[symbol] + params.gate_bias[:, 0], 3
        )
        hidden_proj = np.split(params.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(next_symbol, NETWORK.classes)
        log_likelihood += np.log(softmax(params.class_output @ [*state, 1])[class_id])
        log_likelihood += np.log(
            softmax(params.symbol_output[class_id] @ [*state, 1])[index_in_class]
        )
    assert NETWORK.log_likelihoods(
        weights, np.array(text), lengths_to_offsets([len(text)])
    ) == pytest.approx([log_likelihood])


def test_weights_and_scores_are_independent_of_partitioning(spark):
    rng = Random(4)
    settings = LanguageModelSettings(words=25, endings=10, phases=2, shard_tokens=2_000)
    docs_df = documents(spark, [(n, make_cyclic_text(rng, 60)) for n in range(150)])
    model, repartitioned_model = (
        fit_language_model(docs_df.repartition(num_partitions), settings)
        for num_partitions in (1, 16)
    )
    assert (model.weights == repartitioned_model.weights).all()
    scores = [
        dict(
            model.score(docs_df.repartition(num_partitions))
            .select("doc_id", "score")
            .collect()
        )
        for num_partitions in (1, 16)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_unigram_baseline_is_exact_and_gru_outperforms_it_on_held_out_text(spark):
    rng = Random(3)
    train_rows = [(n, make_cyclic_text(rng, 200)) for n in range(300)] + [
        (300, None),
        (None, "É KAKAKA"),
    ]
    held_out_rows = [(n, make_cyclic_text(rng, 200)) for n in range(400, 420)]
    shuffled_rows = [
        (n + 100, " ".join(rng.sample(text.split(), 200))) for n, text in held_out_rows
    ]
    model = fit_language_model(
        documents(spark, train_rows),
        LanguageModelSettings(words=25, endings=10, held_words=100),
    )
    rows = held_out_rows + shuffled_rows + make_edge_case_rows(1000)
    scored_rows = collect_as_dicts(model.score(documents(spark, rows)))

    counts = Counter(
        token for _, text in train_rows for token in [*tokenize_words(text, True), None]
    )
    expected = []
    for n, text in rows:
        token_counts = [counts[token] for token in [*tokenize_words(text, True), None]]
        base_score = math.fsum(
            math.log10((c + 0.1) / (model.train_tokens + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        expected.append(
            (n, len(token_counts), sum(map(bool, token_counts)), round(base_score, 4))
        )
    assert model.train_tokens == counts.total()
    actual = [
        (row["doc_id"], row["n_tokens"], row["n_known"], round(row["base_score"], 4))
        for row in scored_rows
    ]
    assert Counter(actual) == Counter(expected) and all(
        -math.inf < row["score"] < 0 for row in scored_rows
    )
    rows_by_id = {row["doc_id"]: row for row in scored_rows}
    for n, _ in held_out_rows:
        assert (
            rows_by_id[n]["score"]
            > 0.6 * rows_by_id[n]["base_score"]
            > rows_by_id[n + 100]["score"]
        )


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    [row] = model.score(documents(spark, [(1, "two words")])).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 3 * math.log10(0.5)), abs=1e-6)
    assert model.score(documents(spark, [])).collect() == []
