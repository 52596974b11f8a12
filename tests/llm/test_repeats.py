from collections import Counter
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    WORDS,
    documents,
    make_edge_case_rows,
    prose,
    collect_as_dicts,
    tokenize_words,
)
from txrisk.llm.arrays import lengths_to_offsets
from txrisk.llm.fm_index import FMIndex, WaveletTree
from txrisk.llm.repeats import RepeatSettings, remove_repeated_spans

DIGIT_STRINGS = st.text("0123", min_size=1, max_size=20)


def brute_force_remove_repeats(rows: list[tuple], window_size: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        words, removed = tokenize_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        results[doc_id] = tuple(
            word for position, word in enumerate(words) if position not in removed
        )
    return Counter(
        (
            doc_id,
            len(tokenize_words(text)),
            results.get(doc_id, tuple(tokenize_words(text))),
        )
        for doc_id, text in rows
    )


def summarize_result(result: list[dict]) -> Counter:
    assert all(
        sum(span["end"] - span["start"] for span in row["removed"]) == row["n_removed"]
        for row in result
    )
    assert all(
        len(tokenize_words(row["text"])) == row["n_words"] - row["n_removed"]
        for row in result
    )
    return Counter(
        (row["doc_id"], row["n_words"], tuple(tokenize_words(row["text"])))
        for row in result
    )


@given(st.lists(DIGIT_STRINGS, min_size=1, max_size=6), DIGIT_STRINGS, st.data())
def test_matching_statistics_match_naive_search(passages, query, data):
    passages, limit = [*passages, "3"], data.draw(st.integers(0, len(passages) + 1))
    index = FMIndex(
        np.array(list(map(int, "".join(passages)))),
        lengths_to_offsets(list(map(len, passages))),
    )
    ends = np.arange(1, len(query) + 1)
    match_lengths = index.matching_statistics(
        np.array(list(map(int, query))), 0 * ends, ends, 0 * ends + limit
    )
    preceding_text = "|".join(passages[:limit])
    assert match_lengths.tolist() == [
        max(n for n in range(end + 1) if query[end - n : end] in preceding_text)
        for end in ends
    ]


def test_wavelet_tree_bits_per_symbol_is_close_to_entropy():
    sequence = np.minimum(np.random.default_rng(0).zipf(1.5, 100_000), 4096) - 1
    frequencies = np.unique(sequence, return_counts=True)[1] / len(sequence)
    assert (
        64 * len(WaveletTree(sequence, 4096).words) / len(sequence)
        < -(frequencies @ np.log2(frequencies)) + 1
        < 6
    )


def test_deduplicates_spans_within_and_across_documents_keeping_first_occurrence(spark):
    rng = Random(0)
    duplicate_text = prose(rng, 90)
    passage = prose(rng, 55)
    line = prose(rng, 19)
    texts = [duplicate_text] * 60 + [
        f"{prose(rng, n)}\n{passage}\t {prose(rng, 9)}" for n in range(40)
    ]
    texts += [f"{prose(rng, 12, WORDS[:9])} {line} {prose(rng, 12)}" for _ in range(80)]
    texts += [
        duplicate_text.upper(),
        "la " * 300,
        "la " * 19,
        f"{passage[::-1]} and {passage[::-1]}",
    ]
    rows = (
        list(zip(rng.sample(range(len(texts)), len(texts)), texts))
        + make_edge_case_rows(1000)
        + [(None, duplicate_text)]
    )
    result_df = remove_repeated_spans(
        documents(spark, rows), RepeatSettings(shard_passages=300, key_passages=8)
    )
    assert summarize_result(collect_as_dicts(result_df)) == brute_force_remove_repeats(
        rows, 20
    )


def test_random_repeats_of_short_windows_match_brute_force(spark):
    rng = Random(1)
    rows = [(n - 20, prose(rng, rng.randrange(60), WORDS[:3])) for n in range(80)]
    result_df = remove_repeated_spans(
        documents(spark, rows), RepeatSettings(window_words=8, anchor_words=3)
    )
    assert summarize_result(collect_as_dicts(result_df)) == brute_force_remove_repeats(
        rows, 8
    )


def test_preserves_whitespace_and_orders_texts_with_duplicate_ids(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (2, " x\n\na  b\tc y\n"), (3, "p q r s"), (3, "p q r t")]
    )
    deduplicated_df = remove_repeated_spans(
        docs_df, RepeatSettings(window_words=3, anchor_words=2)
    )
    result = collect_as_dicts(deduplicated_df.orderBy("doc_id", "n_removed"))
    assert [row["n_removed"] for row in result] == [0, 3, 0, 3]
    assert (result[1]["text"], result[1]["removed"]) == (
        " x\n\ny\n",
        [{"start": 1, "end": 4}],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
