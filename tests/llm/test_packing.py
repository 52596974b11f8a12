from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows, prose, collect_as_dicts
from txrisk.llm.packing import assemble_sequences, pack_documents
from txrisk.llm.packing_plan import (
    integer_partitions,
    plan_packing,
    solve_repeat_counts,
)
from txrisk.llm.queries import get_tokenizer_path
from txrisk.llm.tokenizer import ByteLevelBpe

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x85  \x1c'!7٣", "  ", "'ll", "'S", " the", "<|endoftext|>", "é", "🙂"]
)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return ByteLevelBpe.from_file(get_tokenizer_path()).encoder()


@given(
    st.lists(
        EDGE_CASE_FRAGMENTS
        | st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=4)
    ).map("".join)
)
def test_token_ids_match_tokenizers_library(encode, library_ids, text):
    assert encode(text).tolist() == library_ids(text)


@pytest.mark.parametrize("run", [" ", "\n", "-", "a"])
def test_long_single_character_runs_match_tokenizers_library(encode, library_ids, run):
    text = f"x{run * 1_100_000}y z"
    assert encode(text).tolist() == library_ids(text)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        ByteLevelBpe.from_file(
            get_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k")
        )


def test_repeat_counts_are_the_least_squares_optimum():
    strategies = np.array(
        [(*parts, 0, 0)[:3] for parts in integer_partitions(24, 3, 24)]
    )
    matrix = np.array([np.bincount(row[row > 0], minlength=25) for row in strategies])
    histogram = np.concatenate([[0], np.random.default_rng(0).integers(0, 500, 24)])
    counts = solve_repeat_counts(strategies, histogram, tolerance=1e-7)
    neg_gradient = matrix @ (histogram - counts @ matrix)
    assert (
        len(strategies) == 61
        and counts.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[counts > 0]).max() < 1e-6
    )


@pytest.mark.parametrize("window", [100, 1024, 5000])
def test_least_squares_packs_nearly_all_chunks_of_a_large_corpus(window):
    histogram = {
        length: int(1e9 * np.exp(-(((length / window - 0.4) / 0.4) ** 2)))
        for length in range(1, window)
    }
    slots = plan_packing(histogram, window, 3, window // 64)
    packed_counts = Counter()
    for slot in slots:
        assert slot.first == packed_counts[slot.length]
        packed_counts[slot.length] += slot.count
    assert packed_counts == histogram
    assert (
        sum(slot.count for slot in slots if slot.method == "least_squares")
        > 0.95 * packed_counts.total()
    )


@pytest.mark.parametrize("lengths", [range(1, 500), [150]], ids=["varied", "awkward"])
def test_each_token_is_packed_once_and_sequences_are_nearly_full(
    spark, any_size, library_ids, lengths
):
    rng = Random(0)
    rows = [
        (n, prose(rng, rng.choice(lengths))) for n in range(300)
    ] + make_edge_case_rows(1000)
    expected = Counter(
        (n, *indexed_token)
        for n, text in rows
        for indexed_token in enumerate([*library_ids(text), 0])
    )
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in collect_as_dicts(
        pack_documents(documents(spark, rows), get_tokenizer_path()).orderBy("offset")
    ):
        token_ids = np.frombuffer(chunk["token_ids"], "<u4").tolist()
        assert (
            len(token_ids) == chunk["length"] > 0
            and chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        )
        assert (chunk["doc_id"], chunk["doc_tokens"] - 1, 0) in expected
        sequence_lengths[chunk["sequence_id"]] += len(token_ids)
        actual.update(
            (chunk["doc_id"], *indexed_token)
            for indexed_token in enumerate(token_ids, chunk["start"])
        )
    assert actual == expected and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    assert all(
        1008 <= sequence_lengths[sequence_id] <= 1024
        for sequence_id in range(len(sequence_lengths) - 1)
    )


@pytest.mark.parametrize(("words", "padded"), [(3, 4), (4, 1024)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(
    spark, library_ids, words, padded
):
    chunks_df = pack_documents(
        documents(spark, [(9, " the" * words)]), get_tokenizer_path()
    )
    [sequence] = collect_as_dicts(assemble_sequences(chunks_df, pad_id=7))
    expected_ids = [*library_ids(" the" * words), 0, *[7] * (padded - words - 1)]
    assert np.frombuffer(
        sequence["token_ids"], "<u4"
    ).tolist() == expected_ids and sequence["doc_ids"] == [9]


def test_empty_input_returns_empty_output(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path()).collect() == []
