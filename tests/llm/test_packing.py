"""Tests for minimum-slack sequence packing, checked against brute-force subset search."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import packing
from tests.builders import make_df
from tests.llm.brute_force import pack_token_ids, encode_text
from tests.llm.corpora import create_docs_df, generate_text, collect_sorted_rows


def max_subset_sum(lengths, capacity):
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    return max(total for total in sums if total <= capacity)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_sequence_minimizes_slack_over_remaining_pieces(lengths):
    remaining = sorted(lengths)
    for pattern, repeats in packing.minimum_slack_patterns(Counter(lengths), 20):
        for _ in range(repeats):
            assert sum(pattern.elements()) == remaining[-1] + max_subset_sum(
                remaining[:-1], 20 - remaining[-1]
            )
            for length in pattern.elements():
                remaining.remove(length)
    assert not remaining


def test_finds_packing_missed_by_best_fit_decreasing():
    assert (
        sum(
            repeats
            for _, repeats in packing.minimum_slack_patterns(
                Counter([5, 4, 4, 3, 2, 2]), 10
            )
        )
        == 2
    )


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(4)
    counts = {length: rng.randrange(10**12 // length) for length in range(1, 513)}
    patterns = list(packing.minimum_slack_patterns(counts, 512))
    total_tokens = sum(length * count for length, count in counts.items())
    assert (
        len(patterns) < 3 * 512
        and sum(repeats for _, repeats in patterns) < 1.001 * total_tokens / 512
    )


def test_sequences_preserve_document_token_ids_in_order(spark, vocabulary):
    texts = {doc_id: generate_text(doc_id, doc_id) for doc_id in range(40)}
    packed = packing.pack_documents(
        create_docs_df(spark, texts.items()), vocabulary, end_id=1, capacity=32
    )
    pieces = packed.orderBy("doc_id", "piece").collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(len(row.ids) == 4 * row.length <= 4 * 32 for row in sequences.values())
    for doc_id, text in texts.items():
        doc_pieces = [piece for piece in pieces if piece.doc_id == doc_id]
        reassembled = b"".join(
            sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            for piece in doc_pieces
        )
        assert reassembled == pack_token_ids([*encode_text(text), 1])
        assert [(piece.piece, piece.start) for piece in doc_pieces] == [
            (i, 32 * i) for i in range(len(doc_pieces))
        ]


def test_assignments_are_independent_of_partitioning_with_skewed_lengths(
    spark, as_if_large
):
    rows = [(i, 3 if i % 2 else i % 10 + 1, "r", -1) for i in range(300)]
    pieces = make_df(
        spark, rows, content="int", length="int", rank="string", offset="int"
    )
    assignments = collect_sorted_rows(packing.assign_to_sequences(pieces, 10))
    assert assignments == collect_sorted_rows(
        packing.assign_to_sequences(pieces.repartition(3), 10)
    )
    assert len({row[-2:] for row in assignments}) == 300 and {
        row[2] for row in assignments
    } == {"r"}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.assign_to_sequences(make_df(spark, [(length,)], length="int"), 10)
