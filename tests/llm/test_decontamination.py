"""Tests for benchmark overlap detection, checked against brute-force alignment."""

import random

import pytest

from holdfast.llm import decontamination, words
from holdfast.llm.decontamination import OverlapRule
from tests.builders import column, make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    generate_text,
    replace_words,
    collect_sorted_rows,
)

BENCHMARK_ITEMS = {
    item_id: generate_text(f"item {item_id}", size)
    for item_id, size in enumerate([70, 20, 13, 12, 9, 8, 7])
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(
        spark,
        [*BENCHMARK_ITEMS.items(), (50, BENCHMARK_ITEMS[0]), (51, None), (None, "")],
        item_id="bigint",
        text="string",
    )


def test_contamination_flags_match_brute_force(spark, benchmark, as_if_large):
    rng, texts = random.Random(2), {}
    for doc_id in range(400):
        passage = rng.choice(list(BENCHMARK_ITEMS.values())).split()[
            rng.choice([0, 0, 1, 2]) :
        ][: rng.randint(10, 18)]
        edited = replace_words(
            " ".join(passage), *rng.sample(range(len(passage)), rng.randint(0, 4))
        )
        texts[doc_id] = (
            f"{generate_text(doc_id, rng.randint(0, 3))} {edited} {generate_text(-doc_id, rng.randint(0, 3))}"
        )
    expected = {
        doc_id: any(
            brute_force.has_matching_window(text, item)
            for item in BENCHMARK_ITEMS.values()
        )
        for doc_id, text in texts.items()
    }
    flagged = decontamination.flag_contaminated(
        create_docs_df(spark, texts.items()), benchmark
    )
    assert (
        column(flagged, "contaminated", "doc_id") == expected
        and 50 < sum(expected.values()) < 350
    )


def test_reports_each_overlap_span_once_ignoring_case_and_punctuation(spark, benchmark):
    edited = replace_words(BENCHMARK_ITEMS[0], 20, 33, 50)
    uppercased = BENCHMARK_ITEMS[1].upper().replace(" ", " —\n")
    text = f"\U0001f600 Intro: {edited}. Then “{uppercased}”."
    overlaps = decontamination.find_overlaps(
        create_docs_df(spark, [(1, text), (1, text)]), benchmark
    )
    passages = [
        (item_id, text[start:end], *counts)
        for _, item_id, start, end, *counts in collect_sorted_rows(overlaps)
    ]
    assert passages == [(0, edited, 67, 70), (1, uppercased, 20, 20)]


def test_overlaps_do_not_cross_document_boundaries(spark, benchmark):
    fragments = [
        " ".join(BENCHMARK_ITEMS[2].split()[:9]),
        " ".join(BENCHMARK_ITEMS[2].split()[9:]),
    ]
    docs = create_docs_df(spark, enumerate(fragments * 40))
    assert decontamination.drop_contaminated(docs, benchmark).count() == 80


def test_rejects_masks_that_could_miss_a_window():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("1111111",))


def test_split_words_is_independent_of_chunk_boundaries():
    text = generate_text(3, 30_000)
    tokens = words.split_words(["", "x" * 70_000, text.title(), "?!"])
    start, end = tokens.bounds[2:4]
    assert [
        text[a:b] for a, b in zip(tokens.starts[start:end], tokens.ends[start:end])
    ] == text.split()
    pairs = set(zip(text.split(), tokens.codes[start:end].tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({code for _, code in pairs})
