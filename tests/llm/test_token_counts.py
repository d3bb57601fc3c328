"""Tests that incremental token counts match a full re-encoding of the edited text."""

import random

import pytest

from holdfast.llm.token_counts import apply_edits, build_trees, tree_texts
from holdfast.llm.tokenizing import Vocabulary
from holdfast.sources.scratch import stage_as_parquet
from tests.builders import column, make_df, collect_by_key
from tests.llm.brute_force import encode_text
from tests.llm.corpora import create_docs_df, generate_text, collect_sorted_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    ".",
    ",",
    "'",
    "s",
    "ll",
    "the",
    "a",
    "7",
    "\xa0",
    "\u0301",
    "<|endof",
    "text|>",
]


def create_edits_df(spark, rows):
    return make_df(
        spark,
        rows,
        doc_id="bigint",
        edit_no="int",
        position="int",
        deleted="int",
        inserted="string",
    )


@pytest.mark.parametrize(
    ("file", "leaf_chars"), [("byte_bpe_50k.json", 1), ("word_bpe_49k.json", 6)]
)
def test_stored_trees_match_full_reencoding_across_edit_batches(
    spark, tokenizer_dir, file, leaf_chars
):
    rng = random.Random(8)
    vocabulary = Vocabulary.load(spark, file)
    texts = {
        doc_id: "".join(rng.choices(TEXT_FRAGMENTS, k=doc_id % 40))
        for doc_id in range(1500)
    }
    trees_df = build_trees(create_docs_df(spark, texts.items()), vocabulary, leaf_chars)
    for _ in range(3):
        previous_texts, edits = dict(texts), []
        for edit_no in range(4000):
            doc_id = rng.randrange(len(texts))
            position = rng.randint(0, len(texts[doc_id]))
            deleted = rng.choice([0, 0, 1, 2, 15])
            inserted = "".join(
                rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 30]))
            )
            texts[doc_id] = (
                texts[doc_id][:position]
                + inserted
                + texts[doc_id][position + deleted :]
            )
            edits.append((doc_id, edit_no, position, deleted, inserted))
        trees_df = stage_as_parquet(
            apply_edits(
                trees_df, create_edits_df(spark, edits[::-1]), vocabulary, leaf_chars
            ),
            "trees",
        )
        actual = {
            doc_id: (row.tokens_before, row.n_tokens, row.n_chars)
            for doc_id, row in collect_by_key(trees_df, "doc_id").items()
        }
        counts = {
            doc_id: [
                len(encode_text(text, file))
                for text in (previous_texts[doc_id], texts[doc_id])
            ]
            for doc_id in texts
        }
        assert actual == {
            doc_id: (*counts[doc_id], len(text)) for doc_id, text in texts.items()
        }
    assert column(tree_texts(trees_df), "text", "doc_id") == texts


def test_edit_in_long_text_reencodes_only_nearby_characters(spark, vocabulary):
    text = generate_text(1, 30_000)
    trees_df = build_trees(create_docs_df(spark, [(1, text), (2, text)]), vocabulary)
    actual = collect_by_key(
        apply_edits(
            trees_df, create_edits_df(spark, [(1, 0, 90_000, 5, "new")]), vocabulary
        ),
        "doc_id",
    )
    assert actual[1].n_tokens == len(encode_text(f"{text[:90_000]}new{text[90_005:]}"))
    assert 0 < actual[1].reencoded_chars < 300 and (
        actual[2].n_edits,
        actual[2].reencoded_chars,
    ) == (0, 0)


def test_handles_edge_case_documents_and_edits(spark, vocabulary):
    docs_df = create_docs_df(
        spark,
        [
            (1, None),
            (2, "abc"),
            (2, "abc"),
            (2, "xyz"),
            (3, "abc"),
            (None, "a"),
            (None, "b"),
        ],
    )
    edits = [
        (1, None, None, None, "!"),
        (1, 7, 99, 99, "hi"),
        (1, 7, 99, 99, "hi"),
        (2, 0, -5, 1, None),
    ]
    edits += [
        (2, 1, 1, -1, "-"),
        (3, 0, 0, 99, ""),
        (None, 0, 0, 0, "lost"),
        (4, 0, 0, 0, "lost"),
    ]
    trees_df = build_trees(
        docs_df.selectExpr("*", "1 AS tree", "2 AS TEXT"), vocabulary
    ).selectExpr("*", "3 AS position")
    edited_df = apply_edits(
        trees_df, create_edits_df(spark, edits).selectExpr("*", "4 AS tree"), vocabulary
    )
    expected = [
        (1, "hihi!"),
        (2, "b-c"),
        (2, "b-c"),
        (2, "y-z"),
        (3, ""),
        (None, "a"),
        (None, "b"),
    ]
    assert collect_sorted_rows(tree_texts(edited_df)) == expected
    assert apply_edits(
        build_trees(docs_df.limit(0), vocabulary),
        create_edits_df(spark, edits),
        vocabulary,
    ).isEmpty()
    assert (
        apply_edits(trees_df, create_edits_df(spark, []), vocabulary)
        .filter("n_tokens = tokens_before")
        .count()
        == 7
    )


def test_rejects_trees_built_with_different_tokenizer(spark, vocabulary):
    trees_df = build_trees(
        create_docs_df(spark, [(1, "a")]), Vocabulary.load(spark, "word_bpe_49k.json")
    )
    with pytest.raises(Exception, match="another tokenizer"):
        apply_edits(trees_df, create_edits_df(spark, []), vocabulary).collect()
