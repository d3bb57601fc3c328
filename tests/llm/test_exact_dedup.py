"""Tests for exact deduplication with the persistent digest index."""

import re
from collections import Counter

from holdfast.llm.exact_dedup import DigestIndex
from tests.builders import column, get_physical_plan
from tests.llm.corpora import create_docs_df, collect_sorted_rows

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_normalizes_only_ascii_whitespace_runs(spark, tmp_path):
    texts = [
        "a b",
        "a \t\n\x0b\x0c\rb",
        "a\nb",
        " a b",
        "\n\na b",
        "a\xa0b",
        "A b",
        "a b ",
        "",
        None,
        " ",
    ]
    keep_ids = column(
        DigestIndex(spark, str(tmp_path)).add(create_docs_df(spark, enumerate(texts))),
        "keep_id",
        "doc_id",
    )
    assert [keep_ids[doc_id] for doc_id in range(len(texts))] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
    ]


def test_deduplicates_across_batches_idempotently(spark, tmp_path, as_if_large):
    path = f"{tmp_path}/the team's index"
    initial_index = DigestIndex(spark, path, buckets=3)
    initial_index.add(
        create_docs_df(
            spark,
            [
                (50, "old"),
                (51, "resent"),
                *((doc_id, "hot") for doc_id in range(100, 130)),
            ],
        )
    )
    spark.sql(f"DROP TABLE {initial_index.table}")

    index = DigestIndex(spark, path, buckets=99)
    batch = create_docs_df(
        spark,
        [(1, "old"), (2, "resent"), (3, "new"), (4, "new"), (51, "resent"), (6, "hot")],
    )
    expected = [(1, 50, 1, False), (2, 51, 2, False), (3, 3, 2, True), (4, 3, 2, False)]
    expected += [(51, 51, 2, True), (6, 100, 1, False)]
    assert collect_sorted_rows(index.add(batch), *DECISION_COLUMNS) == expected
    assert collect_sorted_rows(index.drop_duplicates(batch)) == [
        (3, "new"),
        (51, "resent"),
    ]
    assert index.buckets == 3 and sorted(
        row.keep_id for row in index.entries().collect()
    ) == [3, 50, 51, 100]


def test_keeps_one_duplicate_row_when_new_or_replayed_with_smaller_id_in_batch(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path))
    initial_decisions = index.add(
        create_docs_df(spark, [(9, "a"), (9, "a"), (None, "b"), (None, "b")])
    )
    assert get_physical_plan(initial_decisions).count("Join") == 1
    replay_decisions = index.add(
        create_docs_df(
            spark, [(1, "a"), (9, "a"), (9, "a"), (2, "b"), (None, "b"), (None, "b")]
        )
    )
    for decisions in (initial_decisions, replay_decisions):
        assert Counter(row.doc_id for row in decisions.collect() if row.kept) == {
            9: 1,
            None: 1,
        }


def test_index_is_bucketed_sorted_and_joined_without_index_shuffle_or_python_udfs(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    decisions = index.add(
        create_docs_df(spark, [(doc_id, str(doc_id)) for doc_id in range(100)])
    )
    digests_per_file = [
        [row.digest for row in spark.read.parquet(str(path)).collect()]
        for path in tmp_path.glob("part-*")
    ]
    assert len(digests_per_file) == 3 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    plan = get_physical_plan(
        index.unseen(
            spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert (
        re.search("SortMergeJoin .* LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(decisions))
