"""Tests for the Bloom-filtered lookup join, checked against a plain join."""

import pytest

from holdfast.llm import sparse_lookup
from holdfast.llm.sparse_lookup import SparseLookup
from holdfast.operators.skew import SkewAwareLookup
from tests.builders import make_df
from tests.llm.corpora import collect_sorted_rows


@pytest.fixture(scope="module")
def marks(spark):
    return make_df(
        spark,
        [*((key, -key) for key in range(0, 2000, 20)), (None, 1)],
        key="bigint",
        mark="int",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "max_cells", [1, 5, sparse_lookup.MAX_CELLS], ids=["overfull", "crowded", "roomy"]
)
def test_matches_plain_join_with_null_hot_and_narrower_typed_keys(
    spark, marks, as_if_large, monkeypatch, max_cells, how
):
    monkeypatch.setattr(sparse_lookup, "MAX_CELLS", max_cells)
    df = make_df(
        spark,
        list(enumerate([*range(-50, 500), *[None, 40, 41] * 30])),
        no="int",
        key="int",
    )
    assert collect_sorted_rows(
        SparseLookup(marks, "key").join(df, how)
    ) == collect_sorted_rows(df.join(marks, "key", how))


def test_handles_empty_input_on_either_side(spark, marks, as_if_large):
    df = spark.range(1).toDF("key")
    assert collect_sorted_rows(
        SparseLookup(marks.limit(0), "key").join(df, "left")
    ) == [(0, None)]
    assert SparseLookup(marks, "key").join(df.limit(0), "left").isEmpty()


def test_bloom_filter_drops_most_unmatched_rows_before_shuffle_join(
    spark, marks, as_if_large, monkeypatch
):
    monkeypatch.setattr(SkewAwareLookup, "join", lambda self, df, how: df)
    assert (
        100
        <= SparseLookup(marks, "key").join(spark.range(20_000).toDF("key")).count()
        < 500
    )
