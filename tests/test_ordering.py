"""Tests for distributed running totals and skew-aware joins against plain Python references."""

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from holdfast.operators import sequences, skew
from holdfast.operators.ordering import with_running_totals, with_random_rank
from tests.builders import (
    column,
    make_df,
    large_table_paths,
    make_session,
    make_sessions_df,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("aab"), st.integers(-50, 50)),
        st.integers(-9, 9),
        max_size=60,
    )
)
def test_running_totals_match_sequential_sum(spark, amounts):
    df = make_df(
        spark,
        [(*key, amount) for key, amount in amounts.items()],
        team="string",
        place="int",
        amount="int",
    )
    with large_table_paths(spark):
        result = with_running_totals(
            df, ["team"], [desc("place")], {"so_far": "amount"}
        ).collect()

    expected = {}
    for team in "ab":
        keys = sorted((key for key in amounts if key[0] == team), reverse=True)
        sums = list(accumulate(amounts[key] for key in keys))
        expected |= {
            key: (running_total, sums[-1])
            for key, running_total in zip(keys, sums, strict=True)
        }
    assert len(result) == len(amounts)
    assert {
        (row.team, row.place): (row.so_far, row.so_far_total) for row in result
    } == expected


def test_random_rank_is_permutation_determined_only_by_seed(spark):
    users_df = spark.range(200).selectExpr("string(id) AS user_id")

    def get_ranks(df, seed):
        return column(with_random_rank(df, [], ["user_id"], seed, "test"), "rank")

    baseline_ranks = get_ranks(users_df, 1)
    assert sorted(baseline_ranks.values()) == list(range(1, 201))
    assert baseline_ranks == get_ranks(users_df.repartition(3), 1)
    assert baseline_ranks != get_ranks(users_df, 2)


def test_duplicate_sessions_are_numbered_across_multiple_partitions(spark):
    duplicates_df = make_sessions_df(spark, [make_session("shared")]).selectExpr(
        "user_id", "session_id", "timestamp", "explode(array_repeat(0, 60000))"
    )
    result_pdf = (
        sequences.number_sessions(duplicates_df)
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert sorted(result_pdf.session_no) == list(range(1, 60_001))
    assert result_pdf.task.nunique() > 1


def test_find_hot_keys_returns_frequent_non_null_keys(spark, as_if_large):
    df = make_df(
        spark,
        [("a",)] * 30 + [("b",)] * 12 + [("c",)] * 11 + [(None,)] * 50,
        key="string",
    )
    assert skew.find_hot_keys(df, "key") == ["a", "b"]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_matches_regular_join(spark, as_if_large, how):
    df = make_df(
        spark,
        [("hot",)] * 20 + [("hot_unknown",)] * 20 + [("cold",), ("unknown",), (None,)],
        key="string",
    )
    lookup_df = make_df(
        spark, [("hot", 1), ("cold", 2), ("unused", 3)], key="string", value="int"
    )
    lookup = skew.SkewAwareLookup(lookup_df, "key")
    assert not lookup.is_small
    assert sorted(lookup.join(df, how).collect(), key=str) == sorted(
        df.join(lookup_df, "key", how).collect(), key=str
    )
