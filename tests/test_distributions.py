"""Tests for quantiles, histograms, correlations and sketches."""

from fractions import Fraction

import numpy as np
import pytest

from holdfast.operators import correlation, distributions, profiling
from tests.builders import INF, NAN, column, make_df, collect_by_key


def create_numeric_df(spark, values):
    return make_df(
        spark, [(value, None) for value in values], x="double", empty="double"
    )


@pytest.mark.parametrize("size", [1, 2, 6, 501])
def test_quantiles_are_exact(spark, as_if_large, size):
    values = np.random.default_rng(size).lognormal(size=size).round(1)
    probabilities = {f"q{k}": Fraction(k, 10) for k in range(11)}
    counts_df = distributions.value_counts(
        create_numeric_df(spark, [*values, None, NAN, INF]), ["x"]
    )
    actual = distributions.compute_quantiles(counts_df, probabilities).first()
    assert [actual[name] for name in probabilities] == pytest.approx(
        np.quantile(values, np.arange(11) / 10)
    )


def test_describe_includes_all_null_column(spark):
    stats = collect_by_key(
        distributions.describe(
            create_numeric_df(spark, [1.0, 2.0, 3.0, 10.0]), ["x", "empty"]
        ),
        "column_name",
    )
    assert (stats["x"].median, stats["x"].q3 - stats["x"].q1) == (2.5, 3)
    assert tuple(stats["empty"]) == ("empty", 0, *[None] * 7)


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    values = np.random.default_rng(0).lognormal(size=30_000)
    df = create_numeric_df(spark, values).repartition(4)
    stats = collect_by_key(
        distributions.approximate_quartiles(df, ["x", "empty"]), "column_name"
    )
    x_stats = stats["x"]
    ranks = [
        np.mean(values <= estimate)
        for estimate in (x_stats.q1, x_stats.median, x_stats.q3)
    ]
    assert ranks == pytest.approx([0.25, 0.5, 0.75], abs=1e-3)
    assert (x_stats.n, x_stats.min_value, x_stats.max_value) == (
        len(values),
        values.min(),
        values.max(),
    )
    assert tuple(stats["empty"]) == ("empty", 0, *[None] * 5)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.0, 1.0, 4.0, 4.0, NAN, INF], {0: 1, 1: 1, 2: 0, 3: 2}),
        ([7.0, 7.0], {0: 2}),
        ([None], {}),
    ],
)
def test_histogram_bins(spark, values, expected):
    assert (
        column(
            distributions.compute_histogram(
                create_numeric_df(spark, values), "x", 4, {"n": "1"}
            ),
            "n",
            "bin_no",
        )
        == expected
    )


def test_constant_column_has_null_correlation_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "0.1D AS constant", "double(id) AS rising", "int(id > 499) AS churn"
    )
    actual = column(
        correlation.compute_label_correlations(df, ["constant", "rising"]),
        "correlation",
        "feature",
    )
    assert actual == {
        "constant": None,
        "rising": pytest.approx(np.corrcoef(range(1000), np.arange(1000) > 499)[0, 1]),
    }


def test_approximate_distinct_counts_are_accurate_and_ignore_duplicates_and_partitioning(
    spark,
):
    sessions_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "CASE WHEN id < 40000 THEN 'poker' WHEN id < 40002 THEN 'rare' END AS game_type",
        "if(game_type = 'rare', NULL, string(id DIV 4)) AS user_id",
        "string(id) AS session_id",
    )
    counts = collect_by_key(
        profiling.approximate_distinct_counts(sessions_df), "game_type"
    )
    counts_with_duplicates = collect_by_key(
        profiling.approximate_distinct_counts(
            sessions_df.union(sessions_df).repartition(5)
        ),
        "game_type",
    )
    for game_type, expected in {
        "all": (60_000, 15_000, 60_000),
        "poker": (40_000, 10_000, 40_000),
        "rare": (2, 0, 2),
    }.items():
        assert counts[game_type][2:] == pytest.approx(expected, rel=0.03)
        assert counts[game_type][3:] == counts_with_duplicates[game_type][3:]
