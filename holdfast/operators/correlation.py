"""Pairwise Pearson correlations, computed over rows where both values are finite."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from holdfast.functions.sql import (
    array,
    finite_or_null,
    aliased_columns,
    quote_identifier,
)
from holdfast.sources.constants import create_literal_table

# First-session measures to correlate with each other and with churn.
SESSION_MEASURES = (
    "bet_amount",
    "win_amount",
    "net_result",
    "session_length_minutes",
    "games_played",
    "account_age_days",
    "hour",
    "day_of_week",
    "is_weekend",
    "is_holiday",
)


def _compute_pairwise_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return `(variable_a, variable_b, n, correlation)` for each pair of column names.

    Each pair is a group in a single narrow aggregation. An aggregation with columns for every pair would be too
    wide for code generation.
    """
    columns = sorted({name for pair in pairs for name in pair})
    left_indices, right_indices = (
        array(str(columns.index(pair[side])) for pair in pairs) for side in (0, 1)
    )
    value_pairs = (
        df.select(
            *aliased_columns(
                cells=array(finite_or_null(quote_identifier(name)) for name in columns)
            )
        )
        .selectExpr("cells", f"posexplode({left_indices}) AS (pair_no, left_no)")
        .select(
            "pair_no",
            *aliased_columns(x="cells[left_no]", y=f"cells[{right_indices}[pair_no]]"),
        )
        .dropna()
    )
    # Rounding error can give a constant column non-zero variance, so detect constants by comparing min and max.
    both_vary = "min(x) < max(x) AND min(y) < max(y)"
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    correlations = value_pairs.groupBy("pair_no").agg(
        *aliased_columns(
            n="count(*)",
            correlation=f"if({both_vary}, greatest(-1D, least(1D, {pearson})), NULL)",
        )
    )
    pair_names = create_literal_table(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        pair_no="int",
        variable_a="string",
        variable_b="string",
    )
    return (
        pair_names.join(correlations, "pair_no", "left")
        .drop("pair_no")
        .fillna({"n": 0})
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the symmetric matrix in long format, with nulls where a column is constant or has under two values."""
    upper_triangle = _compute_pairwise_correlations(
        df, list(combinations_with_replacement(columns, 2))
    )
    symmetric_pairs = "array(struct(variable_a, variable_b), struct(variable_b AS variable_a, variable_a AS variable_b))"
    return upper_triangle.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "n", "correlation"
    )


def compute_label_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's correlation with `churn` and rank the features by absolute correlation.

    Ranking uses nine decimal places so that floating-point noise cannot reorder ties.
    """
    correlations = _compute_pairwise_correlations(
        df, [(name, "churn") for name in features]
    )
    sort_order = "round(abs(correlation), 9) DESC NULLS LAST, variable_a"
    return correlations.selectExpr(
        "variable_a AS feature",
        "n",
        "correlation",
        f"row_number() OVER (ORDER BY {sort_order}) AS strength_rank",
    )
