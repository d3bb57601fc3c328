"""Quantile binning of users by a numeric column, into bins of roughly equal size.

Each function computes the bin edges and returns a SQL expression for a user's 1-based bin index.
Applying that expression requires no join or sort.
"""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from holdfast.functions.sql import balanced_sum, array, flag, literal, struct
from holdfast.operators.distributions import compute_quantiles, value_counts
from holdfast.operators.ordering import with_running_totals


def bins_by_value(users: DataFrame, column: str, bins: int) -> str:
    """Bin by exact interpolated quantiles. Equal values share a bin, so some bins may be empty."""
    levels = {f"edge_{k}": Fraction(k, bins) for k in range(1, bins)}
    edges = (
        compute_quantiles(value_counts(users, [column]), levels).select(*levels).first()
    )
    return _bin_index_expr(column, map(literal, edges or []))


def bins_by_sketch(
    users: DataFrame, column: str, bins: int, accuracy: int = 1000
) -> str:
    """Bin like `bins_by_value`, using approximate quantiles with a rank error of 1 / `accuracy`."""
    edges = users.agg(
        percentile_approx(column, [k / bins for k in range(1, bins)], accuracy)
    ).first()[0]
    return _bin_index_expr(column, map(literal, edges or []))


def bins_by_rank(users: DataFrame, column: str, bins: int) -> str:
    """Bin by quantiles of the users' ranks, breaking ties by `user_id`."""

    def sort_key(value: str, user_id: str) -> str:
        return struct(value=f"double({value})", user_id=user_id)

    ranked = with_running_totals(
        users.select(column, "user_id"), [], [column, "user_id"], {"rank": "1"}
    )
    edge_ranks = array(f"1 + {k} * (rank_total - 1) DIV {bins}" for k in range(1, bins))
    edge_rows = (
        ranked.selectExpr("*", f"explode({edge_ranks}) AS last_rank")
        .filter("rank = last_rank")
        .collect()
    )
    edges = [sort_key(literal(row[column]), literal(row.user_id)) for row in edge_rows]
    return _bin_index_expr(sort_key(column, "user_id"), edges)


def _bin_index_expr(value: str, edges: Iterable[str]) -> str:
    """Return SQL for the bin index: 1 plus the number of edges strictly below the value."""
    return balanced_sum(["1", *(flag(f"{value} > {edge}") for edge in edges)])
