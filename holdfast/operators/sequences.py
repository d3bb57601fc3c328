"""Operators that depend on the order of each user's sessions.

Most users have few sessions and are handled by a standard window. Shared accounts can make up a large part
of the table, so they are detected as hot keys first and split across multiple tasks.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, monotonically_increasing_id

from holdfast.functions.sql import flag, aliased_columns
from holdfast.operators.labels import drop_null_users
from holdfast.operators.ordering import with_running_totals, with_window_running_totals
from holdfast.operators.skew import find_hot_keys, choose_task_count
from holdfast.sources.scratch import materialize

MIN_TREND_SESSIONS = 3

_MIN_TASK_SESSIONS = 5000


def _apply_with_running_totals(
    sessions: DataFrame,
    value_exprs: Mapping[str, str],
    transform: Callable[[DataFrame], DataFrame],
    hot_users: list | None = None,
) -> DataFrame:
    """Add per-user running totals of `value_exprs` in session order, then apply `transform`."""
    valid_sessions = drop_null_users(sessions)
    order_by = [asc_nulls_last("timestamp"), "session_id"]
    if hot_users is None:
        hot_users = find_hot_keys(valid_sessions, "user_id")
    if not hot_users:
        return transform(
            with_window_running_totals(
                valid_sessions, ["user_id"], order_by, value_exprs
            )
        )

    is_hot = col("user_id").isin(hot_users)
    non_hot_totals = with_window_running_totals(
        valid_sessions.filter(~is_hot), ["user_id"], order_by, value_exprs
    )
    # A materialized row ID breaks ties between exact duplicates, so even a heavily duplicated session can span partitions.
    hot_sessions = materialize(
        valid_sessions.filter(is_hot).withColumn("_copy", monotonically_increasing_id())
    )
    # Duplicates compress to almost nothing, so size tasks by row count rather than bytes.
    num_tasks = choose_task_count(
        hot_sessions, hot_sessions.count(), _MIN_TASK_SESSIONS
    )
    hot_totals = with_running_totals(
        hot_sessions, ["user_id"], [*order_by, "_copy"], value_exprs, tasks=num_tasks
    )
    return transform(non_hot_totals).unionByName(transform(hot_totals))


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Add `session_no`, a one-based row number per user, and `is_first_session`."""
    other_columns = [name for name in sessions.columns if name != "user_id"]
    columns = [
        "user_id",
        "session_no",
        *other_columns,
        *aliased_columns(is_first_session="session_no = 1"),
    ]
    return _apply_with_running_totals(
        sessions, {"session_no": "1"}, lambda df: df.select(*columns)
    )


def _slope_expr(column: str) -> str:
    is_complete = f"count(*) >= {MIN_TREND_SESSIONS} AND count({column}) = count(*)"
    return f"if({is_complete}, regr_slope({column}, session_no), 0D)"


def _decay_expr(column: str) -> str:
    is_first_half = "session_no <= session_no_total DIV 2"
    first_half_avg = f"avg(if({is_first_half}, {column}, NULL))"
    second_half_avg = f"avg(if({is_first_half}, NULL, {column}))"
    return f"""CASE
        WHEN count(*) < {MIN_TREND_SESSIONS} THEN 0D
        WHEN {first_half_avg} = 0 THEN 1D
        ELSE coalesce({second_half_avg} / {first_half_avg}, 0D)
    END"""


def compute_trend_features(
    sessions: DataFrame, hot_users: list | None = None
) -> DataFrame:
    """Compute per-user trend and decay features from bet amount, session length, games played and session gaps.

    A trend is the least-squares slope per session, or 0 for short or incomplete histories. A decay is the
    second-half mean divided by the first-half mean. The gap trend is indexed over non-null gaps only. Pass
    `hot_users` if the hot keys are already known (see `find_hot_keys`) to save a scan.
    """
    gap_column = "previous_session_gap_hours"
    measures = aliased_columns(
        bet_amount_trend=_slope_expr("bet_amount"),
        session_length_trend=_slope_expr("session_length_minutes"),
        games_played_trend=_slope_expr("games_played"),
        bet_amount_decay=_decay_expr("bet_amount"),
        session_length_decay=_decay_expr("session_length_minutes"),
        session_gap_trend=f"coalesce(regr_slope({gap_column}, gap_no), 0D)",
    )
    required_columns = [
        "user_id",
        "timestamp",
        "session_id",
        "bet_amount",
        "session_length_minutes",
        "games_played",
        gap_column,
    ]
    return _apply_with_running_totals(
        sessions.select(*required_columns),
        {"session_no": "1", "gap_no": flag(f"{gap_column} IS NOT NULL")},
        lambda df: df.groupBy("user_id").agg(*measures),
        hot_users,
    )


def keep_frequent_users(
    sessions: DataFrame, min_sessions: int = MIN_TREND_SESSIONS
) -> DataFrame:
    """Return all sessions of users with at least `min_sessions` sessions. Rows with hot keys bypass the shuffle."""
    valid_sessions = drop_null_users(sessions)
    is_hot = col("user_id").isin(find_hot_keys(valid_sessions, "user_id", min_sessions))
    with_counts = valid_sessions.filter(~is_hot).selectExpr(
        "*", "count(*) OVER (PARTITION BY user_id) AS _sessions"
    )
    return (
        with_counts.filter(f"_sessions >= {min_sessions}")
        .drop("_sessions")
        .unionByName(valid_sessions.filter(is_hot))
    )
