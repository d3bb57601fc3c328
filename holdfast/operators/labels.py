"""First sessions and the churn label.

A user has churned if no session after their first has a deposit. Rows without a user are ignored,
and repeated rows all count, so a copy of the first session is a later session.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from holdfast.functions import history
from holdfast.functions.sql import flag, aliased_columns, quote_identifier

# The size and outcome of any group of labelled users.
CHURN_MEASURES = {
    "users": "count(*)",
    "churned": "count_if(churn = 1)",
    "retained": "count_if(churn = 0)",
    "churn_rate": "avg(churn)",
    "retention_rate": "1 - avg(churn)",
}


def drop_null_users(sessions: DataFrame) -> DataFrame:
    """The sessions that belong to a user."""
    return sessions.filter("user_id IS NOT NULL")


def group_by_user(sessions: DataFrame) -> GroupedData:
    """The sessions grouped by their user."""
    return drop_null_users(sessions).groupBy("user_id")


def first_sessions(
    sessions: DataFrame,
    /,
    columns: Sequence[str] | None = None,
    tie_break: Sequence[str] = history.SESSION_ID_TIE_BREAK,
    **measures: str,
) -> DataFrame:
    """Per user: `columns` of the first session (all by default), `measures` over all sessions, and `churn`.

    All of it comes from one aggregate, so the label needs no join. Name the columns that you need,
    because the optimizer cannot prune them afterwards.
    """
    if columns is None:
        columns = [name for name in sessions.columns if name != "user_id"]
    summary = group_by_user(sessions).agg(
        *aliased_columns(
            _first=history.first_row(columns, tie_break),
            _deposits=history.DEPOSIT_COUNT,
            **measures,
        )
    )
    return summary.selectExpr(
        "user_id",
        *(f"_first.{quote_identifier(name)}" for name in columns),
        *measures,
        f"{history.churn('_first', '_deposits')} AS churn",
    )


def compute_churn_labels(sessions: DataFrame) -> DataFrame:
    """Per user: `churn`."""
    return first_sessions(sessions, [])


def build_label_report(
    sessions: DataFrame, tie_break: Sequence[str] = history.SESSION_ID_TIE_BREAK
) -> DataFrame:
    """Per user: `churn`, with the session count and the first session that it rests on. Works on streams too."""
    users = first_sessions(
        sessions, ["session_id", "timestamp"], tie_break, sessions="count(*)"
    )
    return users.selectExpr(
        "user_id",
        "sessions",
        "session_id AS first_session_id",
        "timestamp AS first_session_time",
        "churn",
    )


def with_first_redeposit(firsts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add `first_redeposit_time` to first sessions, which must have their `deposit_amount`.

    The first redeposit is the earliest timed deposit, unless the first session itself has one; then it
    is the second earliest.
    """
    # The rank filter is applied before the shuffle too, so each task sends at most two rows per user.
    deposits = (
        drop_null_users(sessions)
        .filter(f"{history.HAS_DEPOSIT} AND timestamp IS NOT NULL")
        .selectExpr(
            "user_id",
            "timestamp",
            "row_number() OVER (PARTITION BY user_id ORDER BY timestamp) AS no",
        )
        .filter("no <= 2")
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                earliest="min(timestamp)", second="max(if(no = 2, timestamp, NULL))"
            )
        )
    )
    redeposit = aliased_columns(
        first_redeposit_time=f"if({history.HAS_DEPOSIT}, second, earliest)"
    )
    return firsts.join(deposits, "user_id", "left").select(*firsts.columns, *redeposit)


def compute_churn_labels_within(sessions: DataFrame, days: int) -> DataFrame:
    """Per user: the times of the first session and the first redeposit, and `churn_<days>d`."""
    in_time = f"first_redeposit_time <= timestamp + make_dt_interval({days})"
    users = with_first_redeposit(
        first_sessions(sessions, ["timestamp", "deposit_amount"]), sessions
    )
    return users.selectExpr(
        "user_id",
        "timestamp AS first_session_time",
        "first_redeposit_time",
        f"1 - {flag(in_time)} AS churn_{days}d",
    )


def churn_overview(users: DataFrame) -> DataFrame:
    """One row: how many labelled users churned and how many stayed."""
    return users.agg(*aliased_columns(**CHURN_MEASURES))
