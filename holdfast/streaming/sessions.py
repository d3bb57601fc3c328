"""Tables maintained incrementally from the session stream.

There is no watermark because a user's first session can arrive months late. State is one small row per day
or per user, and partial aggregation before the shuffle prevents skew from hot accounts.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import DECISION_THRESHOLD, heuristic_churn_probability
from holdfast.functions.sql import aliased_columns
from holdfast.operators.activity import daily_sessions
from holdfast.operators.labels import first_sessions, build_label_report
from holdfast.schemas import SESSION_SCHEMA
from holdfast.sources import tables
from holdfast.sources.outputs import OutputFolder
from holdfast.streaming.runner import stream_table, upsert_stream


def _read_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.clean_sessions(
        stream_table(spark, data_dir, tables.SESSIONS_TABLE, SESSION_SCHEMA)
    )


def track_daily_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert session counts per date into the `daily_sessions` table."""
    counts_df = daily_sessions(_read_session_stream(spark, data_dir))
    return upsert_stream(
        counts_df, OutputFolder(spark, output_dir), "daily_sessions", "date", every
    )


def track_churn_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each user's first session and churn label into the `churn_labels` table."""
    labels_df = build_label_report(_read_session_stream(spark, data_dir))
    return upsert_stream(
        labels_df, OutputFolder(spark, output_dir), "churn_labels", "user_id", every
    )


def track_first_session_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert users with a heuristic churn probability above 50% into the `first_session_alerts` table.

    A late-arriving session that turns out to be the user's first updates or deletes their alert.
    """
    columns = [
        "session_id",
        "timestamp",
        "net_result",
        "session_length_minutes",
        "bonus_used",
        "games_played",
    ]
    probability = heuristic_churn_probability(
        "net_result > 0", "session_length_minutes", "bonus_used", "games_played"
    )
    scores_df = first_sessions(_read_session_stream(spark, data_dir), columns).select(
        "user_id",
        "session_id",
        "timestamp",
        *aliased_columns(churn_probability=probability),
    )
    delete_where = f"churn_probability <= {DECISION_THRESHOLD}"
    return upsert_stream(
        scores_df,
        OutputFolder(spark, output_dir),
        "first_session_alerts",
        "user_id",
        every,
        delete_where,
    )
