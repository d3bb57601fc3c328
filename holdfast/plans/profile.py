"""Data quality and profiling reports for the session data."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import aliased_columns
from holdfast.operators import activity, distributions, profiling
from holdfast.operators.labels import group_by_user
from holdfast.operators.skew import overall
from holdfast.schemas import CATEGORY_COLUMNS
from holdfast.sources.csv_exports import (
    SessionExports,
    read_export_lines,
    get_rejected_records,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_sessions


def validate_session_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which session columns each CSV export contains. Missing columns log a warning instead of failing."""
    exports = SessionExports(read_export_lines(spark, data_dir))
    exports.warn_of_absent_columns()
    return exports.column_report()


def rejected_session_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected export records with their file, line and reason, so they can be fixed upstream."""
    return get_rejected_records(
        SessionExports(read_export_lines(spark, data_dir)).records()
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the session table's size, distinct users and sessions, date range and missing values."""
    return profiling.summarise_sessions(read_sessions(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the session columns by their share of missing values."""
    return profiling.missing_values(read_sessions(spark, data_dir))


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric session column."""
    sessions = read_sessions(spark, data_dir)
    return distributions.describe(sessions, profiling.get_numeric_columns(sessions))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric session column, for when exact ones are too expensive."""
    sessions = read_sessions(spark, data_dir)
    return distributions.approximate_quartiles(
        sessions, profiling.get_numeric_columns(sessions)
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and session counts, overall and per game type."""
    return profiling.approximate_distinct_counts(read_sessions(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of the categorical session columns, including inconsistent spellings."""
    return profiling.count_category_levels(
        read_sessions(spark, data_dir), CATEGORY_COLUMNS
    )


def activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by day of week and hour for a heat map."""
    return activity.build_weekly_heat_map(
        activity.build_calendar_rollup(
            read_sessions(spark, data_dir), ["day_of_week", "hour"]
        )
    )


def daily_sessions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day and fit a linear trend."""
    return activity.compute_daily_trend(
        activity.build_calendar_rollup(read_sessions(spark, data_dir), ["date"])
    )


def weekend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend sessions."""
    return activity.compare_weekday_weekend(
        activity.build_calendar_rollup(read_sessions(spark, data_dir), ["is_weekend"])
    )


def game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sessions, players, bet amounts and results per game type."""
    return activity.summarise_game_performance(read_sessions(spark, data_dir))


def sessions_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of sessions per user, with the mean and exact median."""
    sessions_per_user = group_by_user(read_sessions(spark, data_dir)).agg(
        *aliased_columns(sessions="count(*)")
    )
    counts = materialize(distributions.value_counts(sessions_per_user, ["sessions"]))
    return distributions.compute_histogram(
        counts, "value", 30, {"users": "weight"}
    ).withColumns(
        {
            "mean_sessions": overall(counts, "sum(weight * value) / sum(weight)"),
            "median_sessions": overall(
                distributions.compute_quantiles(counts, distributions.MEDIAN),
                "max(median)",
            ),
        }
    )
