"""Retention reports: churn labels, cohort analysis, survival curves and RFM segments."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import (
    cohorts,
    correlation,
    distributions,
    labels,
    rfm,
    sequences,
    survival,
)
from holdfast.operators.users import USER_STATS, aggregate_users
from holdfast.sources.tables import read_features, read_sessions

_RFM_INPUTS = ("last_session", "total_sessions", "total_deposits")


def _load_first_sessions(
    spark: SparkSession, data_dir: str, *columns: str, **measures: str
) -> DataFrame:
    return labels.first_sessions(read_sessions(spark, data_dir), columns, **measures)


def _compute_user_stats(sessions: DataFrame, *names: str) -> DataFrame:
    return aggregate_users(sessions, {name: USER_STATS[name] for name in names})


def _load_rfm_values(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    sessions = read_sessions(spark, data_dir)
    return rfm.with_rfm_values(
        _compute_user_stats(sessions, *_RFM_INPUTS, *keep), sessions
    ).drop(*_RFM_INPUTS)


def mark_first_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's sessions chronologically and flag the first."""
    return sequences.number_sessions(
        read_sessions(spark, data_dir).select("user_id", "session_id", "timestamp")
    )


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label users as churned if they made no deposit after their first session."""
    return labels.compute_churn_labels(read_sessions(spark, data_dir))


def churn_label_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label users as churned if 30 days passed after their first session without another deposit."""
    return labels.compute_churn_labels_within(read_sessions(spark, data_dir), 30)


def churn_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned and retained users."""
    return labels.churn_overview(churn_label(spark, data_dir))


def churn_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention by first-session marketing campaign."""
    return cohorts.summarise_by_campaign(
        _load_first_sessions(spark, data_dir, "campaign_type")
    )


def first_win_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reduction in churn among users who won their first session."""
    return cohorts.summarise_by_first_result(
        _load_first_sessions(spark, data_dir, "net_result")
    )


def churn_by_vip_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise churn, bet amount and session length by first-session VIP tier."""
    return cohorts.summarise_by_vip_tier(
        _load_first_sessions(
            spark, data_dir, "vip_tier", "bet_amount", "session_length_minutes"
        )
    )


def churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise churn, bet amount and net result by first-session country."""
    return cohorts.summarise_by_country(
        _load_first_sessions(spark, data_dir, "country", "bet_amount", "net_result")
    )


def churn_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise churn, bet amount and session length by first-session device."""
    return cohorts.summarise_by_device(
        _load_first_sessions(
            spark, data_dir, "device_type", "bet_amount", "session_length_minutes"
        )
    )


def top_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three campaigns with the lowest churn and the three countries with the most users."""
    return cohorts.get_top_cohorts(
        _load_first_sessions(spark, data_dir, "campaign_type", "country")
    )


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-level table of activity and financial aggregates, latest status and churn label."""
    return aggregate_users(read_sessions(spark, data_dir), USER_STATS)


def churn_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box plots of the session count and the first net result, for churned and retained users."""
    users = _load_first_sessions(
        spark, data_dir, "net_result", total_sessions="count(*)"
    )
    return cohorts.compute_box_plot_stats(users)


def first_session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first session's length for churned and retained users, in 30 shared bins."""
    classes = {"retained": "1 - churn", "churned": "churn"}
    return distributions.compute_histogram(
        read_features(spark, data_dir), "first_session_length", 30, classes
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of ten first-session measures and churn."""
    first_sessions = _load_first_sessions(
        spark, data_dir, *correlation.SESSION_MEASURES
    )
    return correlation.compute_correlation_matrix(
        first_sessions, [*correlation.SESSION_MEASURES, "churn"]
    )


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier retention curve by days since the first session, with a 95% confidence interval."""
    users = _compute_user_stats(
        read_sessions(spark, data_dir), "first_session", "last_session", "churn"
    )
    return survival.compute_survival_curve(users)


def kaplan_meier_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Kaplan-Meier retention curve per VIP tier, using each user's latest tier."""
    users = _compute_user_stats(
        read_sessions(spark, data_dir),
        "first_session",
        "last_session",
        "vip_tier",
        "churn",
    )
    return survival.compute_survival_by_tier(users)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's recency, frequency and monetary (deposit) scores and marketing segment."""
    return rfm.segment_users(_load_rfm_values(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each marketing segment's size, churn and mean recency, frequency and deposits."""
    return rfm.summarise_segments(
        rfm.segment_users(_load_rfm_values(spark, data_dir, "churn"))
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintiles to avoid a sort."""
    return rfm.approximate_scores(_load_rfm_values(spark, data_dir))
