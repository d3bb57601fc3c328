"""Churn by first-session attributes. Input DataFrames must come from `labels.first_sessions`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from holdfast.functions.sql import aliased_columns
from holdfast.operators.distributions import compute_box_stats_by_churn
from holdfast.operators.labels import CHURN_MEASURES
from holdfast.schemas import TIER_LEVELS
from holdfast.sources.constants import create_literal_table

WIN_CONDITION = "(net_result > 0) IS TRUE"

_AVG_BET = {"avg_bet": "avg(bet_amount)"}
_AVG_LENGTH = {"avg_session_length": "avg(session_length_minutes)"}


def aggregate_churn_by(
    first_sessions: DataFrame, dimension: str, **measures: str
) -> DataFrame:
    """Aggregate user counts, churn and any extra `measures` per non-null value of `dimension`."""
    non_null = first_sessions.filter(col(dimension).isNotNull())
    return non_null.groupBy(dimension).agg(
        *aliased_columns(**CHURN_MEASURES, **measures)
    )


def summarise_by_campaign(first_sessions: DataFrame) -> DataFrame:
    """Summarise churn per marketing campaign as rates and percentages, sorted by ascending churn rate."""
    percentages = aliased_columns(
        churn_pct="100 * churn_rate", retention_pct="100 * retention_rate"
    )
    return (
        aggregate_churn_by(first_sessions, "campaign_type")
        .select("*", *percentages)
        .orderBy("churn_rate", "campaign_type")
    )


def summarise_by_country(first_sessions: DataFrame) -> DataFrame:
    """Summarise churn, average bet and average net result per country, sorted by descending user count."""
    country_stats = aggregate_churn_by(
        first_sessions, "country", **_AVG_BET, avg_net_result="avg(net_result)"
    )
    return country_stats.drop("churned", "retained").orderBy(desc("users"), "country")


def summarise_by_device(first_sessions: DataFrame) -> DataFrame:
    """Summarise churn, average bet and average session length per device type."""
    return aggregate_churn_by(
        first_sessions, "device_type", **_AVG_BET, **_AVG_LENGTH
    ).drop("churned", "retained")


def summarise_by_vip_tier(first_sessions: DataFrame) -> DataFrame:
    """Summarise churn, average bet and average session length for all five VIP tiers, with nulls for empty tiers."""
    tiers = create_literal_table(
        first_sessions.sparkSession,
        TIER_LEVELS.items(),
        vip_tier="string",
        tier_no="int",
    )
    valid_sessions = first_sessions.filter(col("vip_tier").isin(list(TIER_LEVELS)))
    tier_stats = aggregate_churn_by(
        valid_sessions, "vip_tier", **_AVG_BET, **_AVG_LENGTH
    ).drop("churned", "retained")
    return tiers.join(tier_stats, "vip_tier", "left").orderBy("tier_no")


def churn_reduction_pct(won_rate: str, lost_rate: str) -> str:
    """Return SQL for the percentage reduction in winners' churn rate relative to other users."""
    return f"try_divide(100 * ({lost_rate} - {won_rate}), {lost_rate})"


def summarise_by_first_result(first_sessions: DataFrame) -> DataFrame:
    """Compare churn between users who won their first session and all other users."""
    result_stats = aggregate_churn_by(
        first_sessions.selectExpr(
            f"if({WIN_CONDITION}, 'won', 'lost') AS first_result", "churn"
        ),
        "first_result",
    )
    # The unpartitioned window covers only the two result rows.
    won_rate, lost_rate = (
        f"max(if(first_result = '{name}', churn_rate, NULL)) OVER ()"
        for name in ("won", "lost")
    )
    return result_stats.select(
        "*",
        *aliased_columns(churn_reduction_pct=churn_reduction_pct(won_rate, lost_rate)),
    )


def get_top_cohorts(first_sessions: DataFrame, places: int = 3) -> DataFrame:
    """Return the campaigns with the lowest churn and the countries with the most users, up to `places` of each."""
    cohorts = (
        first_sessions.selectExpr(
            "churn",
            "stack(2, 'campaign', campaign_type, 'country', country) AS (dimension, cohort)",
        )
        .filter("cohort IS NOT NULL")
        .groupBy("dimension", "cohort")
        .agg(*aliased_columns(users="count(*)", churn_rate="avg(churn)"))
    )
    sort_key = "if(dimension = 'campaign', churn_rate, -users)"
    # The rank filter is also applied before the shuffle, so each task shuffles only its local top N rows.
    rank_expr = (
        f"row_number() OVER (PARTITION BY dimension ORDER BY {sort_key}, cohort)"
    )
    ranked = cohorts.select(
        "dimension", *aliased_columns(place=rank_expr), "cohort", "users", "churn_rate"
    )
    return ranked.filter(f"place <= {places}")


def compute_box_plot_stats(first_sessions: DataFrame) -> DataFrame:
    """Compute box plot statistics per churn label for the first net result and the `total_sessions` measure."""
    users = first_sessions.withColumnRenamed("net_result", "first_net_result")
    return compute_box_stats_by_churn(users, ["total_sessions", "first_net_result"])
