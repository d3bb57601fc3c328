"""Targeting reports built on churn scores: risk segments, campaign selection and expected returns."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.economics import Economics
from holdfast.functions.risk import risk_category, heuristic_churn_probability
from holdfast.functions.sql import aliased_columns
from holdfast.operators import campaigns, risk
from holdfast.operators.labels import CHURN_MEASURES
from holdfast.sources.tables import (
    MODEL_GROUP_KEYS,
    read_features,
    read_predictions,
    read_requests,
    read_scores,
)


def _load_scores_with_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.with_lifetime_value(
        read_scores(spark, data_dir), read_features(spark, data_dir)
    )


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall churn metrics and retention rates by first-session outcome (won or lost)."""
    outcome_aggs = {}
    for outcome, won in (("won", 1), ("lost", 0)):
        outcome_aggs[f"{outcome}_users"] = f"count_if(first_session_won = {won})"
        outcome_aggs[f"{outcome}_retention_rate"] = (
            f"avg(if(first_session_won = {won}, 1 - churn, NULL))"
        )
    return read_features(spark, data_dir).agg(
        *aliased_columns(**CHURN_MEASURES, **outcome_aggs)
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts per model and risk band, with the recommended action."""
    return risk.compute_band_distribution(
        read_scores(spark, data_dir), MODEL_GROUP_KEYS
    )


def value_at_risk(
    spark: SparkSession, data_dir: str, economics: Economics = Economics()
) -> DataFrame:
    """Estimate customer value at risk and potential intervention savings for each model's high-risk users."""
    return risk.compute_exposure(
        read_scores(spark, data_dir), MODEL_GROUP_KEYS, economics
    )


def top_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 users with the highest churn probability for each model."""
    return risk.get_highest_risk_users(read_scores(spark, data_dir), MODEL_GROUP_KEYS)


def campaign_comparison(
    spark: SparkSession, data_dir: str, economics: Economics = Economics()
) -> DataFrame:
    """Compare the returns of the four retention campaigns on each model's predicted churners."""
    return campaigns.compare_campaigns(
        read_predictions(spark, data_dir), MODEL_GROUP_KEYS, economics
    )


def tuned_threshold_roi(
    spark: SparkSession,
    data_dir: str,
    metric: str = "f2",
    economics: Economics = Economics(),
) -> DataFrame:
    """Compare campaign returns at each model's best threshold for `metric` against its default predictions."""
    return campaigns.compute_tuned_returns(
        read_predictions(spark, data_dir), MODEL_GROUP_KEYS, metric, economics
    )


def intervention_value(
    spark: SparkSession, data_dir: str, economics: Economics = Economics()
) -> DataFrame:
    """Return the expected value of each campaign for each scored user."""
    return campaigns.compute_intervention_values(
        _load_scores_with_clv(spark, data_dir), MODEL_GROUP_KEYS, economics
    )


def risk_tiered_campaign_plan(
    spark: SparkSession, data_dir: str, economics: Economics = Economics()
) -> DataFrame:
    """Return the budget for the recommended plan, which assigns email, bonus or VIP manager by risk level."""
    return campaigns.compute_tiered_budget(
        _load_scores_with_clv(spark, data_dir), MODEL_GROUP_KEYS, economics=economics
    )


def heuristic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each what-if request with the churn heuristic, the fallback when there is no suitable model."""
    probability = heuristic_churn_probability(
        won="first_session_won = 1",
        minutes="first_session_length",
        bonus_used="first_session_bonus_used",
        games="first_session_games_played",
    )
    score_columns = aliased_columns(
        churn_probability=probability, risk_category=risk_category("churn_probability")
    )
    return read_requests(spark, data_dir).select("request_id", *score_columns)
