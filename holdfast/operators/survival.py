"""Kaplan-Meier retention curves over the days since the first session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, product

from holdfast.functions.sql import aliased_columns, elapsed_days
from holdfast.operators.ordering import partition_by_clause
from holdfast.schemas import TIER_LEVELS

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.959964


def compute_survival_curve(users: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the survival estimate and its log-log Greenwood confidence interval for each observed duration.

    `users` must have `first_session`, `last_session` and `churn`. The last session is the event time for churned users
    and the censoring time for retained users. Users are aggregated first, so the windows process one row per day.
    """
    daily_counts = (
        users.filter("first_session IS NOT NULL")
        .groupBy(
            *group_by,
            *aliased_columns(
                duration_days=elapsed_days("first_session", "last_session")
            ),
        )
        .agg(
            *aliased_columns(
                events="count_if(churn = 1)", censored="count_if(churn = 0)"
            )
        )
    )
    at_risk_window = f"{partition_by_clause(group_by)} ORDER BY duration_days DESC ROWS UNBOUNDED PRECEDING"
    event_table = daily_counts.select(
        *group_by,
        "duration_days",
        *aliased_columns(at_risk=f"sum(events + censored) OVER ({at_risk_window})"),
        "events",
        "censored",
    )
    cumulative_window = (
        Window.partitionBy(*group_by)
        .orderBy("duration_days")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    curve = event_table.withColumns(
        {
            "survival": product(expr("1 - events / at_risk")).over(cumulative_window),
            "greenwood": expr(
                "sum(try_divide(events / at_risk, at_risk - events))"
            ).over(cumulative_window),
        }
    )
    ci_exponent = f"exp({Z_95}D * sqrt(greenwood) / abs(ln(survival)))"
    ci_columns = aliased_columns(
        ci_lower=f"if(survival IN (0, 1), survival, pow(survival, {ci_exponent}))",
        ci_upper=f"if(survival IN (0, 1), survival, pow(survival, 1 / {ci_exponent}))",
    )
    return curve.select("*", *ci_columns).drop("greenwood")


def compute_survival_by_tier(users: DataFrame, min_users: int = 11) -> DataFrame:
    """Compute a survival curve for each valid `vip_tier` with at least `min_users` users."""
    curves = compute_survival_curve(
        users.filter(col("vip_tier").isin(list(TIER_LEVELS))), ["vip_tier"]
    )
    with_tier_counts = curves.selectExpr(
        "*", "max(at_risk) OVER (PARTITION BY vip_tier) AS tier_users"
    )
    return with_tier_counts.filter(f"tier_users >= {min_users}").drop("tier_users")
