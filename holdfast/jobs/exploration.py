"""Exploratory data analysis of the session table."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.concurrency import run_concurrently
from holdfast.functions import history
from holdfast.functions.sql import aliased_columns, quote_identifier, struct, total
from holdfast.operators import (
    activity,
    cohorts,
    correlation,
    distributions,
    labels,
    profiling,
    rfm,
    survival,
)
from holdfast.operators.skew import overall
from holdfast.operators.users import USER_STATS, aggregate_users
from holdfast.schemas import CATEGORY_COLUMNS
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_sessions


def explore_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data quality, activity, cohort, correlation and survival reports, and return the key findings.

    Also writes three user-level tables as CSV: `user_stats`, `first_sessions` and `rfm_segments`.
    Sessions are aggregated once by user and once by calendar hour, and most reports reuse those aggregates.
    """
    sessions = read_sessions(spark, data_dir)
    columns = [name for name in sessions.columns if name != "user_id"]
    first_session = history.first_row(columns)
    measures = USER_STATS | {
        "first": first_session,
        "churn": history.churn(first_session, history.DEPOSIT_COUNT),
    }
    aggregations = {
        "users": lambda: materialize(aggregate_users(sessions, measures)),
        "hours": lambda: materialize(
            activity.build_calendar_rollup(
                sessions, **profiling.null_count_exprs(sessions)
            )
        ),
    }
    user_aggregates, hours = run_concurrently(spark, aggregations).values()
    users = user_aggregates.drop("first")
    first_sessions = user_aggregates.selectExpr(
        "user_id",
        *(f"first.{quote_identifier(name)}" for name in columns),
        "total_sessions",
        "churn",
    )
    reports = {
        "rfm_segments": lambda: rfm.segment_users(rfm.with_rfm_values(users, hours)),
        "user_stats": lambda: users,
        "first_sessions": lambda: first_sessions.drop("total_sessions"),
        "numeric_describe": lambda: distributions.describe(
            sessions, profiling.get_numeric_columns(sessions)
        ),
        "missing_values": lambda: profiling.missing_values(sessions, hours),
        "category_counts": lambda: profiling.count_category_levels(
            sessions, CATEGORY_COLUMNS
        ),
        "activity_matrix": lambda: activity.build_weekly_heat_map(hours),
        "daily_sessions_trend": lambda: activity.compute_daily_trend(hours),
        "weekend_stats": lambda: activity.compare_weekday_weekend(hours),
        "game_stats": lambda: activity.summarise_game_performance(sessions),
        "churn_box_stats": lambda: cohorts.compute_box_plot_stats(first_sessions),
        "churn_by_campaign": lambda: cohorts.summarise_by_campaign(first_sessions),
        "first_win_effect": lambda: cohorts.summarise_by_first_result(first_sessions),
        "churn_by_vip_tier": lambda: cohorts.summarise_by_vip_tier(first_sessions),
        "churn_by_country": lambda: cohorts.summarise_by_country(first_sessions),
        "churn_by_device": lambda: cohorts.summarise_by_device(first_sessions),
        "correlation_matrix": lambda: correlation.compute_correlation_matrix(
            first_sessions, [*correlation.SESSION_MEASURES, "churn"]
        ),
        "kaplan_meier": lambda: survival.compute_survival_curve(users),
        "kaplan_meier_by_tier": lambda: survival.compute_survival_by_tier(users),
    }
    output = OutputFolder(spark, output_dir)
    written_reports = output.write_reports(
        reports,
        summaries={"key_findings": lambda: _key_findings(hours, first_sessions)},
    )
    output.write_csv(
        "rfm_segment_summary", rfm.summarise_segments(written_reports["rfm_segments"])
    )
    return written_reports["key_findings"]


def _key_findings(hours: DataFrame, first_sessions: DataFrame) -> DataFrame:
    churn_stats = first_sessions.agg(
        *aliased_columns(
            **labels.CHURN_MEASURES,
            won_churn_rate=f"avg(if({cohorts.WIN_CONDITION}, churn, NULL))",
            lost_churn_rate=f"avg(if({cohorts.WIN_CONDITION}, NULL, churn))",
        )
    )
    volume = struct(
        sessions=total("sessions"), first_date="min(date)", last_date="max(date)"
    )
    top_cohorts = struct(
        best_campaign="max(if(dimension = 'campaign', cohort, NULL))",
        top_country="max(if(dimension = 'country', cohort, NULL))",
    )
    summary = churn_stats.withColumns(
        {
            "volume": overall(hours, volume),
            "leaders": overall(
                cohorts.get_top_cohorts(first_sessions, places=1), top_cohorts
            ),
        }
    )
    return summary.selectExpr(
        "volume.sessions",
        "users",
        "try_divide(volume.sessions, users) AS sessions_per_user",
        "volume.first_date",
        "volume.last_date",
        "* EXCEPT (users, volume, leaders)",
        f"{cohorts.churn_reduction_pct('won_churn_rate', 'lost_churn_rate')} AS churn_reduction_pct",
        "leaders.*",
    )


def export_first_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's full first-session record and churn label to `first_sessions.csv`, then read it back."""
    first_sessions = labels.first_sessions(read_sessions(spark, data_dir))
    return OutputFolder(spark, output_dir).write_csv("first_sessions", first_sessions)
