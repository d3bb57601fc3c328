"""Session activity aggregated by time and by game type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from holdfast.functions.sql import lookup, aliased_columns, total
from holdfast.operators.ordering import with_running_totals

CALENDAR_COLUMNS = ("date", "day_of_week", "hour", "is_weekend")

# Maps each average in the weekday/weekend comparison to its source session column.
_WEEKEND_MEANS = {
    "avg_bet": "bet_amount",
    "avg_session_length": "session_length_minutes",
    "avg_games": "games_played",
}


def build_calendar_rollup(
    sessions: DataFrame, by: Sequence[str] = CALENDAR_COLUMNS, **measures: str
) -> DataFrame:
    """Pre-aggregate sums and counts by calendar columns into a few rows per hour, for reuse by several reports."""
    for column in _WEEKEND_MEANS.values():
        measures |= {
            f"sum_{column}": f"sum({column})",
            f"count_{column}": f"count({column})",
        }
    return sessions.groupBy(*by).agg(*aliased_columns(sessions="count(*)", **measures))


def build_weekly_heat_map(rollup: DataFrame) -> DataFrame:
    """Count sessions for every combination of observed day of week and observed hour, filling gaps with 0."""
    non_null = rollup.dropna(subset=["day_of_week", "hour"])
    hourly_counts = non_null.groupBy("day_of_week", "hour").agg(
        *aliased_columns(count="sum(sessions)")
    )
    # At most 7 x 24 rows remain at this point.
    days = hourly_counts.groupBy("day_of_week").agg(
        *aliased_columns(by_hour="map_from_entries(collect_list(struct(hour, count)))")
    )
    return (
        days.select(
            "*",
            *aliased_columns(
                hours="array_distinct(flatten(collect_list(map_keys(by_hour)) OVER ()))"
            ),
        )
        .selectExpr("day_of_week", "by_hour", "explode(hours) AS hour")
        .select(
            "day_of_week",
            "hour",
            *aliased_columns(sessions="coalesce(try_element_at(by_hour, hour), 0)"),
        )
    )


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Count sessions per observed date. Also supports streaming DataFrames."""
    return (
        sessions.filter("date IS NOT NULL")
        .groupBy("date")
        .agg(*aliased_columns(sessions="count(*)"))
    )


def compute_daily_trend(rollup: DataFrame) -> DataFrame:
    """Compute daily session counts and their least-squares trend. The windows process only one row per date."""
    counts = (
        rollup.filter("date IS NOT NULL")
        .groupBy("date")
        .agg(*aliased_columns(sessions="sum(sessions)"))
    )
    days = counts.selectExpr("*", "row_number() OVER (ORDER BY date) - 1 AS day_index")
    coefficients = aliased_columns(
        slope="regr_slope(sessions, day_index) OVER ()",
        intercept="regr_intercept(sessions, day_index) OVER ()",
    )
    return days.select("*", *coefficients).selectExpr(
        "*", "intercept + slope * day_index AS fitted"
    )


def compare_weekday_weekend(rollup: DataFrame) -> DataFrame:
    """Compare weekdays and weekends by session count and average bet, session length and games played."""
    day_type = lookup("is_weekend", {0: "Weekday", 1: "Weekend"})
    means = {
        name: f"try_divide(sum(sum_{column}), sum(count_{column}))"
        for name, column in _WEEKEND_MEANS.items()
    }
    grouped = rollup.filter("is_weekend IS NOT NULL").groupBy(
        *aliased_columns(day_type=day_type)
    )
    return grouped.agg(*aliased_columns(sessions="sum(sessions)", **means))


def summarise_game_performance(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, users, bets and results per game type, ranked by descending session count."""
    game_stats = (
        sessions.filter("game_type IS NOT NULL")
        .groupBy("game_type")
        .agg(
            *aliased_columns(
                sessions="count(*)",
                unique_users="count(DISTINCT user_id)",
                avg_bet="avg(bet_amount)",
                total_bet=total("bet_amount"),
                avg_net_result="avg(net_result)",
                avg_session_length="avg(session_length_minutes)",
            )
        )
    )
    # `game_type` is free text, so the number of rows to rank is unbounded.
    ranked = with_running_totals(
        game_stats, [], [desc("sessions"), "game_type"], {"busiest_rank": "1"}
    )
    return ranked.select(
        *game_stats.columns, *aliased_columns(busiest_rank="int(busiest_rank)")
    )
