"""Per-user aggregates over the full session history.

These include the later sessions that determine the label. Use them for analysis and segmentation only: they
would cause target leakage in a model that predicts churn from the first session.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from holdfast.functions import history
from holdfast.functions.sql import (
    balanced_sum,
    array,
    flag,
    aliased_columns,
    column_map,
    fraction_if,
    total,
)
from holdfast.operators.labels import group_by_user, drop_null_users

# Limits the row width. Many more columns would push the aggregate past Spark's 100-field whole-stage codegen limit.
MAX_PIVOTED_VALUES = 64
# If not all values can be pivoted, skip those below this fraction of the most frequent value's session count.
_MIN_RELATIVE_FREQUENCY = 0.01


@dataclass(frozen=True)
class PivotedValue:
    """A value of `column` that is pivoted into its own count column.

    `value` is a constant SQL expression, `sessions` is its overall count, and `counter` names the per-user count column.
    """

    column: str
    value: str
    sessions: int
    counter: str


@dataclass(frozen=True)
class MostFrequent:
    """The most frequent non-null value of a column. Ties resolve to the smallest value."""

    column: str
    default: str = "NULL"

    def over_counts(self) -> str:
        """Return the aggregate expression over a user's `(column, count)` rows."""
        return f"min(if({self.column} IS NULL, NULL, struct(-count AS rank, {self.column} AS value)))"

    def result(self, agg_col: str, pivots: Sequence[PivotedValue]) -> str:
        """Return the expression that merges the `over_counts` result in `agg_col` with the pivoted counts."""
        column_pivots = [pv for pv in pivots if pv.column == self.column]
        if not column_pivots:
            return f"coalesce({agg_col}.value, {self.default})"
        ranks = array(
            [
                f"coalesce({agg_col}.rank, 0)",
                *(f"-{pv.counter}" for pv in column_pivots),
            ]
        )
        values = array([f"{agg_col}.value", *(pv.value for pv in column_pivots)])
        # If a user has no values, every rank is 0 and null sorts first, so the default applies.
        return f"coalesce(array_min(arrays_zip({ranks}, {values})).`1`, {self.default})"


@dataclass(frozen=True)
class DistinctCount:
    """The number of distinct non-null values of a column."""

    column: str

    def over_counts(self) -> str:
        """Return the aggregate expression over a user's `(column, count)` rows."""
        return f"count({self.column})"

    def result(self, agg_col: str, pivots: Sequence[PivotedValue]) -> str:
        """Return the expression that merges the `over_counts` result in `agg_col` with the pivoted counts."""
        presence_flags = [
            flag(f"{pv.counter} > 0") for pv in pivots if pv.column == self.column
        ]
        return balanced_sum([f"coalesce({agg_col}, 0)", *presence_flags])


# Maps each output column to a SQL aggregate over a user's sessions, a `MostFrequent` or a `DistinctCount`.
Measures = Mapping[str, str | MostFrequent | DistinctCount]

USER_STATS: Measures = {
    "total_sessions": "count(*)",
    "first_session": "min(timestamp)",
    "last_session": "max(timestamp)",
    "total_bet": total("bet_amount"),
    "avg_bet": "avg(bet_amount)",
    "max_bet": "max(bet_amount)",
    "total_win": total("win_amount"),
    "avg_win": "avg(win_amount)",
    "total_net_result": total("net_result"),
    "avg_net_result": "avg(net_result)",
    "total_deposits": total("deposit_amount"),
    "total_withdrawals": total("withdrawal_amount"),
    "total_time_played": total("session_length_minutes"),
    "avg_session_length": "avg(session_length_minutes)",
    "total_games": total("games_played"),
    "avg_games_per_session": "avg(games_played)",
    "account_age_days": history.last_value("account_age_days"),
    "vip_tier": history.last_value("vip_tier"),
    "country": history.first_value("country"),
    "primary_device": MostFrequent("device_type"),
    "churn": history.churn(history.first_row(), history.DEPOSIT_COUNT),
}

BEHAVIOUR_MEASURES: Measures = {
    "total_sessions": "count(*)",
    "total_time_played": total("session_length_minutes"),
    "avg_session_length": "avg(session_length_minutes)",
    "std_session_length": "stddev(session_length_minutes)",
    "max_session_length": "max(session_length_minutes)",
    "min_session_length": "min(session_length_minutes)",
    "total_games_played": total("games_played"),
    "avg_games_per_session": "avg(games_played)",
    "std_games_per_session": "stddev(games_played)",
    "max_games_per_session": "max(games_played)",
    "avg_session_gap_hours": "avg(previous_session_gap_hours)",
    "std_session_gap_hours": "stddev(previous_session_gap_hours)",
    "max_session_gap_hours": "max(previous_session_gap_hours)",
    "min_session_gap_hours": "min(previous_session_gap_hours)",
    "preferred_hour": MostFrequent("hour"),
    "preferred_day": MostFrequent("day_of_week"),
    "weekend_ratio": "avg(is_weekend)",
    "holiday_ratio": "avg(is_holiday)",
    "game_type_diversity": DistinctCount("game_type"),
    "device_diversity": DistinctCount("device_type"),
    "total_bonuses_used": total("bonus_used"),
    "bonus_usage_rate": "avg(bonus_used)",
    "active_days": f"1 + {history.DAYS_SPANNED}",
    "sessions_per_day": f"count(*) / (1 + {history.DAYS_SPANNED})",
}


def _per_amount_bet_expr(column: str) -> str:
    """Return the expression for the sum of `column` divided by the total amount bet, or by 1 if that total is 0."""
    return f"{total(column)} / if({total('bet_amount')} = 0, 1, sum(bet_amount))"


FINANCIAL_MEASURES: Measures = {
    "total_bet_amount": total("bet_amount"),
    "avg_bet_amount": "avg(bet_amount)",
    "std_bet_amount": "stddev(bet_amount)",
    "max_bet_amount": "max(bet_amount)",
    "min_bet_amount": "min(bet_amount)",
    "total_win_amount": total("win_amount"),
    "avg_win_amount": "avg(win_amount)",
    "max_win_amount": "max(win_amount)",
    "total_net_result": total("net_result"),
    "avg_net_result": "avg(net_result)",
    "std_net_result": "stddev(net_result)",
    "max_net_result": "max(net_result)",
    "min_net_result": "min(net_result)",
    "total_deposits": total("deposit_amount"),
    "deposit_count": history.DEPOSIT_COUNT,
    "avg_deposit_amount": f"{total('deposit_amount')} / count(*)",
    "total_withdrawals": total("withdrawal_amount"),
    "withdrawal_count": "count_if(withdrawal_amount > 0)",
    "lifetime_deposits": history.last_value("lifetime_deposits"),
    "lifetime_bets": history.last_value("lifetime_bets"),
    "lifetime_avg_bet_size": history.last_value("avg_bet_size"),
    "net_deposits": f"{total('deposit_amount')} - {total('withdrawal_amount')}",
    "win_rate": _per_amount_bet_expr("win_amount"),
    "return_on_bets": _per_amount_bet_expr("net_result"),
    "deposit_to_bet_ratio": _per_amount_bet_expr("deposit_amount"),
    "winning_session_rate": fraction_if("net_result > 0"),
}

ENGAGEMENT_MEASURES: Measures = {
    "favorite_game_type": MostFrequent("game_type", "'unknown'"),
    "primary_device": MostFrequent("device_type", "'unknown'"),
    "primary_payment_method": MostFrequent("payment_method", "'unknown'"),
    "mobile_ratio": fraction_if("device_type = 'mobile'"),
    "night_owl_ratio": fraction_if("hour >= 22 OR hour <= 6"),
    "sports_betting_ratio": fraction_if("game_type = 'sports_betting'"),
    "uses_crypto": "max(if(payment_method = 'crypto', 1, 0))",
    "payment_method_diversity": DistinctCount("payment_method"),
    "campaign_diversity": DistinctCount("campaign_type"),
}


def aggregate_users(
    sessions: DataFrame, measures: Measures, pivot: bool = False
) -> DataFrame:
    """Aggregate sessions to one row per user. Merge measure sets with `|` to compute them in the same passes.

    SQL measures run in a single aggregation. Modes and distinct counts are derived from per-user value
    counts, because Spark's `mode` and `collect_set` hold all of a user's values in memory. Both results are
    partitioned by user, so joining them adds no shuffle.

    The value counts take one row per user and value, and are shuffled twice. With `pivot`, an extra scan finds
    the most frequent values, which are then counted as columns of the main aggregation instead. The scan is
    worthwhile when several columns are counted. The result is the same either way.
    """
    sql_measures = {
        name: measure for name, measure in measures.items() if isinstance(measure, str)
    }
    count_measures = {
        name: measure for name, measure in measures.items() if name not in sql_measures
    }
    if not count_measures:
        return group_by_user(sessions).agg(*aliased_columns(**sql_measures))
    columns = sorted({measure.column for measure in count_measures.values()})
    pivots, remaining_sessions = (
        _split_pivot_values(sessions, columns) if pivot else ([], sessions)
    )
    counts = _count_values(remaining_sessions, columns)
    if pivots:
        sql_measures |= {
            pv.counter: f"count(*) FILTER (WHERE {pv.column} = {pv.value})"
            for pv in pivots
        }
        counts = counts.filter(
            " OR ".join(f"{column} IS NOT NULL" for column in columns)
        )
    users = counts.groupBy("user_id").agg(
        *aliased_columns(
            **{name: m.over_counts() for name, m in count_measures.items()}
        )
    )
    if sql_measures:
        users = aggregate_users(sessions, sql_measures).join(users, "user_id", "left")
    result_exprs = {
        name: measure.result(name, pivots) for name, measure in count_measures.items()
    }
    return users.withColumns(column_map(result_exprs)).selectExpr("user_id", *measures)


def _split_pivot_values(
    sessions: DataFrame, columns: Sequence[str]
) -> tuple[list[PivotedValue], DataFrame]:
    """Return the values to pivot, and the sessions with those values replaced by null.

    If every value is pivoted, the returned DataFrame is empty, so Spark prunes its scan, its shuffles and the join.
    """
    candidates = _find_most_frequent_values(sessions, columns, MAX_PIVOTED_VALUES + 1)
    if 0 < len(candidates) <= MAX_PIVOTED_VALUES:
        return candidates, sessions.filter("false")
    frequent_values = [
        pv
        for pv in candidates
        if pv.sessions >= _MIN_RELATIVE_FREQUENCY * candidates[0].sessions
    ]
    pivots = frequent_values[:MAX_PIVOTED_VALUES]
    mask_exprs = {}
    for column in columns:
        if values := [pv.value for pv in pivots if pv.column == column]:
            mask_exprs[column] = (
                f"if({column} IN ({', '.join(values)}), NULL, {column})"
            )
    return pivots, sessions.withColumns(column_map(mask_exprs))


def _find_most_frequent_values(
    sessions: DataFrame, columns: Sequence[str], limit: int
) -> list[PivotedValue]:
    """Return the `limit` most frequent non-null values across all `columns`."""
    counts = (
        drop_null_users(sessions)
        .groupingSets([[column] for column in columns], *columns)
        .count()
    )
    # Collect values as binary so that invalid UTF-8 round-trips through Python unchanged.
    encoded_counts = counts.selectExpr(
        "count", *(f"binary(string({column})) AS {column}" for column in columns)
    )
    values = encoded_counts.unpivot("count", list(columns), "column", "value").filter(
        "value IS NOT NULL"
    )
    top_values = values.orderBy(desc("count"), "column", "value").take(limit)
    dtypes = dict(sessions.dtypes)
    return [
        PivotedValue(
            column,
            f"CAST(string(X'{value.hex()}') AS {dtypes[column]})",
            count,
            f"_count_{index}",
        )
        for index, (count, column, value) in enumerate(top_values)
    ]


def _count_values(sessions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count sessions per user and value of each column. Columns outside a row's grouping set are null."""
    grouping_sets = [["user_id", column] for column in columns]
    return (
        drop_null_users(sessions)
        .groupingSets(grouping_sets, "user_id", *columns)
        .count()
    )
