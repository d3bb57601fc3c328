"""Model features, built from each user's first session only to prevent label leakage."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from holdfast.functions import history
from holdfast.functions.sql import (
    array,
    finite_or_zero,
    flag,
    lookup,
    aliased_columns,
    cyclical_encoding,
    quote_identifier,
    elapsed_days,
)
from holdfast.operators.labels import first_sessions
from holdfast.operators.profiling import get_numeric_columns
from holdfast.operators.sequences import compute_trend_features
from holdfast.operators.skew import find_hot_keys_from_counts
from holdfast.operators.users import (
    BEHAVIOUR_MEASURES,
    ENGAGEMENT_MEASURES,
    FINANCIAL_MEASURES,
    aggregate_users,
)
from holdfast.schemas import TIER_LEVELS
from holdfast.sources.constants import create_literal_table
from holdfast.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Column type for a sparse one-hot group: the active level and its feature name, or null if no level is active.
# Feature names are prefixed with the column name. Models treat the sparse and dense formats the same way.
ONE_HOT_GROUP_TYPE = "struct<level:string,feature:string>"


class Feature(NamedTuple):
    """A first-session feature, defined by a source column and a SQL expression template applied to it."""

    source: str
    formula: str = "{}"


_POSITIVE = flag("{} > 0")

RAW_FEATURES = {
    "first_session_hour": Feature("hour"),
    "first_session_day_of_week": Feature("day_of_week"),
    "first_session_weekend": Feature("is_weekend"),
    "first_session_holiday": Feature("is_holiday"),
    "first_session_game_type": Feature("game_type"),
    "first_session_is_sports": Feature("game_type", flag("{} = 'sports_betting'")),
    "first_session_device": Feature("device_type"),
    "first_session_country": Feature("country"),
    "first_session_payment_method": Feature("payment_method"),
    "first_session_account_age": Feature("account_age_days"),
    "first_session_vip_tier": Feature("vip_tier"),
    "first_session_user_age": Feature("user_age"),
    "first_session_campaign": Feature("campaign_type"),
    "first_session_bonus_used": Feature("bonus_used"),
    "first_session_bet_amount": Feature("bet_amount"),
    "first_session_win_amount": Feature("win_amount"),
    "first_session_net_result": Feature("net_result"),
    "first_session_won": Feature("net_result", _POSITIVE),
    "first_session_length": Feature("session_length_minutes"),
    "first_session_games_played": Feature("games_played"),
    "first_session_deposited": Feature("deposit_amount", _POSITIVE),
    "first_session_deposit_amount": Feature("deposit_amount", "coalesce({}, 0)"),
    "first_session_withdrew": Feature("withdrawal_amount", _POSITIVE),
}

# Dashboard features: those shared with `RAW_FEATURES`, in dashboard order, followed by the dashboard-specific ones.
_SHARED_SERVING_FEATURES = (
    "first_session_hour",
    "first_session_day_of_week",
    "first_session_weekend",
    "first_session_holiday",
    "first_session_bet_amount",
    "first_session_win_amount",
    "first_session_net_result",
    "first_session_won",
    "first_session_length",
    "first_session_games_played",
    "first_session_bonus_used",
    "first_session_deposited",
    "first_session_deposit_amount",
    "first_session_withdrew",
    "first_session_user_age",
    "first_session_device",
    "first_session_game_type",
)
SERVING_FEATURES = {
    **{name: RAW_FEATURES[name] for name in _SHARED_SERVING_FEATURES},
    "first_session_account_age": Feature(
        "account_created_at",
        f"int({elapsed_days('try_cast({} AS TIMESTAMP_NTZ)', 'timestamp')})",
    ),
    "first_session_vip_tier_encoded": Feature(
        "vip_tier", f"{lookup('{0}', TIER_LEVELS, 1)} - 1"
    ),
    "first_session_campaign": Feature("campaign_type", "coalesce({}, 'none')"),
    "first_session_is_sports": Feature("sport_type", flag("{} IS NOT NULL")),
}

# Maps each cyclical column to the base name of its sine and cosine columns and its period.
CYCLICAL_FEATURES = {
    "first_session_hour": ("first_session_hour", 24),
    "preferred_hour": ("preferred_hour", 24),
    "first_session_day_of_week": ("first_session_dow", 7),
    "preferred_day": ("preferred_day", 7),
}


def _get_source_columns(features: Mapping[str, Feature]) -> list[str]:
    return sorted({"timestamp", *(feature.source for feature in features.values())})


def _extract_features(
    sessions: DataFrame, features: Mapping[str, Feature], tie_break: Sequence[str]
) -> DataFrame:
    feature_exprs = {
        name: feature.formula.format(feature.source)
        for name, feature in features.items()
    }
    return first_sessions(sessions, _get_source_columns(features), tie_break).select(
        "user_id", *aliased_columns(**feature_exprs), "churn"
    )


def build_first_session_matrix(
    sessions: DataFrame,
    names: Iterable[str] = tuple(RAW_FEATURES),
    tie_break: Sequence[str] = history.SESSION_ID_TIE_BREAK,
    **extra_columns: str,
) -> DataFrame:
    """Return the named raw features (all by default) and `churn` per user, without imputation or encoding.

    `extra_columns` maps output names to additional columns to copy from the first session.
    """
    extra_features = {name: Feature(source) for name, source in extra_columns.items()}
    return _extract_features(
        sessions,
        {name: RAW_FEATURES[name] for name in names} | extra_features,
        tie_break,
    )


def build_full_history_matrix(sessions: DataFrame) -> DataFrame:
    """Build the first-session matrix plus the behavioural, financial, engagement and trend features.

    One aggregation yields the first session, the per-user measures and the session counts used to detect hot keys.
    """
    logger.warning(
        "Whole-history features reveal the label; use them for analysis, not for prediction"
    )
    measures = BEHAVIOUR_MEASURES | FINANCIAL_MEASURES | ENGAGEMENT_MEASURES
    first_row_expr = history.first_row(_get_source_columns(RAW_FEATURES))
    users = materialize(aggregate_users(sessions, measures | {"first": first_row_expr}))
    trends = compute_trend_features(
        sessions, find_hot_keys_from_counts(users, "user_id", "total_sessions")
    )
    feature_exprs = {
        name: feature.formula.format(f"first.{feature.source}")
        for name, feature in RAW_FEATURES.items()
    }
    label = aliased_columns(churn=history.churn("first", "deposit_count"))
    return users.join(trends, "user_id").select(
        "user_id",
        *aliased_columns(**feature_exprs),
        *measures,
        *trends.columns[1:],
        *label,
    )


def build_serving_matrix(
    sessions: DataFrame, tie_break: Sequence[str] = history.SESSION_ID_TIE_BREAK
) -> DataFrame:
    """Build the dashboard's lightweight features, used as a fallback when no feature table has been saved.

    Country and payment method are omitted to avoid target encoding. Tiers are zero-based, a non-null
    `sport_type` marks a sports session, and account age is included only if sessions have `account_created_at`.
    """
    available = {
        name: feature
        for name, feature in SERVING_FEATURES.items()
        if feature.source in sessions.columns
    }
    return _extract_features(sessions, available, tie_break)


def tier_level_expr(tier: str) -> str:
    """Return a SQL expression encoding the tier from 1 (bronze) to 5 (diamond), or 0 for any other value."""
    return lookup(tier, TIER_LEVELS, 0)


def add_cycles(table: DataFrame) -> DataFrame:
    """Add sine and cosine encodings for the hour and weekday columns present in the table."""
    encoding_exprs = {}
    for column, (name, period) in CYCLICAL_FEATURES.items():
        if column in table.columns:
            encoding_exprs |= cyclical_encoding(name, column, period)
    return table.select("*", *aliased_columns(**encoding_exprs))


def feature_names(table: DataFrame) -> list[str]:
    """Return the feature names in schema order: all numeric columns except the key and the label."""
    return [
        name for name in get_numeric_columns(table) if name not in ("user_id", "churn")
    ]


def get_one_hot_group_columns(table: DataFrame) -> list[str]:
    """Return the names of the columns of type `ONE_HOT_GROUP_TYPE`."""
    return [name for name, dtype in table.dtypes if dtype == ONE_HOT_GROUP_TYPE]


def find_sparse_one_hot_features(
    table: DataFrame, features: Iterable[str]
) -> dict[str, str]:
    """Map each requested feature stored in sparse one-hot format to its group column."""
    columns = set(table.columns)
    groups = get_one_hot_group_columns(table)
    missing_features = (name for name in features if name not in columns)
    return {
        name: group
        for name in missing_features
        for group in groups
        if name.startswith(f"{group}_")
    }


def look_up_one_hot_values(
    table: DataFrame, values: Mapping[str, float], output_column: str, value_type: str
) -> DataFrame:
    """Add an array column with the `values` of each user's active sparse one-hot features. The model bounds the lookup size."""
    groups = get_one_hot_group_columns(table) if values else []
    lookup_df = (
        create_literal_table(
            table.sparkSession, values.items(), _feature="string", _value=value_type
        )
        if groups
        else None
    )
    value_columns = [f"_value_{index}" for index in range(len(groups))]
    for group, column in zip(groups, value_columns, strict=True):
        join_condition = expr(f"{quote_identifier(group)}.feature = _feature")
        table = table.join(
            broadcast(lookup_df.withColumnRenamed("_value", column)),
            join_condition,
            "left",
        ).drop("_feature")
    return table.withColumn(
        output_column,
        expr(f"array_compact(CAST({array(value_columns)} AS ARRAY<{value_type}>))"),
    ).drop(*value_columns)


def model_input_exprs(table: DataFrame, features: Sequence[str]) -> dict[str, str]:
    """Return SQL expressions that read each feature as a double, using 0 for missing columns and null or non-finite values."""
    input_exprs = dict.fromkeys(features, "0D")
    input_exprs |= {
        name: finite_or_zero(quote_identifier(name))
        for name in input_exprs.keys() & table.columns
    }
    for name, group in find_sparse_one_hot_features(table, features).items():
        input_exprs[name] = lookup(
            f"{quote_identifier(group)}.feature", {name: 1.0}, 0.0
        )
    return input_exprs


def align_to_features(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the key, the label if present, and exactly the given features in order, using `model_input_exprs`.

    Sparse one-hot groups are not expanded and come last.
    """
    key_and_label = [name for name in ("user_id", "churn") if name in table.columns]
    sparse_features = find_sparse_one_hot_features(table, features)
    dense_exprs = model_input_exprs(
        table, [name for name in features if name not in sparse_features]
    )
    return table.select(
        *key_and_label,
        *aliased_columns(**dense_exprs),
        *dict.fromkeys(sparse_features.values()),
    )
