"""Reports for per-user feature engineering and each preprocessing step."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.encoding import (
    MeanEncoder,
    MedianImputer,
    fill_unknown,
    one_hot_encode_long,
)
from holdfast.models.preprocessing import (
    MEAN_ENCODED_COLUMNS,
    ONE_HOT_COLUMNS,
    encode_tier,
)
from holdfast.models.scaling import Scaler
from holdfast.operators import correlation, profiling, sequences
from holdfast.operators.features import (
    add_cycles,
    align_to_features,
    feature_names,
    build_first_session_matrix,
    build_full_history_matrix,
)
from holdfast.operators.users import (
    BEHAVIOUR_MEASURES,
    ENGAGEMENT_MEASURES,
    FINANCIAL_MEASURES,
    aggregate_users,
)
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_features, read_sessions


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's 23 raw first-session features and churn label."""
    return build_first_session_matrix(read_sessions(spark, data_dir))


def feature_matrix_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's 88 first-session and full-history features and label, for analysis rather than prediction."""
    return build_full_history_matrix(read_sessions(spark, data_dir))


def behavioral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user activity, intensity, session gap, timing and diversity features."""
    return aggregate_users(
        read_sessions(spark, data_dir), BEHAVIOUR_MEASURES, pivot=True
    )


def financial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user bet, result and cash flow aggregates and their ratios."""
    return aggregate_users(read_sessions(spark, data_dir), FINANCIAL_MEASURES)


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's usage patterns and most frequent game, device and payment method."""
    return aggregate_users(
        read_sessions(spark, data_dir), ENGAGEMENT_MEASURES, pivot=True
    )


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user trends in bet amount, session length, games played and session gaps."""
    return sequences.compute_trend_features(read_sessions(spark, data_dir))


def multi_session_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions of users with at least three sessions, enough to estimate a trend."""
    return sequences.keep_frequent_users(read_sessions(spark, data_dir))


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the raw first-session features with the median or 'unknown'."""
    features_df = materialize(feature_matrix(spark, data_dir).drop("churn"))
    return MedianImputer.fit(features_df, feature_names(features_df)).transform(
        fill_unknown(features_df)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the first-session device, game and campaign, with one row per user and feature."""
    features_df = build_first_session_matrix(
        read_sessions(spark, data_dir), ONE_HOT_COLUMNS
    )
    return one_hot_encode_long(features_df, ONE_HOT_COLUMNS)


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the first-session country and payment method, and ordinal-encode the VIP tier."""
    input_cols = [*MEAN_ENCODED_COLUMNS, "first_session_vip_tier"]
    features_df = materialize(
        build_first_session_matrix(read_sessions(spark, data_dir), input_cols)
    )
    return encode_tier(
        MeanEncoder.fit(features_df, MEAN_ENCODED_COLUMNS).transform(features_df)
    ).drop("churn")


def cyclical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first-session and preferred hour and weekday, with sine and cosine encodings."""
    sessions = read_sessions(spark, data_dir)
    first_session_times = build_first_session_matrix(
        sessions, ["first_session_hour", "first_session_day_of_week"]
    ).drop("churn")
    preferred_times = aggregate_users(
        sessions,
        {
            name: BEHAVIOUR_MEASURES[name]
            for name in ("preferred_hour", "preferred_day")
        },
    )
    return add_cycles(first_session_times.join(preferred_times, "user_id"))


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the saved features by median and interquartile range."""
    features_df = read_features(spark, data_dir).drop("churn")
    return Scaler.fit_robust(features_df, feature_names(features_df)).transform(
        features_df
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the saved features to zero mean and unit variance, after replacing non-finite values with 0."""
    features_df = read_features(spark, data_dir).drop("churn")
    imputed_df = align_to_features(features_df, feature_names(features_df))
    return Scaler.fit_standard(imputed_df, feature_names(features_df)).transform(
        imputed_df
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each saved feature in order: missing values, distinct values and whether it is binary."""
    features_df = read_features(spark, data_dir)
    return profiling.summarise_features(features_df, feature_names(features_df))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved features by absolute correlation with churn."""
    features_df = read_features(spark, data_dir)
    ranked_df = correlation.compute_label_correlations(
        features_df, feature_names(features_df)
    )
    return ranked_df.selectExpr("*", "strength_rank <= 20 AS is_top_20")
