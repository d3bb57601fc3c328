"""Tests for imputation, encoding, scaling and dataset splitting."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import desc, lit

from holdfast.models import encoding, splits
from holdfast.models.preprocessing import Preprocessor, ServingPreprocessor
from holdfast.models.scaling import Scaler
from holdfast.operators.features import (
    feature_names,
    build_first_session_matrix,
    build_serving_matrix,
)
from holdfast.sources.tables import clean_sessions, read_features
from tests.builders import (
    INF,
    NAN,
    START_TIME,
    column,
    make_features_df,
    make_df,
    make_session,
    make_sessions_df,
)


@pytest.fixture(scope="module")
def preprocessor(spark):
    """Preprocessor fitted on seven users covering all standard categories; the first user makes a later deposit."""
    games = [
        "blackjack",
        "casino_slots",
        "live_dealer",
        "poker",
        "roulette",
        "sports_betting",
        None,
    ]
    devices = ["desktop", "mobile", "tablet"] * 3
    campaigns = ["cashback", "free_spins", "none", "reload_bonus", "welcome_bonus"] * 2
    rows = [
        make_session(
            f"u{i}",
            game_type=game,
            device_type=devices[i],
            campaign_type=campaigns[i],
            user_age=20.0 + i,
        )
        for i, game in enumerate(games)
    ]
    return Preprocessor.fit(
        build_first_session_matrix(
            make_sessions_df(spark, [*rows, make_session("u0", 1, deposit_amount=5.0)])
        )
    )


def test_standard_categories_produce_stored_feature_columns(
    spark, preprocessor, sample_dir
):
    features_df = preprocessor.transform(
        build_first_session_matrix(make_sessions_df(spark, [make_session("new")]))
    )
    assert feature_names(features_df) == feature_names(read_features(spark, sample_dir))


def test_loaded_preprocessor_applies_fitted_values_to_new_users(
    spark, preprocessor, tmp_path
):
    preprocessor.save(spark, str(tmp_path))
    new_user_df = build_first_session_matrix(
        make_sessions_df(
            spark, [make_session("new", device_type="watch", country="FR")]
        )
    )
    user = Preprocessor.load(spark, str(tmp_path)).transform(new_user_df).first()
    assert user.first_session_user_age == 23
    assert user.first_session_bet_amount is None
    assert (user.first_session_device_mobile, user.first_session_device_tablet) == (
        0,
        0,
    )
    assert user.first_session_game_type_unknown == 1
    assert user.first_session_country_encoded == pytest.approx(6 / 7)


def test_one_hot_column_names_are_unique_per_category(spark):
    levels = [
        "mobile",
        "Mobile",
        "mobile ",
        "mobile\n",
        "mobile_",
        "caf\u00e9",
        "cafe\u0301",
        "x" * 3000,
        "x" * 3001,
    ]
    df = make_df(spark, [(level,) for level in levels], device="string")
    names = [
        name
        for (name,) in df.selectExpr(encoding.one_hot_name_expr("device")).collect()
    ]
    assert names[0] == "device_mobile"
    assert len({name.lower() for name in names}) == len(levels)
    assert all(name.isidentifier() and len(name) < 70 for name in names)


def test_serving_features_handle_missing_and_extra_columns(spark):
    sessions_df = make_sessions_df(spark, [make_session("u")]).drop(
        "is_holiday", "withdrawal_amount"
    )
    created_at = lit(str(START_TIME - timedelta(days=2, hours=23)))
    features_df = build_serving_matrix(
        clean_sessions(sessions_df.withColumn("account_created_at", created_at))
    )
    user = ServingPreprocessor.fit(features_df).transform(features_df).first()
    assert (
        user.first_session_holiday,
        user.first_session_withdrew,
        user.first_session_account_age,
    ) == (0, 0, 2)
    assert user.first_session_campaign_none == 1


@pytest.mark.parametrize(
    ("fit", "center", "spread"),
    [(Scaler.fit_robust, 2.5, 3), (Scaler.fit_standard, 4, 12.5**0.5)],
)
def test_fitted_scaler_transforms_unseen_rows(spark, fit, center, spread):
    values = [(value, 0.1, None) for value in (1.0, 2.0, 3.0, 10.0, NAN, INF)]
    scaler = fit(
        make_features_df(spark, values, [0] * 6).repartition(3), ["x0", "x1", "x2"]
    )
    scaled = scaler.transform(make_features_df(spark, [(7.0, 0.1, -INF)], [0])).first()
    assert (scaled.x0, scaled.x1, scaled.x2) == (
        pytest.approx((7 - center) / spread),
        0,
        None,
    )


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(1003).selectExpr(
        "format_string('u%04d', id) AS user_id", "int(id < 303) AS churn"
    )


def test_splits_are_exactly_stratified_and_independent_of_row_order(labelled):
    users = splits.assign_splits(labelled).collect()
    sizes = Counter((user.churn, user.split) for user in users)
    assert [sizes[0, name] for name in ("train", "validation", "test")] == [
        455,
        105,
        140,
    ]
    assert [sizes[1, name] for name in ("train", "validation", "test")] == [197, 45, 61]
    assert {user.split for user in sorted(users)[:30]} == {
        "train",
        "validation",
        "test",
    }
    assert sorted(users) == sorted(
        splits.assign_splits(labelled.orderBy(desc("user_id"))).collect()
    )


def test_folds_are_stratified_and_independent_of_splits(labelled):
    users = splits.assign_folds(labelled).collect()
    sizes = Counter((user.churn, user.fold) for user in users)
    assert [sizes[0, fold] for fold in range(5)] == [140] * 5
    assert sorted(sizes[1, fold] for fold in range(5)) == [60, 60, 61, 61, 61]
    split_by_user = column(splits.assign_splits(labelled), "split")
    assert {
        user.fold for user in users if split_by_user[user.user_id] == "test"
    } == set(range(5))
