"""Tests for full-history user features, using small datasets with hand-computed expected values."""

from datetime import datetime

import pytest

from holdfast.operators import sequences
from holdfast.operators.features import build_full_history_matrix
from holdfast.operators.users import (
    BEHAVIOUR_MEASURES,
    ENGAGEMENT_MEASURES,
    USER_STATS,
    MostFrequent,
    DistinctCount,
    aggregate_users,
)
from tests.builders import (
    column,
    make_session_history,
    collect_by_key,
    get_physical_plan,
    make_session,
    make_sessions_df,
)

HISTORIES = [
    *make_session_history("single", bet_amount=[5.0], session_length_minutes=[10.0]),
    *make_session_history("tied_hours", hour=[9, 3, 9, 3]),
    *make_session_history("night", hour=[6, 7, 21, 22]),
    *make_session_history("one_deposit", deposit_amount=[None, 100.0]),
    *make_session_history("free_play", bet_amount=[0.0], win_amount=[8.0]),
    *make_session_history(
        "rising", bet_amount=[10.0, 20.0, 30.0], lifetime_bets=[1.0, 2.0, None]
    ),
    *make_session_history("from_zero", bet_amount=[0.0, 5.0, 7.0]),
    *make_session_history("incomplete", bet_amount=[10.0, None, 30.0]),
    *make_session_history("gaps", previous_session_gap_hours=[None, 10.0, None, 30.0]),
    make_session("overnight", timestamp=datetime(2024, 5, 1, 23)),
    make_session("overnight", timestamp=datetime(2024, 5, 2, 1)),
]

# Synthetic test data, including deliberately inconsistent spellings.
EDGE_CASE_HISTORIES = [
    *make_session_history(None, hour=[5], game_type=["bingo"]),
    make_session("blank", None),
    *make_session_history(
        "tied", hour=[10, 9, -1, 10, 9], day_of_week=[6, 0, None, None, None]
    ),
    *make_session_history("copied", hour=[23], game_type=["poker"]) * 2,
    make_session("copied", hour=4, game_type="roulette"),
    *make_session_history(
        "strays",
        device_type=[
            "mobile",
            "Mobile",
            "mobile ",
            "it's a \\ ${tv}",
            "\u00e9",
            "e\u0301",
        ],
    ),
    *make_session_history("shared", hour=[*range(30), 29], game_type=["poker"] * 31),
]


@pytest.fixture(scope="module")
def users(spark):
    return collect_by_key(build_full_history_matrix(make_sessions_df(spark, HISTORIES)))


@pytest.mark.parametrize(
    ("user", "expected"),
    [
        (
            "single",
            {
                "std_bet_amount": None,
                "bet_amount_trend": 0,
                "bet_amount_decay": 0,
                "active_days": 1,
            },
        ),
        (
            "tied_hours",
            {
                "preferred_hour": 3,
                "primary_payment_method": "unknown",
                "payment_method_diversity": 0,
            },
        ),
        ("night", {"night_owl_ratio": 0.5}),
        ("one_deposit", {"avg_deposit_amount": 50, "deposit_count": 1}),
        ("free_play", {"win_rate": 8}),
        (
            "rising",
            {"bet_amount_trend": 10, "bet_amount_decay": 2.5, "lifetime_bets": 2},
        ),
        ("from_zero", {"bet_amount_decay": 1}),
        ("incomplete", {"bet_amount_trend": 0, "bet_amount_decay": 3}),
        ("gaps", {"session_gap_trend": 20}),
        ("overnight", {"active_days": 1, "sessions_per_day": 2}),
    ],
)
def test_user_features_match_expected_values(users, user, expected):
    assert {name: users[user][name] for name in expected} == pytest.approx(expected)


def test_full_history_matrix_has_88_features(users):
    assert len(users["single"]) == 88 + len(["user_id", "churn"])


def test_user_stats_ignore_nulls_in_first_and_last_values(spark):
    rows = make_session_history(
        "u", country=[None, "BR", "DE"], vip_tier=["bronze", "gold", None]
    )
    user = aggregate_users(make_sessions_df(spark, rows), USER_STATS).first()
    assert (user.country, user.vip_tier) == ("BR", "gold")


def test_min_session_count_applies_to_hot_keys(spark, as_if_large):
    sessions_df = make_sessions_df(
        spark,
        make_session_history("hot", hour=[1] * 15)
        + make_session_history("hotter", hour=[1] * 20),
    )
    assert column(
        sequences.keep_frequent_users(sessions_df, 20).groupBy("user_id").count(),
        "count",
    ) == {"hotter": 20}


@pytest.mark.parametrize("most_values", [0, 1, 5, 64])
def test_behaviour_measures_are_independent_of_pivot_limit(
    spark, monkeypatch, most_values
):
    monkeypatch.setattr("holdfast.operators.users.MAX_PIVOTED_VALUES", most_values)
    sessions_df = make_sessions_df(spark, EDGE_CASE_HISTORIES)
    actual = collect_by_key(
        aggregate_users(sessions_df, BEHAVIOUR_MEASURES, pivot=True)
    )
    assert actual == collect_by_key(aggregate_users(sessions_df, BEHAVIOUR_MEASURES))
    feature_names = (
        "preferred_hour",
        "preferred_day",
        "game_type_diversity",
        "device_diversity",
    )
    assert {
        user_id: [row[name] for name in feature_names]
        for user_id, row in actual.items()
    } == {
        "blank": [None, None, 0, 0],
        "tied": [9, 0, 0, 0],
        "copied": [23, None, 2, 0],
        "strays": [None, None, 0, 6],
        "shared": [29, None, 1, 0],
    }


@pytest.mark.parametrize("most_values", [1, 3, 64])
def test_engagement_measures_are_independent_of_pivot_limit(
    spark, monkeypatch, most_values
):
    monkeypatch.setattr("holdfast.operators.users.MAX_PIVOTED_VALUES", most_values)
    # Synthetic values: the two tied payment methods sort in opposite orders in UTF-8 and UTF-16.
    payment_methods = ["\U0001f4b3", "\uff04", "\U0001f4b3", "\uff04", "crypto"]
    payer_rows = make_session_history(
        "payer",
        payment_method=payment_methods,
        campaign_type=["none", "None", None, None, "none"],
    )
    sessions_df = make_sessions_df(spark, EDGE_CASE_HISTORIES + payer_rows)
    actual = collect_by_key(
        aggregate_users(sessions_df, ENGAGEMENT_MEASURES, pivot=True)
    )
    assert actual == collect_by_key(aggregate_users(sessions_df, ENGAGEMENT_MEASURES))
    assert actual["blank"][1:] == ("unknown", "unknown", "unknown", 0, 0, 0, 0, 0, 0)
    assert actual["payer"][1:] == ("unknown", "unknown", "\uff04", 0, 0, 0, 1, 3, 2)
    assert (actual["copied"].favorite_game_type, actual["strays"].primary_device) == (
        "poker",
        "Mobile",
    )


def test_high_cardinality_column_counts_rare_values_without_pivoting_them(spark):
    game_types = ["poker"] * 500 + [f"game {i:04d}" for i in range(3000)]
    rows = make_session_history("shared", game_type=game_types) + make_session_history(
        "other", game_type=["poker", "game 0007"]
    )
    measures = {
        "favourite": MostFrequent("game_type"),
        "variety": DistinctCount("game_type"),
    }
    aggregated_df = aggregate_users(make_sessions_df(spark, rows), measures, pivot=True)
    assert get_physical_plan(aggregated_df).count("FILTER (WHERE") == 1
    assert sorted(aggregated_df.collect()) == [
        ("other", "game 0007", 2),
        ("shared", "poker", 3001),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([make_session("blank")], [("blank", None, 0)])]
)
def test_pivot_preserves_users_on_empty_or_all_null_input(spark, rows, expected):
    measures = {
        "favourite": MostFrequent("hour"),
        "variety": DistinctCount("game_type"),
    }
    assert (
        aggregate_users(make_sessions_df(spark, rows), measures, pivot=True).collect()
        == expected
    )


def test_pivot_preserves_dates_and_invalid_utf8(spark):
    # The device types are deliberately decoded to invalid UTF-8 bytes.
    raw_df = make_sessions_df(
        spark, make_session_history("u", device_type=["FF", "FE", "FF"])
    )
    sessions_df = raw_df.selectExpr(
        "user_id", "date", "string(unhex(device_type)) AS device_type"
    )
    measures = {
        "dates": DistinctCount("date"),
        "devices": DistinctCount("device_type"),
        "device": MostFrequent("device_type"),
    }
    aggregated_df = aggregate_users(sessions_df, measures, pivot=True)
    assert aggregated_df.selectExpr("dates", "devices", "hex(device)").collect() == [
        (3, 2, "FF")
    ]
