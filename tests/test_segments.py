"""Tests for survival curves and RFM segmentation."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from holdfast.operators import rfm, survival
from holdfast.operators.users import USER_STATS, aggregate_users
from holdfast.plans.retention import approx_rfm_scores
from tests.builders import START_TIME, column, make_df, make_session, make_sessions_df


def create_lifetimes_df(spark, rows):
    users = [
        (START_TIME, START_TIME + timedelta(days=days, hours=23), churn, tier)
        for days, churn, tier in rows
    ]
    timestamp_fields = {
        "first_session": "timestamp_ntz",
        "last_session": "timestamp_ntz",
    }
    return make_df(spark, users, **timestamp_fields, churn="int", vip_tier="string")


def create_rfm_df(spark, rows):
    return make_df(
        spark,
        rows,
        user_id="string",
        recency="bigint",
        frequency="bigint",
        monetary="double",
    )


def test_censored_users_do_not_reduce_survival(spark):
    curve = sorted(
        survival.compute_survival_curve(
            create_lifetimes_df(spark, [(1, 1, None), (2, 0, None), (3, 1, None)])
        ).collect()
    )
    assert [point.survival for point in curve] == pytest.approx([2 / 3, 2 / 3, 0])
    assert (curve[0].ci_lower, curve[0].ci_upper) == pytest.approx(
        (0.0541, 0.9452), abs=1e-4
    )
    assert (curve[2].ci_lower, curve[2].ci_upper) == (0, 0)


def test_survival_by_tier_requires_more_than_ten_users(spark):
    users_df = create_lifetimes_df(
        spark, [(1, 0, "gold")] * 11 + [(1, 0, "silver")] * 10 + [(1, 0, "Gold")] * 11
    )
    assert column(
        survival.compute_survival_by_tier(users_df), "ci_lower", "vip_tier"
    ) == {"gold": 1}


def test_recency_is_negative_on_last_day(spark):
    sessions_df = make_sessions_df(
        spark,
        [
            make_session("today", 5),
            make_session("midnight", timestamp=datetime(2024, 3, 4)),
        ],
    )
    rfm_df = rfm.with_rfm_values(aggregate_users(sessions_df, USER_STATS), sessions_df)
    assert column(rfm_df, "recency") == {"today": -1, "midnight": 2}


@pytest.mark.parametrize(
    ("size", "expected"), [(0, []), (1, [1]), (2, [1, 5]), (7, [1, 1, 2, 3, 4, 5, 5])]
)
def test_user_id_breaks_ties_for_frequency_and_monetary_but_not_recency(
    spark, size, expected
):
    users = sorted(
        rfm.segment_users(
            create_rfm_df(spark, [(f"u{i}", 3, 1, 0.0) for i in range(size)])
        ).collect()
    )
    assert (
        [user.f_score for user in users] == [user.m_score for user in users] == expected
    )
    assert all(user.r_score == 5 for user in users)


def test_approx_rfm_scores_match_quintiles_within_one_percent(spark, training_dir):
    users = approx_rfm_scores(spark, training_dir).toArrow().to_pandas()
    tolerance = 0.01 + 1 / len(users)
    for name, quintile in (
        ("recency", 6 - users.r_score),
        ("frequency", users.f_score),
        ("monetary", users.m_score),
    ):
        ordered = np.sort(users[name])
        assert (
            np.searchsorted(ordered, users[name], "left") / len(users)
            <= quintile / 5 + tolerance
        ).all()
        assert (
            np.searchsorted(ordered, users[name], "right") / len(users)
            >= (quintile - 1) / 5 - tolerance
        ).all()
        quintiles_by_value = quintile.groupby(users[name])
        assert (
            quintiles_by_value.nunique() == 1
        ).all() and quintiles_by_value.min().is_monotonic_increasing
