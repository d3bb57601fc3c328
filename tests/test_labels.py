"""Tests for first-session selection and churn labels."""

from datetime import timedelta

from holdfast.operators import labels, sequences
from holdfast.operators.features import build_first_session_matrix
from tests.builders import (
    NAN,
    START_TIME,
    column,
    make_session_history,
    make_session,
    make_sessions_df,
)


def test_retention_requires_positive_deposit_after_first_session(spark):
    rows = [
        *make_session_history("one_session", deposit_amount=[50.0]),
        *make_session_history(
            "no_real_deposit", deposit_amount=[50.0, None, NAN, 0.0, -5.0]
        ),
        *make_session_history("returns", deposit_amount=[None, 0.01]),
        make_session("returns_late"),
        make_session("returns_late", 400, deposit_amount=5.0),
        make_session(None, deposit_amount=5.0),
    ]
    churn = column(labels.compute_churn_labels(make_sessions_df(spark, rows)), "churn")
    assert churn == {
        "one_session": 1,
        "no_real_deposit": 1,
        "returns": 0,
        "returns_late": 0,
    }


def test_duplicate_of_first_session_counts_as_later_session(spark):
    sessions_df = make_sessions_df(spark, [make_session("u", deposit_amount=10.0)] * 2)
    assert column(labels.compute_churn_labels(sessions_df), "churn") == {"u": 0}
    assert column(
        labels.compute_churn_labels_within(sessions_df, 30), "first_redeposit_time"
    ) == {"u": START_TIME}


def test_sessions_are_ordered_by_timestamp_nulls_last_then_by_id(spark):
    rows = [
        make_session("u", None, session_id="a"),
        make_session("u", 1, session_id="c"),
        make_session("u", 1, session_id="b"),
    ]
    sessions_df = make_sessions_df(spark, rows)
    assert column(
        sequences.number_sessions(sessions_df), "session_no", "session_id"
    ) == {"b": 1, "c": 2, "a": 3}
    assert column(labels.first_sessions(sessions_df), "session_id") == {"u": "b"}


def test_churn_horizon_cutoff_is_inclusive(spark):
    cutoff = START_TIME + timedelta(days=30)
    rows = [
        make_session("in_time", deposit_amount=9.0),
        make_session("in_time", timestamp=cutoff, deposit_amount=1.0),
        make_session("too_late"),
        make_session(
            "too_late", timestamp=cutoff + timedelta(microseconds=1), deposit_amount=1.0
        ),
        make_session("untimed"),
        make_session("untimed", None, deposit_amount=1.0),
    ]
    labels_df = labels.compute_churn_labels_within(make_sessions_df(spark, rows), 30)
    assert column(labels_df, "churn_30d") == {"in_time": 0, "too_late": 1, "untimed": 1}


def test_later_sessions_affect_label_without_leaking_into_features(spark):
    first_session = make_session("u", bet_amount=10.0)
    later_session = make_session(
        "u", 3, country="BR", bet_amount=99.0, deposit_amount=20.0, net_result=5.0
    )
    single_session_row = build_first_session_matrix(
        make_sessions_df(spark, [first_session])
    ).first()
    multi_session_row = build_first_session_matrix(
        make_sessions_df(spark, [later_session, first_session])
    ).first()
    assert multi_session_row.asDict() == single_session_row.asDict() | {"churn": 0}
    assert multi_session_row.first_session_country is None
