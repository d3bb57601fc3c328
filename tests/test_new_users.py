"""Tests for new-user scoring and quarterly retraining against a pandas reference."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from holdfast.jobs import model_tables, new_users
from holdfast.models.package import ModelPackage
from tests import brute_force
from tests.builders import (
    add_parquet_file,
    column,
    collect_by_key,
    read_output,
    make_session,
)
from tests.comparing import run_reference_query

ONE_HOT_COLUMNS = [
    "first_session_device",
    "first_session_game_type",
    "first_session_campaign",
]
TIER_RANKS = {"bronze": 1, "silver": 2, "gold": 3, "platinum": 4, "diamond": 5}


def build_feature_matrix(sessions, data_dir):
    data_dir.mkdir()
    sessions.to_parquet(data_dir / "bet_sessions.parquet")
    return (
        run_reference_query("feature_matrix", str(data_dir))
        .to_pandas()
        .set_index("user_id")
    )


def compute_reference_probabilities(train, test):
    """Fit preprocessing and a reference logistic model on `train`, and return churn probabilities for `test`."""
    numeric_cols = train.drop(columns="churn").select_dtypes("number").columns
    train_cats = train.drop(columns=numeric_cols).fillna("unknown")

    def preprocess(matrix):
        nums = matrix[numeric_cols].fillna(train[numeric_cols].median())
        cats = matrix.drop(columns=numeric_cols).fillna("unknown")
        encoded = {"tier": cats.first_session_vip_tier.map(TIER_RANKS).fillna(0)}
        encoded |= {
            (name, level): cats[name] == level
            for name in ONE_HOT_COLUMNS
            for level in sorted(set(train_cats[name]))[1:]
        }
        for name in ("first_session_country", "first_session_payment_method"):
            encoded[name] = (
                cats[name]
                .map(train_cats.groupby(name).churn.mean())
                .fillna(train.churn.mean())
            )
        for name, period in (
            ("first_session_hour", 24),
            ("first_session_day_of_week", 7),
        ):
            encoded |= {
                (name, trig_fn): trig_fn(2 * np.pi * nums[name] / period)
                for trig_fn in (np.sin, np.cos)
            }
        return np.nan_to_num(np.column_stack([nums, *encoded.values()]).astype(float))

    q1, median, q3 = np.quantile(preprocess(train), [0.25, 0.5, 0.75], axis=0)
    scaled = [
        (preprocess(matrix) - median) / np.where(q3 > q1, q3 - q1, 1)
        for matrix in (train, test)
    ]
    weights = brute_force.balanced_logistic_weights(scaled[0], train.churn.to_numpy())
    return pd.Series(
        1 / (1 + np.exp(-weights[0] - scaled[1] @ weights[1:])), test.index
    )


def test_new_user_scores_match_reference_model(spark, sample_dir, tmp_path):
    actual = (
        new_users.score_new_users(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index("user_id")
    )
    train = (
        run_reference_query("feature_matrix", sample_dir)
        .to_pandas()
        .set_index("user_id")
    )
    records = (
        run_reference_query("load_sessions", sample_dir)
        .to_pandas()
        .dropna(subset="user_id")
    )
    first_records = records.sort_values(
        ["timestamp", "file_name", "line_no"]
    ).drop_duplicates("user_id")
    first_records = first_records[~first_records.user_id.isin(train.index)]
    expected = compute_reference_probabilities(
        train, build_feature_matrix(first_records, tmp_path / "firsts")
    )

    assert actual.first_session_id.to_dict() == dict(
        zip(first_records.user_id, first_records.session_id, strict=True)
    )
    assert actual.churn_probability.to_dict() == pytest.approx(
        expected.to_dict(), abs=1e-4
    )
    assert len(read_output(tmp_path, "new_user_alerts")) == (expected > 0.5).sum() > 0
    assert len(read_output(tmp_path, "rejected_records")) > 0


def test_each_quarter_is_scored_by_model_trained_only_on_prior_data(
    spark, sample_dir, tmp_path
):
    sessions = pd.read_parquet(
        f"{sample_dir}/bet_sessions.parquet", dtype_backend="pyarrow"
    )
    sessions = sessions[(sessions.timestamp < pd.Timestamp("2024-10-01")).fillna(False)]
    all_users = build_feature_matrix(sessions, tmp_path / "data")
    quarters = collect_by_key(
        new_users.retrain_quarterly(spark, str(tmp_path / "data"), str(tmp_path)),
        "quarter_start",
    )
    assert sorted(quarters) == [date(2024, 1, 1), date(2024, 4, 1), date(2024, 7, 1)]
    assert quarters[date(2024, 1, 1)].train_users == 0 and quarters[date(2024, 1, 1)][
        -3:
    ] == (None, None, None)
    assert quarters[date(2024, 4, 1)].previous_roc_auc is None

    cutoffs = ("2024-04-01", "2024-07-01")
    q2_train, q3_train = (
        build_feature_matrix(
            sessions[sessions.timestamp < pd.Timestamp(day)], tmp_path / day
        )
        for day in cutoffs
    )
    q3_test = all_users.drop(q3_train.index)
    scores = compute_reference_probabilities(q3_train, q3_test)
    previous_scores = compute_reference_probabilities(q2_train, q3_test)
    aucs = [
        brute_force.pairwise_auc(q3_test.churn, model_scores)
        for model_scores in (scores, previous_scores)
    ]
    expected = (
        len(q3_train),
        q3_train.churn.sum(),
        len(q3_test),
        q3_test.churn.sum(),
        scores.mean(),
        *aucs,
    )
    assert quarters[date(2024, 7, 1)][1:] == pytest.approx(expected, abs=1e-4)
    assert (
        ModelPackage.load(spark, f"{tmp_path}/model_2024-07-01").preprocessor
        is not None
    )


def test_quarterly_retraining_returns_no_rows_when_all_timestamps_are_null(
    spark, tmp_path
):
    add_parquet_file(tmp_path / "bet_sessions.parquet", [make_session("u", None)])
    assert new_users.retrain_quarterly(spark, str(tmp_path)).isEmpty()


def test_account_age_uses_account_created_at_from_first_record(spark, tmp_path):
    # The last two account_created_at values are intentionally invalid.
    lines = [
        "account_created_at,user_id,timestamp",
        "2024-02-27,bare_date,2024-03-01 12:00:00",
        "2020-01-01,bare_date,2024-03-02 12:00:00",
        "2024-02-29T13:00:00+02:00,offset,2024-03-01 12:00:00",
        "2024-03-01 12:00:01,negative,2024-03-01 12:00:00",
        "2024-02-30,impossible,2024-03-01 12:00:00",
        "soon,unreadable,2024-03-01 12:00:00",
    ]
    (tmp_path / "session_exports").mkdir()
    (tmp_path / "session_exports/march.csv").write_text("\n".join(lines))
    ages = column(
        model_tables.serve_features_from_exports(spark, str(tmp_path)),
        "first_session_account_age",
    )
    assert ages == {
        "bare_date": 3,
        "offset": 1,
        "negative": -1,
        "impossible": 0,
        "unreadable": 0,
    }
