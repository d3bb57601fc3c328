"""Tests for reports, using small datasets with hand-computed expected values."""

import math

import pytest

from holdfast import cli
from holdfast.jobs import retention_campaigns, scoring
from holdfast.jobs.retention_campaigns import CampaignPlan
from holdfast.plans import evaluation, profile, retention, targeting
from tests.builders import (
    SCORE_TYPES,
    add_parquet_file,
    column,
    collect_by_key,
    read_output,
    make_session,
)

# (user ID, churn label, churn probability, encoded VIP tier, first session length in minutes)
USERS = [
    ("a", 1, 0.9, 3.0, 20.0),
    ("b", 0, 0.7, 5.0, 10.0),
    ("c", 1, 0.6, 1.0, 30.0),
    ("d", 1, 0.35, 2.0, 40.0),
]
USERS += [("e", 0, 0.31, 4.0, 50.0), ("f", 0, 0.05, 1.0, 60.0)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    scores = [
        (user_id, "m", churned, int(score > 0.5), score)
        for user_id, churned, score, _, _ in USERS
    ]
    add_parquet_file(input_dir / "model_scores.parquet", scores, SCORE_TYPES)
    schema = dict(
        user_id="string",
        target="int",
        first_session_vip_tier_encoded="double",
        first_session_length="double",
    )
    add_parquet_file(
        input_dir / "stored_features.parquet",
        [(*user[:2], *user[3:]) for user in USERS],
        schema,
    )
    # The log-odds are (30 - first_session_length) / 10.
    model_terms = [
        ("intercept", 0, 0.0, 1.0, 0.0),
        ("first_session_length", 1, 30.0, 10.0, -1.0),
    ]
    schema = dict(
        feature="string",
        feature_no="int",
        center="double",
        spread="double",
        weight="double",
    )
    add_parquet_file(input_dir / "linear_model.parquet", model_terms, schema)
    schema = dict(
        request_id="bigint",
        first_session_length="double",
        vip_tier="string",
        campaign_type="string",
    )
    add_parquet_file(
        input_dir / "what_if_requests.parquet",
        [(1, 30.0, "gold", "email"), (2, None, "tin", "vip_manager")],
        schema,
    )

    net_results = {
        "a": -8.0,
        "b": -2.0,
        "c": -1.0,
        "d": 0.0,
        "e": 1.0,
        "f": 5.0,
        "g": -3.0,
    }
    sessions = [
        make_session(user_id, net_result=net_result)
        for user_id, net_result in net_results.items()
    ]
    sessions += [
        *(make_session(user_id, 1, deposit_amount=9.0) for user_id in "fg"),
        make_session("g", 1),
        make_session("g", 5),
    ]
    add_parquet_file(input_dir / "bet_sessions.parquet", sessions)
    return str(input_dir)


def test_score_scenarios_fills_missing_features_from_first_user(spark, data_dir):
    scenarios = collect_by_key(scoring.score_scenarios(spark, data_dir), "request_id")
    assert scenarios[1][1:] == (0.5, "High", 4000, 25, 475, 1900, True)
    churn_probability = 1 / (1 + math.exp(-1))
    assert scenarios[2][1:6] == (
        pytest.approx(churn_probability),
        "Critical",
        750,
        375,
        pytest.approx(churn_probability * 187.5 - 375),
    )


def test_intervention_value_is_expected_retained_clv_minus_cost(spark, data_dir):
    interventions = collect_by_key(
        targeting.intervention_value(spark, data_dir).filter("campaign = 'phone'")
    )
    assert interventions["a"].expected_value == pytest.approx(0.9 * 0.25 * 4000 - 137.5)
    assert (
        interventions["c"].expected_value,
        interventions["c"].worth_intervening,
    ) == (pytest.approx(-25), False)


def test_risk_tiered_plan_targets_only_users_with_positive_expected_value(
    spark, data_dir
):
    plan_by_risk_level = collect_by_key(
        targeting.risk_tiered_campaign_plan(spark, data_dir), "risk_level"
    )
    assert {risk_level: row[-4:] for risk_level, row in plan_by_risk_level.items()} == {
        "critical": pytest.approx((1, 1, 375, 165)),
        "high_risk": pytest.approx((2, 1, 100, 2035)),
        "early_intervention": pytest.approx((2, 2, 50, 143.4375 + 657)),
    }


def test_tuned_threshold_includes_lowest_scoring_churner(spark, data_dir):
    bonus_roi = collect_by_key(
        targeting.tuned_threshold_roi(spark, data_dir), "campaign"
    )["bonus"]
    assert bonus_roi[2:] == (0.32, 4, 3, 350, 87.5, 200)


def test_export_audience_applies_all_minimum_thresholds(spark, data_dir):
    assert column(scoring.export_audience(spark, data_dir), "risk_category") == {
        "a": "Critical"
    }
    assert set(
        collect_by_key(
            scoring.export_audience(
                spark, data_dir, bands=["Medium"], min_session_length=45
            )
        )
    ) == {"e"}


def test_calibration_bins_include_upper_bound(spark, data_dir):
    bins = {
        bin_no: row[2:]
        for bin_no, row in collect_by_key(
            evaluation.calibration_curve(spark, data_dir), "bin_no"
        ).items()
    }
    assert bins == {
        1: (1, 0.05, 0),
        4: pytest.approx((2, 0.33, 0.5)),
        6: (1, 0.6, 1),
        7: (1, 0.7, 0),
        9: (1, 0.9, 1),
    }


def test_classification_report_matches_expected_metrics(spark, data_dir):
    report = collect_by_key(
        evaluation.classification_report(spark, data_dir), "row_name"
    )
    assert (
        report["churned"][2:]
        == report["retained"][2:]
        == pytest.approx((2 / 3, 2 / 3, 2 / 3, 3, 2 / 3))
    )
    assert report["weighted_avg"].support == 6


def test_pr_curve_and_auc_match_expected_values(spark, data_dir):
    curve = evaluation.pr_curve(spark, data_dir).orderBy("point_no").collect()
    assert [point.precision for point in curve] == pytest.approx(
        [1, 1, 1 / 2, 2 / 3, 3 / 4, 3 / 5, 1 / 2]
    )
    assert [point.recall * 3 for point in curve] == pytest.approx([0, 1, 1, 2, 3, 3, 3])
    auc_metrics = evaluation.approx_model_auc(spark, data_dir).first()
    assert (auc_metrics.roc_auc, auc_metrics.pr_auc) == pytest.approx(
        (7 / 9, (1 + 2 / 3 + 3 / 4) / 3)
    )


def test_box_plot_whiskers_exclude_outliers(spark, data_dir):
    box_stats = (
        retention.churn_box_stats(spark, data_dir)
        .filter("churn = 1 AND measure = 'first_net_result'")
        .first()
    )
    assert box_stats[2:] == (5, -2, -1, 0, -2, 1, 1)


def test_first_win_effect_reports_churn_reduction(spark, data_dir):
    cohorts = retention.first_win_effect(spark, data_dir).orderBy("users").collect()
    assert [(row.users, row.churn_rate) for row in cohorts] == [(2, 0.5), (5, 0.8)]
    assert cohorts[0].churn_reduction_pct == pytest.approx(37.5)


def test_daily_trend_counts_only_observed_days(spark, data_dir):
    days = profile.daily_sessions_trend(spark, data_dir).orderBy("date").collect()
    assert [(day.sessions, day.day_index, day.slope) for day in days] == [
        (7, 0, -3),
        (3, 1, -3),
        (1, 2, -3),
    ]
    assert [day.fitted for day in days] == pytest.approx([20 / 3, 11 / 3, 2 / 3])


def test_approximate_aggregates_are_exact_on_small_input(spark, data_dir):
    net_result_stats = collect_by_key(
        profile.approx_numeric_quartiles(spark, data_dir), "column_name"
    )["net_result"]
    assert net_result_stats[1:] == (7, -8, -3, -1, 1, 5)
    overall_counts = profile.approx_distinct_users(spark, data_dir).first()
    assert (
        overall_counts.n_rows,
        overall_counts.approx_users,
        overall_counts.approx_sessions,
    ) == (11, 7, 11)


def test_plan_campaign_reads_business_parameters_from_cli(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    options = "--name calls --metric f1 --bands High Low --campaign phone --campaign-costs phone=10 --success-rate 0.5"
    cli.main(
        [
            "plan_campaign",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            *options.split(),
            "--average-clv",
            "300",
        ]
    )
    (plan,) = read_output(tmp_path, "campaign_plans").to_numpy().tolist()
    assert plan == ["calls", "phone", 0.12, 2, 2, 20, 1, 300, 280, 1400]
    assert sorted(read_output(tmp_path, "targeted_calls").user_id) == ["c", "d"]


@pytest.mark.parametrize(
    "fault", [{"metric": "luck"}, {"bands": ["Dire"]}, {"name": "../up"}]
)
def test_invalid_plan_is_rejected_before_writing_output(
    spark, data_dir, tmp_path, fault
):
    with pytest.raises(ValueError):
        retention_campaigns.plan_campaign(
            spark, data_dir, str(tmp_path), CampaignPlan(**fault)
        )
    assert not list(tmp_path.iterdir())
