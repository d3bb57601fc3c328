"""Tests for classification metrics, thresholds, risk bands and campaign economics."""

import numpy as np
import pytest

from holdfast.functions.economics import Economics
from holdfast.operators import campaigns, evaluation, risk, thresholds
from tests import brute_force
from tests.builders import column, collect_by_key, make_predictions_df


@pytest.fixture(scope="module")
def worked_example(spark):
    """Predictions with 111 true negatives, 85 false positives, 43 false negatives and 51 true positives."""
    return make_predictions_df(
        spark, [0] * 196 + [1] * 94, [0.2] * 111 + [0.6] * 85 + [0.4] * 43 + [0.8] * 51
    )


@pytest.fixture(scope="module")
def four_users(spark):
    return make_predictions_df(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])


def test_model_metrics_match_worked_example(worked_example):
    metrics = campaigns.compute_model_metrics(worked_example).first()
    assert metrics[:9] == pytest.approx(
        (111, 85, 43, 51, 162 / 290, 51 / 136, 51 / 94, 102 / 230, 255 / 512)
    )
    assert metrics[-6:] == (136, 13_600, 12.75, 12_750, -850, -6.25)


def test_net_values_and_exposure_match_worked_example(worked_example):
    net_values = column(
        campaigns.compare_campaigns(worked_example), "net_value", "campaign"
    )
    assert net_values == {
        "email": 9_350,
        "bonus": -850,
        "phone": -5_950,
        "vip_manager": -38_250,
    }
    assert tuple(risk.compute_exposure(worked_example).first()) == (
        136,
        68_000,
        34,
        34_000,
    )


def test_compare_campaigns_accepts_custom_economics(worked_example):
    economics = Economics(
        campaign_costs={"letter": 2}, average_clv=200, success_rate=0.5
    )
    returns_df = campaigns.compare_campaigns(worked_example, economics=economics)
    assert column(returns_df, "net_value", "campaign") == {"letter": 51 * 100 - 136 * 2}


def test_computes_exact_roc_auc_and_stepwise_pr_auc(four_users):
    metrics = evaluation.compute_classification_metrics(four_users).first()
    assert (metrics.roc_auc, metrics.pr_auc) == pytest.approx((0.75, 5 / 6))


def test_metrics_default_to_zero_without_positive_predictions(spark):
    metrics = campaigns.compute_model_metrics(
        make_predictions_df(spark, [0, 1], [0.0, 0.0])
    ).first()
    assert (
        metrics.precision,
        metrics.f1,
        metrics.f2,
        metrics.roi_pct,
        metrics.roc_auc,
    ) == (0, 0, 0, 0, 0.5)


def test_ties_resolve_to_lowest_threshold(four_users):
    best = collect_by_key(thresholds.find_best_thresholds(four_users), "metric")[
        "youden"
    ]
    assert (best.threshold, best.score) == (0.11, 0.5)


def test_threshold_ties_ignore_floating_point_error(spark):
    # Youden's J is 1 - 5/6 for thresholds up to 0.2 and 1/2 - 2/6 up to 0.6. Rounding makes the second larger.
    predictions_df = make_predictions_df(
        spark, [0, 1, 0, 0, 0, 1, 0, 0], [0.0] + [0.2] * 4 + [0.6] * 3
    )
    assert (
        thresholds.find_best_thresholds(predictions_df, targets=["youden"])
        .first()
        .threshold
        == 0.1
    )


def test_rejects_unknown_metrics_and_risk_bands(four_users):
    with pytest.raises(ValueError, match="Unknown metric 'accuracy'"):
        thresholds.find_best_thresholds(four_users, targets=["accuracy"])
    with pytest.raises(ValueError, match="Unknown risk band 'high'"):
        risk.risk_list(four_users, ["high"])


def test_risk_band_lower_bounds_are_inclusive(spark):
    predictions_df = make_predictions_df(spark, [0] * 5, [0.0, 0.3, 0.5, 0.7, 1.0])
    bands = [
        user.risk_category for user in sorted(risk.risk_list(predictions_df).collect())
    ]
    assert bands == ["Low", "Medium", "High", "Critical", "Critical"]
    assert sorted(
        column(
            risk.risk_list(predictions_df, ["Low", "High"]), "churn_probability"
        ).values()
    ) == [0, 0.5]


def test_baseline_is_never_selected_as_best_model(spark):
    auc_df = evaluation.roc_auc(
        make_predictions_df(spark, [0, 1], [0.1, 0.9], "baseline_lucky"), ["model_name"]
    )
    assert column(evaluation.build_leaderboard(auc_df), "is_best", "model_name") == {
        "baseline_lucky": False
    }


@pytest.mark.parametrize(
    "squeeze", [1, 1e-2, 1e-7], ids=["spread out", "close together", "in one bin"]
)
def test_approximate_auc_is_within_error_bounds(spark, squeeze):
    rng = np.random.default_rng(5)
    scores = rng.random(2000)
    labels = (rng.random(2000) < scores**2).astype(int)
    predictions_df = make_predictions_df(spark, labels, 0.3 + squeeze * scores / 2)
    metrics = evaluation.approximate_auc_metrics(predictions_df, "model_name").first()
    assert (metrics.positives, metrics.negatives) == (labels.sum(), 2000 - labels.sum())
    assert metrics.roc_auc == pytest.approx(
        brute_force.pairwise_auc(labels, scores), abs=0.002
    )
    assert metrics.pr_auc == pytest.approx(
        brute_force.average_precision(labels, scores), abs=0.01
    )
