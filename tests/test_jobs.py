"""End-to-end job tests in which each job reads the output of the previous one."""

import shutil

import numpy as np
import pandas as pd
import pytest

from holdfast import cli
from holdfast.jobs import diagnostics, exploration, model_tables, scoring, training
from holdfast.models.ensembles import BoostingLearner, ForestLearner
from holdfast.models.linear import LogisticLearner
from holdfast.models.package import ModelPackage, read_stored_model
from holdfast.models.splits import SplitSizes, assign_splits
from holdfast.operators.features import build_first_session_matrix
from holdfast.sources.tables import read_features, read_sessions
from holdfast.streaming import live_scores
from tests import brute_force
from tests.builders import column, collect_by_key, read_output

SMALL_CLASSIFIERS = {
    "stump": ForestLearner(trees=1, max_depth=1),
    "forest": ForestLearner(trees=10, max_depth=4),
}
LEARNERS_BY_TYPE = {
    "logistic": LogisticLearner(),
    "forest": ForestLearner(10, 4),
    "boosted": BoostingLearner(3, 2),
}


def standardise(features_pdf):
    values = np.nan_to_num(
        features_pdf.filter(like="first_session_").to_numpy(float), posinf=0, neginf=0
    )
    return (values - values.mean(0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(0), 1
    )


@pytest.fixture(scope="module")
def workspace(spark, training_dir, tmp_path_factory):
    """A directory containing the outputs of the feature engineering and training jobs."""
    output_dir = str(tmp_path_factory.mktemp("workspace"))
    model_tables.engineer_features(spark, training_dir, output_dir)
    training.train_models(spark, output_dir, output_dir, SMALL_CLASSIFIERS)
    return output_dir


def test_saved_features_are_numeric_non_null_and_match_feature_names(workspace):
    features_pdf = read_output(workspace, "stored_features")
    assert list(features_pdf) == [
        "user_id",
        *read_output(workspace, "feature_names").feature,
        "churn",
    ]
    assert list(features_pdf.select_dtypes("number")) == list(features_pdf)[1:]
    assert (
        read_output(workspace, "feature_quality").missing_values[0]
        == features_pdf.isna().sum().sum()
        == 0
    )


def test_training_evaluates_and_saves_model_with_best_validation_auc(spark, workspace):
    results = read_output(workspace, "model_results").set_index("model_name")
    package = ModelPackage.load(spark, f"{workspace}/best_model")
    assert package.name == results.loc[list(SMALL_CLASSIFIERS)].roc_auc.idxmax()
    assert (
        list(results.index[results.is_best])
        == list(results.test_roc_auc.dropna().index)
        == [package.name]
    )
    assert results.roc_auc["baseline_majority"] == 0.5

    test_pdf = read_output(workspace, "test_predictions")
    assert list(test_pdf) == ["user_id", "actual", "predicted", "probability"]
    assert len(test_pdf) == pytest.approx(results.users.iloc[0] / 5, abs=2)
    expected_auc = pytest.approx(
        brute_force.pairwise_auc(test_pdf.actual, test_pdf.probability)
    )
    assert (
        results.test_roc_auc[package.name] == expected_auc
        and package.metrics["roc_auc"] == expected_auc
    )

    expected_counts = {
        "cross_validation": 10,
        "threshold_sweep": 16,
        "campaign_returns": 4,
        "split_sizes": 3,
    }
    assert {
        name: len(read_output(workspace, name)) for name in expected_counts
    } == expected_counts
    assert set(read_output(workspace, "feature_importance").feature) == set(
        package.model.features
    )


def test_scoring_uses_saved_model(spark, workspace, tmp_path):
    scores = collect_by_key(scoring.score_users(spark, workspace, str(tmp_path)))
    test_pdf = read_output(workspace, "test_predictions")
    assert [
        scores[user].churn_probability for user in test_pdf.user_id
    ] == pytest.approx(list(test_pdf.probability))

    high_risk_ids = set(read_output(tmp_path, "high_risk_users").user_id)
    assert high_risk_ids == {
        user for user, row in scores.items() if row.churn_probability >= 0.5
    }
    assert read_output(tmp_path, "risk_bands").users.sum() == len(scores)
    assert read_output(tmp_path, "value_at_risk").high_risk_users[0] == len(
        high_risk_ids
    )
    assert (
        collect_by_key(
            scoring.score_from_scratch(spark, "no sessions are needed", workspace)
        )
        == scores
    )


def test_diagnostics_evaluate_saved_model_on_test_split(spark, workspace, tmp_path):
    features = (
        diagnostics.diagnose_model(spark, workspace, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    package = ModelPackage.load(spark, f"{workspace}/best_model")
    roc_pdf = read_output(tmp_path, "roc_curve").sort_values("point_no")
    assert np.trapezoid(roc_pdf.tpr, roc_pdf.fpr) == pytest.approx(
        package.metrics["roc_auc"]
    )
    assert sorted(features.feature) == sorted(package.model.features)
    assert (features[features.importance == 0].auc_loss_mean == 0).all()
    assert features.auc_loss_mean.max() > 0.005
    assert set(read_output(tmp_path, "shap_importance").feature) <= set(
        features[features.importance > 0].feature
    )
    shap_pdf = pd.read_parquet(tmp_path / "test_contributions.parquet")
    totals = shap_pdf.groupby("user_id").contribution.sum() + shap_pdf.base_value[0]
    test_pdf = read_output(workspace, "test_predictions").set_index("user_id")
    assert totals.to_dict() == pytest.approx(test_pdf.probability.to_dict())


def test_training_compares_all_learner_types_with_custom_splits_and_folds(
    spark, sample_dir, tmp_path
):
    results = training.train_models(
        spark,
        sample_dir,
        str(tmp_path),
        LEARNERS_BY_TYPE,
        SplitSizes(0.2, 0.3),
        folds=2,
    )
    assert set(collect_by_key(results, "model_name")) == {
        "baseline_majority",
        "baseline_stratified",
        *LEARNERS_BY_TYPE,
    }
    sizes = read_output(tmp_path, "split_sizes").set_index("split").users
    assert (sizes / sizes.sum()).to_dict() == pytest.approx(
        {"train": 0.5, "validation": 0.2, "test": 0.3}, abs=0.01
    )
    assert len(read_output(tmp_path, "cross_validation")) == 6


@pytest.mark.parametrize("name", LEARNERS_BY_TYPE)
def test_explain_best_model_supports_all_learner_types(
    spark, sample_dir, tmp_path, name
):
    explanations = training.explain_best_model(
        spark, sample_dir, str(tmp_path), {name: LEARNERS_BY_TYPE[name]}
    )
    explanations = explanations.toArrow().to_pandas()
    by_user = explanations.groupby("user_id")
    assert set(by_user.size()) == {36} and set(explanations.model_name) == {name}
    np.testing.assert_allclose(
        by_user.contribution.sum() + by_user.base_value.first(),
        by_user.model_output.first(),
    )

    scores_df = ModelPackage.load(spark, f"{tmp_path}/best_model").model.score(
        read_features(spark, sample_dir)
    )
    outputs = column(scores_df, "probability" if name == "forest" else "margin")
    assert by_user.model_output.first().to_dict() == pytest.approx(outputs)
    train_pdf, test_pdf = (
        explanations[explanations.split == split] for split in ("train", "test")
    )
    top_importances = (
        test_pdf.contribution.abs().groupby(test_pdf.feature).mean().nlargest(20)
    )
    assert list(
        read_output(tmp_path, "top_features").mean_abs_contribution
    ) == pytest.approx(list(top_importances))
    if name == "logistic":
        np.testing.assert_allclose(
            train_pdf.groupby("feature").contribution.mean(), 0, atol=1e-12
        )


def test_cold_start_with_only_saved_model_uses_its_preprocessor(
    spark, training_dir, workspace, tmp_path
):
    shutil.copytree(f"{workspace}/best_model", tmp_path / "best_model")
    actual = column(
        scoring.score_from_scratch(spark, training_dir, str(tmp_path)),
        "churn_probability",
    )
    assert actual == pytest.approx(
        column(scoring.score_users(spark, workspace), "churn_probability")
    )


def test_cold_start_with_only_saved_features_fits_default_model(
    spark, sample_dir, tmp_path
):
    features_pdf = pd.read_parquet(f"{sample_dir}/stored_features.parquet")
    features_pdf.to_parquet(tmp_path / "stored_features.parquet")
    actual = column(
        scoring.score_from_scratch(spark, "no sessions are needed", str(tmp_path)),
        "churn_probability",
    )
    expected = brute_force.balanced_logistic_probabilities(
        standardise(features_pdf), features_pdf.target.to_numpy()
    )
    np.testing.assert_allclose(features_pdf.user_id.map(actual), expected, atol=5e-4)


def test_cold_start_rejects_model_without_preprocessor(spark, sample_dir, tmp_path):
    ModelPackage("bare", read_stored_model(spark, sample_dir)).save(
        spark, f"{tmp_path}/best_model"
    )
    with pytest.raises(ValueError, match="without its preprocessing"):
        scoring.score_from_scratch(spark, sample_dir, str(tmp_path))


def test_scoring_stream_reads_engineered_features(spark, workspace):
    streamed_scores = column(
        live_scores.score_arriving_users(spark, workspace), "churn_probability"
    )
    assert streamed_scores == column(
        scoring.score_users(spark, workspace), "churn_probability"
    )


def test_cold_start_default_model_converges_to_optimum(spark, sample_dir, tmp_path):
    actual = column(
        scoring.score_from_scratch(spark, sample_dir, str(tmp_path)),
        "churn_probability",
    )
    model_tables.derive_serving_features(spark, sample_dir, str(tmp_path))
    features_pdf = pd.read_parquet(tmp_path / "serving_features.parquet")
    expected = brute_force.balanced_logistic_probabilities(
        standardise(features_pdf), features_pdf.churn.to_numpy()
    )
    np.testing.assert_allclose(features_pdf.user_id.map(actual), expected, atol=5e-4)
    assert read_output(tmp_path, "default_model_quality").users[0] == len(features_pdf)


def test_default_model_reports_in_sample_metrics(spark, sample_dir, tmp_path):
    metrics = training.train_default_model(spark, sample_dir, str(tmp_path)).first()
    features_pdf = pd.read_parquet(f"{sample_dir}/stored_features.parquet")
    expected = brute_force.balanced_logistic_probabilities(
        standardise(features_pdf), features_pdf.target.to_numpy()
    )
    assert (metrics.users, metrics.n_features) == (len(features_pdf), 36)
    assert metrics.roc_auc == pytest.approx(
        brute_force.pairwise_auc(features_pdf.target, expected), abs=1e-3
    )
    assert metrics.precision == pytest.approx(
        features_pdf.target[expected > 0.5].mean()
    )
    assert (
        ModelPackage.load(spark, f"{tmp_path}/default_model").metrics["f1"]
        == metrics.f1
    )


def test_split_users_reports_size_and_churn_rate_per_split(spark, sample_dir, tmp_path):
    users_pdf = (
        training.split_users(spark, sample_dir, str(tmp_path)).toArrow().to_pandas()
    )
    summary_pdf = read_output(tmp_path, "split_sizes").set_index("split")
    assert summary_pdf.users.to_dict() == users_pdf.split.value_counts().to_dict()
    assert list(summary_pdf.churn_rate) == pytest.approx(
        [users_pdf.churn.mean()] * 3, abs=0.02
    )


def test_reloaded_model_produces_identical_scores(spark, sample_dir):
    scores = training.save_and_reload(spark, sample_dir).toArrow().to_pandas()
    assert (
        scores.probability_before.equals(scores.probability_after)
        and scores.probability_after.nunique() > 200
    )
    assert set(zip(scores.model_name, scores.n_features, strict=True)) == {
        ("logistic_regression", 36)
    }


def test_train_from_sessions_fits_on_training_split_only(spark, training_dir, tmp_path):
    results = collect_by_key(
        training.train_from_sessions(
            spark, training_dir, str(tmp_path), LEARNERS_BY_TYPE
        ),
        "model_name",
    )
    assert results["baseline_majority"].roc_auc == 0.5 and all(
        results[name].roc_auc > 0.6 for name in LEARNERS_BY_TYPE
    )

    package = ModelPackage.load(spark, f"{tmp_path}/session_model")
    sessions_df = read_sessions(spark, training_dir)
    train_pdf = (
        assign_splits(build_first_session_matrix(sessions_df))
        .where("split = 'train'")
        .toArrow()
        .to_pandas()
    )
    expected_means = (
        train_pdf.groupby(train_pdf.first_session_country.fillna("unknown"))
        .churn.mean()
        .to_dict()
    )
    encoding_df = package.preprocessor.mean_encoder.means["first_session_country"].table
    assert dict(encoding_df.collect()) == pytest.approx(expected_means)
    assert (
        package.preprocessor.imputer.medians["first_session_length"]
        == train_pdf.first_session_length.median()
    )

    scores = column(
        scoring.score_sessions(spark, training_dir, str(tmp_path)), "churn_probability"
    )
    test_pdf = read_output(tmp_path, "test_predictions").query(
        "model_name == @package.name"
    )
    np.testing.assert_allclose(test_pdf.user_id.map(scores), test_pdf.probability)


def test_exploration_writes_tables_and_reports(spark, sample_dir, tmp_path):
    summary = exploration.explore_sessions(spark, sample_dir, str(tmp_path)).first()
    for name in ("user_stats", "first_sessions"):
        output_pdf = read_output(tmp_path, name)
        assert (len(output_pdf), output_pdf.churn.sum()) == (
            summary.users,
            summary.churned,
        )
    assert read_output(tmp_path, "rfm_segment_summary").users.sum() == len(
        read_output(tmp_path, "rfm_segments")
    )
    assert all(len(read_output(tmp_path, path.stem)) for path in tmp_path.glob("*.csv"))


def test_cli_loads_exports_and_generates_reports(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    (tmp_path / "session_exports").mkdir()
    # The last record is intentionally malformed.
    lines = [
        "user_id,session_id,deposit_amount,campaign_type",
        "a,1,,spins",
        "a,2,5,",
        "b,3,5,spins",
        "c,4,lots,",
    ]
    (tmp_path / "session_exports/march.csv").write_text("\n".join(lines))

    cli.main(["load_sessions", "--data", str(tmp_path), "--output", str(tmp_path)])
    cli.main(["churn_by_campaign", "--data", str(tmp_path), "--output", str(tmp_path)])
    cli.main(["churn_overview", "--data", str(tmp_path)])
    assert dict(read_output(tmp_path, "load_summary").to_numpy()) == {
        "accepted": 3,
        "unreadable deposit_amount": 1,
    }
    rejected_pdf = read_output(tmp_path, "rejected_records")
    assert rejected_pdf.iloc[0].tolist()[:3] == [
        "march.csv",
        5,
        "unreadable deposit_amount",
    ]
    assert read_output(tmp_path, "churn_by_campaign").iloc[0].tolist()[:5] == [
        "spins",
        2,
        1,
        1,
        0.5,
    ]
    assert "retention_rate" in capsys.readouterr().out
