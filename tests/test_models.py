"""Tests for model training, evaluation and persistence."""

import time
from functools import partial
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from holdfast import concurrency
from holdfast.models import ensembles
from holdfast.models.baselines import MajorityLearner, StratifiedLearner
from holdfast.models.ensembles import BoostingLearner, ForestLearner
from holdfast.models.linear import LogisticLearner
from holdfast.models.newton import NotConvergedError
from holdfast.models.package import ModelPackage, read_stored_trees
from holdfast.models.scaling import Scaler
from holdfast.models.training import (
    CLASSIFIERS,
    TrainedModels,
    UntrainedModelError,
    cross_validate,
)
from holdfast.models.vectors import TrainingSet
from holdfast.operators.features import feature_names
from holdfast.plans import modelling
from holdfast.sources.tables import read_features
from tests import brute_force
from tests.builders import column, make_features_df, collect_by_key

FEATURES = ["x0", "x1", "x2"]
SMALL_LEARNERS = {
    "coin": StratifiedLearner(),
    "logistic": LogisticLearner(),
    "forest": ForestLearner(trees=30, max_depth=3),
    "boosted": BoostingLearner(trees=3, max_depth=2),
}


@pytest.fixture(scope="module")
def table(spark):
    """Feature table where x0 predicts churn, x1 is noise and x2 is constant."""
    rng = np.random.default_rng(1)
    values = np.column_stack([rng.normal(size=(300, 2)), np.full(300, 0.1)])
    return make_features_df(spark, values, values[:, 0] + rng.normal(size=300) > 0.6)


@pytest.fixture(scope="module")
def models(table):
    return TrainedModels.fit(table, FEATURES, SMALL_LEARNERS)


def probabilities(model, table):
    return [
        probability
        for _, probability in sorted(
            column(model.predict(table), "probability").items()
        )
    ]


def test_logistic_regression_matches_reference_on_stored_features(spark, sample_dir):
    table = read_features(spark, sample_dir)
    features_pdf = table.toArrow().to_pandas()
    values = np.nan_to_num(
        features_pdf[feature_names(table)].to_numpy(), posinf=0, neginf=0
    )
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75], axis=0)
    iqr = np.where(q3 > q1, q3 - q1, 1)

    terms = collect_by_key(modelling.logistic_regression(spark, sample_dir), "feature")
    fitted = np.array([terms[name][1:] for name in feature_names(table)]).T
    margins = terms["intercept"].coefficient + (values - median) / iqr @ fitted[2]
    expected = brute_force.balanced_logistic_probabilities(
        (values - median) / iqr, features_pdf.churn.to_numpy()
    )
    np.testing.assert_allclose(
        fitted[[0, 1, 3]], [median, iqr, abs(fitted[2])], atol=1e-12
    )
    np.testing.assert_allclose(1 / (1 + np.exp(-margins)), expected, atol=5e-4)


@pytest.mark.parametrize("noise", [0, 1e-8, 3e-4])
def test_logistic_fit_converges_with_collinear_features(spark, noise):
    rng = np.random.default_rng(2)
    stake = rng.lognormal(size=400)
    payout = rng.lognormal(size=400)
    is_mobile = rng.integers(2, size=400)
    values = np.column_stack(
        [
            stake,
            payout,
            payout - stake + rng.normal(size=400) * noise,
            is_mobile,
            1 - is_mobile,
        ]
    )
    labels = (stake - payout + is_mobile + rng.normal(size=400) > 1).astype(int)
    table = make_features_df(spark, values, labels)
    model = LogisticLearner(fit_scaler=Scaler.fit_standard).fit(
        table, feature_names(table)
    )
    expected = brute_force.balanced_logistic_probabilities(
        (values - values.mean(0)) / values.std(0), labels
    )
    np.testing.assert_allclose(probabilities(model, table), expected, atol=5e-4)


@pytest.mark.parametrize(
    ("outlier", "label"), [([1e11, 0], 1), ([1e11, 0], 0), ([1e12, -1e12], 1)]
)
def test_logistic_fit_reaches_optimum_with_extreme_outlier(spark, outlier, label):
    rng = np.random.default_rng(6)
    values = np.vstack([outlier, rng.normal(size=(200, 2))])
    labels = np.append(label, values[1:] @ [1, -0.5] + rng.normal(size=200) > 0)
    model = LogisticLearner().fit(make_features_df(spark, values, labels), ["x0", "x1"])

    scaled = (values - list(model.scaler.centers.values())) / list(
        model.scaler.spreads.values()
    )
    fitted = np.array([model.intercept, *model.weights.values()])
    optimal = brute_force.balanced_logistic_weights(scaled, labels)
    loss, min_loss = (
        brute_force.balanced_logistic_objective(scaled, labels, weights)
        for weights in (fitted, optimal)
    )
    assert loss == pytest.approx(min_loss, rel=1e-7)


def test_logistic_fit_raises_when_not_converged(table):
    with pytest.raises(NotConvergedError):
        LogisticLearner(max_iterations=1).fit(table, FEATURES)


def test_default_ensemble_hyperparameters_are_passed_to_mllib(table, monkeypatch):
    classifiers = []
    monkeypatch.setattr(
        ensembles,
        "_fit",
        lambda classifier, training_set: classifiers.append(classifier),
    )
    TrainedModels.fit(
        table,
        FEATURES,
        {name: CLASSIFIERS[name] for name in ("random_forest", "gradient_boosting")},
    )

    def get_params(classifier_type, *names):
        return [
            tuple(map(clf.getOrDefault, names))
            for clf in classifiers
            if isinstance(clf, classifier_type)
        ]

    subforests = get_params(RandomForestClassifier, "numTrees", "seed")
    assert sum(num_trees for num_trees, _ in subforests) == 200 and len(
        set(subforests)
    ) == len(subforests)
    forest = get_params(
        RandomForestClassifier,
        "maxDepth",
        "minInstancesPerNode",
        "featureSubsetStrategy",
        "bootstrap",
    )
    assert set(forest) == {(10, 5, "sqrt", True)}
    boosting = get_params(
        GBTClassifier,
        "maxIter",
        "maxDepth",
        "stepSize",
        "subsamplingRate",
        "featureSubsetStrategy",
    )
    assert boosting == [(200, 5, 0.1, 0.8, "0.8")]


def test_learners_share_one_training_set_per_fold(table):
    learners = {
        "forest": ForestLearner(1, 1),
        "boosted": BoostingLearner(1, 1),
        "logistic": LogisticLearner(),
    }
    with mock.patch.object(TrainingSet, "of", wraps=TrainingSet.of) as training_set_spy:
        assert cross_validate(table, FEATURES, learners, folds=2).count() == 6
    assert training_set_spy.call_count == 2


@pytest.mark.parametrize(("tasks", "most_at_once"), [(1, 2), (1000, 1)])
def test_fit_concurrency_limit_applies_across_nested_pools(
    spark, monkeypatch, tasks, most_at_once
):
    monkeypatch.setattr(concurrency, "MAX_CONCURRENT_FITS", 2)
    fake_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=100))
    active_fits, active_counts = [], []

    def fake_fit():
        with concurrency.fitting_turn(fake_spark, tasks):
            active_fits.append(None)
            active_counts.append(len(active_fits))
            time.sleep(0.03)
            active_fits.pop()

    run_fold = partial(
        concurrency.run_concurrently, spark, dict.fromkeys(range(4), fake_fit)
    )
    concurrency.run_concurrently(spark, dict.fromkeys(range(4), run_fold))
    assert (len(active_counts), max(active_counts)) == (16, most_at_once)


def test_stored_features_are_cross_validated_on_stratified_folds(spark, sample_dir):
    folds_pdf = modelling.stratified_folds(spark, sample_dir).toArrow().to_pandas()
    sizes = folds_pdf.groupby(["churn", "fold"]).size().unstack()
    assert (
        folds_pdf.user_id.is_unique
        and list(sizes) == list(range(5))
        and np.ptp(sizes.to_numpy(), axis=1).max() <= 1
    )
    metrics_df = modelling.cross_validate(
        spark, sample_dir, {"forest": ForestLearner(3, 2)}
    )
    assert column(metrics_df, "fold_users", "fold") == sizes.sum().to_dict()


def test_logistic_model_predicts_half_with_only_constant_features(table):
    assert set(probabilities(LogisticLearner().fit(table, ["x2"]), table)) == {0.5}


def test_fit_raises_on_single_class(table):
    with pytest.raises(ValueError, match="both churned and retained"):
        LogisticLearner().fit(table.where("churn = 1"), FEATURES)


def test_baselines_follow_class_prior_independently_of_labels(spark, training_dir):
    scored_pdf = modelling.baseline_models(spark, training_dir).toArrow().to_pandas()
    assert set(scored_pdf.prior) == {scored_pdf.actual.mean()} and set(
        scored_pdf.majority_prediction
    ) == {0}
    for _, group in scored_pdf.groupby("actual"):
        assert group.stratified_prediction.mean() == pytest.approx(
            scored_pdf.actual.mean(), abs=2.5 / len(group) ** 0.5
        )


@pytest.mark.parametrize(("labels", "expected"), [([0, 1], 0), ([0, 1, 1], 1)])
def test_majority_baseline_predicts_retained_on_tie(spark, labels, expected):
    table = make_features_df(spark, [(0.0,)] * len(labels), labels)
    assert set(probabilities(MajorityLearner().fit(table), table)) == {expected}


@pytest.mark.parametrize(
    ("report", "learner"),
    [
        (modelling.random_forest, ForestLearner(trees=16, max_depth=6)),
        (modelling.gradient_boosting, BoostingLearner(trees=8, max_depth=3)),
    ],
)
def test_ensembles_beat_chance_on_test_split(spark, training_dir, report, learner):
    scored_pdf = report(spark, training_dir, learner).toArrow().to_pandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert brute_force.pairwise_auc(test_pdf.actual, test_pdf.probability) > 0.62
    assert (
        scored_pdf.user_id.is_unique
        and (scored_pdf.predicted == (scored_pdf.probability > 0.5)).all()
    )


@pytest.mark.parametrize("name", ["forest", "boosted"])
def test_fit_is_independent_of_row_order_and_partitioning(table, models, name):
    refitted_model = SMALL_LEARNERS[name].fit(
        table.orderBy("x1").repartition(3), FEATURES
    )
    assert probabilities(refitted_model, table) == probabilities(models[name], table)


@pytest.mark.parametrize("name", ["logistic", "forest", "boosted"])
def test_importances_rank_predictive_feature_first(models, name):
    importances = models[name].importances()
    assert (
        importances["x0"] > importances["x1"] >= importances["x2"] == pytest.approx(0)
    )


@pytest.mark.parametrize("name", SMALL_LEARNERS)
def test_model_package_round_trip_preserves_predictions(
    spark, table, models, tmp_path, name
):
    models.package(name, {"roc_auc": 0.7}).save(spark, str(tmp_path / "package"))
    loaded = ModelPackage.load(spark, str(tmp_path / "package"))
    assert (loaded.name, loaded.metrics) == (name, {"roc_auc": 0.7})
    assert probabilities(
        loaded.model, table.select(*reversed(table.columns))
    ) == probabilities(models[name], table)


def test_stored_trees_can_be_packaged(spark, sample_dir, tmp_path):
    stored_model = read_stored_trees(spark, sample_dir)
    ModelPackage("stored", stored_model).save(spark, str(tmp_path / "package"))
    assert ModelPackage.load(spark, str(tmp_path / "package")).model == stored_model


def test_untrained_model_raises_on_predict_and_package(table, models):
    with pytest.raises(UntrainedModelError):
        models["neural_net"].predict(table)
    with pytest.raises(UntrainedModelError):
        models.package("neural_net", {})


def test_cross_validation_evaluates_each_fold_on_held_out_users(table, models):
    train_ids_per_fold = []

    class SpyLearner:
        def fit(self, train_df, features):
            train_ids_per_fold.append(set(collect_by_key(train_df)))
            return models["logistic"]

    fold_metrics = cross_validate(
        table, FEATURES, {"spy": SpyLearner()}, folds=3
    ).collect()
    scored_pdf = models["logistic"].predict(table).toArrow().to_pandas()
    held_out_folds = [
        scored_pdf[~scored_pdf.user_id.isin(train_ids)]
        for train_ids in train_ids_per_fold
    ]
    aucs = [
        brute_force.pairwise_auc(fold.actual, fold.probability)
        for fold in held_out_folds
    ]
    assert sorted(
        user_id for fold in held_out_folds for user_id in fold.user_id
    ) == sorted(scored_pdf.user_id)
    assert sorted(fold.roc_auc for fold in fold_metrics) == pytest.approx(sorted(aucs))
    assert (fold_metrics[0].users, *fold_metrics[0][-2:]) == pytest.approx(
        (300, np.mean(aucs), np.std(aucs))
    )


def test_aligned_features_match_stored_model_columns(spark, sample_dir):
    aligned_pdf = (
        modelling.align_features(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("user_id")
    )
    terms_df = (
        spark.read.parquet(f"{sample_dir}/linear_model.parquet")
        .where("feature_no > 0")
        .orderBy("feature_no")
    )
    stored_pdf = (
        read_features(spark, sample_dir).toArrow().to_pandas().set_index("user_id")
    )
    expected_pdf = stored_pdf.reindex(
        index=aligned_pdf.index, columns=[term.feature for term in terms_df.collect()]
    )
    assert list(aligned_pdf) == list(expected_pdf)
    np.testing.assert_array_equal(
        aligned_pdf, np.nan_to_num(expected_pdf, posinf=0, neginf=0)
    )
