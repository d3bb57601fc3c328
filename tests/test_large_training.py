"""End-to-end tests for training jobs on datasets that span multiple partitions."""

from unittest import mock

import numpy as np
import pytest

from holdfast.jobs import training
from holdfast.models import ensembles, vectors
from holdfast.models.ensembles import BoostingLearner, ForestLearner
from holdfast.models.package import read_stored_model
from holdfast.plans import modelling
from holdfast.sources.tables import read_features
from tests import brute_force
from tests.builders import column, read_output

ENSEMBLES = {"forest": ForestLearner(8, 4), "boosted": BoostingLearner(3, 3)}


@pytest.fixture(autouse=True)
def several_partitions(monkeypatch):
    monkeypatch.setattr(vectors, "_MIN_TASK_ROWS", 500)
    monkeypatch.setattr(
        ensembles,
        "_fit",
        mock.Mock(side_effect=AssertionError("A large set was given to MLlib")),
    )


def test_saved_best_model_reproduces_test_predictions(spark, training_dir, tmp_path):
    results_df = training.train_models(
        spark, training_dir, str(tmp_path), ENSEMBLES, folds=2
    )
    assert results_df.where("is_best").first().test_roc_auc > 0.55
    assert len(read_output(str(tmp_path), "cross_validation")) == 4
    assert read_output(
        str(tmp_path), "feature_importance"
    ).importance.sum() == pytest.approx(1)
    test_pdf = read_output(str(tmp_path), "test_predictions")
    scores = column(
        read_stored_model(spark, str(tmp_path)).predict(
            read_features(spark, training_dir)
        ),
        "probability",
    )
    np.testing.assert_allclose(test_pdf.user_id.map(scores), test_pdf.probability)


def test_models_trained_from_sessions_outperform_random_baseline(spark, training_dir):
    auc_by_model = column(
        training.train_from_sessions(spark, training_dir, None, ENSEMBLES),
        "roc_auc",
        "model_name",
    )
    assert min(auc_by_model["forest"], auc_by_model["boosted"]) > 0.55


def test_best_model_contributions_sum_to_model_output(spark, training_dir):
    shap_pdf = (
        training.explain_best_model(spark, training_dir, None, ENSEMBLES)
        .toArrow()
        .to_pandas()
    )
    by_user = shap_pdf.groupby("user_id")
    assert (
        set(by_user.size()) == {36}
        and len(by_user) == read_features(spark, training_dir).count()
    )
    np.testing.assert_allclose(
        by_user.contribution.sum() + by_user.base_value.first(),
        by_user.model_output.first(),
    )


def test_boosting_scores_all_users_and_outperforms_random_baseline_on_test_split(
    spark, training_dir
):
    scores_pdf = (
        modelling.gradient_boosting(spark, training_dir, BoostingLearner(8, 3))
        .toArrow()
        .to_pandas()
    )
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    assert brute_force.pairwise_auc(test_pdf.actual, test_pdf.probability) > 0.62
    assert (
        scores_pdf.user_id.is_unique
        and len(scores_pdf) == read_features(spark, training_dir).count()
    )
