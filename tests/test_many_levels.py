"""Tests for high-cardinality categoricals: jobs have no level limit, and compact encoding matches one-hot columns."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from holdfast.concurrency import run_concurrently
from holdfast.jobs import model_tables, scoring, training
from holdfast.models.ensembles import BoostingLearner, ForestLearner
from holdfast.models.linear import LogisticLearner
from holdfast.models.preprocessing import Preprocessor
from holdfast.models.scaling import Scaler
from holdfast.models.vectors import TrainingSet
from holdfast.operators.features import feature_names, build_first_session_matrix
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_sessions
from tests.builders import add_parquet_file, column, read_output, make_session

NUM_LEVELS = 5000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write one user per campaign code. Users with an even code redeposit and usually win their first session."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(NUM_LEVELS):
        is_retained = i % 2 == 0
        rows.append(
            make_session(
                f"u{i}",
                campaign_type=f"code_{i:04d}",
                net_result=rng.normal(2 * is_retained - 1),
            )
        )
        rows.append(make_session(f"u{i}", 1, deposit_amount=5.0 * is_retained))
    input_dir = tmp_path_factory.mktemp("levels")
    add_parquet_file(input_dir / "bet_sessions.parquet", rows)
    return str(input_dir)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Each job's result and output directory. Jobs run concurrently because a single task writes each wide file."""
    learners = {
        "logistic": LogisticLearner(),
        "forest": ForestLearner(1, 1),
        "boosted": BoostingLearner(1, 1),
    }
    jobs = {
        "engineered": model_tables.engineer_features,
        "served": model_tables.derive_serving_features,
        "cold": scoring.score_from_scratch,
        "trained": partial(training.train_from_sessions, classifiers=learners),
    }

    def run_job(name):
        return (
            jobs[name](spark, data_dir, f"{data_dir}/{name}").toArrow().to_pandas(),
            f"{data_dir}/{name}",
        )

    return run_concurrently(spark, {name: partial(run_job, name) for name in jobs})


def test_model_table_one_hot_encodes_all_levels_except_first(results):
    features_pdf, output_dir = results["engineered"]
    assert list(
        features_pdf.set_index("user_id").campaign_flag[["u0", "u1", "u4999"]]
    ) == [None, "code_0001", "code_4999"]
    saved_pdf = pd.read_parquet(f"{output_dir}/stored_features.parquet").set_index(
        "user_id"
    )
    one_hot_pdf = saved_pdf.filter(like="_campaign_")
    assert one_hot_pdf.shape == (NUM_LEVELS, NUM_LEVELS - 1) and set(
        one_hot_pdf.sum()
    ) == {1}
    assert one_hot_pdf.first_session_campaign_code_4999["u4999"] == 1
    assert (
        list(read_output(output_dir, "feature_names").feature) == list(saved_pdf)[:-1]
    )


def test_serving_table_one_hot_encodes_all_levels(results):
    features_pdf, output_dir = results["served"]
    assert features_pdf.campaign_flag.nunique() == NUM_LEVELS
    one_hot_pdf = pd.read_parquet(f"{output_dir}/serving_features.parquet").filter(
        like="_campaign_"
    )
    assert one_hot_pdf.shape[1] == NUM_LEVELS and set(one_hot_pdf.sum(axis=1)) == {1}


def test_cold_start_fits_weights_for_all_levels(results):
    scores_pdf, output_dir = results["cold"]
    assert (
        (scores_pdf.churn_probability > 0.5) == (scores_pdf.actual_outcome == "Churned")
    ).all()
    assert read_output(output_dir, "default_model_quality").n_features[0] > NUM_LEVELS


def test_all_learner_types_train_on_high_cardinality_features(results):
    auc_by_model = results["trained"][0].set_index("model_name").roc_auc
    assert (
        min(auc_by_model["logistic"], auc_by_model["boosted"]) > 0.8
        and "forest" in auc_by_model
    )


@pytest.fixture(scope="module")
def both_forms(spark, sample_dir):
    features_df = materialize(
        build_first_session_matrix(read_sessions(spark, sample_dir))
    )
    preprocessor = Preprocessor.fit(features_df)
    return materialize(preprocessor.encode(features_df)), materialize(
        preprocessor.transform(features_df)
    )


def test_compact_encoding_produces_equivalent_sparse_vectors(both_forms):
    compact, wide = (
        TrainingSet.of(df, feature_names(both_forms[1])).vectors().collect()
        for df in both_forms
    )
    assert [row.features.toArray().tolist() for row in compact] == [
        row.features.toArray().tolist() for row in wide
    ]
    assert all(len(row.features.indices) < row.features.size for row in compact)


@pytest.mark.parametrize(
    "learner",
    [LogisticLearner(), LogisticLearner(Scaler.fit_standard), BoostingLearner(2, 4)],
)
def test_fit_and_predict_match_across_compact_and_wide_encodings(both_forms, learner):
    models = [learner.fit(df, feature_names(both_forms[1])) for df in both_forms]
    expected, *others = (
        column(model.predict(df), "probability")
        for model in models
        for df in both_forms
    )
    assert others == [pytest.approx(expected, abs=1e-5)] * 3
