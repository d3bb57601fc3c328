"""Tests for fit scheduling and input reuse across multiple models."""

import time

import numpy as np

from holdfast.models import ensembles, vectors
from holdfast.models.ensembles import BoostingLearner, ForestLearner
from holdfast.models.training import BASELINES, TrainedModels
from tests.builders import make_features_df


def test_large_forest_fits_after_boosting_and_model_order_is_preserved(
    spark, monkeypatch
):
    events = []

    def fake_fit(name):
        events.append(f"{name} begins")
        time.sleep(0.3)
        events.append(f"{name} ends")
        return name

    monkeypatch.setattr(vectors, "_MIN_TASK_ROWS", 10)
    monkeypatch.setattr(ensembles, "boost", lambda *_: fake_fit("boosting"))
    monkeypatch.setattr(ensembles, "grow_forest", lambda *_: fake_fit("forest"))
    df = make_features_df(spark, np.arange(40.0)[:, None], np.arange(40) % 2)
    trained = TrainedModels.fit(
        df, ["x0"], {"first": ForestLearner(), "second": BoostingLearner()}
    )
    assert events == [
        "boosting begins",
        "boosting ends",
        "forest begins",
        "forest ends",
    ]
    assert list(trained.models.items()) == [("first", "forest"), ("second", "boosting")]


def test_predict_scans_input_once_for_all_models(spark):
    df = make_features_df(spark, np.arange(40.0)[:, None], np.arange(40) % 2)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    predictions_df = TrainedModels.fit(df, ["x0"], BASELINES).predict(
        df.mapInArrow(count_rows, df.schema)
    )
    assert dict(
        predictions_df.groupBy("model_name").count().collect()
    ) == dict.fromkeys(BASELINES, 40)
    assert rows_read.value == 40
