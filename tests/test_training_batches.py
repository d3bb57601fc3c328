"""Tests for storing and reading multi-partition training sets."""

from dataclasses import replace

import numpy as np
import pytest

from holdfast.models import vectors
from holdfast.models.ensembles import ForestLearner
from holdfast.models.newton import fit_logistic
from holdfast.models.vectors import TrainingSet
from tests.builders import make_features_df


def test_fits_read_all_users_from_packed_batches_instead_of_rows(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_MIN_TASK_ROWS", 100)
    rng = np.random.default_rng(21)
    values = rng.normal(size=(300, 2))
    dataset = TrainingSet.of(
        make_features_df(spark, values, values[:, 0] > rng.normal(size=300)),
        ["x0", "x1"],
    )
    assert dataset.batches.count() == dataset.partitions == 2
    assert (
        dataset.map_batches(
            lambda batches: batches, dataset.rows.schema.toDDL()
        ).collect()
        == dataset.rows.collect()
    )

    batches_only = replace(dataset, rows=dataset.rows.limit(0))
    actual, expected = (
        np.hstack(fit_logistic(training_set, np.zeros(2), np.ones(2), 1.0, 50, 1e-9))
        for training_set in (batches_only, replace(dataset, batches=None))
    )
    assert actual == pytest.approx(expected, abs=1e-12)
    assert ForestLearner(1, 1).fit_on(batches_only).trees[0].cover[0] == pytest.approx(
        300, rel=0.2
    )
