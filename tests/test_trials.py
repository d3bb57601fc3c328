"""The ROC-AUC of many trials at once, against brute force."""

from unittest import mock

import numpy as np
import pytest

from holdfast.models import importance
from holdfast.models.linear import LinearModel
from holdfast.models.scaling import Scaler
from holdfast.operators.trials import trial_areas
from tests import brute_force
from tests.builders import make_features_df, collect_by_key


def test_areas_are_exact_wherever_the_edges_fall(spark):
    rng = np.random.default_rng(9)
    labels = rng.integers(2, size=200)
    scores = np.column_stack(
        [
            rng.normal(size=200) + labels,
            rng.normal(size=200).round(),
            np.zeros(200),
            labels,
        ]
    )
    rows = [(3, int(label), own.tolist()) for label, own in zip(labels, scores)] + [
        (3, None, [9.0] * 4)
    ]
    scored = spark.createDataFrame(
        rows, "first_trial int, actual int, scores array<double>"
    )
    found = dict(
        trial_areas(
            scored, {3: [-9.0, 0.2, 1.0], 4: [0.0, 0.0, 1.0], 6: [0.5]}
        ).collect()
    )
    expected = {
        3 + place: brute_force.pairwise_auc(labels, column)
        for place, column in enumerate(scores.T)
    }
    assert found == pytest.approx(expected, abs=1e-12)


def test_importances_are_the_same_in_several_passes_and_ranges(spark):
    rng = np.random.default_rng(10)
    values = rng.normal(size=(120, 2)).round(1)
    table = make_features_df(spark, values, values[:, 0] + rng.normal(size=120) > 0)
    ones = {"x0": 1.0, "x1": 1.0}
    model = LinearModel(Scaler(ones, ones), {"x0": 0.9, "x1": -0.2}, 0.0)
    at_once = collect_by_key(
        importance.compute_permutation_importance(model, table, repeats=3), "feature"
    )
    passes = mock.Mock(wraps=trial_areas)
    with mock.patch.multiple(
        importance, _PASS_SCORES=480, _RANGE_USERS=40, trial_areas=passes
    ):
        assert (
            collect_by_key(
                importance.compute_permutation_importance(model, table, repeats=3),
                "feature",
            )
            == at_once
        )
    assert [call.args[0].count() for call in passes.call_args_list] == [240, 120]
    assert [len(edges) for edges in passes.call_args.args[1].values()] == [2] * 6
