"""Tests for Shapley values and permutation importance against brute-force reference implementations."""

from itertools import product

import numpy as np
import pytest

from holdfast.models import shapley
from holdfast.models.ensembles import BoostingLearner, ForestLearner
from holdfast.models.importance import (
    compute_permutation_importance,
    build_permutations,
)
from holdfast.models.linear import LinearModel
from holdfast.models.scaling import Scaler
from holdfast.models.trees import Node, StoredTrees, Trees
from holdfast.plans import modelling
from tests import brute_force
from tests.builders import INF, NAN, column, make_features_df, make_df, collect_by_key
from tests.odd_tables import TREE_NODES


def assert_exact_shapley_values(trees, shap_pdf):
    for _, user_pdf in shap_pdf.groupby("user_id"):
        values = dict(zip(user_pdf.feature, user_pdf.feature_value, strict=True))
        contributions = dict(zip(user_pdf.feature, user_pdf.contribution, strict=True))
        assert contributions == pytest.approx(
            brute_force.shapley_by_orderings(trees, values), abs=1e-12
        )
        assert user_pdf.margin.iloc[0] == pytest.approx(
            brute_force.expected_output(trees, values)
        )
        assert user_pdf.base_value.iloc[0] == pytest.approx(
            brute_force.expected_output(trees, {})
        )


def test_shapley_values_handle_repeated_splits_missing_features_and_non_finite_values(
    spark,
):
    trees = Trees({node[0]: Node(*node) for node in TREE_NODES})
    cases = product([3.0, 15.0, 45.0, 46.0, NAN, INF, None], [0.0, 1.0])
    rows = [(f"u{i}", *case) for i, case in enumerate(cases)]
    features_df = make_df(
        spark,
        rows,
        user_id="string",
        first_session_length="double",
        first_session_won="double",
    )
    shap_pdf = shapley.compute_shapley_values(trees, features_df).toArrow().to_pandas()
    assert len(shap_pdf) == 14 * 3 and set(shap_pdf.feature_value) == {
        0,
        1,
        3,
        15,
        45,
        46,
    }
    assert_exact_shapley_values(trees, shap_pdf)


@pytest.mark.parametrize(
    "learner",
    [BoostingLearner(trees=3, max_depth=4), ForestLearner(trees=27, max_depth=5)],
)
def test_fitted_ensemble_contributions_sum_to_margin(spark, learner):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(200, 4)).round(1)
    features_df = make_features_df(
        spark, values, values[:, 0] * values[:, 1] + values[:, 2] > 0.3
    )
    model = learner.fit(features_df, ["x0", "x1", "x2", "x3"])
    trees = model.as_trees(spark)
    shap_pdf = (
        shapley.compute_shapley_values(trees, features_df, model.features)
        .toArrow()
        .to_pandas()
    )
    totals = shap_pdf.groupby("user_id").contribution.sum() + shap_pdf.base_value[0]
    assert totals.to_dict() == pytest.approx(column(model.score(features_df), "margin"))
    assert_exact_shapley_values(trees, shap_pdf[shap_pdf.user_id < "u00010"])


@pytest.mark.parametrize(
    ("questions", "most_tables"), [(0, 32), (shapley._GROUP_QUESTIONS, 4)]
)
def test_grouping_adjacent_leaves_preserves_shapley_values(
    spark, monkeypatch, questions, most_tables
):
    monkeypatch.setattr(shapley, "_GROUP_QUESTIONS", questions)
    rng = np.random.default_rng(13)
    nodes = {
        i: Node(i, 0, True, "", 0.0, i, i, int(rng.integers(1, 9)), rng.normal())
        for i in range(32, 64)
    }
    for i in range(31, 0, -1):
        cover = nodes[2 * i].cover + nodes[2 * i + 1].cover
        nodes[i] = Node(
            i,
            0,
            False,
            f"x{rng.integers(4)}",
            rng.normal(),
            2 * i,
            2 * i + 1,
            cover,
            0.0,
        )
    trees = Trees(nodes)
    assert (
        len(
            shapley._group_leaves(shapley._extract_leaves(trees, trees.tested_features))
        )
        <= most_tables
    )
    features_df = make_features_df(spark, rng.normal(size=(30, 4)), [0] * 30)
    assert_exact_shapley_values(
        trees, shapley.compute_shapley_values(trees, features_df).toArrow().to_pandas()
    )


def test_stored_tree_contributions_sum_to_margin(spark, sample_dir):
    shap_pdf = modelling.shap_values(spark, sample_dir).toArrow().to_pandas()
    totals = shap_pdf.groupby("user_id").contribution.sum() + shap_pdf.base_value[0]
    assert totals.to_dict() == pytest.approx(
        column(modelling.tree_model_scoring(spark, sample_dir), "margin")
    )

    top_importances = (
        shap_pdf.contribution.abs().groupby(shap_pdf.feature).mean().nlargest(20)
    )
    ranked = (
        modelling.shap_importance(spark, sample_dir)
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.feature for row in ranked] == list(top_importances.index)
    assert [row.mean_abs_contribution for row in ranked] == pytest.approx(
        list(top_importances)
    )


def test_trained_model_explanation_covers_every_feature(spark, sample_dir):
    shap_pdf = (
        modelling.explain_trained_model(spark, sample_dir, BoostingLearner(2, 2))
        .toArrow()
        .to_pandas()
    )
    by_user = shap_pdf.groupby("user_id")
    assert set(by_user.size()) == {36}
    np.testing.assert_allclose(
        by_user.contribution.sum() + by_user.base_value.first(),
        by_user.log_odds.first(),
    )
    assert 1 <= shap_pdf[shap_pdf.contribution != 0].feature.nunique() <= 6


def test_forest_importances_are_normalised_and_ranked(spark, sample_dir):
    ranked = (
        modelling.model_importance(spark, sample_dir, ForestLearner(10, 4))
        .orderBy("importance_rank")
        .collect()
    )
    importances = [row.importance for row in ranked]
    assert sum(importances) == pytest.approx(1) and importances == sorted(
        importances, reverse=True
    )
    assert [row.is_top_20 for row in ranked] == [True] * 20 + [False] * 16


def test_permutation_importance_matches_mean_auc_loss(spark, as_if_large):
    rng = np.random.default_rng(4)
    values = np.column_stack(
        [rng.normal(size=400), rng.integers(2, size=400), np.full(400, 0.1)]
    )
    weights = {"x0": 1.0, "x1": 1.5, "x2": 0.7, "absent": 2.0}
    margins = values @ [1.0, 1.5, 0.7]
    labels = (margins + rng.normal(size=400) > 1).astype(int)
    model = LinearModel(
        Scaler(dict.fromkeys(weights, 0.0), dict.fromkeys(weights, 1.0)), weights, 0.0
    )
    actual = collect_by_key(
        compute_permutation_importance(model, make_features_df(spark, values, labels)),
        "feature",
    )

    baseline_auc = brute_force.pairwise_auc(labels, margins)
    for i, name in enumerate(["x0", "x1"]):
        permuted = [
            margins + weights[name] * (rng.permutation(values[:, i]) - values[:, i])
            for _ in range(300)
        ]
        losses = [
            baseline_auc - brute_force.pairwise_auc(labels, scores)
            for scores in permuted
        ]
        assert actual[name].importance_mean == pytest.approx(
            np.mean(losses), abs=3 * np.std(losses) / 10**0.5
        )
        assert actual[name].importance_std == pytest.approx(np.std(losses), rel=0.6)
    assert [actual[name][1:] for name in ("x2", "absent")] == [
        (pytest.approx(baseline_auc), 0, 0)
    ] * 2


@pytest.mark.parametrize("kind", ["linear", "trees"])
def test_permutation_importance_is_exact_with_tied_scores(spark, kind):
    rng = np.random.default_rng(7)
    features = ["first_session_length", "first_session_won"]
    values = np.column_stack(
        [rng.choice([3.1, 15.7, 45.3, 60.9], 150), rng.integers(2, size=150)]
    )
    labels = (rng.random(150) < 0.7 - 0.4 * values[:, 1]).astype(int)
    rows = [(str(i), int(labels[i]), *row) for i, row in enumerate(values)]
    features_df = make_df(
        spark, rows, user_id="string", churn="int", **dict.fromkeys(features, "double")
    )
    trees = Trees({node[0]: Node(*node) for node in TREE_NODES})
    scaler = Scaler(dict.fromkeys(features, 0.3), dict.fromkeys(features, 0.7))
    model = (
        StoredTrees(trees)
        if kind == "trees"
        else LinearModel(scaler, dict(zip(features, [-0.013, -0.9])), 0.1)
    )

    def compute_auc(inputs):
        records = (
            dict.fromkeys(model.features, 0) | dict(zip(features, row))
            for row in inputs
        )
        outputs = [brute_force.expected_output(trees, record) for record in records]
        return brute_force.pairwise_auc(
            labels,
            outputs if kind == "trees" else (inputs * [-0.013, -0.9]).sum(axis=1),
        )

    pairs_pdf = (
        build_permutations(features_df, repeats=10)
        .toArrow()
        .to_pandas()
        .astype(int)
        .sort_values("user_id")
    )
    perms = [group.lender.to_numpy() for _, group in pairs_pdf.groupby("repeat")]
    assert all(sorted(idx) == list(range(150)) for idx in perms)
    actual = collect_by_key(
        compute_permutation_importance(model, features_df), "feature"
    )
    for i, name in enumerate(features):
        losses = [
            compute_auc(values)
            - compute_auc(np.where(np.arange(2) == i, values[idx], values))
            for idx in perms
        ]
        assert actual[name][1:] == pytest.approx(
            (compute_auc(values), np.mean(losses), np.std(losses)), abs=1e-9
        )


def test_grouping_deep_tree_leaves_preserves_shapley_values(spark):
    rng = np.random.default_rng(14)
    nodes = {
        i: Node(i, 0, True, "", 0.0, i, i, int(rng.integers(1, 9)), rng.normal())
        for i in range(1024, 2048)
    }
    for i in range(1023, 0, -1):
        cover = nodes[2 * i].cover + nodes[2 * i + 1].cover
        nodes[i] = Node(
            i,
            0,
            False,
            f"x{i.bit_length() - 1}",
            rng.normal(),
            2 * i,
            2 * i + 1,
            cover,
            0.0,
        )
    trees = Trees(nodes)
    values = rng.normal(size=(20, 10))
    leaves = shapley._extract_leaves(trees, trees.tested_features)
    assert len(shapley._group_leaves(leaves)) <= len(leaves) / 4

    shap_pdf = (
        shapley.compute_shapley_values(trees, make_features_df(spark, values, [0] * 20))
        .toArrow()
        .to_pandas()
    )
    actual = shap_pdf.pivot(index="feature", columns="user_id", values="contribution")
    single_leaf_groups = [
        ([(feature, *split[:2]) for feature, split in leaf[1].items()], [leaf])
        for leaf in leaves
    ]
    np.testing.assert_allclose(
        actual,
        shapley._Explainer(single_leaf_groups).explain(values.T)[0],
        rtol=0,
        atol=1e-12,
    )
    outputs = [
        brute_force.expected_output(trees, dict(zip(actual.index, row, strict=True)))
        for row in values
    ]
    np.testing.assert_allclose(
        actual.sum() + shap_pdf.base_value[0], outputs, rtol=0, atol=1e-12
    )
