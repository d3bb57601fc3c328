"""Tests for tree ensembles fitted on multi-partition training sets, using MLlib as the reference."""

import pickle
from dataclasses import replace
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import RandomForestClassifier

from holdfast.models import bins, boosting, ensembles, forest, vectors
from holdfast.models.binned_trees import BinnedBoosting, BinnedForest, BinnedTree
from holdfast.models.encoding import OneHotEncoder
from holdfast.models.ensembles import BoostingLearner, ForestLearner, ForestModel
from holdfast.models.explanations import explain
from holdfast.models.package import ModelPackage
from holdfast.models.training import CLASSIFIERS
from holdfast.models.vectors import TrainingSet
from holdfast.sources.scratch import get_checkpoint_folder
from tests import brute_force
from tests.builders import column, make_features_df, make_df

FEATURES = ["x0", "x1", "x2", "x3", "x4"]


def create_distributed_training_set(df, features):
    with mock.patch.object(vectors, "_MIN_TASK_ROWS", df.count() // 3):
        return TrainingSet.of(df, features)


def predict_margins(model, df):
    return column(model.score(df), "margin")


@pytest.fixture(scope="module")
def table(spark):
    """Return a feature DataFrame in which each distinct value gets its own bin and x4 is constant."""
    rng = np.random.default_rng(11)
    values = rng.integers([30, 12, 2, 5, 1], size=(3000, 5)).astype(float)
    signal = values[:, 0] / 15 + values[:, 2] * values[:, 1] / 6 - values[:, 3] / 4
    return make_features_df(spark, values, signal + rng.normal(size=3000) > 1.5)


@pytest.fixture(scope="module")
def training_set(table):
    return create_distributed_training_set(table, FEATURES)


def test_boosting_without_sampling_matches_mllib_and_cleans_up_checkpoints(
    spark, table, training_set
):
    learner = BoostingLearner(trees=12, max_depth=3, row_share=1.0, feature_share=1.0)
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    model = learner.fit_on(training_set)
    assert (
        isinstance(model, BinnedBoosting)
        and set(checkpoint_dir.glob("rdd-*")) <= existing_checkpoints
    )
    expected = learner.fit_on(replace(training_set, partitions=1))
    assert predict_margins(model, table) == pytest.approx(
        predict_margins(expected, table), abs=1e-7
    )


def test_single_tree_forest_without_sampling_matches_mllib(
    table, training_set, monkeypatch
):
    monkeypatch.setattr(
        forest,
        "_bootstrap",
        lambda block, seed, tree_no: np.ones(len(block.labels), np.uint8),
    )
    model = forest.grow_forest(
        training_set, trees=1, max_depth=5, min_leaf_rows=40, tried=5, seed=1
    )
    mllib_classifier = RandomForestClassifier(
        numTrees=1,
        maxDepth=5,
        minInstancesPerNode=40,
        featureSubsetStrategy="all",
        bootstrap=False,
    )
    expected = ForestModel([ensembles._fit(mllib_classifier, training_set)], FEATURES)
    assert predict_margins(model, table) == pytest.approx(
        predict_margins(expected, table), abs=1e-12
    )
    assert model.importances() == pytest.approx(expected.importances(), abs=1e-9)


def test_large_training_sets_use_full_size_default_ensembles(training_set):
    with mock.patch.multiple(
        ensembles, grow_forest=mock.DEFAULT, boost=mock.DEFAULT
    ) as fit_mocks:
        for name in ("random_forest", "gradient_boosting"):
            CLASSIFIERS[name].fit_on(training_set)
    assert fit_mocks["grow_forest"].call_args.args[1:] == (200, 10, 5, 3, 42)
    assert fit_mocks["boost"].call_args.args[1:] == (200, 5, 0.1, 0.8, 4, 42)


@pytest.mark.parametrize(
    ("learner", "kind", "drawn"),
    [
        (ForestLearner(8, 4), BinnedForest, 3000),
        (BoostingLearner(3, 3), BinnedBoosting, 2400),
    ],
)
def test_sampled_ensembles_are_reproducible_reloadable_and_explainable(
    spark, table, training_set, tmp_path, learner, kind, drawn
):
    model = learner.fit_on(training_set)
    root_covers = [tree.cover[0] for tree in model.trees]
    assert (
        root_covers == pytest.approx([drawn] * learner.trees, rel=0.07)
        and len(set(root_covers)) > 1
    )
    scores = model.score(table).toArrow().to_pandas()
    assert (
        brute_force.pairwise_auc(scores.churn, scores.probability) > 0.75
        and scores.probability.between(0, 1).all()
    )

    refitted_model = learner.fit_on(
        create_distributed_training_set(table.orderBy("x1").repartition(3), FEATURES)
    )
    ModelPackage("again", refitted_model).save(spark, str(tmp_path / "package"))
    loaded_model = ModelPackage.load(spark, str(tmp_path / "package")).model
    expected = dict(zip(scores.user_id, scores.margin, strict=True))
    assert (
        isinstance(loaded_model, kind)
        and predict_margins(loaded_model, table) == expected
    )
    explanations = explain(loaded_model, table, table).toArrow().to_pandas()
    totals = (
        explanations.groupby("user_id").contribution.sum() + explanations.base_value[0]
    )
    assert totals.to_dict() == pytest.approx(expected, abs=1e-9)


def test_compact_and_expanded_one_hot_encodings_produce_same_trees(spark):
    rows = [
        (f"u{i}", int(i % 7 in (2, 5) or i % 11 == 0), f"level{i % 7}")
        for i in range(300)
    ]
    users_df = make_df(
        spark, rows, user_id="string", churn="int", first_session_device="string"
    )
    encoder = OneHotEncoder.fit(users_df, ["first_session_device"], drop_first=True)
    compact_df = encoder.encode(users_df)
    expanded_df = encoder.expand(compact_df)
    features = encoder.feature_names(compact_df)
    compact_model, expanded_model = (
        BoostingLearner(2, 2).fit_on(create_distributed_training_set(df, features))
        for df in (compact_df, expanded_df)
    )
    margins = predict_margins(compact_model, expanded_df)
    assert (
        margins == predict_margins(expanded_model, compact_df)
        and len(set(margins.values())) > 1
    )


def test_binning_isolates_dominant_value_and_splits_remaining_rows_evenly(spark):
    amounts = np.append(np.zeros(6000), np.random.default_rng(12).lognormal(size=6200))
    df = make_features_df(spark, amounts[:, None], np.arange(len(amounts)) % 2)
    [thresholds] = bins.find_thresholds(create_distributed_training_set(df, ["x0"]))
    bin_sizes = np.bincount(np.searchsorted(thresholds, amounts))
    assert bin_sizes.tolist() == pytest.approx([6000] + [200] * 31, abs=60)


def test_sampling_is_independent_across_trees_blocks_and_nodes():
    blocks = [
        bins.Block(key, np.zeros((1, 50_000)), np.zeros(50_000))
        for key in ((0, 0), (0, 1), (1, 0))
    ]
    weights = np.array(
        [
            forest._bootstrap(block, 42, tree_no)
            for block in blocks
            for tree_no in range(2)
        ]
    )
    np.testing.assert_allclose(weights.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose(np.cov(weights), np.eye(6), atol=0.03)
    candidates = BinnedTree.root()._replace(open_nodes=3000).candidates(36, 6, 42, 0)
    assert (np.diff(candidates) > 0).all() and np.bincount(
        candidates.ravel()
    ) == pytest.approx([500] * 36, abs=80)


def test_boosting_caches_features_once_and_few_bytes_per_user_per_tree(
    spark, monkeypatch
):
    values = np.random.default_rng(15).normal(size=(1500, 16))
    wide_training_set = create_distributed_training_set(
        make_features_df(spark, values, values[:, 0] > 0), [f"x{i}" for i in range(16)]
    )
    original_persist, bytes_per_user = RDD.persist, []

    def measure_and_persist(rdd, storage_level):
        bytes_per_user.append(
            len(pickle.dumps(rdd.map(lambda item: item).collect()))
            / wide_training_set.users
        )
        return original_persist(rdd, storage_level)

    monkeypatch.setattr(RDD, "persist", measure_and_persist)
    BoostingLearner(3, 1).fit_on(wide_training_set)
    assert bytes_per_user[0] > 16 and max(bytes_per_user[1:]) < 10


@pytest.mark.parametrize("width", [bins.BINS, boosting._CODE_WIDTH])
def test_node_assignment_matches_naive_tree_traversal(width):
    rng = np.random.default_rng(16)
    num_bins = (32, 8, 2, 1, 16, 16, 5, 29)
    values = rng.integers(num_bins, size=(200, len(num_bins))).T.astype(np.uint8)
    bundles = bins.bundles_of(num_bins, width)
    tree = BinnedTree.root()
    expected = np.zeros(200, int)
    row_indices = np.arange(200)
    for _ in range(9):
        assert (tree.reach(bundles, bundles.encode(values)) == expected).all()
        assert (
            tree.reach(bundles, bundles.encode(values), row_indices[::3])
            == expected[::3]
        ).all()
        candidates = tree.candidates(len(num_bins), 2, 42, 0)
        counts = np.stack(
            [np.arange(bins.BINS) < np.take(num_bins, candidates)[..., None]] * 2
        )
        tree = tree.deepened(
            candidates,
            counts.cumsum(-1),
            (counts * rng.random(counts.shape)).cumsum(-1),
            (1, 1),
            1,
        )
        expected = tree.left[expected] + (
            values[tree.feature[expected], row_indices] > tree.cut[expected]
        )
    assert tree.depth == 9
