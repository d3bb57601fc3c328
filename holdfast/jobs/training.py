"""Train, compare and save churn models."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.concurrency import run_concurrently
from holdfast.functions.economics import Economics
from holdfast.functions.sql import literal, lookup, aliased_columns
from holdfast.models import splits
from holdfast.models.base import Learner
from holdfast.models.explanations import explain
from holdfast.models.importance import rank_feature_importances
from holdfast.models.package import BEST_MODEL, SESSION_MODEL, ModelPackage
from holdfast.models.preprocessing import PREPROCESSOR, Preprocessor
from holdfast.models.shapley import rank_mean_contributions
from holdfast.models.splits import SplitSizes
from holdfast.models.training import (
    BASELINES,
    CLASSIFIERS,
    TrainedModels,
    cross_validate,
    fit_default_model,
    measure,
)
from holdfast.operators import campaigns, evaluation, labels, thresholds
from holdfast.operators.features import feature_names, build_first_session_matrix
from holdfast.sources import files
from holdfast.sources.constants import create_literal_table
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import MODEL_GROUP_KEYS, read_features, read_sessions

logger = logging.getLogger(__name__)


def split_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: SplitSizes = SplitSizes(),
) -> DataFrame:
    """Split users into train, validation and test sets (65/15/20 by default), stratified by churn.

    Writes and returns `user_splits.parquet`. Also writes each split's size and churn rate to `split_sizes.csv`.
    """
    output = OutputFolder(spark, output_dir)
    users = read_features(spark, data_dir).select("user_id", "churn")
    user_splits = output.write_table("user_splits", splits.assign_splits(users, sizes))
    output.write_summary("split_sizes", splits.split_sizes(user_splits))
    return user_splits


def train_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifiers: Mapping[str, Learner] = CLASSIFIERS,
    sizes: SplitSizes = SplitSizes(),
    folds: int = 5,
    economics: Economics = Economics(),
) -> DataFrame:
    """Train and compare classifiers on the saved features, then evaluate and save the best one.

    The best model is selected on the validation set and is the only one evaluated on the test set. Writes the
    `best_model` package, its test predictions, metrics, threshold sweep, campaign returns and feature importances,
    plus `cross_validation` for the training set. Also writes and returns `model_results`. The package includes the
    preprocessor saved with the features, if any.
    """
    feature_table = read_features(spark, data_dir)
    features = feature_names(feature_table)
    users = materialize(splits.assign_splits(feature_table, sizes))
    train, validation, test = _get_splits(users)
    training_tasks = {
        "models": partial(
            TrainedModels.fit, train, features, {**BASELINES, **classifiers}
        ),
        "folds": partial(cross_validate, train, features, classifiers, folds),
    }
    models, folds = run_concurrently(spark, training_tasks).values()

    leaderboard, best = _compare_models(models, validation)
    test_predictions = materialize(models[best].predict(test))
    package = models.package(
        best, measure(test_predictions), _load_preprocessor(spark, data_dir)
    )
    output = OutputFolder(spark, output_dir)
    output.publish(BEST_MODEL, partial(package.save, spark))
    tables = {
        "test_predictions": lambda: test_predictions,
        "feature_importance": lambda: rank_feature_importances(
            spark, package.model
        ).coalesce(1),
    }
    summaries = {
        "model_results": lambda: _model_results(leaderboard, users.count(), package),
        "cross_validation": lambda: folds,
        "split_sizes": lambda: splits.split_sizes(users),
        "test_metrics": lambda: _metric_table(spark, package),
        "threshold_sweep": lambda: thresholds.sweep(test_predictions),
        "campaign_returns": lambda: campaigns.compare_campaigns(
            test_predictions, economics=economics
        ),
    }
    return output.write_reports(tables, summaries)["model_results"]


def explain_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifiers: Mapping[str, Learner] = CLASSIFIERS,
    sizes: SplitSizes = SplitSizes(),
) -> DataFrame:
    """Select and save the best classifier as in `train_models`, then reload it and explain every user's score.

    `model_output` is a probability for random forests and log-odds for other models. Writes the `best_model` package,
    `contributions.parquet`, and the 20 most important features on the test set to `top_features.csv`. Returns the
    contributions.
    """
    feature_table = read_features(spark, data_dir)
    users = materialize(splits.assign_splits(feature_table, sizes))
    train, validation, test = _get_splits(users)
    models = TrainedModels.fit(train, feature_names(feature_table), classifiers)
    _, best = _compare_models(models, validation)
    best_package = models.package(
        best, measure(models[best].predict(test)), _load_preprocessor(spark, data_dir)
    )
    output = OutputFolder(spark, output_dir)
    package = ModelPackage.load(
        spark, output.publish(BEST_MODEL, partial(best_package.save, spark))
    )

    explanations = explain(package.model, users, train, "split").selectExpr(
        "user_id",
        "feature",
        f"{literal(package.name)} AS model_name",
        "* EXCEPT (user_id, feature, margin)",
        "margin AS model_output",
    )
    contributions = output.write_table("contributions", explanations)
    output.write_summary(
        "top_features", rank_mean_contributions(contributions.filter("split = 'test'"))
    )
    return contributions


def train_from_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifiers: Mapping[str, Learner] = CLASSIFIERS,
    sizes: SplitSizes = SplitSizes(),
) -> DataFrame:
    """Train models end to end from raw sessions and report their test ROC-AUC.

    Features use first sessions only. Medians, category levels and per-level means are fitted on the training set
    only. Saves the best model on the validation set, with its preprocessor, as the `session_model` package. Writes
    every model's `test_predictions`, and writes and returns `test_results`.
    """
    matrix = materialize(build_first_session_matrix(read_sessions(spark, data_dir)))
    users = materialize(splits.assign_splits(matrix, sizes))
    preprocessor = Preprocessor.fit(users.filter("split = 'train'"))
    feature_table = materialize(preprocessor.encode(users))
    train, validation, test = _get_splits(feature_table)
    models = TrainedModels.fit(
        train,
        preprocessor.one_hot.feature_names(feature_table),
        {**BASELINES, **classifiers},
    )

    _, best = _compare_models(models, validation)
    test_predictions = models.predict(test)
    package = models.package(
        best, measure(test_predictions.filter(col("model_name") == best)), preprocessor
    )
    counts = labels.churn_overview(matrix).first()
    results = evaluation.roc_auc(test_predictions, MODEL_GROUP_KEYS).select(
        "model_name",
        *aliased_columns(
            users=f"bigint({counts.users})",
            churned=f"bigint({counts.churned})",
            test_users="users",
        ),
        "roc_auc",
    )
    output = OutputFolder(spark, output_dir)
    output.publish(SESSION_MODEL, partial(package.save, spark))
    output.write_csv("test_predictions", test_predictions)
    return output.write_summary("test_results", results)


def train_default_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the lightweight default logistic regression on all saved features and return its in-sample metrics.

    Writes the `default_model` package.
    """
    package = fit_default_model(read_features(spark, data_dir))
    OutputFolder(spark, output_dir).publish(
        "default_model", partial(package.save, spark)
    )
    return in_sample_metrics(spark, package)


def save_and_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "logistic_regression",
) -> DataFrame:
    """Fit a classifier on all users and score them before and after a save/load round trip.

    Returns each user's probability from the original and reloaded models, which should match.
    """
    feature_table = read_features(spark, data_dir)
    learners = {
        learner_name: learner
        for learner_name, learner in CLASSIFIERS.items()
        if learner_name == name
    }
    models = TrainedModels.fit(feature_table, feature_names(feature_table), learners)
    package = models.package(name, measure(models[name].predict(feature_table)))
    reloaded = ModelPackage.load(
        spark,
        OutputFolder(spark, output_dir).publish(name, partial(package.save, spark)),
    )

    original_scores = (
        package.model.score(feature_table)
        .drop("margin")
        .withColumnRenamed("probability", "probability_before")
    )
    return reloaded.model.score(original_scores).select(
        "user_id",
        *aliased_columns(
            model_name=literal(reloaded.name),
            n_features=literal(len(reloaded.model.features)),
        ),
        "probability_before",
        *aliased_columns(probability_after="probability"),
    )


def in_sample_metrics(spark: SparkSession, package: ModelPackage) -> DataFrame:
    """Return one row with the user count, feature count and key metrics of a `fit_default_model` result."""
    key_metrics = {
        name: package.metrics[name] for name in ("roc_auc", "precision", "recall", "f1")
    }
    users = sum(package.metrics[cell] for cell in evaluation.CONFUSION_MEASURES)
    row = [users, len(package.model.features), *key_metrics.values()]
    return create_literal_table(
        spark,
        [row],
        users="bigint",
        n_features="int",
        **dict.fromkeys(key_metrics, "double"),
    )


def _load_preprocessor(spark: SparkSession, data_dir: str) -> Preprocessor | None:
    path = f"{data_dir}/{PREPROCESSOR}"
    return Preprocessor.load(spark, path) if files.exists(spark, path) else None


def _get_splits(users: DataFrame) -> list[DataFrame]:
    return [
        users.filter(col("split") == name) for name in ("train", "validation", "test")
    ]


def _compare_models(
    models: TrainedModels, validation: DataFrame
) -> tuple[DataFrame, str]:
    """Return every model's validation metrics and the best model's name. Ties go to the model listed first."""
    metrics = evaluation.compute_classification_metrics(
        models.predict(validation), MODEL_GROUP_KEYS
    )
    model_order = lookup(
        "model_name", {name: index for index, name in enumerate(models.models)}
    )
    leaderboard = materialize(
        evaluation.build_leaderboard(metrics, tie_break=model_order)
    )
    best = leaderboard.filter("is_best").first()
    if best is None:
        raise ValueError(
            "No classifier has a validation ROC-AUC; the validation users need both outcomes"
        )
    logger.info(
        "Best model: %s, with a validation ROC-AUC of %.4f",
        best.model_name,
        best.roc_auc,
    )
    return leaderboard, best.model_name


def _model_results(leaderboard: DataFrame, users: int, best: ModelPackage) -> DataFrame:
    """Return every model's validation metrics, plus the best model's test ROC-AUC."""
    test_roc_auc = (
        f"if(is_best, double({literal(best.metrics['roc_auc'])}), NULL) AS test_roc_auc"
    )
    metrics = [*evaluation.LABEL_METRICS, "roc_auc", "pr_auc", "brier"]
    return leaderboard.selectExpr(
        "model_name", f"bigint({users}) AS users", *metrics, "is_best", test_roc_auc
    )


def _metric_table(spark: SparkSession, package: ModelPackage) -> DataFrame:
    rows = [(package.name, metric, value) for metric, value in package.metrics.items()]
    return create_literal_table(
        spark, rows, model_name="string", metric="string", value="double"
    ).coalesce(1)
