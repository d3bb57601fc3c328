"""Reports that split the saved feature table and train, score and explain individual models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import flag, literal, aliased_columns
from holdfast.models import importance, shapley, splits, training
from holdfast.models.base import Learner
from holdfast.models.baselines import StratifiedLearner
from holdfast.models.ensembles import BoostingLearner, ForestLearner
from holdfast.models.linear import INTERCEPT, LogisticLearner
from holdfast.models.package import read_stored_model, read_stored_trees
from holdfast.operators.features import align_to_features, feature_names
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_features


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign each user to a fold, stratified by churn label."""
    return splits.assign_folds(
        read_features(spark, data_dir).select("user_id", "churn"), folds
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training weights that make churned and retained users count the same."""
    return splits.compute_class_weights(read_features(spark, data_dir))


def baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn for each user with the majority-class and stratified random baselines."""
    features_df = read_features(spark, data_dir)
    baseline = StratifiedLearner().fit(features_df)
    return features_df.select(
        "user_id",
        *aliased_columns(
            actual="churn",
            prior=literal(baseline.chance),
            majority_prediction=baseline.majority().toss(),
            stratified_prediction=baseline.toss(),
        ),
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all users and return its scaling parameters, coefficients and importances."""
    features_df = read_features(spark, data_dir)
    coefficients_df = (
        LogisticLearner().fit(features_df, feature_names(features_df)).to_table(spark)
    )

    def null_if_intercept(expr: str) -> str:
        return f"if(feature = '{INTERCEPT}', NULL, {expr})"

    return coefficients_df.select(
        "feature",
        *aliased_columns(
            center=null_if_intercept("center"),
            spread=null_if_intercept("spread"),
            coefficient="weight",
            importance=null_if_intercept("abs(weight)"),
        ),
    )


def _fit_and_predict(features_df: DataFrame, learner: Learner) -> DataFrame:
    users = materialize(splits.assign_splits(features_df))
    return learner.fit(
        users.filter("split = 'train'"), feature_names(features_df)
    ).predict(users, "split")


def random_forest(
    spark: SparkSession, data_dir: str, learner: ForestLearner = ForestLearner()
) -> DataFrame:
    """Fit a random forest on the training split and return every user's split and score."""
    return _fit_and_predict(read_features(spark, data_dir), learner)


def gradient_boosting(
    spark: SparkSession, data_dir: str, learner: BoostingLearner = BoostingLearner()
) -> DataFrame:
    """Fit boosted trees on the training split and return every user's split and score."""
    return _fit_and_predict(read_features(spark, data_dir), learner)


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    classifiers: Mapping[str, Learner] = training.CLASSIFIERS,
    folds: int = 5,
) -> DataFrame:
    """Compute each classifier's ROC-AUC and its variability across stratified folds."""
    features_df = read_features(spark, data_dir)
    return training.cross_validate(
        features_df, feature_names(features_df), classifiers, folds
    )


def model_importance(
    spark: SparkSession, data_dir: str, learner: ForestLearner = ForestLearner()
) -> DataFrame:
    """Fit a random forest on all users and rank the features by impurity decrease."""
    features_df = read_features(spark, data_dir)
    ranked_df = importance.rank_feature_importances(
        spark, learner.fit(features_df, feature_names(features_df))
    )
    return ranked_df.selectExpr("*", "importance_rank <= 20 AS is_top_20")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the saved features to the stored model's feature order, filling missing and non-finite values with 0."""
    return align_to_features(
        read_features(spark, data_dir), read_stored_model(spark, data_dir).features
    ).drop("churn")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the stored model's ROC-AUC when each feature is permuted."""
    return importance.compute_permutation_importance(
        read_stored_model(spark, data_dir), read_features(spark, data_dir)
    )


def tree_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user with the stored boosted trees."""
    scored_df = read_stored_trees(spark, data_dir).score(read_features(spark, data_dir))
    return scored_df.select(
        "user_id",
        "margin",
        "probability",
        *aliased_columns(predicted=flag("margin > 0")),
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP values per user and feature for the stored boosted trees."""
    trees = read_stored_trees(spark, data_dir).trees
    return shapley.compute_shapley_values(trees, read_features(spark, data_dir)).drop(
        "margin"
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by SHAP importance for the stored boosted trees."""
    return shapley.rank_mean_contributions(shap_values(spark, data_dir))


def explain_trained_model(
    spark: SparkSession, data_dir: str, learner: BoostingLearner = BoostingLearner()
) -> DataFrame:
    """Fit boosted trees on all users and decompose each user's log-odds into per-feature SHAP values."""
    features_df = read_features(spark, data_dir)
    model = learner.fit(features_df, feature_names(features_df))
    shap_df = shapley.compute_shapley_values(
        model.as_trees(spark), features_df, model.features
    )
    return shap_df.drop("feature_value").withColumnRenamed("margin", "log_odds")
