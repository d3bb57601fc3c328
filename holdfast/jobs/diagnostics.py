"""Diagnostics for validating the stored model before using it in retention campaigns."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models import shapley
from holdfast.models.base import Model
from holdfast.models.explanations import explain
from holdfast.models.importance import (
    compute_permutation_importance,
    rank_feature_importances,
)
from holdfast.models.package import read_stored_model
from holdfast.models.splits import SplitSizes, assign_splits
from holdfast.operators import evaluation, thresholds
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_features


def diagnose_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: SplitSizes = SplitSizes(),
) -> DataFrame:
    """Evaluate the stored model on the test split of the saved features. Use the same `sizes` as in training.

    Writes the ROC, precision-recall and calibration curves, the classification report, the optimal thresholds,
    per-user feature contributions (`test_contributions.parquet`) and their means (`shap_importance`). Returns
    `feature_diagnostics`: each feature's model importance and permutation importance (ROC-AUC loss).
    """
    model = read_stored_model(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    users = materialize(assign_splits(read_features(spark, data_dir), sizes))
    test = users.filter("split = 'test'")
    contributions = output.write_table(
        "test_contributions", explain(model, test, users.filter("split = 'train'"))
    )
    predictions = materialize(model.predict(test))
    reports = {
        "feature_diagnostics": lambda: _feature_diagnostics(model, test),
        "roc_curve": lambda: evaluation.compute_roc_curve(predictions),
        "pr_curve": lambda: evaluation.compute_precision_recall_curve(predictions),
        "calibration_curve": lambda: evaluation.compute_calibration_curve(predictions),
        "classification_report": lambda: evaluation.build_classification_report(
            predictions
        ),
        "optimal_threshold": lambda: thresholds.find_best_thresholds(predictions),
        "shap_importance": lambda: shapley.rank_mean_contributions(contributions),
    }
    return output.write_reports(reports)["feature_diagnostics"]


def _feature_diagnostics(model: Model, test: DataFrame) -> DataFrame:
    auc_losses = compute_permutation_importance(model, test).selectExpr(
        "feature", "importance_mean AS auc_loss_mean", "importance_std AS auc_loss_std"
    )
    return auc_losses.join(
        rank_feature_importances(test.sparkSession, model), "feature", "left"
    )
