"""Evaluation reports for the churn models in the score table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.economics import Economics
from holdfast.operators import campaigns, distributions, evaluation, thresholds
from holdfast.sources.tables import MODEL_GROUP_KEYS, read_predictions, read_scores


def model_metrics(
    spark: SparkSession,
    data_dir: str,
    campaign: str = "bonus",
    economics: Economics = Economics(),
) -> DataFrame:
    """Compute each model's confusion counts, classification metrics and retention campaign ROI."""
    return campaigns.compute_model_metrics(
        read_predictions(spark, data_dir), MODEL_GROUP_KEYS, campaign, economics
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by ROC-AUC and flag the best non-baseline model."""
    return evaluation.build_leaderboard(
        evaluation.roc_auc(read_predictions(spark, data_dir), MODEL_GROUP_KEYS)
    )


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC (within 0.002) and average precision (within 0.01) without sorting scores."""
    return evaluation.approximate_auc_metrics(
        read_predictions(spark, data_dir), "model_name"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve."""
    return evaluation.compute_roc_curve(
        read_predictions(spark, data_dir), MODEL_GROUP_KEYS
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve, with the no-skill baseline."""
    return evaluation.compute_precision_recall_curve(
        read_predictions(spark, data_dir), MODEL_GROUP_KEYS
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed churn rates across ten bins."""
    return evaluation.compute_calibration_curve(
        read_predictions(spark, data_dir), MODEL_GROUP_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with macro and weighted averages."""
    return evaluation.build_classification_report(
        read_predictions(spark, data_dir), MODEL_GROUP_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and F2 at thresholds from 10% to 85% in steps of 5%."""
    return thresholds.sweep(read_predictions(spark, data_dir), MODEL_GROUP_KEYS)


def optimal_threshold(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = thresholds.TUNABLE_METRICS,
) -> DataFrame:
    """Find each model's best decision threshold for each of `metrics` (F1, F2 and Youden's J by default)."""
    return thresholds.find_best_thresholds(
        read_predictions(spark, data_dir), MODEL_GROUP_KEYS, metrics
    ).drop("tp", "fp")


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each model's churn probabilities."""
    return distributions.compute_histogram(
        read_scores(spark, data_dir), "probability", 50, {"users": "1"}, "model_name"
    )
