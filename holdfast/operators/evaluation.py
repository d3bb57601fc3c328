"""Evaluation metrics for churn predictions.

The input must have the 0/1 columns `actual` and `predicted` and a `probability` column, all non-null. Results
are grouped by the `by` columns, such as the model name; leave `by` empty for a single model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from holdfast.functions.metrics import metric, metrics
from holdfast.functions.sql import flag, aliased_columns, ratio_or_zero
from holdfast.operators.ordering import with_running_totals, with_window_running_totals
from holdfast.sources.scratch import materialize

CONFUSION_MEASURES = {
    "tn": "count_if(actual = 0 AND predicted = 0)",
    "fp": "count_if(actual = 0 AND predicted = 1)",
    "fn": "count_if(actual = 1 AND predicted = 0)",
    "tp": "count_if(actual = 1 AND predicted = 1)",
}
LABEL_METRICS = ("accuracy", "precision", "recall", "f1", "f2")

# Small enough for each task to aggregate all bins in memory, which keeps the shuffle small.
MAX_BINS = 16_384

_CLASS_COUNTS = {
    "positives": "count_if(actual = 1)",
    "negatives": "count_if(actual = 0)",
}
_RUNNING_COUNTS = {"caught": "positives", "alarms": "negatives"}

# Both AUCs are exact sums over the distinct scores. For each negative, higher-scoring positives count fully
# and tied positives count half. By contrast, MLlib's evaluator bins the scores and interpolates precision.
_PAIR_COUNT = "double(sum(positives)) * sum(negatives)"
_ROC_AUC = f"try_divide(sum(negatives * (caught - positives / 2)), {_PAIR_COUNT})"
_PR_AUC = ratio_or_zero(
    "sum(positives * (caught / (caught + alarms)))", "sum(positives)"
)


def compute_confusion_counts(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count `tn`, `fp`, `fn` and `tp`, with churn as the positive class."""
    return predictions.groupBy(*by).agg(*aliased_columns(**CONFUSION_MEASURES))


def _compute_cumulative_score_counts(
    predictions: DataFrame,
    by: Sequence[str],
    score: str = "probability",
    **extra_measures: str,
) -> DataFrame:
    """Compute cumulative true positives (`caught`) and false positives (`alarms`) per distinct score, descending."""
    score_counts = predictions.groupBy(*by, score).agg(
        *aliased_columns(**_CLASS_COUNTS, **extra_measures)
    )
    return with_running_totals(
        score_counts, by, [desc(score)], {"point_no": "1", **_RUNNING_COUNTS}
    )


def roc_auc(
    predictions: DataFrame, by: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute the `users` count and exact `roc_auc` for any score column. The AUC is null if a class is absent."""
    cumulative = _compute_cumulative_score_counts(predictions, by, score)
    return cumulative.groupBy(*by).agg(
        *aliased_columns(users="sum(positives + negatives)", roc_auc=_ROC_AUC)
    )


def compute_classification_metrics(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion counts, `LABEL_METRICS`, ROC-AUC, PR-AUC and Brier score in one scan."""
    squared_error = (
        "positives * pow(1 - probability, 2) + negatives * pow(probability, 2)"
    )
    aggregated = (
        _compute_cumulative_score_counts(predictions, by, **CONFUSION_MEASURES)
        .groupBy(*by)
        .agg(
            *aliased_columns(
                **{name: f"sum({name})" for name in CONFUSION_MEASURES},
                roc_auc=_ROC_AUC,
                pr_auc=_PR_AUC,
                brier=f"sum({squared_error}) / sum(positives + negatives)",
            )
        )
    )
    return aggregated.select(
        *by,
        *CONFUSION_MEASURES,
        *aliased_columns(**metrics(*LABEL_METRICS)),
        "roc_auc",
        "pr_auc",
        "brier",
    )


def _compute_curve_points(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the counts at every threshold, plus an origin (point 0) with no predicted positives."""
    cumulative = _compute_cumulative_score_counts(predictions, by)
    points = cumulative.selectExpr(
        "*", "explode(if(point_no = 1, array(true, false), array(false))) AS is_origin"
    )
    return points.select(
        *by,
        *aliased_columns(
            point_no="if(is_origin, 0, point_no)",
            threshold="if(is_origin, NULL, probability)",
            tp="if(is_origin, 0, caught)",
            fp="if(is_origin, 0, alarms)",
            positives="caught_total",
            negatives="alarms_total",
        ),
    )


def compute_roc_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every point of the ROC curve, including collinear points."""
    rates = aliased_columns(
        tpr="try_divide(tp, positives)", fpr="try_divide(fp, negatives)"
    )
    return _compute_curve_points(predictions, by).select(
        *by, "point_no", "threshold", "tp", "fp", *rates
    )


def compute_precision_recall_curve(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return every point of the precision-recall curve, with prevalence as the random-classifier baseline."""
    rates = aliased_columns(
        precision="if(point_no = 0, 1D, tp / (tp + fp))",
        recall="if(point_no = 0, 0D, try_divide(tp, positives))",
        prevalence="positives / (positives + negatives)",
    )
    return _compute_curve_points(predictions, by).select(
        *by, "point_no", "threshold", *rates
    )


def compute_calibration_curve(
    predictions: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compare mean predicted probability with the observed churn rate in equal-width, right-inclusive bins."""
    # Comparing with the nearest edge is exact, whereas ceil(probability * bins) can round across it.
    nearest_edge = f"int(rint(probability * {bins}))"
    bin_no = f"greatest(1, {nearest_edge} + {flag(f'probability > {nearest_edge} / {bins}')})"
    return predictions.groupBy(*by, *aliased_columns(bin_no=bin_no)).agg(
        *aliased_columns(
            users="count(*)",
            mean_probability="avg(probability)",
            positive_share="avg(actual)",
        )
    )


def build_classification_report(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages."""
    metric_exprs = metrics("precision", "recall", "f1")
    class_counts_expr = "stack(2, 'churned', tp, fp, fn, tn, 'retained', tn, fn, fp, tp) AS (class, tp, fp, fn, tn)"
    class_metrics = (
        compute_confusion_counts(predictions, by)
        .selectExpr(*by, class_counts_expr)
        .select(
            *by,
            "class",
            *aliased_columns(
                **metric_exprs, support="tp + fn", accuracy=metric("accuracy")
            ),
        )
    )
    # Every row of the report is a weighted mean over one or both classes.
    weights_expr = "stack(3, class, 1L, 'macro_avg', 1L, 'weighted_avg', support) AS (row_name, weight)"
    weighted_means = {
        name: f"sum(weight * {name}) / sum(weight)" for name in metric_exprs
    }
    return (
        class_metrics.selectExpr("*", weights_expr)
        .groupBy(*by, "row_name")
        .agg(
            *aliased_columns(
                **weighted_means, support="sum(support)", accuracy="max(accuracy)"
            )
        )
    )


def build_leaderboard(
    results: DataFrame, score: str = "roc_auc", tie_break: str = "model_name"
) -> DataFrame:
    """Add `auc_rank`, `is_baseline` and `is_best` to a table with one row per `model_name`.

    The best model is the highest-ranked non-baseline model with a score above 0, if any.
    """
    ranked = results.select(
        "*",
        *aliased_columns(
            auc_rank=f"row_number() OVER (ORDER BY {score} DESC NULLS LAST, {tie_break})",
            is_baseline="startswith(model_name, 'baseline')",
        ),
    )
    best_rank = f"min(if(NOT is_baseline AND {score} > 0, auc_rank, NULL)) OVER ()"
    return ranked.select("*", *aliased_columns(is_best=f"auc_rank <=> {best_rank}"))


def approximate_auc_metrics(
    predictions: DataFrame,
    by: str,
    bins: int = MAX_BINS,
    roc_tolerance: float = 0.002,
    pr_tolerance: float = 0.01,
    score: str = "probability",
) -> DataFrame:
    """Estimate ROC-AUC and average precision from binned probabilities, guaranteed to be within the tolerances.

    Only the order within each bin is unknown, which bounds the error. If a model's scores fall into so few bins
    that the bound exceeds a tolerance, it is evaluated exactly instead. `score` must increase with the probability.
    """
    binned = predictions.groupBy(
        by, *aliased_columns(bin_no=f"int(probability * {bins})")
    ).agg(*aliased_columns(**_CLASS_COUNTS, is_mixed=f"min({score}) < max({score})"))
    # In a bin with several distinct scores, the precision at each positive is bounded by `worst` and `best`.
    cumulative = with_window_running_totals(
        binned, [by], [desc("bin_no")], _RUNNING_COUNTS
    ).select(
        "*",
        *aliased_columns(
            fewest_caught="if(is_mixed, caught - positives + 1, caught)",
            fewest_alarms="if(is_mixed, alarms - negatives, alarms)",
            worst="fewest_caught / (fewest_caught + alarms)",
            best=ratio_or_zero("caught", "caught + fewest_alarms"),
        ),
    )
    class_totals = {name: f"sum({name})" for name in _CLASS_COUNTS}
    roc_bound = ratio_or_zero(
        "sum(if(is_mixed, positives / 2 * negatives, 0))", _PAIR_COUNT
    )
    pr_bound = ratio_or_zero("sum(positives * (best - worst) / 2)", "sum(positives)")
    estimates = materialize(
        cumulative.groupBy(by).agg(
            *aliased_columns(
                **class_totals,
                roc_auc=_ROC_AUC,
                pr_auc=ratio_or_zero(
                    "sum(positives * (best + worst) / 2)", "sum(positives)"
                ),
                is_close=f"{roc_bound} <= {roc_tolerance} AND {pr_bound} <= {pr_tolerance}",
            )
        )
    )
    within_tolerance = estimates.filter("is_close").drop("is_close")
    fallback_keys = [row[by] for row in estimates.filter("NOT is_close").collect()]
    if not fallback_keys:
        return within_tolerance
    exact_counts = _compute_cumulative_score_counts(
        predictions.filter(col(by).isin(fallback_keys)), [by], score
    )
    return within_tolerance.unionByName(
        exact_counts.groupBy(by).agg(
            *aliased_columns(**class_totals, roc_auc=_ROC_AUC, pr_auc=_PR_AUC)
        )
    )
