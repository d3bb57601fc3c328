"""Classification metrics computed from the confusion matrix counts `tp`, `fp`, `fn` and `tn`.

A zero denominator yields 0, so a model with no positive predictions scores 0 rather than null.
"""

from holdfast.functions.sql import ratio_or_zero

# Numerator and denominator of each metric.
METRIC_FRACTIONS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fn + fp"),
    "f2": ("5 * tp", "5 * tp + 4 * fn + fp"),
    "false_positive_rate": ("fp", "fp + tn"),
}


def metric(name: str) -> str:
    """Return the expression for a metric in `METRIC_FRACTIONS`, or for Youden's J if `name` is `youden`."""
    if name == "youden":
        return f"{metric('recall')} - {metric('false_positive_rate')}"
    return ratio_or_zero(*METRIC_FRACTIONS[name])


def metrics(*names: str) -> dict[str, str]:
    """Return the expressions for the given metrics, keyed by name."""
    return {name: metric(name) for name in names}


def exact_sort_key(name: str) -> str:
    """Build a decimal sort key that orders a single model's thresholds by the metric's exact value.

    With doubles, equal values of Youden's J can differ in the last bit and break ties incorrectly, so they
    are scaled to integers by their common denominator. Other metrics use 24 decimal places, enough to
    distinguish any two fractions with denominators up to 10^12.
    """
    if name == "youden":
        return "CAST(tp AS DECIMAL(16)) * greatest(fp + tn, 1) - CAST(fp AS DECIMAL(16)) * greatest(tp + fn, 1)"
    numerator, denominator = METRIC_FRACTIONS[name]
    return f"CAST({numerator} AS DECIMAL(14)) / CAST(greatest({denominator}, 1) AS DECIMAL(23))"
