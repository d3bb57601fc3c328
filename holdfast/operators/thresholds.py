"""Decision threshold tuning for churn predictions. Candidate thresholds are integer percentages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.metrics import exact_sort_key, metric, metrics
from holdfast.functions.sql import array, flag, literal, aliased_columns, struct
from holdfast.operators.ordering import partition_by_clause

SWEEP_GRID = range(10, 90, 5)
SEARCH_GRID = range(10, 90)
DEFAULT_THRESHOLD_PCT = 50
TUNABLE_METRICS = ("f1", "f2", "youden")


def compute_confusion_by_threshold(
    predictions: DataFrame, grid: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts per threshold, treating probability >= `threshold_pct` / 100 as positive.

    Rows are pre-aggregated by the highest percentage they reach, so only those counts are exploded over the grid.
    """
    # Comparing with the nearest threshold is exact, whereas floor(probability * 100) can land one bucket too low.
    nearest_pct = "int(rint(probability * 100))"
    bucket_pct = f"{nearest_pct} - {flag(f'probability < {nearest_pct} / 100')}"
    counts = predictions.groupBy(
        *group_cols, "actual", *aliased_columns(reached=bucket_pct)
    ).count()
    confusion_cells = {"tp": (1, ">="), "fp": (0, ">="), "fn": (1, "<"), "tn": (0, "<")}
    agg_exprs = {
        name: f"sum(if(actual = {actual} AND reached {comparison} threshold_pct, count, 0))"
        for name, (actual, comparison) in confusion_cells.items()
    }
    candidates = counts.selectExpr(
        "*", f"explode({array(map(literal, grid))}) AS threshold_pct"
    )
    return candidates.groupBy(*group_cols, "threshold_pct").agg(
        *aliased_columns(**agg_exprs)
    )


def sweep(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    grid: Sequence[int] = SWEEP_GRID,
) -> DataFrame:
    """Compute precision, recall, F1 and F2 per threshold, flagging the lowest thresholds that maximise F1 and F2."""

    def is_best_expr(name: str) -> str:
        return f"row_number() OVER ({partition_by_clause(group_cols)} ORDER BY {exact_sort_key(name)} DESC, threshold_pct) = 1"

    best_flags = {f"is_best_{name}": is_best_expr(name) for name in ("f1", "f2")}
    return compute_confusion_by_threshold(predictions, grid, group_cols).select(
        *group_cols,
        "threshold_pct",
        "tp",
        "fp",
        "fn",
        *aliased_columns(**metrics("precision", "recall", "f1", "f2"), **best_flags),
    )


def find_best_thresholds(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    targets: Sequence[str] = TUNABLE_METRICS,
) -> DataFrame:
    """Return the best `threshold`, with its `score`, `tp` and `fp`, for each `metric` in `targets`.

    Ties resolve to the lowest threshold. Falls back to the default of 0.5 if no threshold scores above 0.
    """
    if unknown_metrics := [name for name in targets if name not in TUNABLE_METRICS]:
        raise ValueError(
            f"Unknown metric {unknown_metrics[0]!r}; choose from {', '.join(TUNABLE_METRICS)}"
        )

    def best_threshold_expr(name: str) -> str:
        def candidate_expr(score: str) -> str:
            return struct(
                metric=literal(name),
                threshold="threshold_pct / 100",
                score=score,
                tp="tp",
                fp="fp",
            )

        sort_key = f"if({exact_sort_key(name)} > 0, struct({exact_sort_key(name)}, -threshold_pct), NULL)"
        default = f"max(if(threshold_pct = {DEFAULT_THRESHOLD_PCT}, {candidate_expr('0D')}, NULL))"
        return (
            f"coalesce(max_by({candidate_expr(metric(name))}, {sort_key}), {default})"
        )

    confusion_counts = compute_confusion_by_threshold(
        predictions, SEARCH_GRID, group_cols
    )
    return (
        confusion_counts.groupBy(*group_cols)
        .agg(*aliased_columns(choices=array(map(best_threshold_expr, targets))))
        .selectExpr(*group_cols, "inline(choices)")
    )
