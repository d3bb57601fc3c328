"""Robust and standard feature scaling."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.sql import (
    array,
    finite_or_null,
    without_whole_stage_codegen,
    literal,
    aliased_columns,
    column_map,
    quote_identifier,
)
from holdfast.operators.distributions import QUARTILES, compute_quantiles, value_counts
from holdfast.operators.features import find_sparse_one_hot_features


@dataclass(frozen=True)
class Scaler:
    """Scales each feature as `(value - center) / spread`. Fitting ignores missing and infinite values."""

    centers: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fit_robust(cls, table: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit using the exact median and interquartile range, which are robust to long-tailed amounts."""
        columns, one_hot_counts, num_rows = _count_one_hot_features(table, features)
        quartiles = (
            compute_quantiles(value_counts(table, columns), QUARTILES).collect()
            if columns
            else []
        )
        # A sorted one-hot feature is zeros followed by ones; quantiles interpolate between the last 0 and the first 1.
        quartiles += [
            (
                name,
                *(
                    float(min(1, max(0, count - (1 - quantile) * (num_rows - 1))))
                    for quantile in QUARTILES.values()
                ),
            )
            for name, count in one_hot_counts.items()
        ]
        return cls._of(
            features, {name: (median, q3 - q1) for name, q1, median, q3 in quartiles}
        )

    @classmethod
    def fit_standard(cls, table: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit using the mean and population standard deviation."""
        columns, one_hot_counts, num_rows = _count_one_hot_features(table, features)
        values_expr = array(finite_or_null(quote_identifier(name)) for name in columns)
        exploded_df = table.selectExpr(
            f"posexplode({values_expr}) AS (place, value)"
        ).filter("value IS NOT NULL")
        # Detect constant features by min = max, since rounding error can give them a small nonzero variance.
        moments = aliased_columns(
            center="if(min(value) = max(value), min(value), avg(value))",
            spread="if(min(value) = max(value), 0D, stddev_pop(value))",
        )
        stats_rows = exploded_df.groupBy("place").agg(*moments).collect()
        dense_stats = {
            columns[row.place]: (row.center, row.spread) for row in stats_rows
        }
        sparse_stats = {
            name: (count / num_rows, math.sqrt(count * (num_rows - count)) / num_rows)
            for name, count in one_hot_counts.items()
        }
        return cls._of(features, dense_stats | sparse_stats)

    @classmethod
    def _of(
        cls, features: Sequence[str], stats: dict[str, tuple[float, float]]
    ) -> "Scaler":
        """Build a scaler from `stats`. Zero-spread features are only centered; those with no values are not scaled."""
        params = {name: stats.get(name, (0.0, 1.0)) for name in features}
        return cls(
            centers={name: center for name, (center, _) in params.items()},
            spreads={name: spread or 1.0 for name, (_, spread) in params.items()},
        )

    def scaled(self, feature: str, value_expr: str) -> str:
        """Return a SQL expression that scales `value_expr` with the feature's center and spread."""
        return f"({value_expr} - {literal(self.centers[feature])}) / {literal(self.spreads[feature])}"

    def transform(self, table: DataFrame) -> DataFrame:
        """Replace the fitted feature columns with their scaled values. Missing and infinite values become null."""
        scaled_exprs = {
            name: self.scaled(name, finite_or_null(quote_identifier(name)))
            for name in self.centers
        }
        return table.withColumns(
            column_map(
                {
                    name: without_whole_stage_codegen(expr)
                    for name, expr in scaled_exprs.items()
                }
            )
        )


def _count_one_hot_features(
    table: DataFrame, features: Sequence[str]
) -> tuple[list[str], dict[str, int], int]:
    """Return the dense columns, the count of ones per sparse feature, and the row count (0 if none is sparse)."""
    group_by_feature = find_sparse_one_hot_features(table, features)
    dense_columns = [name for name in features if name not in group_by_feature]
    if not group_by_feature:
        return dense_columns, {}, 0
    names_expr = array(
        f"{quote_identifier(group)}.feature"
        for group in dict.fromkeys(group_by_feature.values())
    )
    active_features_df = table.selectExpr(f"explode({names_expr}) AS name")
    return (
        dense_columns,
        dict(active_features_df.dropna().groupBy("name").count().collect()),
        table.count(),
    )
