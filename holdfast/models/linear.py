"""Logistic regression, persisted as a coefficient table and scored with a column expression."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import (
    balanced_sum,
    without_whole_stage_codegen,
    literal,
    aliased_columns,
    sigmoid,
)
from holdfast.models.base import Model
from holdfast.models.newton import fit_logistic
from holdfast.models.scaling import Scaler
from holdfast.models.vectors import TrainingSet, VectorLearner
from holdfast.operators.features import (
    align_to_features,
    find_sparse_one_hot_features,
    look_up_one_hot_values,
    model_input_exprs,
)
from holdfast.sources.constants import create_literal_table

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel(Model):
    """Models the log-odds of churn as the `intercept` plus a weighted sum of the scaled features."""

    scaler: Scaler
    weights: dict[str, float]
    intercept: float

    @property
    def features(self) -> list[str]:
        """The feature names, in order."""
        return list(self.weights)

    def terms(
        self, df: DataFrame, features: Sequence[str] | None = None
    ) -> dict[str, str]:
        """Return the SQL expression for each feature's contribution to the log-odds. Defaults to all features."""
        input_exprs = model_input_exprs(
            df, self.features if features is None else features
        )
        return {
            name: f"{literal(self.weights[name])} * {self.scaler.scaled(name, expr)}"
            for name, expr in input_exprs.items()
        }

    def score(self, df: DataFrame) -> DataFrame:
        # Treat sparse one-hot features as 0 and add slopes only for the active ones, so cost is independent of cardinality.
        slopes = {
            name: self.weights[name] / self.scaler.spreads[name]
            for name in find_sparse_one_hot_features(df, self.features)
        }
        adjusted_intercept = self.intercept - math.fsum(
            slope * self.scaler.centers[name] for name, slope in slopes.items()
        )
        terms = [
            literal(adjusted_intercept),
            *self.terms(
                df, [name for name in self.features if name not in slopes]
            ).values(),
        ]
        if slopes:
            df = look_up_one_hot_values(df, slopes, "_slopes", "double")
            terms.append("aggregate(_slopes, 0D, (sum, slope) -> sum + slope)")
        score_columns = aliased_columns(
            margin=without_whole_stage_codegen(balanced_sum(terms)),
            probability=sigmoid("margin"),
        )
        return df.select("*", *score_columns).drop("_slopes")

    def importances(self) -> dict[str, float]:
        return {name: abs(weight) for name, weight in self.weights.items()}

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term: the intercept first, then each feature with its center, spread and weight."""
        terms = [(INTERCEPT, 0, 0.0, 1.0, self.intercept)] + [
            (
                name,
                feature_no,
                self.scaler.centers[name],
                self.scaler.spreads[name],
                weight,
            )
            for feature_no, (name, weight) in enumerate(self.weights.items(), start=1)
        ]
        return create_literal_table(
            spark,
            terms,
            feature="string",
            feature_no="int",
            center="double",
            spread="double",
            weight="double",
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "LinearModel":
        """Build a model from a coefficient table with one row per term, as produced by `to_table`."""
        terms = {
            row.feature: row
            for row in sorted(
                df.collect(), key=lambda row: (row.feature_no, row.feature)
            )
        }
        intercept = terms.pop(INTERCEPT).weight
        centers, spreads, weights = (
            {name: row[field] for name, row in terms.items()}
            for field in ("center", "spread", "weight")
        )
        return cls(Scaler(centers, spreads), weights, intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls.from_table(spark.read.parquet(path))


@dataclass(frozen=True)
class LogisticLearner(VectorLearner):
    """Trains L2-regularized logistic regression on scaled features.

    Minimizes `c` times the class-balanced log loss plus half the sum of the squared weights.
    """

    fit_scaler: Callable[[DataFrame, Sequence[str]], Scaler] = Scaler.fit_robust
    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-9

    def fit_on(self, training_set: TrainingSet) -> LinearModel:
        """Fit the scaler and the weights. Raises `NotConvergedError` if the solver does not converge."""
        features = training_set.layout.features
        scaler = self.fit_scaler(
            align_to_features(training_set.table, features), features
        )
        centers = np.array([scaler.centers[name] for name in features])
        spreads = np.array([scaler.spreads[name] for name in features])
        intercept, weights = fit_logistic(
            training_set, centers, spreads, self.c, self.max_iterations, self.tolerance
        )
        return LinearModel(
            scaler, dict(zip(features, weights.tolist(), strict=True)), intercept
        )
