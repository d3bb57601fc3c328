"""Base interfaces for churn models and their learners."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import DECISION_THRESHOLD
from holdfast.functions.sql import flag, literal, aliased_columns


class Model(ABC):
    """A fitted churn model. `features` are resolved by column name; missing and non-finite values are treated as 0."""

    features: Sequence[str]

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `margin` columns. The margin rises with probability but does not saturate at 0 or 1."""

    def importances(self) -> dict[str, float]:
        """Return the model's built-in feature importances, or an empty dict if it has none."""
        return {}

    def predict(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return `(user_id, *extra_cols, actual, predicted, probability)`. `actual` is null for unlabelled data."""
        label_cols = aliased_columns(
            actual="churn" if "churn" in df.columns else "int(NULL)",
            predicted=flag(f"probability > {literal(DECISION_THRESHOLD)}"),
        )
        return self.score(df).select("user_id", *extra_cols, *label_cols, "probability")

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new path."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load a model written by `save`."""


class Learner(Protocol):
    """A training algorithm and its hyperparameters."""

    def fit(self, train_df: DataFrame, features: Sequence[str]) -> Model:
        """Fit a model on a DataFrame with a unique `user_id`, the `churn` label and the numeric `features`."""
