"""Stratified splits, cross-validation folds and class weights for labelled users.

Users are ranked within their class by a seeded hash of their id, and the ranking is split at exact counts.
`randomSplit` and `sampleBy` would give inexact sizes that change with the partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, aliased_columns
from holdfast.operators.labels import CHURN_MEASURES
from holdfast.operators.ordering import with_random_rank
from holdfast.operators.skew import overall

SEED = 42


@dataclass(frozen=True)
class SplitSizes:
    """Fractions of users held out for validation and testing. The rest are used for training."""

    validation_share: float = 0.15
    test_share: float = 0.20

    def __post_init__(self):
        if (
            min(self.validation_share, self.test_share) < 0
            or self.validation_share + self.test_share >= 1
        ):
            raise ValueError(
                f"The shares must not be negative, and must leave users to train on: {self}"
            )


def assign_splits(
    table: DataFrame, sizes: SplitSizes = SplitSizes(), seed: int = SEED
) -> DataFrame:
    """Add a `split` column: 'test' and 'validation' for the given fractions of each class, and 'train' for the rest."""
    split_expr = f"""CASE
        WHEN rank <= rint(rank_total * {literal(sizes.test_share)}) THEN 'test'
        WHEN rank <= rint(rank_total * {literal(sizes.test_share + sizes.validation_share)}) THEN 'validation'
        ELSE 'train'
    END"""
    ranked_df = with_random_rank(table, ["churn"], ["user_id"], seed, "split")
    return ranked_df.select(*table.columns, *aliased_columns(split=split_expr))


def assign_folds(table: DataFrame, num_folds: int = 5, seed: int = SEED) -> DataFrame:
    """Add a zero-based `fold` column. Within a class, fold sizes differ by at most one."""
    ranked_df = with_random_rank(table, ["churn"], ["user_id"], seed, "fold")
    return ranked_df.select(
        *table.columns,
        *aliased_columns(fold=f"int((rank - 1) * {num_folds} DIV rank_total)"),
    )


def split_sizes(table: DataFrame) -> DataFrame:
    """Return the size and churn rate of each split."""
    return table.groupBy("split").agg(*aliased_columns(**CHURN_MEASURES))


def compute_class_weights(table: DataFrame) -> DataFrame:
    """Return each class's `users` count and the balanced `weight` that gives both classes the same total."""
    counts_df = table.groupBy("churn").agg(*aliased_columns(users="count(*)"))
    return counts_df.withColumn(
        "weight", overall(counts_df, "sum(users)") / (2 * counts_df["users"])
    )
