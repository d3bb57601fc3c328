"""Tree ensembles represented as a node table, a portable format for storing and explaining them."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import (
    balanced_sum,
    without_whole_stage_codegen,
    literal,
    aliased_columns,
    sigmoid,
)
from holdfast.models.base import Model
from holdfast.operators.features import model_input_exprs
from holdfast.sources.constants import create_literal_table


class Node(NamedTuple):
    """A tree node. Rows go left if `feature` <= `threshold`. `cover` counts the training rows that reached it."""

    node_id: int
    tree_id: int
    is_leaf: bool
    feature: str
    threshold: float
    left_id: int
    right_id: int
    cover: int
    leaf_value: float


_SPARK_TYPES = {int: "bigint", bool: "boolean", str: "string", float: "double"}
NODE_COLUMNS = {
    name: _SPARK_TYPES[python_type]
    for name, python_type in Node.__annotations__.items()
}


@dataclass(frozen=True)
class Trees:
    """An ensemble of binary trees whose output is the sum of the leaf values that a row reaches."""

    nodes: dict[int, Node]

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> "Trees":
        """Collect a node table to the driver. Its size depends on tree count and depth, not on data volume."""
        return cls(
            {
                row.node_id: Node(*row)
                for row in nodes_df.select(*Node._fields).collect()
            }
        )

    @cached_property
    def roots(self) -> list[Node]:
        """The root nodes, ordered by `tree_id`."""
        internal_nodes = [node for node in self.nodes.values() if not node.is_leaf]
        child_ids = {node.left_id for node in internal_nodes} | {
            node.right_id for node in internal_nodes
        }
        return sorted(
            (node for node in self.nodes.values() if node.node_id not in child_ids),
            key=lambda n: n.tree_id,
        )

    @cached_property
    def tested_features(self) -> list[str]:
        """The sorted names of the features used in at least one split."""
        return sorted(
            {node.feature for node in self.nodes.values() if not node.is_leaf}
        )


class TreeModel(Model):
    """Base class for tree-based models, which can be explained with Shapley values."""

    @abstractmethod
    def as_trees(self, spark: SparkSession) -> Trees:
        """Return trees whose outputs sum to the model's margin."""


@dataclass(frozen=True)
class StoredTrees(TreeModel):
    """A stored ensemble whose tree outputs sum to the log-odds of churn. It is scored as a column expression."""

    trees: Trees

    @property
    def features(self) -> Sequence[str]:
        """The features that the trees split on."""
        return self.trees.tested_features

    def score(self, table: DataFrame) -> DataFrame:
        input_exprs = {
            f"_input_{i}": expr
            for i, expr in enumerate(model_input_exprs(table, self.features).values())
        }
        input_columns = dict(zip(self.features, input_exprs, strict=True))

        def to_sql(node: Node) -> str:
            if node.is_leaf:
                return literal(node.leaf_value)
            left = self.trees.nodes[node.left_id]
            right = self.trees.nodes[node.right_id]
            return f"if({input_columns[node.feature]} <= {literal(node.threshold)}, {to_sql(left)}, {to_sql(right)})"

        margin_expr = without_whole_stage_codegen(
            balanced_sum(["0D", *map(to_sql, self.trees.roots)])
        )
        margin_df = table.select("*", *aliased_columns(**input_exprs)).select(
            "*", *aliased_columns(margin=margin_expr)
        )
        return margin_df.select(
            "*", *aliased_columns(probability=sigmoid("margin"))
        ).drop(*input_exprs)

    def as_trees(self, spark: SparkSession) -> Trees:
        return self.trees

    def save(self, spark: SparkSession, path: str) -> None:
        create_literal_table(spark, self.trees.nodes.values(), **NODE_COLUMNS).coalesce(
            1
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredTrees":
        return cls(Trees.from_table(spark.read.parquet(path)))
