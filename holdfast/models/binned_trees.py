"""Decision trees grown level-wise on binned features, and the ensemble models built from them."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from holdfast.functions.sql import aliased_columns, sigmoid
from holdfast.models.bins import (
    BINS,
    FeatureBundles,
    bin_counts,
    bundles_of,
    generator,
    take_unchecked,
    to_bins,
)
from holdfast.models.trees import Node, TreeModel, Trees
from holdfast.models.vectors import VectorLayout
from holdfast.shipping import ship_library
from holdfast.sources import files

# Differences between means below this tolerance are floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-13
# Up to this depth, evaluating every node's split for all rows is faster than looking up each row's own split.
# When only a sample of the rows is needed, the cutoff is one level shallower.
_SWEPT_DEPTH = 5


class BinnedTree(NamedTuple):
    """A decision tree stored as node arrays in level order. The last `open_nodes`, at `depth`, can still be split.

    A row goes to node `left` if its bin for `feature` is at most `cut`, and to `left + 1` otherwise.
    Leaves point to themselves. `gain` is the split's reduction in weighted squared error.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    depth: int
    open_nodes: int

    @classmethod
    def root(cls) -> "BinnedTree":
        """Create an untrained tree with only a root node."""
        return cls(
            *(np.array([initial]) for initial in (0, BINS, 0, 0.0, 0, 0.0)),
            depth=0,
            open_nodes=1,
        )

    def sweep(
        self, bundles: FeatureBundles, codes: np.ndarray, levels: int, node: int = 0
    ) -> np.ndarray | np.uint8:
        """Return the node each row in `codes[bundle, row]` reaches `levels` below `node`, or a scalar for a leaf."""
        left = self.left.item(node)
        if left == node or not levels:
            return np.uint8(node)
        left_nodes, right_nodes = (
            self.sweep(bundles, codes, levels - 1, child) for child in (left, left + 1)
        )
        nodes = bundles.exceeds(
            codes, self.feature.item(node), self.cut.item(node)
        ).view(np.uint8)
        nodes *= left_nodes ^ right_nodes
        nodes ^= left_nodes
        return nodes

    def reach(
        self,
        bundles: FeatureBundles,
        codes: np.ndarray,
        row_indices: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the leaf index for each of the `row_indices` in `codes[bundle, row]` (all rows by default)."""
        if not self.left[0]:
            return np.zeros(
                codes.shape[1] if row_indices is None else len(row_indices), np.intp
            )
        sweep_depth = _SWEPT_DEPTH if row_indices is None else _SWEPT_DEPTH - 1
        nodes = self.sweep(bundles, codes, sweep_depth)
        nodes = (
            nodes if row_indices is None else take_unchecked(nodes, row_indices)
        ).astype(np.intp)
        if self.depth <= sweep_depth:
            return nodes
        row_indices = np.arange(len(nodes)) if row_indices is None else row_indices
        child_lookup = self.left[:, None] + (
            bundles.bin_of[self.feature] > self.cut.astype(np.uint8)[:, None]
        )
        bundle_offsets = bundles.bundle_of[self.feature] * codes.shape[1]
        for _ in range(sweep_depth, self.depth):
            flat_indices = take_unchecked(bundle_offsets, nodes)
            flat_indices += row_indices
            nodes *= bundles.width
            nodes += take_unchecked(codes, flat_indices)
            nodes = take_unchecked(child_lookup, nodes)
        return nodes

    def candidates(
        self, num_features: int, num_candidates: int, seed: int, tree_id: int
    ) -> np.ndarray:
        """Sample candidate split features for each open node without replacement, as `[open node, candidate]`."""
        random_keys = generator(seed, tree_id, self.depth).random(
            (self.open_nodes, num_features)
        )
        return np.sort(random_keys.argsort(axis=1)[:, :num_candidates], axis=1)

    def deepened(
        self,
        candidates: np.ndarray,
        counts: np.ndarray,
        sums: np.ndarray,
        weights: Sequence[float],
        min_cover: float,
    ) -> "BinnedTree":
        """Grow one level, splitting each open node to minimize squared error (Gini impurity for binary targets).

        `counts` (rows) and `sums` (targets) are cumulative histograms of shape `[label, open node, candidate, bin]`.
        """

        def compute_child_stats(
            row_counts: np.ndarray, targets: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            weight, total = (
                weights[0] * hist[0] + weights[1] * hist[1]
                for hist in (row_counts, targets)
            )
            return (
                row_counts[0] + row_counts[1],
                weight,
                total / np.where(weight > 0, weight, 1),
            )

        left_cover, left_weight, left_mean = compute_child_stats(counts, sums)
        right_cover, right_weight, right_mean = compute_child_stats(
            counts[..., -1:] - counts, sums[..., -1:] - sums
        )
        mean_diff = np.abs(left_mean - right_mean)
        is_valid = (np.minimum(left_cover, right_cover) >= min_cover) & (
            mean_diff > _ROUNDING_TOLERANCE
        )
        gains = (
            left_weight
            * right_weight
            * mean_diff**2
            / np.where(is_valid, left_weight + right_weight, np.inf)
        )
        split_nodes = np.flatnonzero(is_valid.any(axis=(1, 2)))
        best_candidates, best_cuts = np.divmod(
            gains.reshape(self.open_nodes, -1).argmax(axis=1)[split_nodes], BINS
        )
        best = (split_nodes, best_candidates, best_cuts)
        num_nodes = len(self.left)
        num_children = 2 * len(split_nodes)

        new_tree = BinnedTree(
            feature=np.pad(self.feature, (0, num_children)),
            cut=np.pad(self.cut, (0, num_children), constant_values=BINS),
            left=np.append(self.left, np.arange(num_nodes, num_nodes + num_children)),
            gain=np.pad(self.gain, (0, num_children)),
            cover=np.append(
                self.cover, np.column_stack([left_cover[best], right_cover[best]])
            ),
            value=np.append(
                self.value, np.column_stack([left_mean[best], right_mean[best]])
            ),
            depth=self.depth + bool(num_children),
            open_nodes=num_children,
        )
        parents = num_nodes - self.open_nodes + split_nodes
        new_tree.feature[parents], new_tree.cut[parents] = (
            candidates[split_nodes, best_candidates],
            best_cuts,
        )
        new_tree.left[parents], new_tree.gain[parents] = (
            np.arange(num_nodes, num_nodes + num_children, 2),
            gains[best],
        )
        if not self.depth:
            new_tree.cover[0], new_tree.value[0] = (
                left_cover[0, 0, -1],
                left_mean[0, 0, -1],
            )
        return new_tree


@dataclass(frozen=True, eq=False)
class BinnedEnsemble(TreeModel):
    """A tree ensemble whose leaf values sum to the margin. `thresholds` holds each feature's bin boundaries."""

    probability: ClassVar[str]
    trees: Sequence[BinnedTree]
    thresholds: Sequence[Sequence[float]]
    features: Sequence[str]

    def score(self, df: DataFrame) -> DataFrame:
        layout = VectorLayout.of(df, self.features)
        thresholds = self.thresholds
        ship_library(df.sparkSession)
        trees_bc = df.sparkSession.sparkContext.broadcast(self.trees)

        def predict_margin(values: pa.Array, flags: pa.Array) -> pa.Array:
            bins = to_bins(values, flags, layout.dense, thresholds)
            bundles = bundles_of(bin_counts(thresholds))
            return pa.array(
                sum(
                    take_unchecked(tree.value, tree.reach(bundles, bins))
                    for tree in trees_bc.value
                )
            )

        scored = layout.gather(df).withColumn(
            "margin", arrow_udf(predict_margin, "double")("_values", "_flags")
        )
        return scored.select("*", *aliased_columns(probability=self.probability)).drop(
            "_values", "_flags"
        )

    def importances(self) -> dict[str, float]:
        def normalize(gains: np.ndarray) -> np.ndarray:
            return gains / (gains.sum() or 1)

        per_tree = [
            normalize(np.bincount(tree.feature, tree.gain, len(self.features)))
            for tree in self.trees
        ]
        return dict(zip(self.features, normalize(sum(per_tree)).tolist(), strict=True))

    def as_trees(self, spark: SparkSession) -> Trees:
        nodes = []
        for tree_id, tree in enumerate(self.trees):
            root_id = len(nodes)
            fields = (
                array.tolist()
                for array in (
                    tree.feature,
                    tree.cut,
                    tree.left + root_id,
                    tree.cover,
                    tree.value,
                )
            )
            for node_id, (feature_idx, cut, left, cover, value) in enumerate(
                zip(*fields, strict=True), start=root_id
            ):
                if left == node_id:
                    nodes.append(
                        Node(node_id, tree_id, True, "", 0.0, left, left, cover, value)
                    )
                else:
                    split = (
                        self.features[feature_idx],
                        self.thresholds[feature_idx][cut],
                    )
                    nodes.append(
                        Node(
                            node_id, tree_id, False, *split, left, left + 1, cover, 0.0
                        )
                    )
        return Trees({node.node_id: node for node in nodes})

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [
            {"tree_no": tree_id, **tree._asdict()}
            for tree_id, tree in enumerate(self.trees)
        ]
        spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(
            f"{path}/trees"
        )
        metadata = {"features": list(self.features), "thresholds": self.thresholds}
        files.write_text(spark, f"{path}/ensemble.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BinnedEnsemble":
        metadata = json.loads(files.read_text(spark, f"{path}/ensemble.json"))
        rows = sorted(
            spark.read.parquet(f"{path}/trees")
            .select("tree_no", *BinnedTree._fields)
            .collect()
        )
        trees = [
            BinnedTree(*map(np.array, fields), depth, open_nodes)
            for _, *fields, depth, open_nodes in rows
        ]
        return cls(trees, metadata["thresholds"], metadata["features"])


class BinnedForest(BinnedEnsemble):
    """A random forest. Both probability and margin are the mean churn rate of the leaves that a row reaches."""

    probability = "margin"


class BinnedBoosting(BinnedEnsemble):
    """Gradient-boosted trees. The margin is in log-odds."""

    probability = sigmoid("margin")
