"""Random forests and gradient-boosted trees.

Single-partition training sets are fitted with MLlib. Its per-row cost is too high for larger ones, which use a
histogram-based implementation of the same algorithms over binned blocks. The two draw different random samples.
"""

import json
import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from holdfast.concurrency import fitting_turn, run_concurrently
from holdfast.functions.sql import (
    balanced_sum,
    array,
    literal,
    aliased_columns,
    sigmoid,
)
from holdfast.models.binned_trees import BinnedBoosting, BinnedForest
from holdfast.models.boosting import boost
from holdfast.models.forest import grow_forest
from holdfast.models.splits import SEED
from holdfast.models.trees import TreeModel, Trees
from holdfast.models.vectors import TrainingSet, VectorLayout, VectorLearner
from holdfast.sources import files
from holdfast.sources.scratch import new_scratch_path

MLlibEnsembleModel = RandomForestClassificationModel | GBTClassificationModel

# MLlib sends all of a forest's trees to every task on every pass, from a single thread. The trees are
# independent, so they are trained in batches of this size, concurrently when there are idle cores.
_TREES_PER_BATCH = 25


@dataclass(frozen=True)
class EnsembleModel(TreeModel):
    """Wraps one or more fitted MLlib ensembles and the feature names of their input vectors."""

    member_type: ClassVar[type[MLlibEnsembleModel]]
    members: Sequence[MLlibEnsembleModel]
    features: Sequence[str]

    @abstractmethod
    def _outputs(self, raw_sum: str) -> dict[str, str]:
        """Return SQL expressions for `margin` and `probability`, given the sum of the members' raw churn predictions."""

    @abstractmethod
    def _leaf_votes(self, member: MLlibEnsembleModel) -> str:
        """Return the SQL expression for a leaf's contribution to the raw prediction, using MLlib's saved node columns."""

    def score(self, df: DataFrame) -> DataFrame:
        layout = VectorLayout.of(df, self.features)
        scored_df = (
            layout.gather(df).select("*", layout.vector()).drop("_values", "_flags")
        )
        vote_columns = [f"_votes_{i}" for i in range(len(self.members))]
        for member, name in zip(self.members, vote_columns, strict=True):
            scored_df = (
                member.transform(scored_df)
                .withColumn(name, vector_to_array("_votes")[1])
                .drop("_votes")
            )
        return scored_df.select(
            "*", *aliased_columns(**self._outputs(balanced_sum(vote_columns)))
        ).drop("features", *vote_columns)

    def importances(self) -> dict[str, float]:
        member_importances = [
            member.featureImportances.toArray() for member in self.members
        ]
        mean = np.average(
            member_importances,
            axis=0,
            weights=[member.getNumTrees for member in self.members],
        )
        return dict(zip(self.features, mean.tolist(), strict=True))

    def as_trees(self, spark: SparkSession) -> Trees:
        nodes, first_tree = {}, 0
        for member in self.members:
            nodes |= Trees.from_table(self._node_table(spark, member, first_tree)).nodes
            first_tree += member.getNumTrees
        return Trees(nodes)

    def _node_table(
        self, spark: SparkSession, member: MLlibEnsembleModel, first_tree: int
    ) -> DataFrame:
        """Save the model to a scratch path and read its nodes back, since MLlib only exposes them in saved form."""
        path = new_scratch_path(spark, "trees")
        member.save(path)
        columns = aliased_columns(
            tree_id=f"bigint({first_tree} + treeID)",
            node_id="shiftleft(tree_id, 32) + id",
            is_leaf="leftChild < 0",
            feature=f"if(is_leaf, '', {array(map(literal, self.features))}[split.featureIndex])",
            threshold="if(is_leaf, 0D, split.leftCategoriesOrThreshold[0])",
            left_id="if(is_leaf, node_id, shiftleft(tree_id, 32) + leftChild)",
            right_id="if(is_leaf, node_id, shiftleft(tree_id, 32) + rightChild)",
            cover="rawCount",
            leaf_value=f"if(is_leaf, {self._outputs(self._leaf_votes(member))['margin']}, 0D)",
        )
        return (
            spark.read.parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
            .select(*columns)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        run_concurrently(
            spark,
            {
                i: partial(member.save, f"{path}/{i}")
                for i, member in enumerate(self.members)
            },
        )
        metadata = {"members": len(self.members), "features": list(self.features)}
        files.write_text(spark, f"{path}/ensemble.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EnsembleModel":
        metadata = json.loads(files.read_text(spark, f"{path}/ensemble.json"))
        loaders = {
            i: partial(cls.member_type.load, f"{path}/{i}")
            for i in range(metadata["members"])
        }
        return cls(
            list(run_concurrently(spark, loaders).values()), metadata["features"]
        )


class ForestModel(EnsembleModel):
    """Random forest model. Both probability and margin are the mean churn rate of the leaves that a row reaches."""

    member_type = RandomForestClassificationModel

    def _outputs(self, raw_sum: str) -> dict[str, str]:
        return {
            "margin": f"{raw_sum} / {sum(member.getNumTrees for member in self.members)}",
            "probability": "margin",
        }

    def _leaf_votes(self, member: MLlibEnsembleModel) -> str:
        return "impurityStats[1] / (impurityStats[0] + impurityStats[1])"


class BoostingModel(EnsembleModel):
    """Gradient-boosted tree model. The margin is in log-odds, which is twice MLlib's raw prediction."""

    member_type = GBTClassificationModel

    def _outputs(self, raw_sum: str) -> dict[str, str]:
        return {"margin": f"2 * {raw_sum}", "probability": sigmoid("margin")}

    def _leaf_votes(self, member: MLlibEnsembleModel) -> str:
        return f"{array(map(literal, member.treeWeights))}[treeID] * prediction"


@dataclass(frozen=True)
class ForestLearner(VectorLearner):
    """Trains a class-balanced random forest that considers sqrt(number of features) candidates at each split."""

    trees: int = 200
    max_depth: int = 10
    min_leaf_rows: int = 5
    seed: int = SEED

    def fit_on(self, training_set: TrainingSet) -> ForestModel | BinnedForest:
        """Fit on the unscaled features."""
        if training_set.partitions > 1:
            max_features = math.ceil(math.sqrt(len(training_set.layout.features)))
            return grow_forest(
                training_set,
                self.trees,
                self.max_depth,
                self.min_leaf_rows,
                max_features,
                self.seed,
            )
        batch_starts = range(0, self.trees, _TREES_PER_BATCH)
        # MLlib adds the partition index to the seed, so consecutive seeds would produce duplicate random streams.
        seeds = (
            np.random.SeedSequence(self.seed).generate_state(len(batch_starts)).tolist()
        )
        batch_jobs = {
            start: partial(
                self._grow,
                training_set,
                min(_TREES_PER_BATCH, self.trees - start),
                seed,
            )
            for start, seed in zip(batch_starts, seeds, strict=True)
        }
        members = run_concurrently(training_set.rows.sparkSession, batch_jobs).values()
        return ForestModel(list(members), training_set.layout.features)

    def _grow(
        self, training_set: TrainingSet, trees: int, seed: int
    ) -> MLlibEnsembleModel:
        classifier = RandomForestClassifier(
            numTrees=trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            seed=seed,
            cacheNodeIds=True,
        )
        return _fit(classifier, training_set)


@dataclass(frozen=True)
class BoostingLearner(VectorLearner):
    """Trains class-balanced gradient-boosted trees, subsampling rows per tree and features per split.

    With `row_share=1.0`, every tree is trained on all rows and only the features are subsampled.
    """

    has_short_passes = True
    trees: int = 200
    max_depth: int = 5
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = SEED

    def fit_on(self, training_set: TrainingSet) -> BoostingModel | BinnedBoosting:
        """Fit on the unscaled features. Margins are checkpointed to limit recomputation after executor loss."""
        if training_set.partitions > 1:
            max_features = math.ceil(
                self.feature_share * len(training_set.layout.features)
            )
            return boost(
                training_set,
                self.trees,
                self.max_depth,
                self.learning_rate,
                self.row_share,
                max_features,
                self.seed,
            )
        classifier = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
        )
        return BoostingModel(
            [_fit(classifier, training_set)], training_set.layout.features
        )


def _fit(
    classifier: RandomForestClassifier | GBTClassifier, training_set: TrainingSet
) -> MLlibEnsembleModel:
    """Fit once cluster capacity is available. The model's only output column is its raw prediction, `_votes`."""
    classifier.setWeightCol("weight").setRawPredictionCol("_votes").setProbabilityCol(
        ""
    ).setPredictionCol("")
    with fitting_turn(training_set.rows.sparkSession, training_set.partitions):
        return classifier.fit(training_set.vectors())
