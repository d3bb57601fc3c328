"""Save and load a model together with its preprocessor and metadata."""

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.base import Model
from holdfast.models.baselines import CoinModel
from holdfast.models.binned_trees import BinnedBoosting, BinnedForest
from holdfast.models.ensembles import BoostingModel, ForestModel
from holdfast.models.linear import LinearModel
from holdfast.models.preprocessing import Preprocessor
from holdfast.models.trees import StoredTrees
from holdfast.sources import files, tables

# Directory names where training jobs save the selected model and scoring jobs load it.
BEST_MODEL = "best_model"
SESSION_MODEL = "session_model"

_MANIFEST = "package.json"
_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (
        CoinModel,
        LinearModel,
        ForestModel,
        BoostingModel,
        BinnedForest,
        BinnedBoosting,
        StoredTrees,
    )
}


@dataclass(frozen=True)
class ModelPackage:
    """A named model, including its scaler and feature names, and its evaluation metrics.

    Also holds the fitted preprocessor, unless the model was trained on a feature table of unknown lineage.
    """

    name: str
    model: Model
    metrics: dict[str, float | None] = field(default_factory=dict)
    preprocessor: Preprocessor | None = None

    def prepare(self, matrix: DataFrame) -> DataFrame:
        """Apply the training-time preprocessing to the output of `build_first_session_matrix`."""
        if self.preprocessor is None:
            raise ValueError(
                f"The model {self.name} was saved without its preprocessing, so it needs saved features"
            )
        return self.preprocessor.encode(matrix)

    def score_first_sessions(self, matrix: DataFrame) -> DataFrame:
        """Preprocess the feature matrix with `prepare` and score it."""
        return self.model.score(self.prepare(matrix))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the package to a new directory. The manifest is written last, so a partial write is never loaded."""
        self.model.save(spark, f"{path}/model")
        if self.preprocessor:
            self.preprocessor.save(spark, f"{path}/preprocessor")
        manifest = {
            "name": self.name,
            "type": type(self.model).__name__,
            "features": list(self.model.features),
            "metrics": self.metrics,
            "has_preprocessor": self.preprocessor is not None,
        }
        files.write_text(spark, f"{path}/{_MANIFEST}", json.dumps(manifest, indent=2))

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a complete package."""
        return files.exists(spark, f"{path}/{_MANIFEST}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelPackage":
        """Load a package written by `save`."""
        manifest = json.loads(files.read_text(spark, f"{path}/{_MANIFEST}"))
        model = _MODEL_TYPES[manifest["type"]].load(spark, f"{path}/model")
        preprocessor = (
            Preprocessor.load(spark, f"{path}/preprocessor")
            if manifest["has_preprocessor"]
            else None
        )
        return cls(manifest["name"], model, manifest["metrics"], preprocessor)


def read_stored_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the model that a training job packaged in `data_dir`, falling back to the linear model table."""
    if ModelPackage.exists(spark, f"{data_dir}/{BEST_MODEL}"):
        return ModelPackage.load(spark, f"{data_dir}/{BEST_MODEL}").model
    return LinearModel.load(
        spark, tables.table_path(data_dir, tables.LINEAR_MODEL_TABLE)
    )


def read_stored_trees(spark: SparkSession, data_dir: str) -> StoredTrees:
    """Load the boosted trees from the node table in `data_dir`."""
    return StoredTrees.load(spark, tables.table_path(data_dir, tables.TREE_MODEL_TABLE))
