"""Train and compare multiple models."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from holdfast.concurrency import run_concurrently
from holdfast.functions.sql import literal, aliased_columns
from holdfast.models.base import Learner, Model
from holdfast.models.baselines import MajorityLearner, StratifiedLearner
from holdfast.models.ensembles import BoostingLearner, ForestLearner
from holdfast.models.linear import LogisticLearner
from holdfast.models.package import ModelPackage
from holdfast.models.preprocessing import Preprocessor
from holdfast.models.scaling import Scaler
from holdfast.models.splits import SEED, assign_folds
from holdfast.models.vectors import TrainingSet, VectorLearner
from holdfast.operators.evaluation import compute_classification_metrics, roc_auc
from holdfast.operators.features import align_to_features, feature_names
from holdfast.sources.scratch import materialize

BASELINES: Mapping[str, Learner] = {
    "baseline_majority": MajorityLearner(),
    "baseline_stratified": StratifiedLearner(),
}
CLASSIFIERS: Mapping[str, Learner] = {
    "logistic_regression": LogisticLearner(),
    "random_forest": ForestLearner(),
    "gradient_boosting": BoostingLearner(),
}


class UntrainedModelError(LookupError):
    """Raised when no trained model has the requested name."""


@dataclass(frozen=True)
class TrainedModels:
    """Models fitted on the same training data, keyed by name."""

    models: Mapping[str, Model]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        learners: Mapping[str, Learner],
    ) -> "TrainedModels":
        """Fit all learners concurrently on a shared training set. `train_df` should be stored or materialized.

        With multiple partitions, learners with short passes run first. If run alongside the others, they would cache
        their data on whichever executors had free cores, and then run every pass on those few executors.
        """
        vector_learners = [
            name
            for name, learner in learners.items()
            if isinstance(learner, VectorLearner)
        ]
        training_set = TrainingSet.of(train_df, features) if vector_learners else None
        tasks = {
            name: (
                partial(learner.fit_on, training_set)
                if name in vector_learners
                else partial(learner.fit, train_df, features)
            )
            for name, learner in learners.items()
        }
        priority_tasks = {
            name: tasks.pop(name)
            for name in vector_learners
            if training_set.partitions > 1 and learners[name].has_short_passes
        }
        models = run_concurrently(
            train_df.sparkSession, priority_tasks
        ) | run_concurrently(train_df.sparkSession, tasks)
        return cls({name: models[name] for name in learners})

    def __getitem__(self, name: str) -> Model:
        if name not in self.models:
            raise UntrainedModelError(
                f"No model was trained as {name!r}; trained are {list(self.models)}"
            )
        return self.models[name]

    def package(
        self,
        name: str,
        metrics: dict[str, float],
        preprocessor: Preprocessor | None = None,
    ) -> ModelPackage:
        """Package the named model for saving."""
        return ModelPackage(name, self[name], metrics, preprocessor)

    def predict(self, table: DataFrame) -> DataFrame:
        """Return the union of all models' predictions, tagged with `model_name`. The input is computed only once."""
        table = materialize(table) if len(self.models) > 1 else table
        scoring_tasks = {
            name: partial(_materialize_predictions, self[name], table, name)
            for name in self.models
        }
        return _union(run_concurrently(table.sparkSession, scoring_tasks).values())


def cross_validate(
    table: DataFrame,
    features: Sequence[str],
    learners: Mapping[str, Learner] = CLASSIFIERS,
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return the out-of-fold ROC-AUC per learner and fold, with each learner's mean and standard deviation.

    All learners use the same stratified folds, and scalers are fitted within each fold.
    """
    folds_df = materialize(
        assign_folds(align_to_features(table, features), folds, seed)
    )

    def fit_and_predict_fold(fold: int) -> DataFrame:
        models = TrainedModels.fit(
            folds_df.filter(col("fold") != fold), features, learners
        )
        return models.predict(folds_df.filter(col("fold") == fold)).withColumn(
            "fold", lit(fold)
        )

    fold_tasks = {fold: partial(fit_and_predict_fold, fold) for fold in range(folds)}
    auc_df = roc_auc(
        _union(run_concurrently(table.sparkSession, fold_tasks).values()),
        ["model_name", "fold"],
    )
    summary_df = auc_df.withColumnRenamed("users", "fold_users").selectExpr(
        "model_name",
        "fold",
        "sum(fold_users) OVER (PARTITION BY model_name) AS users",
        "fold_users",
        "roc_auc",
        "avg(roc_auc) OVER (PARTITION BY model_name) AS mean_roc_auc",
        "stddev_pop(roc_auc) OVER (PARTITION BY model_name) AS std_roc_auc",
    )
    return summary_df.orderBy("model_name", "fold")


def measure(predictions: DataFrame) -> dict[str, float | None]:
    """Return the result of `compute_classification_metrics` for a single model as a dictionary."""
    return compute_classification_metrics(predictions).first().asDict()


def fit_default_model(
    table: DataFrame, features: Sequence[str] | None = None
) -> ModelPackage:
    """Fit the fallback used when no model is stored: logistic regression on all users' standardised features.

    Its metrics are computed on the training data, so they are optimistically biased.
    """
    model = LogisticLearner(fit_scaler=Scaler.fit_standard).fit(
        table, features or feature_names(table)
    )
    return ModelPackage(
        "default_logistic_regression", model, measure(model.predict(table))
    )


def _materialize_predictions(model: Model, table: DataFrame, name: str) -> DataFrame:
    """Materialize a model's predictions so that downstream query plans do not embed a large model."""
    return materialize(
        model.predict(table).select(*aliased_columns(model_name=literal(name)), "*")
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
