"""The boundary to the solvers: feature vectors and weighted training sets. Folded one-hot flags stay sparse."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, to_json
from pyspark.sql.types import StructType

from holdfast.functions.batches import packed, unpack_batches
from holdfast.functions.sql import array, lookup, aliased_columns, struct
from holdfast.models.base import Model
from holdfast.models.splits import compute_class_weights
from holdfast.operators.features import (
    find_sparse_one_hot_features,
    look_up_one_hot_values,
    model_input_exprs,
)
from holdfast.shipping import ship_library
from holdfast.sources.scratch import materialize

# A fit makes hundreds of passes, so tasks must be long enough to be worth scheduling. From the lower size on,
# their length and their number grow alike, until they reach the upper size.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 25_000, 1_000_000


@dataclass(frozen=True)
class VectorLayout:
    """How a table supplies `features`: those at the places `dense` as columns, and the others as folded flags."""

    features: Sequence[str]
    dense: Sequence[int]

    @classmethod
    def of(cls, table: DataFrame, features: Sequence[str]) -> "VectorLayout":
        """The layout of the features in a table."""
        flags = find_sparse_one_hot_features(table, features)
        return cls(
            features,
            [place for place, name in enumerate(features) if name not in flags],
        )

    def gather(self, table: DataFrame) -> DataFrame:
        """Add `_values`, the dense `model_inputs`, and `_flags`, the places of the flags that are 1."""
        dense = [self.features[place] for place in self.dense]
        flags = {
            self.features[place]: place
            for place in sorted(set(range(len(self.features))) - set(self.dense))
        }
        values = expr(array(model_input_exprs(table, dense).values())).cast(
            "array<double>"
        )
        return look_up_one_hot_values(table, flags, "_flags", "int").withColumn(
            "_values", values
        )

    def vector(self) -> Column:
        """The column `features`, an MLlib vector of what `gather` added."""
        if len(self.dense) == len(self.features):
            return array_to_vector(col("_values")).alias("features")
        places = f"concat({array(map(str, self.dense))}, _flags)"
        values = "concat(_values, array_repeat(1D, size(_flags)))"
        cells = f"array_sort(zip_with({places}, {values}, (place, value) -> struct(place AS place, value AS value)))"
        # SQL has no constructor for sparse vectors, but it can read their stored form.
        stored = struct(
            type="0",
            size=str(len(self.features)),
            indices=f"{cells}.place",
            values=f"{cells}.value",
        )
        wrapped = to_json(F.struct(expr(stored).alias("vector")))
        return from_json(wrapped, StructType().add("vector", VectorUDT()))[
            "vector"
        ].alias("features")


@dataclass(frozen=True)
class TrainingSet:
    """The `users` of a `table`, stored once in `partitions` as `rows` of `(_values, _flags, label, weight)`.

    Both classes weigh the same, and the weights add up to the number of users. A set of several partitions is stored
    as packed Arrow `batches`, since turning its rows into batches would take most of the time of every pass.
    """

    table: DataFrame
    layout: VectorLayout
    rows: DataFrame
    users: int
    partitions: int
    label_weights: tuple[float, float]
    batches: DataFrame | None = None

    @classmethod
    def of(cls, train: DataFrame, features: Sequence[str]) -> "TrainingSet":
        """Store the training users.

        Ensembles draw their samples per partition and in row order. Both are fixed here by the user ids alone, so
        that a rerun draws the same samples however the input was laid out.
        """
        classes = compute_class_weights(train).collect()
        if {row.churn for row in classes} != {0, 1}:
            raise ValueError(
                "Training needs both churned and retained users, and a label for everyone"
            )
        users = sum(row.users for row in classes)
        partitions = math.ceil(
            max(math.sqrt(users / _MIN_TASK_ROWS), users / _MAX_TASK_ROWS)
        )
        weights = {row.churn: row.weight for row in classes}
        targets = aliased_columns(
            label="double(churn)", weight=lookup("churn", weights)
        )
        layout = VectorLayout.of(train, features)
        gathered = layout.gather(train).select("user_id", "_values", "_flags", *targets)
        arranged = (
            gathered.repartition(partitions, "user_id")
            .sortWithinPartitions("user_id")
            .drop("user_id")
        )
        if partitions == 1:
            return cls(
                train,
                layout,
                materialize(arranged),
                users,
                partitions,
                (weights[0], weights[1]),
            )
        ship_library(train.sparkSession)
        batches = materialize(arranged.mapInArrow(packed, "batch binary"))
        return cls(
            train,
            layout,
            arranged,
            users,
            partitions,
            (weights[0], weights[1]),
            batches,
        )

    def map_batches(
        self,
        function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """`rows.mapInArrow`, from whichever form is stored."""
        ship_library(self.rows.sparkSession)
        if self.batches is None:
            return self.rows.mapInArrow(function, schema)
        return self.batches.mapInArrow(
            lambda batches: function(unpack_batches(batches)), schema
        )

    def vectors(self) -> DataFrame:
        """The rows as MLlib takes them: `(features, label, weight)`."""
        return self.rows.select(self.layout.vector(), "label", "weight")


class VectorLearner(ABC):
    """A learner that works on a `TrainingSet`, which several learners can share."""

    # Whether a fit is a long chain of short passes, each of which would queue behind the long tasks of other fits.
    has_short_passes: ClassVar[bool] = False

    def fit(self, train: DataFrame, features: Sequence[str]) -> Model:
        """Fit on a training set of its own."""
        return self.fit_on(TrainingSet.of(train, features))

    @abstractmethod
    def fit_on(self, training_set: TrainingSet) -> Model:
        """Fit on a stored training set."""
