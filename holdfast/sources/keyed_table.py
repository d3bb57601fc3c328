"""Upserts into plain Parquet, for jobs that update a table incrementally."""

import hashlib
import json
import uuid
from bisect import bisect_left
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from holdfast.sources import files


class KeyedTable:
    """A merge-on-read Parquet table with one row per `key`, updated in batches by a single writer.

    Data is stored in layers, and reads return the latest row per key. Each batch writes its changes as a new layer,
    which is compacted with older layers only while they are at most `growth` times as large. This keeps the layer
    count low and avoids rewriting a large table until its changes reach a comparable size.

    A batch is committed once its numbered file is in `_commits/`, so an interrupted job leaves the table unchanged.
    The commit file lists the active layers; unreferenced layer directories are never read again and may be expired.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, growth: float = 2):
        self.spark = spark
        self.path = path
        self.key = key
        self.growth = growth

    def batch_count(self) -> int:
        """Return the number of committed batches, using binary search to avoid listing the commit log."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_uncommitted
        )

    def has_batch(self, batch_id: str) -> bool:
        """Return whether a batch is committed. Each attempt records its target version before committing."""
        attempted_versions = map(
            int, files.list_names(self.spark, self._attempts_path(batch_id))
        )
        committed = (
            version
            for version in attempted_versions
            if files.exists(self.spark, self._commit_path(version))
        )
        return any(
            self._commit(version)["batch_id"] == batch_id for version in committed
        )

    def applied_batches(self) -> list[str]:
        """Return the IDs of all committed batches, oldest first."""
        return [
            self._commit(version)["batch_id"] for version in range(self.batch_count())
        ]

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        if not (count := self.batch_count()):
            raise FileNotFoundError(f"No batch has been applied to {self.path}")
        return (
            self._overlay(self._commit(count - 1)["layers"])
            .filter("NOT _deleted")
            .drop("_deleted")
        )

    def upsert(self, df: DataFrame, batch_id: str, delete_where: str = "false") -> bool:
        """Upsert rows, which must have unique keys. Rows matching `delete_where` delete their key instead.

        Returns False without making changes if the batch is already committed.
        """
        if self.has_batch(batch_id):
            return False
        version = self.batch_count()
        batch_dir = f"{version:010d}-{uuid.uuid4().hex}"
        old_layers = self._commit(version - 1)["layers"] if version else []
        new_layers = [
            self._write(
                f"{batch_dir}/changes",
                df.selectExpr("*", f"({delete_where}) IS TRUE AS _deleted"),
            )
        ]
        while old_layers and old_layers[-1]["rows"] <= self.growth * sum(
            layer["rows"] for layer in new_layers
        ):
            new_layers.insert(0, old_layers.pop())
        if len(new_layers) > 1:
            merged_df = self._overlay(new_layers)
            new_layers = [
                self._write(
                    f"{batch_dir}/merged",
                    merged_df if old_layers else merged_df.filter("NOT _deleted"),
                )
            ]

        if not files.exists(
            self.spark, attempt_path := f"{self._attempts_path(batch_id)}/{version}"
        ):
            files.write_text(self.spark, attempt_path, "")
        staging_path = f"{self.path}/{batch_dir}/commit.json"
        files.write_text(
            self.spark,
            staging_path,
            json.dumps({"batch_id": batch_id, "layers": old_layers + new_layers}),
        )
        files.rename(self.spark, staging_path, self._commit_path(version))
        return True

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _attempts_path(self, batch_id: str) -> str:
        return f"{self.path}/_attempts/{hashlib.sha256(batch_id.encode()).hexdigest()}"

    def _commit(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._commit_path(version)))

    def _write(self, layer_dir: str, df: DataFrame) -> dict:
        df.write.parquet(f"{self.path}/{layer_dir}")
        return {
            "folder": layer_dir,
            "rows": self.spark.read.schema(df.schema)
            .parquet(f"{self.path}/{layer_dir}")
            .count(),
        }

    def _overlay(self, layers: list[dict]) -> DataFrame:
        """Return the latest row per key. The base layer is the largest, so it is only anti-joined, never ranked."""
        base_df, *delta_dfs = (
            self.spark.read.parquet(f"{self.path}/{layer['folder']}")
            for layer in layers
        )
        if not delta_dfs:
            return base_df
        changes_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_layer", lit(index)) for index, df in enumerate(delta_dfs)),
        )
        unchanged_df = base_df.join(changes_df, self.key, "left_anti").select(
            *base_df.columns
        )
        if len(delta_dfs) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(self.key).orderBy(desc("_layer"))
            )
            changes_df = changes_df.withColumn("_age", recency_rank).filter("_age = 1")
        return unchanged_df.unionByName(changes_df.drop("_layer", "_age"))
