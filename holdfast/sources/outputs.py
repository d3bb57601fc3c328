"""Write and publish job outputs."""

import logging
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.concurrency import run_concurrently
from holdfast.sources import files
from holdfast.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Reports are passed as callables because building the DataFrame can itself trigger Spark jobs.
Report = Callable[[], DataFrame]
Reports = Mapping[str, Report]

# Lossless RFC 4180 output: by default Spark trims whitespace, escapes with backslashes and drops microseconds.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV output written by `OutputFolder.write_csv`."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).schema(schema).csv(path)


class OutputFolder:
    """A job's named outputs, stored under `root` (a new scratch directory by default).

    Outputs are staged and only published once complete. Nothing is deleted: the previous version is moved
    to `_replaced/`, where the storage retention policy can expire it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.root}/{name}"

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with a staging path, publish the result as `name` and return its final path."""
        target_path = self.path(name)
        versioned_name = f"{name}-{uuid.uuid4().hex}"
        staging_path = self.path(f"_staging/{versioned_name}")
        write_fn(staging_path)
        if files.exists(self.spark, target_path):
            files.rename(
                self.spark, target_path, self.path(f"_replaced/{versioned_name}")
            )
        files.rename(self.spark, staging_path, target_path)
        logger.info("Wrote %s", target_path)
        return target_path

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write `<name>.csv`, a directory of CSV files with headers, and return a DataFrame that reads it."""
        path = self.publish(f"{name}.csv", df.write.options(**CSV_OPTIONS).csv)
        return read_csv(self.spark, path, df.schema)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `<name>.parquet` and return a DataFrame that reads it."""
        path = self.publish(f"{name}.parquet", df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_summary(self, name: str, summary_df: DataFrame) -> DataFrame:
        """Write a small report with `write_csv` and log its rows."""
        written_df = self.write_csv(name, summary_df)
        if logger.isEnabledFor(logging.INFO):
            for row in written_df.collect():
                logger.info("%s: %s", name, row.asDict())
        return written_df

    def write_reports(
        self, tables: Reports | None = None, summaries: Reports | None = None
    ) -> dict[str, DataFrame]:
        """Build independent reports concurrently and write each with `write_csv` or `write_summary`."""

        def build_and_write(
            write_fn: Callable[[str, DataFrame], DataFrame], name: str, build_fn: Report
        ) -> DataFrame:
            return write_fn(name, build_fn())

        tasks = {
            name: partial(build_and_write, write_fn, name, build_fn)
            for write_fn, reports in (
                (self.write_csv, tables or {}),
                (self.write_summary, summaries or {}),
            )
            for name, build_fn in reports.items()
        }
        return run_concurrently(self.spark, tasks)
