"""Read Parquet tables as streams and run streaming queries that write to output tables."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from holdfast.sources import files, tables
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.outputs import OutputFolder

# Split a large backlog into multiple micro-batches to limit the work lost on failure.
MAX_BATCH_BYTES = 256 * 1024**3

_STREAM_ID = "_stream_id"


class CheckpointMismatchError(RuntimeError):
    """Raised when an output table and a checkpoint do not belong to the same stream."""


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table's Parquet files as a streaming DataFrame."""
    path = tables.table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
        parent_dir, file_name = posixpath.split(path)
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(path)
    )


def upsert_stream(
    agg_df: DataFrame,
    output: OutputFolder,
    name: str,
    key: str,
    every: str | None,
    delete_where: str = "false",
) -> DataFrame:
    """Sync the table `name` with a streaming aggregation by upserting the groups updated in each micro-batch."""
    table = KeyedTable(output.spark, output.path(name), key)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, str(batch_id), delete_where):
            # A replayed batch is already in the table, but must still be executed to commit its streaming state.
            batch_df.write.format("noop").mode("append").save()

    _run_streaming_query(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        name,
        every,
    )
    return (
        table.read()
        if table.batch_count()
        else output.spark.createDataFrame([], agg_df.schema)
    )


def append_stream(
    df: DataFrame, output: OutputFolder, name: str, every: str | None
) -> DataFrame:
    """Append a stream to the Parquet table `name` with exactly-once semantics."""
    _run_streaming_query(
        df.writeStream.format("parquet").option("path", output.path(name)),
        output,
        name,
        every,
    )
    return output.spark.read.schema(df.schema).parquet(output.path(name))


def _run_streaming_query(
    writer: DataStreamWriter, output: OutputFolder, name: str, every: str | None
) -> None:
    checkpoint_dir = output.path(f"_progress/{name}")
    _bind_table_to_checkpoint(output.spark, output.path(name), checkpoint_dir)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _bind_table_to_checkpoint(
    spark: SparkSession, table_dir: str, checkpoint_dir: str
) -> None:
    """Tag a new table and its checkpoint with a shared stream ID, or validate that an existing pair matches.

    If the checkpoint is lost, batch IDs restart at 0 and the table would skip new batches as replays.
    If the table is lost, the stream would never reprocess the earlier files.
    """
    table_ids, checkpoint_ids = (
        set(files.list_names(spark, f"{path}/{_STREAM_ID}"))
        for path in (table_dir, checkpoint_dir)
    )
    has_data = any(
        not entry.startswith("_") for entry in files.list_names(spark, table_dir)
    )
    has_offsets = any(
        entry.isdigit()
        for entry in files.list_names(spark, f"{checkpoint_dir}/offsets")
    )
    if not has_data and not has_offsets:
        stream_id = uuid.uuid4().hex
        for path in (table_dir, checkpoint_dir):
            files.write_text(spark, f"{path}/{_STREAM_ID}/{stream_id}", "")
    elif not (has_offsets and table_ids & checkpoint_ids):
        raise CheckpointMismatchError(
            f"{table_dir} and {checkpoint_dir} do not belong to the same stream. Restore the one that was lost, "
            "or move both away to rebuild the table from the start"
        )
