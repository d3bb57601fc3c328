"""Score users from a stream of feature rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from holdfast.functions.sql import aliased_columns
from holdfast.models.package import read_stored_model
from holdfast.operators.risk import ALERT_COLUMNS
from holdfast.sources import files, tables
from holdfast.sources.outputs import OutputFolder
from holdfast.streaming.runner import append_stream, stream_table


def score_arriving_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming users with the stored model and append to `user_scores`, flagging scores above 50%.

    Features are matched by exact name, as in batch scoring. Features missing from a file default to 0.
    """
    model = read_stored_model(spark, data_dir)
    features_df = stream_table(
        spark,
        data_dir,
        tables.FEATURES_TABLE,
        _resolve_feature_schema(spark, data_dir, model.features),
    )
    scores_df = model.score(features_df).select(
        "user_id", *aliased_columns(**ALERT_COLUMNS)
    )
    return append_stream(
        scores_df, OutputFolder(spark, output_dir), "user_scores", every
    )


def _resolve_feature_schema(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> StructType:
    """Return the feature table's existing schema, if any, extended with model features that later files may contain.

    Parquet column resolution is case-insensitive, so feature names that could match another column are omitted.
    """
    file_names = files.list_names(
        spark, tables.table_path(data_dir, tables.FEATURES_TABLE)
    )
    base_fields = [StructField("user_id", StringType())]
    if any(not name.startswith(("_", ".")) for name in file_names):
        base_fields = tables.read_table(
            spark, data_dir, tables.FEATURES_TABLE
        ).schema.fields
    base_names = {field.name.lower() for field in base_fields}
    new_fields = [
        StructField(name, DoubleType())
        for name in features
        if name == name.lower() and name not in base_names
    ]
    return StructType([*base_fields, *new_fields])
