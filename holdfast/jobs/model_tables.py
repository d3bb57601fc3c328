"""Jobs that build numeric feature tables from sessions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.concurrency import run_concurrently
from holdfast.functions.history import EXPORT_LINE_TIE_BREAK
from holdfast.functions.sql import (
    balanced_sum,
    flag,
    literal,
    aliased_columns,
    quote_identifier,
    total,
)
from holdfast.models.encoding import OneHotEncoder
from holdfast.models.preprocessing import (
    PREPROCESSOR,
    Preprocessor,
    ServingPreprocessor,
    decode_one_hot_groups,
)
from holdfast.operators.features import (
    feature_names,
    build_first_session_matrix,
    build_serving_matrix,
)
from holdfast.sources import tables
from holdfast.sources.constants import create_literal_table
from holdfast.sources.csv_exports import (
    SessionExports,
    get_valid_records,
    read_export_lines,
)
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.scratch import materialize


def engineer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model's feature table: imputed and encoded first-session features, plus the churn label.

    Writes `stored_features` as CSV and Parquet, the fitted `preprocessor`, the ordered `feature_names.csv`, and
    `feature_quality.csv`, which counts the remaining missing values. Returns the table with each group of one-hot
    columns decoded to its category name.

    The preprocessor is fitted on all users, so target encoding leaks label information. For unbiased test
    scores use `training.train_from_sessions`, which fits it on the training split only.
    """
    matrix = materialize(
        build_first_session_matrix(tables.read_sessions(spark, data_dir))
    )
    preprocessor = Preprocessor.fit(matrix)
    encoded = materialize(
        preprocessor.encode(matrix).selectExpr("* EXCEPT (churn)", "churn")
    )
    expanded = preprocessor.one_hot.expand(encoded)
    features = preprocessor.one_hot.feature_names(encoded)
    output = OutputFolder(spark, output_dir)
    writes = [
        partial(output.write_table, tables.FEATURES_TABLE, expanded),
        partial(output.write_csv, tables.FEATURES_TABLE, expanded),
        partial(output.publish, PREPROCESSOR, partial(preprocessor.save, spark)),
        partial(
            output.write_csv,
            "feature_names",
            _build_feature_manifest(spark, features, preprocessor.one_hot),
        ),
        partial(
            output.write_summary,
            "feature_quality",
            _summarize_data_quality(encoded, len(features)),
        ),
    ]
    run_concurrently(spark, dict(enumerate(writes)))
    return decode_one_hot_groups(encoded)


def derive_serving_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dashboard's lightweight feature table directly from sessions.

    Writes `serving_features.parquet` and returns it with each group of one-hot columns decoded to its category name.
    """
    return _write_serving_table(
        build_serving_matrix(tables.read_sessions(spark, data_dir)),
        OutputFolder(spark, output_dir),
    )


def serve_features_from_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dashboard's feature table directly from the CSV exports, including each user's account age.

    Account age is measured from the first record's `account_created_at`, and is 0 if that is missing or malformed.
    Timestamp ties are broken by file name and line number. Outputs are the same as for `derive_serving_features`.
    """
    exports = SessionExports(
        read_export_lines(spark, data_dir), optional_times=["account_created_at"]
    )
    return _write_serving_table(
        build_serving_matrix(
            get_valid_records(exports.records()), EXPORT_LINE_TIE_BREAK
        ),
        OutputFolder(spark, output_dir),
    )


def _write_serving_table(matrix: DataFrame, output: OutputFolder) -> DataFrame:
    matrix = materialize(matrix)
    preprocessor = ServingPreprocessor.fit(matrix)
    encoded = materialize(preprocessor.encode(matrix))
    output.write_table("serving_features", preprocessor.one_hot.expand(encoded))
    return decode_one_hot_groups(encoded)


def _build_feature_manifest(
    spark: SparkSession, features: list[str], one_hot: OneHotEncoder
) -> DataFrame:
    """List the features in order in a single partition, with the exact category level of each one-hot column."""
    indexed_features = create_literal_table(
        spark, enumerate(features, start=1), feature_no="int", feature="string"
    )
    manifest = indexed_features.join(one_hot.flag_levels(), "feature", "left").select(
        "feature_no", "feature", "level"
    )
    return manifest.repartition(1).sortWithinPartitions("feature_no")


def _summarize_data_quality(df: DataFrame, width: int) -> DataFrame:
    null_count = balanced_sum(
        [flag(f"{quote_identifier(name)} IS NULL") for name in feature_names(df)]
    )
    return df.agg(
        *aliased_columns(
            users="count(*)",
            n_features=literal(width),
            missing_values=total(null_count),
        )
    )
