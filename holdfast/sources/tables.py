"""Input table readers. Each table is stored in the data directory as `<name>.parquet`, a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import quote_identifier
from holdfast.schemas import SESSION_COLUMNS
from holdfast.sources import files

SESSIONS_TABLE = "bet_sessions"
EXPORT_LINES_TABLE = "session_csv_lines"
FEATURES_TABLE = "stored_features"
SCORES_TABLE = "model_scores"
REQUESTS_TABLE = "what_if_requests"
LINEAR_MODEL_TABLE = "linear_model"
TREE_MODEL_TABLE = "tree_model"

# The score table contains multiple models, so reports are grouped by model.
MODEL_GROUP_KEYS = ("model_name",)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without transforming it. Fails if the table does not exist."""
    return spark.read.parquet(table_path(data_dir, name))


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the session table and clean it for use by the operators."""
    return clean_sessions(read_table(spark, data_dir, SESSIONS_TABLE))


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Replace NaN with null and add any missing session columns as nulls.

    The operators rely on this because Spark treats NaN as greater than any other numeric value.
    """
    dtypes = dict(sessions.dtypes)
    existing_exprs = [
        (
            f"nanvl({quote_identifier(name)}, NULL) AS {quote_identifier(name)}"
            if dtype in ("double", "float")
            else quote_identifier(name)
        )
        for name, dtype in dtypes.items()
    ]
    missing_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in SESSION_COLUMNS.items()
        if name not in dtypes
    ]
    return sessions.selectExpr(*existing_exprs, *missing_exprs)


def has_features(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the feature table exists as Parquet or CSV."""
    return any(
        files.exists(spark, f"{data_dir}/{FEATURES_TABLE}.{suffix}")
        for suffix in ("parquet", "csv")
    )


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature table from Parquet, falling back to CSV. Legacy tables name the `churn` label `target`."""
    csv_path = f"{data_dir}/{FEATURES_TABLE}.csv"
    if files.exists(spark, csv_path) and not files.exists(
        spark, table_path(data_dir, FEATURES_TABLE)
    ):
        df = _read_feature_csv(spark, csv_path)
    else:
        df = read_table(spark, data_dir, FEATURES_TABLE)
    return (
        df.drop("target")
        if "churn" in df.columns
        else df.withColumnRenamed("target", "churn")
    )


def _read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.csv(path, header=True, escape='"')

    def build_cast_expr(name: str) -> str:
        column = quote_identifier(name)
        if name == "user_id":
            return column
        # pandas writes one-hot flags as True and False.
        numeric_expr = f"CASE {column} WHEN 'True' THEN 1D WHEN 'False' THEN 0D ELSE double({column}) END"
        return (
            f"int({numeric_expr}) AS {column}"
            if name in ("churn", "target")
            else f"{numeric_expr} AS {column}"
        )

    return raw_df.selectExpr(*map(build_cast_expr, raw_df.columns))


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scores per model and user, dropping null probabilities and duplicate rows."""
    return (
        read_table(spark, data_dir, SCORES_TABLE)
        .where("probability IS NOT NULL")
        .distinct()
    )


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores that have both a predicted and an actual label, for evaluation."""
    return read_scores(spark, data_dir).where(
        "actual IS NOT NULL AND predicted IS NOT NULL"
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read what-if requests, dropping duplicate submissions."""
    return read_table(spark, data_dir, REQUESTS_TABLE).distinct()
