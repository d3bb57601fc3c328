"""Score users and what-if scenarios, and export at-risk users."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.economics import Economics
from holdfast.functions.risk import ATTENTION_BANDS
from holdfast.jobs.training import in_sample_metrics
from holdfast.models.base import Model
from holdfast.models.package import (
    BEST_MODEL,
    SESSION_MODEL,
    ModelPackage,
    read_stored_model,
)
from holdfast.models.preprocessing import ServingPreprocessor
from holdfast.models.scenarios import evaluate_scenarios
from holdfast.models.training import fit_default_model
from holdfast.operators import risk
from holdfast.operators.features import (
    build_first_session_matrix,
    find_sparse_one_hot_features,
    build_serving_matrix,
)
from holdfast.sources import tables
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.scratch import materialize

logger = logging.getLogger(__name__)


def score_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bands: Sequence[str] = ATTENTION_BANDS,
    economics: Economics = Economics(),
) -> DataFrame:
    """Score all users in the saved feature table with the stored model and return the risk list.

    Writes the users in `bands` to `high_risk_users.csv`, along with the `risk_bands` and `value_at_risk` reports.
    """
    model = read_stored_model(spark, data_dir)
    feature_table = tables.read_features(spark, data_dir)
    return _write_risk_reports(
        model, feature_table, OutputFolder(spark, output_dir), bands, economics
    )


def score_from_scratch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bands: Sequence[str] = ATTENTION_BANDS,
    economics: Economics = Economics(),
) -> DataFrame:
    """Build the risk list without requiring saved features or a saved model.

    Reuses the feature table and model in `output_dir` if present. If the model is missing, fits the default model.
    If the features are missing, derives them from sessions using the saved model's preprocessor (raising an error if
    it has none), or the dashboard's preprocessing if no model is saved. Writes the same outputs as `score_users`.
    """
    output = OutputFolder(spark, output_dir)
    model_path = output.path(BEST_MODEL)
    package = (
        ModelPackage.load(spark, model_path)
        if ModelPackage.exists(spark, model_path)
        else None
    )
    features = None
    if tables.has_features(spark, output.root):
        feature_table = tables.read_features(spark, output.root)
    elif package:
        feature_table = package.prepare(
            materialize(
                build_first_session_matrix(tables.read_sessions(spark, data_dir))
            )
        )
    else:
        matrix = materialize(
            build_serving_matrix(tables.read_sessions(spark, data_dir))
        )
        preprocessor = ServingPreprocessor.fit(matrix)
        feature_table = materialize(preprocessor.encode(matrix))
        features = preprocessor.one_hot.feature_names(feature_table)

    if package is None:
        package = fit_default_model(feature_table, features)
        output.write_summary("default_model_quality", in_sample_metrics(spark, package))
    return _write_risk_reports(package.model, feature_table, output, bands, economics)


def score_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    bands: Sequence[str] = ATTENTION_BANDS,
    economics: Economics = Economics(),
) -> DataFrame:
    """Build the risk list directly from sessions, using the `session_model` saved in `output_dir`.

    Applies the same preprocessing used in training. Writes the same outputs as `score_users`.
    """
    output = OutputFolder(spark, output_dir)
    package = ModelPackage.load(spark, output.path(SESSION_MODEL))
    feature_table = package.prepare(
        materialize(build_first_session_matrix(tables.read_sessions(spark, data_dir)))
    )
    return _write_risk_reports(package.model, feature_table, output, bands, economics)


def score_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    economics: Economics = Economics(),
) -> DataFrame:
    """Score what-if scenarios with the stored model and report whether each chosen retention action is profitable.

    Writes and returns `scenario_scores.parquet`.
    """
    requests = tables.read_requests(spark, data_dir)
    users = tables.read_features(spark, data_dir)
    scenarios = evaluate_scenarios(
        read_stored_model(spark, data_dir), requests, users, economics
    )
    return OutputFolder(spark, output_dir).write_table("scenario_scores", scenarios)


def export_audience(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bands: Sequence[str] = ATTENTION_BANDS,
    min_vip_level: float | None = 2.0,
    min_session_length: float | None = 15.0,
) -> DataFrame:
    """Export the scored users in the given risk bands who meet a minimum VIP level and session length.

    Writes and returns `audience.csv`.
    """
    scores = tables.read_scores(spark, data_dir)
    features = tables.read_features(spark, data_dir)
    audience = risk.select_audience(
        scores,
        features,
        tables.MODEL_GROUP_KEYS,
        bands,
        min_vip_level,
        min_session_length,
    )
    return OutputFolder(spark, output_dir).write_csv("audience", audience)


def _write_risk_reports(
    model: Model,
    feature_table: DataFrame,
    output: OutputFolder,
    bands: Sequence[str],
    economics: Economics,
) -> DataFrame:
    available_features = {
        *feature_table.columns,
        *find_sparse_one_hot_features(feature_table, model.features),
    }
    if missing_features := [
        name for name in model.features if name not in available_features
    ]:
        logger.warning(
            "The table lacks these features of the model, which count as 0: %s",
            ", ".join(missing_features),
        )
    scores = materialize(model.predict(feature_table))
    output.write_reports(
        {"high_risk_users": lambda: risk.risk_list(scores, bands)},
        summaries={
            "risk_bands": lambda: risk.compute_band_distribution(scores),
            "value_at_risk": lambda: risk.compute_exposure(scores, economics=economics),
        },
    )
    return risk.risk_list(scores)
