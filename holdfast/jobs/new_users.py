"""Score new users from their first session, using a model trained on earlier users."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from holdfast.concurrency import run_concurrently
from holdfast.functions.history import EXPORT_LINE_TIE_BREAK
from holdfast.functions.sql import aliased_columns
from holdfast.models.linear import LogisticLearner
from holdfast.models.package import ModelPackage
from holdfast.models.preprocessing import Preprocessor
from holdfast.operators import labels
from holdfast.operators.evaluation import roc_auc
from holdfast.operators.features import build_first_session_matrix
from holdfast.operators.risk import ALERT_COLUMNS
from holdfast.sources.constants import create_literal_table
from holdfast.sources.csv_exports import (
    SessionExports,
    get_valid_records,
    read_export_lines,
    get_rejected_records,
)
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.scratch import materialize, stage_as_parquet
from holdfast.sources.tables import read_sessions

NEW_USER_MODEL = "new_user_model"

# Preprocessed features included in the output alongside each new user's score.
_DISPLAY_FEATURES = (
    "first_session_user_age",
    "first_session_vip_tier_encoded",
    "first_session_country_encoded",
    "first_session_payment_method_encoded",
)
_QUARTERLY_COLUMNS = {
    "quarter_start": "date",
    **dict.fromkeys(
        ("train_users", "train_churned", "new_users", "new_churned"), "bigint"
    ),
    **dict.fromkeys(("mean_probability", "roc_auc", "previous_roc_auc"), "double"),
}


def score_new_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the session history and score the users who appear only in the CSV exports.

    Saves the `new_user_model` package and scores using only the reloaded copy. Writes malformed records to
    `rejected_records.csv`, scores to `new_user_scores.parquet`, and users with a churn probability above 50% to
    `new_user_alerts.csv`. Returns the scores.
    """
    output = OutputFolder(spark, output_dir)
    existing_users = materialize(
        build_first_session_matrix(read_sessions(spark, data_dir))
    )
    package = ModelPackage.load(
        spark,
        output.publish(NEW_USER_MODEL, partial(_train(existing_users).save, spark)),
    )

    records = stage_as_parquet(
        SessionExports(read_export_lines(spark, data_dir)).records(), "records"
    )
    output.write_csv("rejected_records", get_rejected_records(records))
    first_sessions = build_first_session_matrix(
        get_valid_records(records),
        tie_break=EXPORT_LINE_TIE_BREAK,
        first_session_id="session_id",
    )
    scored = package.score_first_sessions(
        first_sessions.join(existing_users, "user_id", "left_anti")
    )
    columns = [
        "user_id",
        "first_session_id",
        *_DISPLAY_FEATURES,
        *aliased_columns(**ALERT_COLUMNS),
    ]
    scores = output.write_table("new_user_scores", scored.select(*columns))
    output.write_csv("new_user_alerts", scores.filter("alert"))
    return scores


def retrain_quarterly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain as of each quarter's start, and evaluate the new and previous models on that quarter's new users.

    No model is trained for a quarter whose history lacks either churned or retained users. Sessions with a null
    timestamp are ignored. Saves each model as `model_<quarter start>`, and writes and returns `quarterly_quality.csv`.

    Sessions are aggregated per user only once. Labels are point-in-time: a user counts as churned on a given date
    unless they redeposited before it.
    """
    sessions = read_sessions(spark, data_dir).filter("timestamp IS NOT NULL")
    first_sessions = build_first_session_matrix(
        sessions, timestamp="timestamp", deposit_amount="deposit_amount"
    )
    date_columns = aliased_columns(
        quarter="trunc(date(timestamp), 'QUARTER')",
        redeposit_date="date(first_redeposit_time)",
    )
    users_with_dates = labels.with_first_redeposit(first_sessions, sessions).select(
        "*", *date_columns
    )
    users = materialize(
        users_with_dates.drop("timestamp", "deposit_amount", "first_redeposit_time")
    )
    output = OutputFolder(spark, output_dir)

    def train_as_of(quarter_start: date) -> tuple[int, int, ModelPackage | None]:
        train_users = users.filter(col("quarter") < quarter_start)
        train_users = train_users.withColumn(
            "churn", when(col("redeposit_date") < quarter_start, 0).otherwise(1)
        )
        counts = labels.churn_overview(train_users).first()
        if not (counts.churned and counts.retained):
            return counts.users, counts.churned, None
        package = _train(train_users)
        output.publish(f"model_{quarter_start}", partial(package.save, spark))
        return counts.users, counts.churned, package

    def evaluate(
        package: ModelPackage | None, quarter_start: date
    ) -> tuple[float | None, float | None]:
        if package is None:
            return None, None
        scored = package.score_first_sessions(
            users.filter(col("quarter") == quarter_start)
        )
        scores = materialize(scored.selectExpr("churn AS actual", "probability"))
        return (
            scores.agg(avg("probability")).first()[0],
            roc_auc(scores).first().roc_auc,
        )

    cohorts = sorted(
        users.groupBy("quarter")
        .agg(*aliased_columns(**labels.CHURN_MEASURES))
        .collect()
    )
    train_results = list(
        run_concurrently(
            spark,
            {
                cohort.quarter: partial(train_as_of, cohort.quarter)
                for cohort in cohorts
            },
        ).values()
    )

    def build_report_row(index: int) -> tuple:
        cohort, (*train_counts, package) = cohorts[index], train_results[index]
        _, previous_auc = evaluate(
            train_results[index - 1][-1] if index else None, cohort.quarter
        )
        return (
            str(cohort.quarter),
            *train_counts,
            cohort.users,
            cohort.churned,
            *evaluate(package, cohort.quarter),
            previous_auc,
        )

    rows = run_concurrently(
        spark,
        {index: partial(build_report_row, index) for index in range(len(cohorts))},
    ).values()
    return output.write_summary(
        "quarterly_quality",
        create_literal_table(spark, rows, **_QUARTERLY_COLUMNS).coalesce(1),
    )


def _train(matrix: DataFrame) -> ModelPackage:
    """Fit and package a preprocessor and logistic regression on a materialized `build_first_session_matrix` result."""
    preprocessor = Preprocessor.fit(matrix)
    feature_table = materialize(preprocessor.encode(matrix))
    model = LogisticLearner().fit(
        feature_table, preprocessor.one_hot.feature_names(feature_table)
    )
    return ModelPackage("logistic_regression", model, preprocessor=preprocessor)
