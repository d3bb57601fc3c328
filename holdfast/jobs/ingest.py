"""Jobs that ingest CSV session exports into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.history import EXPORT_LINE_TIE_BREAK
from holdfast.functions.sql import aliased_columns
from holdfast.operators import labels, profiling
from holdfast.schemas import SESSION_COLUMNS
from holdfast.sources import tables
from holdfast.sources.csv_exports import (
    SessionExports,
    get_valid_records,
    read_export_lines,
    get_rejected_records,
)
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.scratch import materialize, stage_as_parquet

logger = logging.getLogger(__name__)

_VERSION_KEY = "(source_file, source_line)"


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = SessionExports(read_export_lines(spark, data_dir))
    exports.warn_of_absent_columns()
    return exports.records()


def load_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports into a typed session table and quarantine malformed records.

    Writes `bet_sessions.parquet`, `rejected_records.csv` and `load_summary.csv`, which counts accepted
    records and rejections by reason. Returns the session table.
    """
    records = stage_as_parquet(_read_records(spark, data_dir), "records")
    output = OutputFolder(spark, output_dir)
    outcome_counts = records.groupBy(
        *aliased_columns(outcome="coalesce(problem, 'accepted')")
    ).agg(*aliased_columns(records="count(*)"))
    output.write_reports(
        {"rejected_records": lambda: get_rejected_records(records)},
        summaries={"load_summary": lambda: outcome_counts},
    )
    return output.write_table(tables.SESSIONS_TABLE, get_valid_records(records))


def load_and_label(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the CSV exports, summarise them, and label each user as churned or retained.

    Timestamp ties are broken by file name and line number. Writes `churn_labels.parquet` and the
    `dataset_summary`, `missing_values` and `churn_overview` reports. Returns the churn labels.
    """
    records = stage_as_parquet(
        get_valid_records(_read_records(spark, data_dir)), "records"
    )
    output = OutputFolder(spark, output_dir)
    churn_labels = output.write_table(
        "churn_labels", labels.build_label_report(records, EXPORT_LINE_TIE_BREAK)
    )
    sessions = records.drop("file_name", "line_no")
    output.write_reports(
        summaries={
            "dataset_summary": lambda: profiling.summarise_sessions(sessions),
            "missing_values": lambda: profiling.missing_values(sessions),
            "churn_overview": lambda: labels.churn_overview(churn_labels),
        }
    )
    return churn_labels


def merge_session_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, resent and corrected sessions from the CSV exports into a stored session table.

    The first run initialises `merged_sessions` from the sessions in `data_dir`. For each session, the record with
    the latest file name and line number is kept, including across runs, so the merge is idempotent and handles
    out-of-order exports. Returns the merged table, with the `source_file` of each changed session.
    """
    target_table = KeyedTable(
        spark, OutputFolder(spark, output_dir).path("merged_sessions"), "session_id"
    )
    records = get_valid_records(_read_records(spark, data_dir))
    changes = _get_latest_versions(
        records, source_file="file_name", source_line="line_no"
    )
    if not target_table.batch_count():
        sessions = tables.read_sessions(spark, data_dir)
        target_table.upsert(
            _get_latest_versions(
                sessions, source_file="string(NULL)", source_line="bigint(NULL)"
            ),
            "start",
        )

    existing_versions = (
        target_table.read()
        .filter("source_file IS NOT NULL")
        .selectExpr("session_id", f"{_VERSION_KEY} AS held")
    )
    joined = changes.join(existing_versions, "session_id", "left")
    upserts = materialize(
        joined.filter(f"held IS NULL OR {_VERSION_KEY} > held").drop("held")
    )
    if upserts.isEmpty():
        logger.info("The exports hold nothing new")
    else:
        target_table.upsert(upserts, f"merge_{target_table.batch_count()}")
    return target_table.read().drop("source_line")


def _get_latest_versions(sessions: DataFrame, **lineage_exprs: str) -> DataFrame:
    """Return the latest record per session. The rank filter also runs pre-shuffle, so duplicates cannot cause skew."""
    version_rank = "row_number() OVER (PARTITION BY session_id ORDER BY source_file DESC, source_line DESC)"
    versions = sessions.filter("session_id IS NOT NULL").select(
        *SESSION_COLUMNS, *aliased_columns(**lineage_exprs)
    )
    return (
        versions.select("*", *aliased_columns(age=version_rank))
        .filter("age = 1")
        .drop("age")
    )
