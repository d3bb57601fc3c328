"""Incrementally update the user-level table from session batches, without rereading earlier batches."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import history
from holdfast.functions.sql import aliased_columns, total
from holdfast.operators.labels import group_by_user
from holdfast.schemas import SESSION_SCHEMA
from holdfast.sources import files
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import clean_sessions

logger = logging.getLogger(__name__)

BATCH_FOLDER = "session_batches"

# Per-user state: column -> (aggregate expression over sessions, function that merges partial aggregates).
# The label and mean are derived at read time, since a late-arriving session can become a user's first session.
_STATE_AGGREGATES = {
    "total_sessions": ("count(*)", "sum"),
    "opening": (history.first_row(), "min"),
    "last_session": ("max(timestamp)", "max"),
    "total_bet": (total("bet_amount"), "sum"),
    "bets": ("count(bet_amount)", "sum"),
    "total_deposits": (total("deposit_amount"), "sum"),
    "deposits": (history.DEPOSIT_COUNT, "sum"),
    "total_withdrawals": (total("withdrawal_amount"), "sum"),
    "latest_tier": (history.last_non_null_row("vip_tier"), "max"),
    "earliest_country": (history.first_non_null_row("country"), "min"),
}


class UserTable:
    """Per-user aggregates, persisted as `user_table` in an output folder."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self._stored = KeyedTable(
            spark, OutputFolder(spark, output_dir).path("user_table"), "user_id"
        )

    def has_batch(self, batch_id: str) -> bool:
        """Return whether the batch has already been applied."""
        return self._stored.has_batch(batch_id)

    def apply(self, batches: Mapping[str, DataFrame]) -> None:
        """Aggregate and upsert session batches, one commit each. Already applied batch IDs are skipped unread."""
        for batch_id, sessions in batches.items():
            if self.has_batch(batch_id):
                logger.info("Batch %s is already applied", batch_id)
                continue
            users = group_by_user(sessions).agg(
                *aliased_columns(
                    **{name: expr for name, (expr, _) in _STATE_AGGREGATES.items()}
                )
            )
            self._stored.upsert(
                self._merged(users) if self._stored.batch_count() else users, batch_id
            )

    def _merged(self, users: DataFrame) -> DataFrame:
        """Merge a batch's aggregates with the stored state, returning only the users in the batch."""
        updates = materialize(users)
        existing = self._stored.read().join(updates, "user_id", "left_semi")
        merge_exprs = {
            name: f"{merge_func}({name})"
            for name, (_, merge_func) in _STATE_AGGREGATES.items()
        }
        return (
            existing.unionByName(updates)
            .groupBy("user_id")
            .agg(*aliased_columns(**merge_exprs))
        )

    def read(self) -> DataFrame:
        """Return per-user statistics and churn labels, equivalent to a full recompute over all applied batches."""
        return self._stored.read().selectExpr(
            "user_id",
            "total_sessions",
            "opening.timestamp AS first_session",
            "last_session",
            "total_bet",
            "try_divide(total_bet, bets) AS avg_bet",
            "total_deposits",
            "total_withdrawals",
            "latest_tier.vip_tier",
            "earliest_country.country",
            f"{history.churn('opening', 'deposits')} AS churn",
        )


def refresh_user_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the new batches in `session_batches/` to the stored user table and return the table.

    Each batch is a folder of Parquet files and is only processed once it has a `_SUCCESS` marker.
    """
    table = UserTable(spark, output_dir)
    batches_dir = f"{data_dir}/{BATCH_FOLDER}"
    pending_batches = [
        name
        for name in files.list_names(spark, batches_dir)
        if not table.has_batch(name)
    ]
    ready_batches = [
        name
        for name in pending_batches
        if files.exists(spark, f"{batches_dir}/{name}/_SUCCESS")
    ]
    reader = spark.read.schema(SESSION_SCHEMA)
    table.apply(
        {
            name: clean_sessions(reader.parquet(f"{batches_dir}/{name}"))
            for name in ready_batches
        }
    )
    return table.read()
