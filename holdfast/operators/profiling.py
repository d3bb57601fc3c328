"""Data profiling for session tables: row counts, missing values and category distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import NumericType

from holdfast.functions.sql import (
    balanced_sum,
    array,
    flag,
    literal,
    aliased_columns,
    quote_identifier,
    struct,
    total,
)
from holdfast.operators.skew import SKETCH_SHARD
from holdfast.sources.constants import create_literal_table
from holdfast.sources.scratch import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def summarise_sessions(sessions: DataFrame) -> DataFrame:
    """Return a single row with the table size, exact distinct user and session counts, date range and null count."""
    # Two distinct counts make Spark duplicate each row, so project only the required columns first.
    null_count = balanced_sum(
        [flag(f"{quote_identifier(name)} IS NULL") for name in sessions.columns]
    )
    return sessions.select(
        "user_id", "session_id", "date", *aliased_columns(gaps=null_count)
    ).agg(
        *aliased_columns(
            n_rows="count(*)",
            n_columns=literal(len(sessions.columns)),
            n_users="count(DISTINCT user_id)",
            n_sessions="count(DISTINCT session_id)",
            first_date="min(date)",
            last_date="max(date)",
            missing_cells=total("gaps"),
            sessions_per_user="try_divide(count(*), count(DISTINCT user_id))",
        )
    )


def null_count_exprs(df: DataFrame) -> dict[str, str]:
    """Return aggregate expressions that count the nulls in each column, keyed by alias."""
    return {
        f"_gaps_{index}": f"count(*) - count({quote_identifier(name)})"
        for index, name in enumerate(df.columns)
    }


def missing_values(df: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Return one row per column with nulls, ranked by descending null count. All columns are counted in one aggregation.

    To avoid rescanning `df`, pass a `rollup` with its `null_count_exprs` aggregates and its row count as `sessions`.
    """
    if rollup is None:
        rollup = df.agg(*aliased_columns(sessions="count(*)", **null_count_exprs(df)))
    column_stats = [
        struct(
            column_name=literal(name),
            data_type=literal(dtype),
            missing_count=f"sum({null_count_column})",
        )
        for (name, dtype), null_count_column in zip(
            df.dtypes, null_count_exprs(df), strict=True
        )
    ]
    return (
        rollup.agg(
            *aliased_columns(n_rows="sum(sessions)", tallies=array(column_stats))
        )
        .selectExpr("inline(tallies)", "n_rows")
        .filter("missing_count > 0")
        .select(
            "column_name",
            "data_type",
            "missing_count",
            *aliased_columns(
                missing_pct="100 * missing_count / n_rows",
                severity="CASE WHEN missing_pct > 50 THEN 'high' WHEN missing_pct > 10 THEN 'medium' ELSE 'low' END",
            ),
        )
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY missing_count DESC, column_name) AS worst_rank",
        )
    )


def count_category_levels(sessions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the session count and share of each non-null level per categorical column, with the column's cardinality."""
    level_counts = materialize(
        sessions.unpivot([], list(columns), "column_name", "level")
        .filter("level IS NOT NULL")
        .groupBy("column_name", "level")
        .agg(*aliased_columns(sessions="count(*)"))
    )
    column_totals = level_counts.groupBy("column_name").agg(
        *aliased_columns(filled="sum(sessions)", distinct_levels="count(*)")
    )
    # Broadcast the totals (one row per column); a window would put all of a column's levels in one task.
    return level_counts.join(broadcast(column_totals), "column_name").selectExpr(
        "column_name",
        "level",
        "sessions",
        "sessions / filled AS share",
        "distinct_levels",
    )


def approximate_distinct_counts(sessions: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per game type and overall. Only HyperLogLog sketches are shuffled."""
    shards = sessions.select("*", *aliased_columns(shard=SKETCH_SHARD)).groupBy(
        "game_type", "shard"
    )
    sketch_aggs = aliased_columns(
        n_rows="count(*)",
        users=f"hll_sketch_agg(user_id, {SKETCH_BITS})",
        sessions=f"hll_sketch_agg(session_id, {SKETCH_BITS})",
    )
    sketches = materialize(shards.agg(*sketch_aggs))

    def estimate_expr(sketch: str) -> str:
        # Union the sketch with itself, because the estimate of an unmerged sketch depends on row order.
        return f"hll_sketch_estimate(hll_union(hll_union_agg({sketch}), hll_union_agg({sketch})))"

    merge_aggs = aliased_columns(
        n_rows=total("n_rows"),
        approx_users=estimate_expr("users"),
        approx_sessions=estimate_expr("sessions"),
    )
    game_counts = (
        sketches.groupBy("game_type")
        .agg(*merge_aggs)
        .filter("game_type IS NOT NULL")
        .selectExpr("'game' AS scope", "*")
    )
    return game_counts.unionByName(
        sketches.agg(*merge_aggs).selectExpr(
            "'all' AS scope", "'all' AS game_type", "*"
        )
    )


def summarise_features(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the position, missing value count and exact distinct count of each numeric feature."""
    values = array(
        f"nanvl(double({quote_identifier(name)}), NULL)" for name in features
    )
    value_counts = (
        table.selectExpr(f"posexplode({values}) AS (place, value)")
        .groupBy("place", "value")
        .count()
    )
    summary = value_counts.groupBy("place").agg(
        *aliased_columns(
            users="sum(count)",
            missing_count="sum(if(value IS NULL, count, 0))",
            distinct_values="count(value)",
        )
    )
    feature_rows = [(index, name, index + 1) for index, name in enumerate(features)]
    feature_lookup = create_literal_table(
        table.sparkSession,
        feature_rows,
        place="int",
        feature="string",
        feature_no="int",
    )
    feature_stats = (
        feature_lookup.join(summary, "place", "left").drop("place").fillna(0)
    )
    return feature_stats.select("*", *aliased_columns(is_binary="distinct_values = 2"))
