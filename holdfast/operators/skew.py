"""Join and partitioning helpers for skewed data, where one key holds a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, xxhash64

from holdfast.sources.scratch import materialize

# Below this row count, a single task processes a key in a fraction of a second.
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Each task produces a sketch. Grouping by this shard first distributes the merge, which would otherwise run in one task.
SKETCH_SHARD = "mod(spark_partition_id(), 512)"


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = 0) -> list:
    """Return the non-null keys that are too large for a single task and have at least `min_rows` rows.

    The list only selects between two exact execution strategies, so it does not affect results. It is capped
    at `MAX_HOT_KEYS`; any qualifying key left out has less than 1 / `MAX_HOT_KEYS` of the rows.
    """
    key_counts = rows.select(key).filter(col(key).isNotNull()).groupBy(key).count()
    return find_hot_keys_from_counts(key_counts, key, "count", min_rows)


def find_hot_keys_from_counts(
    key_counts: DataFrame, key: str, size: str, min_rows: int = 0
) -> list:
    """Return the hot keys from precomputed per-key row counts in the `size` column. See `find_hot_keys`."""
    hot_key_counts = key_counts.select(key, size).filter(
        col(size) >= max(HOT_KEY_ROWS, min_rows)
    )
    return [
        row[key] for row in hot_key_counts.orderBy(desc(size), key).take(MAX_HOT_KEYS)
    ]


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is small enough to broadcast, based on its size serialized as JSON."""
    size_bytes = table.agg(expr("sum(octet_length(to_json(struct(*))))")).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


class SkewAwareLookup:
    """A lookup table with one row per `key`, for joining to a much larger and possibly skewed DataFrame.

    The table is materialized and measured once, and broadcast if it is small. Otherwise only the rows for hot
    keys are broadcast, and the remaining, evenly distributed keys use a sort-merge join. This split costs an
    extra scan of the large side and is skipped when there are no hot keys (null included).
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = materialize(table)
        self.key = key
        self.is_small = fits_broadcast(self.table)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup table's columns to `rows` using an `inner` or `left` join."""
        if self.is_small:
            return rows.join(broadcast(self.table), self.key, how)
        # Without the hint, Spark could still broadcast either side based only on a size estimate.
        hinted_table = self.table.hint("merge")
        hot_keys = find_hot_keys_from_counts(
            rows.groupBy(self.key).agg(F.count("*").alias("_rows")), self.key, "_rows"
        )
        if not hot_keys:
            return rows.join(hinted_table, self.key, how)
        is_hot = col(self.key).isNull() | col(self.key).isin(
            [key for key in hot_keys if key is not None]
        )
        hot_joined = rows.filter(is_hot).join(
            broadcast(self.table.filter(is_hot)), self.key, how
        )
        return hot_joined.unionByName(
            rows.filter(~is_hot).join(hinted_table, self.key, how)
        )


def join_low_cardinality(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner-join on a low-cardinality key.

    A small `table` is broadcast. A large one is replicated once per shuffle partition, and `rows` is salted
    across the replicas by a hash of its `spread_by` column.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key)
    num_salts = _get_shuffle_partitions(rows)
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    replicated = table.selectExpr(
        "*", f"explode(sequence(0L, {num_salts - 1}L)) AS _salt"
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the Spark session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(rows: DataFrame, count: int, min_task_rows: int) -> int:
    """Return the number of tasks for `count` rows, capped at the shuffle partition count but never less than two."""
    return max(2, min(_get_shuffle_partitions(rows), count // min_task_rows))


def overall(rows: DataFrame, agg_expr: str) -> Column:
    """Return a global aggregate as a scalar subquery, which any row can use without a join."""
    return rows.agg(expr(agg_expr)).scalar()


def ensure_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a stored or materialized table before expensive per-row work, if it has fewer partitions than cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )
