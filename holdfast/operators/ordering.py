"""Ranks and running totals within groups of any size.

A standard window processes each group in a single task. This module splits the sorted rows into contiguous
blocks, computes a cumulative sum within each block, and offsets it by the totals of the group's preceding blocks.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from holdfast.functions.sql import aliased_columns, seeded_hash
from holdfast.operators.skew import fits_broadcast
from holdfast.shipping import ship_library
from holdfast.sources.scratch import materialize

# Pseudo-random orderings are bucketed by the leading hash bits into 16,384 evenly sized blocks.
_HASH_BLOCK_BITS = 14


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    value_exprs: Mapping[str, str],
    block: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add a running total `<name>` and a group total `<name>_total` for each entry in `value_exprs`.

    Group keys and values must not be null, and `order_by` must be unique within a group. The expression
    "1" gives the rank. By default the blocks are range partitions, which adapt to any distribution. Alternatively,
    `block` is an expression that splits the sort order evenly, which avoids materializing the rows. Either way the rows
    are shuffled once. `tasks` sets the number of range partitions, which Spark otherwise derives from the size in bytes.
    """
    block_keys = [*group_by, "_block"]
    if block is None:
        # Range boundaries are sampled, so materialize the rows to keep them stable across both reads.
        partitioned = (
            df.repartitionByRange(tasks, *group_by, *order_by)
            if tasks
            else df.repartitionByRange(*group_by, *order_by)
        )
        blocks = materialize(
            partitioned.sortWithinPartitions(*group_by, *order_by).withColumn(
                "_block", spark_partition_id()
            )
        )
        if blocks.rdd.getNumPartitions() <= 1:
            # Spark found the data small enough for a single partition, so no block offsets are needed.
            return with_window_running_totals(
                blocks.coalesce(1), block_keys, order_by, value_exprs
            ).drop("_block")
        partial_sums = _cumsum_within_partitions(blocks, group_by, value_exprs)
        offsets = materialize(_compute_block_offsets(blocks, group_by, value_exprs))
        offsets = (
            broadcast(offsets) if fits_broadcast(offsets) else offsets.hint("merge")
        )
    else:
        blocks = df.withColumn("_block", F.expr(block))
        cumulative_window = (
            Window.partitionBy(*block_keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        partial_sums = blocks.withColumns(
            {
                name: F.expr(f"sum({expr})").over(cumulative_window)
                for name, expr in value_exprs.items()
            }
        )
        # The window output is already partitioned and sorted for a sort-merge join.
        offsets = _compute_block_offsets(blocks, group_by, value_exprs).hint("merge")
    running_totals = {name: col(name) + col(f"_{name}_before") for name in value_exprs}
    return (
        partial_sums.join(offsets, block_keys)
        .withColumns(running_totals)
        .drop("_block", *(f"_{name}_before" for name in value_exprs))
    )


def _cumsum_within_partitions(
    blocks: DataFrame, group_by: Sequence[str], value_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute per-group cumulative sums within sorted partitions, avoiding a window's extra shuffle and sort."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row = None
        for batch in batches:
            is_group_boundary = np.zeros(batch.num_rows - 1, bool)
            for name in group_by:
                is_group_boundary |= (
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    .fill_null(True)
                    .to_numpy(False)
                )
            continues_group = last_row and all(
                last_row[name] == batch[name][:1] for name in group_by
            )
            for name in value_exprs:
                sums = [
                    np.cumsum(group_values)
                    for group_values in np.split(
                        batch[name].to_numpy(), np.flatnonzero(is_group_boundary) + 1
                    )
                ]
                sums[0] += last_row[name][0].as_py() if continues_group else 0
                batch = batch.set_column(
                    batch.schema.get_field_index(name),
                    name,
                    pa.array(np.concatenate(sums)),
                )
            last_row = batch[-1:]
            yield batch

    ship_library(blocks.sparkSession)
    input_df = blocks.withColumns(
        {name: F.expr(f"({expr}) + 0L") for name, expr in value_exprs.items()}
    )
    return input_df.mapInArrow(accumulate, input_df.schema.toNullable())


def _compute_block_offsets(
    blocks: DataFrame, group_by: Sequence[str], value_exprs: Mapping[str, str]
) -> DataFrame:
    """Return the sum of preceding blocks and the group total per group and block. The window reads one row per block."""
    block_sums = blocks.groupBy(*group_by, "_block").agg(
        *aliased_columns(**{name: f"sum({expr})" for name, expr in value_exprs.items()})
    )
    frame = f"{partition_by_clause(group_by)} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND"
    offset_exprs = {
        f"_{name}_before": f"coalesce(sum({name}) OVER ({frame} 1 PRECEDING), 0)"
        for name in value_exprs
    }
    total_exprs = {
        f"{name}_total": f"sum({name}) OVER ({frame} UNBOUNDED FOLLOWING)"
        for name in value_exprs
    }
    return block_sums.select(
        *group_by, "_block", *aliased_columns(**offset_exprs, **total_exprs)
    )


def with_window_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    value_exprs: Mapping[str, str],
) -> DataFrame:
    """Add the same columns as `with_running_totals` using a standard window, for groups known to be small."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    frames = {
        "": window.rowsBetween(Window.unboundedPreceding, 0),
        "_total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            name + suffix: F.expr(f"sum({expr})").over(frame)
            for name, expr in value_exprs.items()
            for suffix, frame in frames.items()
        }
    )


def with_random_rank(
    df: DataFrame,
    group_by: Sequence[str],
    hash_columns: Sequence[str],
    seed: int,
    purpose: str,
) -> DataFrame:
    """Add `rank`, from 1 to the group's `rank_total`, in a deterministic pseudo-random order.

    For a given seed and purpose, the order depends only on `hash_columns`, which must be unique within a group.
    """
    hashed = df.withColumn("_draw", F.expr(seeded_hash(seed, purpose, *hash_columns)))
    block = f"shiftright(_draw, {64 - _HASH_BLOCK_BITS})"
    return with_running_totals(
        hashed, group_by, ["_draw", *hash_columns], {"rank": "1"}, block
    ).drop("_draw")


def partition_by_clause(columns: Sequence[str]) -> str:
    """Return a window's PARTITION BY clause, or an empty string if there are no columns."""
    return f"PARTITION BY {', '.join(columns)}" if columns else ""
