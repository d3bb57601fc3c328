"""Quantiles, box plots and histograms.

Spark's exact `percentile` collects all values of a column in a single task. These operators count each
distinct value instead, and derive quantiles from distributed running totals of the counts.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from holdfast.functions.sql import (
    array,
    is_finite,
    literal,
    aliased_columns,
    quote_identifier,
    struct,
    total,
)
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.skew import SKETCH_SHARD, SkewAwareLookup, overall
from holdfast.sources.constants import create_literal_table
from holdfast.sources.scratch import materialize

MEDIAN = {"median": Fraction(1, 2)}
QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per finite value of each numeric column, returning `(*by, column_name, value, weight)`."""
    values = array(f"double({quote_identifier(name)})" for name in columns)
    unpivoted = df.selectExpr(
        *by, f"posexplode({values}) AS (column_no, value)"
    ).filter(is_finite("value"))
    counts = unpivoted.groupBy(*by, "column_no", "value").agg(
        *aliased_columns(weight="count(*)")
    )
    return counts.selectExpr(
        *by,
        f"{array(map(literal, columns))}[column_no] AS column_name",
        "value",
        "weight",
    )


def compute_quantiles(
    counts: DataFrame, levels: Mapping[str, Fraction], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per column from `value_counts`, named by the keys of `levels`."""
    group_keys = [*by, "column_name"]
    cumulative = with_running_totals(counts, group_keys, ["value"], {"seen": "weight"})
    return cumulative.groupBy(*group_keys).agg(
        *aliased_columns(**_quantile_agg_exprs(levels))
    )


def _quantile_agg_exprs(levels: Mapping[str, Fraction]) -> dict[str, str]:
    """Build quantile aggregates. Positions use integer arithmetic, as doubles can fall just below a whole number."""
    agg_exprs = {}
    for name, level in levels.items():
        position = f"((seen_total - 1) * {level.numerator})"
        index = f"{position} DIV {level.denominator}"
        lower = f"min(if(seen > {index}, value, NULL))"
        upper = f"min(if(seen > least({index} + 1, seen_total - 1), value, NULL))"
        fraction = f"max(mod({position}, {level.denominator})) / {level.denominator}"
        agg_exprs[name] = f"{lower} + ({upper} - {lower}) * ({fraction})"
    return agg_exprs


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles in one scan."""
    sum_exprs = {"seen": "weight", "mass": "weight * value"}
    cumulative = with_running_totals(
        value_counts(df, columns), ["column_name"], ["value"], sum_exprs
    )
    sum_of_squares = "sum(weight * pow(value - mass_total / seen_total, 2))"
    stats = cumulative.groupBy("column_name").agg(
        *aliased_columns(
            n="sum(weight)",
            mean="max(mass_total / seen_total)",
            std=f"sqrt(try_divide({sum_of_squares}, sum(weight) - 1))",
            min_value="min(value)",
            **_quantile_agg_exprs(QUARTILES),
            max_value="max(value)",
        )
    )
    return _with_empty_columns(stats, columns)


def _with_empty_columns(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row with `n` = 0 for each column that has no values."""
    column_names = create_literal_table(
        stats.sparkSession, [[name] for name in columns], column_name="string"
    )
    return column_names.join(stats, "column_name", "left").fillna({"n": 0})


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], sketch_size: int = 8192
) -> DataFrame:
    """Estimate quartiles with KLL sketches, alongside the exact count, min and max. Only summaries are shuffled.

    At the default sketch size, the rank error has a standard deviation of about 0.015%.
    """
    summaries = [
        struct(
            column_name=literal(name),
            n=f"count({quote_identifier(name)})",
            low=f"double(min({quote_identifier(name)}))",
            high=f"double(max({quote_identifier(name)}))",
            sketch=f"kll_sketch_agg_double(double({quote_identifier(name)}), {sketch_size})",
        )
        for name in columns
    ]
    shards = (
        df.select("*", *aliased_columns(_shard=SKETCH_SHARD))
        .groupBy("_shard")
        .agg(*aliased_columns(summaries=array(summaries)))
    )
    merged_sketch = f"kll_merge_agg_double(sketch, {sketch_size})"
    estimates = {
        name: f"if(sum(n) = 0, NULL, kll_sketch_get_quantile_double({merged_sketch}, {literal(float(level))}))"
        for name, level in QUARTILES.items()
    }
    per_column = shards.selectExpr("inline(summaries)").groupBy("column_name")
    stats = per_column.agg(
        *aliased_columns(
            n="sum(n)", min_value="min(low)", **estimates, max_value="max(high)"
        )
    )
    return _with_empty_columns(stats, columns)


def compute_box_stats_by_churn(users: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, 1.5 IQR whiskers and the outlier count per column and churn label."""
    counts = materialize(value_counts(users, columns, by=["churn"]))
    # Safe to broadcast: two labels per column, regardless of input size.
    quartiles = broadcast(compute_quantiles(counts, QUARTILES, by=["churn"]))
    is_inlier = "value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    return (
        counts.join(quartiles, ["column_name", "churn"])
        .groupBy(col("column_name").alias("measure"), "churn")
        .agg(
            *aliased_columns(
                n="sum(weight)",
                **{name: f"max({name})" for name in QUARTILES},
                whisker_low=f"min(if({is_inlier}, value, NULL))",
                whisker_high=f"max(if({is_inlier}, value, NULL))",
                outliers=f"sum(if({is_inlier}, 0, weight))",
            )
        )
    )


def compute_histogram(
    df: DataFrame,
    column: str,
    bins: int,
    sum_exprs: Mapping[str, str],
    by: str | None = None,
) -> DataFrame:
    """Sum each of `sum_exprs` in equal-width bins between the min and max of the column's finite values.

    Empty bins are kept, the last bin includes the maximum, and a constant column has a single bin.
    With `by`, the range is computed per group. The input is scanned twice.
    """
    group_keys = [by] if by else []
    values = df.withColumn("_x", col(column).cast("double")).filter(is_finite("_x"))
    range_expr = struct(low="min(_x)", span="max(_x) - min(_x)")
    if by:
        values_with_range = SkewAwareLookup(
            values.groupBy(by).agg(*aliased_columns(axis=range_expr)), by
        ).join(values)
    else:
        values_with_range = values.withColumn("axis", overall(values, range_expr))

    bin_no = (
        f"if(span = 0, 0, int(least(floor({bins} * (_x - low) / span), {bins - 1})))"
    )
    non_empty_bins = (
        values_with_range.select("*", "axis.*")
        .groupBy(*group_keys, "low", "span", *aliased_columns(bin_no=bin_no))
        .agg(
            *aliased_columns(
                sums=struct(**{name: total(expr) for name, expr in sum_exprs.items()})
            )
        )
        .groupBy(*group_keys, "low", "span")
        .agg(
            *aliased_columns(
                filled="map_from_entries(collect_list(struct(bin_no, sums)))"
            )
        )
    )
    all_bins = non_empty_bins.selectExpr(
        "*", f"explode(sequence(0, if(span = 0, 0, {bins - 1}))) AS bin_no"
    )
    return all_bins.select(
        *group_keys,
        "bin_no",
        *aliased_columns(
            bin_low=f"low + bin_no * span / {bins}",
            bin_high=f"low + (bin_no + 1) * span / {bins}",
            **{
                name: f"coalesce(try_element_at(filled, bin_no).{name}, 0)"
                for name in sum_exprs
            },
        ),
    )
