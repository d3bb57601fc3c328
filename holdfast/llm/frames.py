"""Helpers for normalizing, filtering and deduplicating document DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    md5,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from holdfast.llm.sparse_lookup import SparseLookup


def select_exact(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by exact name, avoiding ambiguity with columns that differ only in case."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"The table lacks the columns {missing}; it has {df.columns}")
    renamed = _with_positional_names(df)
    return renamed.select(
        *(renamed[df.columns.index(name)].alias(name) for name in names)
    )


def sanitize_text(text: Column) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized, non-null `text`."""
    return select_exact(docs, "doc_id", "text").select(
        col("doc_id").cast("long"), sanitize_text(col("text")).alias("text")
    )


def texts_with_row_key(docs: DataFrame) -> DataFrame:
    """Return `texts` with a `row_key` that also distinguishes rows with null or duplicate ids if their texts differ."""
    return texts(docs).withColumn("row_key", _row_key(col("doc_id"), col("text")))


def first_by_id(id_column: str, *tiebreakers: str) -> Column:
    """Aggregate to a struct of the given columns from the first row, ordered by id (nulls last), then `tiebreakers`."""
    return F.min(
        struct(col(id_column).isNull().alias("lacks_id"), id_column, *tiebreakers)
    )


def filter_by_text(docs: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Return the rows of `docs` whose text satisfies `predicate`."""
    renamed = _with_positional_names(docs)
    return renamed.filter(
        predicate(sanitize_text(renamed[docs.columns.index("text")]))
    ).toDF(*docs.columns)


def drop_by_row_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `row_key` is in `keys_to_drop`."""
    return _drop_excess_rows(
        docs, keys_to_drop.select("row_key", lit(False).alias("one_stays")).distinct()
    )


def deduplicate_by_row_key(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of `docs` per `row_key` marked `kept`. `decisions` must have a row for every row of `docs`."""
    key_stats = decisions.groupBy("row_key").agg(
        F.max("kept").alias("one_stays"), count("*").alias("repeats")
    )
    return _drop_excess_rows(
        docs, key_stats.filter("NOT one_stays OR repeats > 1").drop("repeats")
    )


def _drop_excess_rows(docs: DataFrame, affected_keys: DataFrame) -> DataFrame:
    """Drop the rows matching `affected_keys`, keeping one row per key where `one_stays` is true.

    Only the affected keys are joined, so other texts are not shuffled unless there are very many such keys.
    """
    renamed = _with_positional_names(docs)
    doc_id, text = (renamed[docs.columns.index(name)] for name in ("doc_id", "text"))
    lookup = SparseLookup(affected_keys, "row_key")
    flagged = lookup.join(
        renamed.withColumn(
            "row_key", _row_key(doc_id.cast("long"), sanitize_text(text))
        ),
        "left",
    )
    result = flagged.filter("one_stays IS NULL").select(*renamed.columns)
    if not lookup.table.filter("one_stays").isEmpty():
        row = struct(*renamed.columns)
        deduplicated = (
            flagged.filter("one_stays")
            .groupBy("row_key")
            .agg(min_by(row, md5(to_json(row))).alias("row"))
        )
        result = result.union(deduplicated.select("row.*"))
    return result.toDF(*docs.columns)


def _row_key(doc_id: Column, text: Column) -> Column:
    return concat_ws(":", doc_id, xxhash64(text))


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position to avoid collisions with temporary columns."""
    return df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
