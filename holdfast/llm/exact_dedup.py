"""Exact deduplication against a persistent digest index, using only built-in Spark operations.

The index is a Parquet table that is bucketed and sorted by digest. Each batch is reduced to its distinct digests, a
sort-merge anti-join finds those missing from the index, and they are appended. Only the batch is ever shuffled.
"""

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    unhex,
)

from holdfast.llm.frames import first_by_id, deduplicate_by_row_key, texts_with_row_key
from holdfast.operators.skew import SkewAwareLookup
from holdfast.sources import files
from holdfast.sources.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 of the UTF-8 text after collapsing each run of ASCII whitespace to one space."""
    return unhex(sha2(regexp_replace(text, _IRREGULAR_WHITESPACE, " "), 256))


class DigestIndex:
    """Maps the digest of every text seen so far to the id of its canonical document. Supports one writer at a time.

    `buckets` applies when the index at `path` is created, and defaults to the session's shuffle partitions. Choose it
    for the eventual size of the index: an entry takes 40 bytes, and each bucket is read by one task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.table = (
            f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        )
        layout_path = f"{self.path}/_layout.json"
        if not files.exists(spark, layout_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            files.write_text(spark, layout_path, json.dumps({"buckets": buckets}))
        self.buckets = json.loads(files.read_text(spark, layout_path))["buckets"]
        # Spark reads bucketing metadata only from its catalog, which may not persist across sessions.
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        """Return the current index entries: `digest` and `keep_id`."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, partitioned to match its buckets."""
        return self._merge_join(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch against itself and all earlier batches, and append its new digests to the index.

        Returns one row per row of `docs`: `doc_id`, `keep_id`, `group_size` (the number of equal texts in this batch),
        `kept` and `text_sha256`. The canonical document is the one already indexed, or else the one with the smallest
        id. Empty texts are duplicates of each other. Among rows with the same id and text, only one is `kept`.

        Idempotent: adding a batch again changes nothing and gives the same result, so a failed job is safe to rerun.
        """
        return self._judge(docs).drop("row_key")

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """`add` the documents to the index and return the deduplicated rows."""
        return deduplicate_by_row_key(docs, self._judge(docs))

    def _judge(self, docs: DataFrame) -> DataFrame:
        digest = text_digest(col("text")).alias("digest")
        row_no = monotonically_increasing_id().alias("row_no")
        hashed_docs = materialize(
            texts_with_row_key(docs).select("doc_id", "row_key", digest, row_no)
        )
        first_row = first_by_id("doc_id", "row_no").alias("first")
        group_size = count("*").alias("size")
        groups = materialize(hashed_docs.groupBy("digest").agg(first_row, group_size))
        self.unseen(groups).select("digest", "first.doc_id").write.insertInto(
            self.table
        )

        # Most texts are unique and new, so they need no entry in the lookup.
        duplicate_groups = self._merge_join(groups, "inner").filter(
            "size > 1 OR NOT keep_id <=> first.doc_id"
        )
        return (
            self._keepers(duplicate_groups, hashed_docs)
            .join(hashed_docs, "left")
            .selectExpr(
                "doc_id",
                "if(size IS NULL, doc_id, keep_id) AS keep_id",
                "coalesce(size, 1L) AS group_size",
                "size IS NULL OR row_no <=> keeper_row AS kept",
                "lower(hex(digest)) AS text_sha256",
                "row_key",
            )
        )

    @staticmethod
    def _keepers(groups: DataFrame, hashed_docs: DataFrame) -> SkewAwareLookup:
        """Build a lookup from digest to `keep_id`, `size` and `keeper_row`.

        `keeper_row` is the batch's first row with the canonical id, if any. This is the group's first row unless an
        earlier batch chose a different id, and `hashed_docs` is scanned only in that case.
        """
        first_row_expr = (
            "if(keep_id <=> first.doc_id, first.row_no, NULL) AS keeper_row"
        )
        lookup = SkewAwareLookup(
            groups.selectExpr("digest", "keep_id", "size", first_row_expr), "digest"
        )
        unresolved = lookup.table.filter("keeper_row IS NULL AND size > 1").select(
            "digest", "keep_id"
        )
        if unresolved.isEmpty():
            return lookup
        candidates = (
            SkewAwareLookup(unresolved, "digest")
            .join(hashed_docs)
            .filter("doc_id <=> keep_id")
        )
        resent_rows = candidates.groupBy("digest").agg(
            F.min("row_no").alias("resent_row")
        )
        resolved = lookup.table.join(resent_rows.hint("merge"), "digest", "left")
        canonical_row_expr = "coalesce(keeper_row, resent_row) AS keeper_row"
        return SkewAwareLookup(
            resolved.selectExpr("digest", "keep_id", "size", canonical_row_expr),
            "digest",
        )

    def _merge_join(self, digests: DataFrame, how: str) -> DataFrame:
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )
