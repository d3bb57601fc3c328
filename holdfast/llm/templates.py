"""Main-text extraction by site template removal.

A site's template is the markup shared by its pages. Every subtree of every page is hashed, Spark counts the pages per
host that contain each hash, and a second pass over the pages marks the recurring subtrees for deletion.
The count shuffles only hashes, which are evenly distributed regardless of host skew.

There are far fewer templates than pages. Up to `MAX_SHARED_SUBTREES`, their hashes are broadcast, which avoids
shuffling HTML. Above that, each page is joined with its recurring elements. Both strategies produce the same text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    lower,
    make_valid_utf8,
    regexp_extract,
    xxhash64,
)

from holdfast.functions.sql import aliased_columns
from holdfast.llm.article import extract_article_text
from holdfast.llm.batches import (
    MEGABYTE,
    Batches,
    rows_to_batch,
    map_batches,
    rows_of,
    split_batches_by_bytes,
)
from holdfast.llm.frames import select_exact, sanitize_text
from holdfast.llm.html_tree import Page
from holdfast.operators.skew import SkewAwareLookup, ensure_parallelism
from holdfast.sources.scratch import stage_as_parquet

# A hash and its flag take 9 bytes, so this limits the broadcast to 32 MB.
MAX_SHARED_SUBTREES = 32 * MEGABYTE // 9

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_BATCH_BYTES = 4 * MEGABYTE

_SUBTREES_SCHEMA = pa.schema(
    {
        "page_key": pa.string(),
        "host": pa.string(),
        "content": pa.int64(),
        "elements": pa.list_(pa.int32()),
        "subtrees": pa.list_(pa.int64()),
    }
)
_TEXTS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "recurring_subtrees": pa.int32(),
    }
)


@dataclass(frozen=True)
class TemplateRule:
    """A subtree is recurring if at least `min_pages` of a host's pages contain it, and site-wide if `site_share` do.

    The share is smoothed by adding two to the host's page count, so on a very small host every page must contain the
    subtree. Pages are deduplicated by visible content before counting.
    """

    min_pages: int = 3
    site_share: float = 0.6


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and the `recurring_subtrees` count for each row of `pages`.

    The text has one line per block, with character references decoded and whitespace collapsed to single spaces; `<br>`
    ends a block. It is empty for null HTML and for pages without an article. Non-recurring content, such as comments
    or anything on a host with few pages or a page without a URL, is classified by its markup alone.
    """
    keyed_pages = _pages_with_key(pages)
    page_hashes = _hash_subtrees(keyed_pages)
    recurring = _find_recurring_subtrees(page_hashes, rule).select(
        "subtree", "site_wide"
    )
    if recurring.count() <= MAX_SHARED_SUBTREES:
        return _extract_with_broadcast(keyed_pages, recurring)
    return _extract_with_join(keyed_pages, page_hashes, recurring)


def site_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return each recurring subtree's `host`, `subtree` hash, `pages` and `host_pages` counts, and `site_wide` flag."""
    return _find_recurring_subtrees(_hash_subtrees(_pages_with_key(pages)), rule)


def _pages_with_key(pages: DataFrame) -> DataFrame:
    url = make_valid_utf8(col("url").cast("string"))
    return ensure_parallelism(select_exact(pages, "page_id", "url", "html")).select(
        col("page_id").cast("long"),
        url.alias("url"),
        lower(regexp_extract(url, _HOST_PATTERN, 1)).alias("host"),
        sanitize_text(col("html")).alias("html"),
        concat_ws(":", "page_id", xxhash64("url"), xxhash64("html")).alias("page_key"),
    )


def _hash_subtrees(rows: DataFrame) -> DataFrame:
    """Stage one row per page that has a host and text. Each hash includes the host; `content` hashes the whole page."""

    def hash_subtrees(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "html", _BATCH_BYTES):
            hash_rows = (
                (page_key, host, hashes[0], list(hashes), list(hashes.values()))
                for page_key, host, html in rows_of(batch)
                if (hashes := Page(html).subtree_hashes(host))
            )
            yield rows_to_batch(hash_rows, _SUBTREES_SCHEMA)

    pages_with_host = rows.select("page_key", "host", "html").filter("host != ''")
    return stage_as_parquet(
        map_batches(pages_with_host, hash_subtrees, _SUBTREES_SCHEMA), "subtrees"
    )


def _find_recurring_subtrees(page_hashes: DataFrame, rule: TemplateRule) -> DataFrame:
    distinct_pages = page_hashes.dropDuplicates(["host", "content"])
    host_counts = distinct_pages.groupBy("host").agg(count("*").alias("host_pages"))
    page_subtrees = distinct_pages.select(
        "host", explode(array_distinct("subtrees")).alias("subtree")
    )
    subtree_counts = (
        page_subtrees.groupBy("host", "subtree")
        .agg(count("*").alias("pages"))
        .filter(f"pages >= {rule.min_pages}")
    )
    host_lookup = SkewAwareLookup(
        host_counts.filter(f"host_pages >= {rule.min_pages}"), "host"
    )
    joined = host_lookup.join(stage_as_parquet(subtree_counts, "recurring-subtrees"))
    return joined.withColumn(
        "site_wide", col("pages") / (col("host_pages") + 2) >= rule.site_share
    )


def _extract_with_broadcast(rows: DataFrame, recurring: DataFrame) -> DataFrame:
    """Extract articles by rehashing each page and looking up its subtrees in a sorted broadcast of recurring hashes."""
    lookup_table = recurring.toArrow().sort_by("subtree")
    broadcast_lookup = rows.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in lookup_table.columns]
    )

    def extract_page(host: str | None, html: str) -> tuple[str, int]:
        (recurring_hashes, is_site_wide), page = broadcast_lookup.value, Page(html)
        hashes = page.subtree_hashes(host) if host and len(recurring_hashes) else {}
        elements = np.fromiter(hashes, np.int64)
        subtrees = np.fromiter(hashes.values(), np.int64)
        indices = np.minimum(
            recurring_hashes.searchsorted(subtrees), len(recurring_hashes) - 1
        )
        is_recurring = recurring_hashes[indices] == subtrees
        return _extract_article(
            page,
            elements[is_recurring].tolist(),
            elements[is_recurring & is_site_wide[indices]].tolist(),
        )

    def extract_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "html", _BATCH_BYTES):
            yield rows_to_batch(
                (
                    (*key, *extract_page(host, html))
                    for *key, host, html in rows_of(batch)
                ),
                _TEXTS_SCHEMA,
            )

    return map_batches(
        rows.select("page_id", "url", "host", "html"), extract_batches, _TEXTS_SCHEMA
    )


def _extract_with_join(
    rows: DataFrame, page_hashes: DataFrame, recurring: DataFrame
) -> DataFrame:
    """Extract articles by aggregating each page's recurring element indices and joining them to its HTML."""
    occurrences = page_hashes.selectExpr(
        "page_key", "inline(arrays_zip(elements, subtrees)) AS (element, subtree)"
    )
    recurring_elements = SkewAwareLookup(recurring, "subtree").join(occurrences)
    aggregations = aliased_columns(
        recurring="collect_set(element)",
        site_wide="collect_set(if(site_wide, element, NULL))",
    )

    def extract_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "html", _BATCH_BYTES):
            article_rows = (
                (*key, *_extract_article(Page(html), elements or (), site_wide or ()))
                for *key, html, elements, site_wide in rows_of(batch)
            )
            yield rows_to_batch(article_rows, _TEXTS_SCHEMA)

    joined = SkewAwareLookup(
        recurring_elements.groupBy("page_key").agg(*aggregations), "page_key"
    ).join(rows, "left")
    return map_batches(
        joined.select("page_id", "url", "html", "recurring", "site_wide"),
        extract_batches,
        _TEXTS_SCHEMA,
    )


def _extract_article(
    page: Page, recurring: Sequence[int], site_wide: Sequence[int]
) -> tuple[str, int]:
    return extract_article_text(page, set(recurring), set(site_wide)), len(recurring)
