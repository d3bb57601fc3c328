"""Detect benchmark passages in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A plain n-gram misses a passage in which a word was replaced. A spaced seed hashes only the words that a mask selects,
so it still matches when the replaced words fall into the mask's gaps. Benchmark seeds are joined with document seeds,
and the words around each hit are compared to verify the overlap.

A Bloom filter of the benchmark's seeds discards nearly all document seeds map-side, with no false negatives. The
corpus is therefore scanned once, and neither its texts nor its seeds are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    shiftrightunsigned,
    struct,
)

from holdfast.functions.sql import balanced_sum, aliased_columns
from holdfast.llm.batches import MEGABYTE, Batches, map_batches, split_batches_by_bytes
from holdfast.llm.frames import (
    drop_by_row_key,
    first_by_id,
    texts_with_row_key,
    select_exact,
)
from holdfast.llm.words import hash_skipgrams, split_words
from holdfast.operators.skew import SkewAwareLookup, fits_broadcast, ensure_parallelism
from holdfast.sources.scratch import materialize

# The Bloom filter has 256 bits per seed, capped at 32 MB. Each seed sets three bits, derived from shifts of its hash.
_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_FILTER_SHIFTS = (0, 18, 36)

# Padding values for positions outside a document or an item. They differ so that padding never counts as a match.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1

_SEEDS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.string(),
        "seed": pa.int64(),
        "word": pa.int64(),
        "words": pa.int64(),
        "span_start": pa.int64(),
        "span_end": pa.int64(),
        "context": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if they share `window` consecutive words with at most `substitutions` mismatches.

    An item with fewer words than the required match count must occur in full. Items shorter than every mask are too
    short to indicate contamination and never match. In a mask, 1 selects a word and 0 ignores it. The masks must hit
    every window regardless of where the substitutions fall, which is validated on construction.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101111", "1111001011", "10010111011")

    def __post_init__(self):
        if not self.masks or not all(
            set(mask) <= set("01") and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError("Masks consist of 0 and 1, and start and end with 1")
        if self.reach + self.window > 31:
            raise ValueError(
                "A window with its reach beyond the shortest mask must not exceed 31 words"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.selected
            for shift in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss a window in which the words {replaced} are replaced"
                )

    @property
    def selected(self) -> list[list[int]]:
        """The word offsets that each mask selects."""
        return [
            [offset for offset, flag in enumerate(mask) if flag == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum number of words by which a window can start before its hit."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per document passage that overlaps a benchmark item (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, `span_start` and `span_end` (code point offsets from the first verified seed
    to the last), `matched_words` and `item_words`. Case, punctuation and whitespace are ignored. Null and empty texts
    never match. Duplicate documents and items count once, and text shared by several items is attributed to the
    smallest `item_id`.
    """
    return _compute_overlaps(docs, benchmark, rule).drop("row_key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the number of `overlaps` and the longest overlap for every row of `docs`.

    The longest overlap uses the columns of `find_overlaps`, which are null for a clean document. Ties are broken by
    the earliest span.
    """
    detail_columns = [
        "span_start",
        "span_end",
        "item_id",
        "matched_words",
        "item_words",
    ]
    longest = F.min(
        struct((-col("matched_words")).alias("shortness"), *detail_columns)
    ).alias("longest")
    overlap_stats = (
        _compute_overlaps(docs, benchmark, rule)
        .groupBy("row_key")
        .agg(count("*").alias("found"), longest)
    )
    return (
        SkewAwareLookup(overlap_stats, "row_key")
        .join(texts_with_row_key(docs).drop("text"), "left")
        .selectExpr(
            "doc_id",
            "found IS NOT NULL AS contaminated",
            "coalesce(found, 0L) AS `overlaps`",
            *(f"longest.{name}" for name in detail_columns),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of `docs` that overlap no benchmark item. An empty benchmark keeps every row."""
    return drop_by_row_key(docs, _compute_overlaps(docs, benchmark, rule))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = texts_with_row_key(
        select_exact(benchmark, "item_id", "text").withColumnRenamed(
            "item_id", "doc_id"
        )
    )
    grouped_seeds = _extract_seeds(
        items, rule, _BEYOND_ITEM, lambda seeds: np.arange(len(seeds))
    ).groupBy("seed", "context")
    item_seeds = materialize(
        grouped_seeds.agg(first_by_id("doc_id", "word", "words")).toDF(
            "seed", "item_context", "item"
        )
    )
    candidates = _extract_seeds(
        ensure_parallelism(texts_with_row_key(docs)),
        rule,
        _BEYOND_DOCUMENT,
        _build_bloom_filter(item_seeds),
    )
    # If the seeds are too large to broadcast, adaptive query execution splits partitions skewed by frequent seeds.
    hits = candidates.join(
        (
            broadcast(item_seeds)
            if fits_broadcast(item_seeds)
            else item_seeds.hint("merge")
        ),
        "seed",
    )
    return _merge_hits(_verify_hits(hits, rule), rule)


def _extract_seeds(
    df: DataFrame,
    rule: OverlapRule,
    pad_value: int,
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract the seeds at the indices returned by `seed_filter`, each with the word `context` needed to verify it."""

    def generate_seeds(batches: Batches) -> Batches:
        context_offsets = np.arange(-rule.reach, rule.window)
        for batch in split_batches_by_bytes(batches, "text", MEGABYTE // 2):
            words = split_words(batch["text"].to_pylist())
            for mask_offsets in rule.selected:
                seeds = hash_skipgrams(words.codes, mask_offsets)
                seed_starts = seed_filter(seeds)
                row_indices = np.searchsorted(words.bounds, seed_starts, "right") - 1
                within_text = (
                    seed_starts + mask_offsets[-1] < words.bounds[row_indices + 1]
                )
                seed_starts = seed_starts[within_text]
                row_indices = row_indices[within_text]
                text_starts = words.bounds[row_indices]
                text_ends = words.bounds[row_indices + 1]

                context_indices = seed_starts[:, None] + context_offsets
                context = words.codes.take(context_indices, mode="clip").astype(
                    np.int32
                )
                context[
                    (context_indices < text_starts[:, None])
                    | (context_indices >= text_ends[:, None])
                ] = pad_value
                contexts = pa.ListArray.from_arrays(
                    np.arange(len(seed_starts) + 1) * len(context_offsets),
                    context.ravel(),
                )
                keys = [
                    batch["doc_id"].take(row_indices),
                    batch["row_key"].take(row_indices),
                    seeds[seed_starts].view(np.int64),
                ]
                spans = [
                    words.starts[seed_starts],
                    words.ends[seed_starts + mask_offsets[-1]],
                ]
                yield pa.record_batch(
                    [
                        *keys,
                        seed_starts - text_starts,
                        text_ends - text_starts,
                        *spans,
                        contexts,
                    ],
                    schema=_SEEDS_SCHEMA,
                )

    return map_batches(df, generate_seeds, _SEEDS_SCHEMA)


def _build_bloom_filter(item_seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of `item_seeds` and return a function that finds the indices of possible matches."""
    num_bits = min(
        _MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << item_seeds.count().bit_length()
    )
    slots = array(
        *(
            shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
            for shift in _FILTER_SHIFTS
        )
    )
    slots_by_cell = item_seeds.select(explode(slots).alias("slot")).groupBy(
        expr("slot DIV 64 AS cell")
    )
    nonzero_cells = slots_by_cell.agg(
        expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_bitmap = item_seeds.sparkSession.sparkContext.broadcast(bitmap)

    def probe(seeds: np.ndarray) -> np.ndarray:
        indices = np.arange(len(seeds))
        for shift in _FILTER_SHIFTS:
            slot = (seeds >> np.uint64(shift)).view(np.int64) & num_bits - 1
            matches = np.flatnonzero(
                broadcast_bitmap.value[slot >> 6] >> (slot & 63) & 1
            )
            indices, seeds = indices[matches], seeds[matches]
        return indices

    return probe


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep the hits that lie in a matching window. Bit i of `covered` is set if word i matches in such a window."""
    positions = range(rule.reach + rule.window)
    match_bitmap = balanced_sum(
        [
            f"if(context[{position}] = item_context[{position}], {1 << position}L, 0L)"
            for position in positions
        ]
    )
    min_matches = f"least(item.words, {rule.window - rule.substitutions})"
    windows = [
        f"(agreeing & {((1 << rule.window) - 1) << shift}L)"
        for shift in range(rule.reach + 1)
    ]
    covered = " | ".join(
        f"if(bit_count({window}) >= {min_matches}, {window}, 0L)" for window in windows
    )
    # The explode stops the optimizer from inlining the long comparison into every window expression.
    compared = hits.selectExpr("*", f"explode(array({match_bitmap})) AS agreeing")
    return compared.withColumn("covered", expr(covered)).filter("covered != 0")


def _merge_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Merge hits with the same document, item and alignment. Bitmaps of 32 item words prevent double counting."""
    passage_keys = ["row_key", "doc_id", "item_id", "item_words", "alignment"]
    aligned = hits.select(
        "*",
        *aliased_columns(
            item_id="item.doc_id", item_words="item.words", alignment="word - item.word"
        ),
        *aliased_columns(
            first=f"item.word - {rule.reach} + 32",
            bits="shiftleft(covered, int(first % 32))",
        ),
    )
    split_bitmap_expr = "stack(2, first DIV 32, bits & 4294967295L, first DIV 32 + 1, shiftright(bits, 32)) AS (cell, marks)"
    span_bounds = aliased_columns(
        span_start="min(span_start)", span_end="max(span_end)"
    )
    cells = (
        aligned.selectExpr("*", split_bitmap_expr)
        .groupBy(*passage_keys, "cell")
        .agg(*span_bounds, *aliased_columns(marks="bit_or(marks)"))
    )
    passages = cells.groupBy(*passage_keys).agg(
        *span_bounds, *aliased_columns(matched_words="sum(bit_count(marks))")
    )
    return passages.select(
        "row_key",
        "doc_id",
        "item_id",
        "span_start",
        "span_end",
        "matched_words",
        "item_words",
    )
