"""Pack documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece, and a subset-sum search finds the pieces that best fill its
remaining capacity (Gupta and Ho, 1999; Fleszar and Hindi, 2002). Pieces of equal length are interchangeable, so the
search only needs a length histogram. The histogram has at most `capacity` rows regardless of corpus size, and yields
one global packing plan. Spark then ranks the pieces within each length and assigns them to their slots.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.batches import (
    Batches,
    rows_to_batch,
    map_batches,
    sizes_to_offsets,
    split_batches_by_bytes,
)
from holdfast.llm.frames import texts
from holdfast.llm.tokenizing import ENCODE_BYTES, TOKEN_ID_DTYPE, Vocabulary
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.skew import ensure_parallelism
from holdfast.sources.scratch import stage_as_parquet

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_SLOTS_SCHEMA = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Split documents with `split_into_pieces`, then pack the pieces with `assign_to_sequences`."""
    return assign_to_sequences(
        split_into_pieces(docs, vocabulary, end_id, capacity), capacity
    )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split only those exceeding `capacity` into full pieces and a remainder.

    Each row has `doc_id`, a zero-based `piece` index, its `start` offset in the document, `length` and binary `ids`.
    An empty text yields one piece containing only `end_id`. Duplicate rows yield duplicate pieces.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}")

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", ENCODE_BYTES):
            ids, offsets = vocabulary.encoder().encode_documents(batch["text"], end_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
            )
            bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
            buffers = [
                None,
                pa.py_buffer(bounds * TOKEN_ID_DTYPE.itemsize),
                pa.py_buffer(ids),
            ]
            binary_ids = pa.Array.from_buffers(
                pa.large_binary(), len(piece_idx), buffers
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                piece_idx * capacity,
                np.diff(bounds),
            ]
            yield pa.record_batch([*columns, binary_ids], schema=_PIECES_SCHEMA)

    return map_batches(
        ensure_parallelism(texts(docs)), tokenize_and_split, _PIECES_SCHEMA
    )


def assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and a contiguous `offset` in that sequence, based on its `length`.

    Existing columns with those two names are replaced; all others pass through. Rows of equal length are ordered by
    content hash, so the result does not depend on input partitioning or row order. Raises `ValueError` if any length
    is null or not between 1 and `capacity`.
    """
    row = struct("*")
    hashed = pieces.drop("sequence_id", "offset").select(
        "length", xxhash64(row).alias("content"), row.alias("row")
    )
    staged = stage_as_parquet(hashed, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(staged.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    slots = pieces.sparkSession.createDataFrame(
        pa.table(rows_to_batch(_generate_slots(length_counts, capacity), _SLOTS_SCHEMA))
    )
    ranked = with_running_totals(
        staged,
        ["length"],
        ["content"],
        {"rank": "1"},
        _rank_bucket_expr(staged, length_counts),
    )
    assigned = ranked.join(
        broadcast(slots),
        expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence, with `ids`, `doc_ids` and `offsets` in piece order."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    piece_columns = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    ]
    return sequences.select("sequence_id", "length", ids.alias("ids"), *piece_columns)


def minimum_slack_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a length histogram, yielding each pattern (the piece lengths in one sequence) and its repeat count.

    The search would keep finding the same pattern until its pieces ran out, so all repeats are applied at once. After
    each pattern, some length has fewer pieces left than the pattern needs, and at most half its previous count. There
    are therefore fewer than 3 * `capacity` patterns.
    """
    remaining = Counter(length_counts)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        free_capacity = capacity - longest
        candidates = (
            length
            for length in reversed(lengths[: bisect_right(lengths, free_capacity)])
            for _ in range(
                min(remaining[length] - (length == longest), free_capacity // length)
            )
        )
        pattern = Counter([longest, *solve_subset_sum(candidates, free_capacity)])
        repeats = min(
            remaining[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        for length, per_sequence in pattern.items():
            remaining[length] -= per_sequence * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def solve_subset_sum(lengths: Iterable[int], target: int) -> list[int]:
    """Return the subset of `lengths` with the largest sum not exceeding `target`, using later items only if needed.

    `reachable` is a bitset in which bit s is set if some subset sums to s, so one shift extends every subset so far.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length in lengths:
        steps.append((length, reachable))
        reachable |= (reachable << length) & mask
        if reachable >> target:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _rank_bucket_expr(staged: DataFrame, length_counts: Mapping[int, int]) -> str:
    """Return SQL that buckets by content hash prefix, targeting at most 1/8 of an average task's rows and tokens."""
    n_partitions = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    token_counts = [length * count for length, count in length_counts.items()]
    n_buckets = max(
        8 * n_partitions * max(counts, default=0) // max(1, sum(counts))
        for counts in (length_counts.values(), token_counts)
    )
    return f"shiftright(content, {64 - max(1, n_buckets.bit_length())})"


def _generate_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOTS_SCHEMA` rows, each mapping a rank range of one length to a sequence range and starting offset."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, repeats in minimum_slack_patterns(length_counts, capacity):
        offset = 0
        for length, per_sequence in pattern.items():
            first_rank = assigned_counts[length] + 1
            yield length, first_rank, first_rank + per_sequence * repeats, per_sequence, sequence_id, offset
            assigned_counts[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
