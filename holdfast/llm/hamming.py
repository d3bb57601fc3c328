"""Link 64-bit fingerprints within Hamming distance 4 using Golay-code bucket keys, with no false negatives.

A fingerprint is split into segments of 23, 23 and 18 bits. Within distance 4, either one segment is equal, or each
differs in at most two bits and so shares a nearby Golay codeword. A fingerprint is therefore assigned to a bucket for
each segment, and for each pair of codewords near its first two segments: 31 buckets on average. Tasks verify the
distances within each bucket and emit only enough edges to preserve the connected components.

Oversized buckets, caused by large groups of near-duplicates or billions of documents, are handled in two more steps.
They are split by the codewords of the segments not used in their key, which produces keys of up to 36 bits. Buckets
that are still oversized are split into blocks, and the block pairs are distributed across the cluster.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat

from holdfast.llm.batches import Batches, rows_to_batch, map_batches
from holdfast.llm.golay import INDEX_BITS, WORD_BITS, nearby_codewords
from holdfast.sources.scratch import stage_as_parquet

MAX_DISTANCE = 4
MAX_BUCKET_ROWS = 4096

_SEGMENTS = 3
# The two lowest bits of a key hold the index of the equal segment, or this value for a pair of codewords.
_CODEWORD_PAIR = 3
_COARSE_KEY_BITS = 2 * INDEX_BITS + 2

# Small buckets are compared together in one vectorized pass. Larger ones are compared individually, in chunks of pairs.
_SMALL_BUCKET_ROWS = 48
_PAIRS_PER_CHUNK = 1 << 18

_MEMBERS_SCHEMA = pa.schema({"key": pa.int64(), "fingerprint": pa.int64()})
_EDGES_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})
_SEARCH_RESULTS_SCHEMA = pa.schema(
    [
        *_EDGES_SCHEMA,
        ("key", pa.int64()),
        ("block", pa.int64()),
        ("members", pa.list_(pa.int64())),
    ]
)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all pairs within `max_distance` bits.

    The `fingerprint` column must hold distinct longs. No task compares more than 2 * `max_bucket_rows` fingerprints
    at a time.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find all pairs only for distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def search_buckets(batches: Batches) -> Batches:
        return _search_sorted_buckets(batches, max_distance, max_bucket_rows)

    def partition_and_search(members: DataFrame) -> tuple[DataFrame, DataFrame]:
        buckets = members.repartition("key").sortWithinPartitions("key", "fingerprint")
        results = stage_as_parquet(
            map_batches(buckets, search_buckets, _SEARCH_RESULTS_SCHEMA),
            "fingerprint-links",
        )
        edges = results.filter("key IS NULL").select(*_EDGES_SCHEMA.names)
        return edges, results.filter("key IS NOT NULL").drop(*_EDGES_SCHEMA.names)

    def search_block_pairs(batches: Batches) -> Batches:
        for members in chain.from_iterable(batch["members"] for batch in batches):
            values = np.sort(members.values.to_numpy())
            yield pa.record_batch(
                _edges_to_roots(values, _bucket_roots(values, max_distance)),
                schema=_EDGES_SCHEMA,
            )

    coarse_edges, oversized = partition_and_search(
        map_batches(
            fingerprints.select("fingerprint"), _assign_coarse_keys, _MEMBERS_SCHEMA
        )
    )
    if oversized.isEmpty():
        return coarse_edges
    fine_edges, oversized = partition_and_search(
        map_batches(
            oversized.repartition(num_partitions, "key", "block"),
            _assign_fine_keys,
            _MEMBERS_SCHEMA,
        )
    )
    earlier_blocks_expr = "explode(sequence(0L, block - 1)) AS block"
    later_blocks = oversized.filter("block > 0").selectExpr(
        "key", "members AS later", earlier_blocks_expr
    )
    block_pairs = later_blocks.repartition(num_partitions, "key", "block").join(
        oversized.hint("merge"), ["key", "block"]
    )
    block_edges = map_batches(
        block_pairs.select(concat("members", "later").alias("members")),
        search_block_pairs,
        _EDGES_SCHEMA,
    )
    return coarse_edges.union(fine_edges).union(block_edges)


def _extract_segment(fingerprints: np.ndarray, index: int) -> np.ndarray:
    return (fingerprints.view(np.uint64) >> np.uint64(index * WORD_BITS)).view(
        np.int64
    ) & (1 << WORD_BITS) - 1


def _explode_bucket_keys(keys: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
    """Explode `keys` into one row per key and fingerprint, dropping the negative keys that come from padding."""
    is_valid = keys >= 0
    return pa.record_batch(
        [keys[is_valid], np.repeat(fingerprints, is_valid.sum(axis=1))],
        schema=_MEMBERS_SCHEMA,
    )


def _assign_coarse_keys(batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [_extract_segment(fingerprints, index) for index in range(_SEGMENTS)]
        pairs = (
            nearby_codewords(segments[0])[:, :, None] << INDEX_BITS
            | nearby_codewords(segments[1])[:, None, :]
        )
        segment_keys = [segment << 2 | index for index, segment in enumerate(segments)]
        yield _explode_bucket_keys(
            np.column_stack(
                [*segment_keys, pairs.reshape(len(pairs), -1) << 2 | _CODEWORD_PAIR]
            ),
            fingerprints,
        )


def _assign_fine_keys(batches: Batches) -> Batches:
    """Split oversized buckets by the codewords of the segments not used in their key.

    If one segment is equal, one of the others differs in at most two bits. If none is equal, the third does.
    """
    for batch in batches:
        for key, members in zip(
            batch["key"].to_pylist(), batch["members"], strict=True
        ):
            fingerprints = members.values.to_numpy()
            used_segments = {0, 1} if key & 3 == _CODEWORD_PAIR else {key & 3}
            for index in set(range(_SEGMENTS)) - used_segments:
                codewords = nearby_codewords(_extract_segment(fingerprints, index))
                yield _explode_bucket_keys(
                    (codewords << 2 | index) << _COARSE_KEY_BITS | key, fingerprints
                )


def _search_sorted_buckets(
    batches: Batches, max_distance: int, max_bucket_rows: int
) -> Batches:
    """Yield the edges in each bucket, or its blocks if it is oversized. The input must be sorted by key."""
    oversized_key, block_index = None, 0
    for keys, fingerprints in _rebatch_by_bucket(batches, max_bucket_rows):
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        sizes = np.diff(starts, append=len(keys))
        is_oversized = (sizes > max_bucket_rows) | (keys[starts] == oversized_key)
        is_small = (sizes <= _SMALL_BUCKET_ROWS) & ~is_oversized
        roots = _small_bucket_roots(
            fingerprints, np.repeat((starts + sizes) * is_small, sizes), max_distance
        )
        for bucket in np.flatnonzero(~is_small):
            start = starts[bucket]
            end = starts[bucket] + sizes[bucket]
            if not is_oversized[bucket]:
                roots[start:end] = start + _bucket_roots(
                    fingerprints[start:end], max_distance
                )
                continue
            if keys[start] != oversized_key:
                oversized_key, block_index = keys[start], 0
            for members in np.array_split(
                fingerprints[start:end], -(-sizes[bucket] // max_bucket_rows)
            ):
                yield rows_to_batch(
                    [(None, None, oversized_key, block_index, members)],
                    _SEARCH_RESULTS_SCHEMA,
                )
                block_index += 1
        nodes, root_nodes = _edges_to_roots(fingerprints, roots)
        null_columns = [
            pa.nulls(len(nodes), field.type)
            for field in list(_SEARCH_RESULTS_SCHEMA)[len(_EDGES_SCHEMA) :]
        ]
        yield pa.record_batch(
            [nodes, root_nodes, *null_columns], schema=_SEARCH_RESULTS_SCHEMA
        )


def _rebatch_by_bucket(batches: Batches, max_bucket_rows: int) -> Iterator[np.ndarray]:
    """Yield keys and fingerprints in chunks that end on bucket boundaries. Only oversized buckets can span chunks."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [pending, [batch["key"].to_numpy(), batch["fingerprint"].to_numpy()]],
            axis=1,
        )
        last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
        split_index = (
            rows.shape[1]
            if rows.shape[1] - last_bucket_start > max_bucket_rows
            else last_bucket_start
        )
        pending = rows[:, split_index:]
        yield rows[:, :split_index]
    yield pending


def _small_bucket_roots(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compute `_bucket_roots` for many buckets at once. Step k compares row i with row i + k of the same bucket."""
    roots = np.arange(len(fingerprints))
    indices, edges = np.arange(len(fingerprints)), []
    for offset in range(1, _SMALL_BUCKET_ROWS):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            _hamming_distances(fingerprints[indices], fingerprints[indices + offset])
            <= max_distance
        ]
        edges.append([matches, matches + offset])
        if not len(indices):
            break
    return _union_sets(roots, *np.concatenate(edges, axis=1))


def _bucket_roots(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component."""
    roots = np.arange(len(fingerprints))
    chunk_size = max(1, _PAIRS_PER_CHUNK // len(fingerprints))
    for start in range(0, len(fingerprints), chunk_size):
        remaining = fingerprints[start:]
        left, right = np.divmod(
            np.flatnonzero(
                _hamming_distances(remaining[:chunk_size, None], remaining)
                <= max_distance
            ),
            len(remaining),
        )
        roots = _union_sets(roots, start + left, start + right)
    return roots


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of `left[i]` and `right[i]` for every i using vectorized union-find, and return the roots."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _edges_to_roots(fingerprints: np.ndarray, roots: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root fingerprint to its root."""
    children = np.flatnonzero(roots != np.arange(len(roots)))
    return [fingerprints[children], fingerprints[roots[children]]]
