"""Bin a training set into compact integer blocks for the many passes that tree training requires."""

import gc
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Row

from holdfast.concurrency import fitting_turn
from holdfast.functions.batches import as_matrix, rebatch
from holdfast.models.vectors import TrainingSet
from holdfast.sources.scratch import release_rdd

# Maximum number of bins per feature, matching the MLlib default.
BINS = 32

# Small enough for a block's working arrays to fit in the CPU cache.
_USERS_PER_BLOCK = 32_768
_SKETCH_SIZE = 1024
# Binned data uses little memory and cores sit idle between passes, so several concurrent fits can share a core.
_FITS_PER_CORE = 8


class Block(NamedTuple):
    """A block of training rows with their `codes[bundle, row]` and `labels`, uniquely identified by `key`."""

    key: tuple[int, int]
    codes: np.ndarray
    labels: np.ndarray

    def generator(self, seed: int, tree_id: int) -> np.random.Generator:
        """Return the RNG for this block and tree. It is deterministic across passes and task retries."""
        return generator(seed, tree_id, *self.key)


def generator(seed: int, *spawn_key: int) -> np.random.Generator:
    """Create a seeded RNG with an independent stream for each `spawn_key`."""
    return np.random.default_rng(
        np.random.SeedSequence(seed % 2**64, spawn_key=spawn_key)
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather `values` at flat `indices` known to be in range. Bounds checking would cost more than the lookup."""
    return values.take(indices, mode="wrap")


@cache
def expect_short_tasks() -> None:
    """Freeze existing objects so this Python worker's GC does not rescan its loaded modules after every task.

    That scan takes longer than a pass over the task's rows. Objects created later are collected as usual.
    """
    gc.freeze()


class FeatureBundles:
    """Packs features with `sizes` bins each into mixed-radix codes smaller than `width`.

    One histogram of a bundle's codes covers all of its features. When `width` is `BINS`, each bundle has one feature.
    """

    def __init__(self, sizes: Sequence[int], width: int):
        self.sizes, self.width = sizes, width
        self.bundle_of = np.arange(len(sizes))
        self.strides = np.ones(len(sizes), np.uint16)
        spans = sizes
        if width > BINS:
            spans = []
            for feature in np.argsort(sizes, kind="stable")[::-1]:
                bundle = next(
                    (
                        i
                        for i, span in enumerate(spans)
                        if span * sizes[feature] <= width
                    ),
                    len(spans),
                )
                if bundle == len(spans):
                    spans.append(1)
                self.bundle_of[feature], self.strides[feature] = bundle, spans[bundle]
                spans[bundle] *= sizes[feature]
            # Make the feature with the most bins, which trees split on most often, the most significant digit.
            self.strides = (
                np.array(spans)[self.bundle_of] // self.strides // sizes
            ).astype(np.uint16)
        self.count, self._spans = len(spans), spans
        self.bin_of = (
            np.arange(width) // self.strides[:, None] % np.array(sizes)[:, None]
        ).astype(np.uint8)

    def encode(self, bins: np.ndarray) -> np.ndarray:
        """Encode `bins[feature, row]` as `codes[bundle, row]`."""
        codes = np.zeros(
            (self.count, bins.shape[1]), np.min_scalar_type(self.width - 1)
        )
        for bundle, stride, column in zip(
            self.bundle_of, self.strides, bins, strict=True
        ):
            codes[bundle] += stride * column
        return codes

    def exceeds(self, codes: np.ndarray, feature: int, cut: int) -> np.ndarray:
        """Return a mask of the rows in `codes[bundle, row]` whose bin for `feature` is greater than `cut`."""
        bundle = self.bundle_of.item(feature)
        stride = self.strides.item(feature)
        digits = codes[bundle]
        span = stride * self.sizes[feature]
        if span < self._spans[bundle]:
            # Avoid `%`: NumPy uses SIMD for integer division but not for modulo.
            digits = digits - digits // span * span
        return digits >= (cut + 1) * stride

    def left_sums(self, hists: np.ndarray) -> np.ndarray:
        """Convert histograms `[bundle, group, code]` to cumulative sums `[group, cell]` over each feature's bins."""
        return np.hstack(
            [
                hists[bundle] @ mask
                for bundle, mask in zip(self.bundle_of, self._is_left, strict=True)
            ]
        )

    @cached_property
    def cells(self) -> np.ndarray:
        """The column index in `left_sums` for each `[feature, bin]`. Unused bins map to the feature's last bin."""
        ends = np.cumsum(self.sizes)
        return np.minimum(
            (ends - self.sizes)[:, None] + np.arange(BINS), ends[:, None] - 1
        )

    @cached_property
    def _is_left(self) -> list[np.ndarray]:
        return [
            1.0 * (bins[:, None] <= np.arange(size))
            for bins, size in zip(self.bin_of, self.sizes, strict=True)
        ]


@lru_cache(maxsize=16)
def bundles_of(sizes: tuple[int, ...], width: int = BINS) -> FeatureBundles:
    """Return the `FeatureBundles`, cached per process to avoid serializing them with every task."""
    return FeatureBundles(sizes, width)


def bin_counts(thresholds: Sequence[Sequence[float]]) -> tuple[int, ...]:
    """Return the number of bins for each feature."""
    return tuple(len(cuts) + 1 for cuts in thresholds)


def find_thresholds(training_set: TrainingSet) -> list[list[float]]:
    """Compute per-feature thresholds that split the training set into at most `BINS` bins of roughly equal weight."""
    dense_indices = training_set.layout.dense

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = []
        for batch in rebatch(batches, _USERS_PER_BLOCK):
            sketches.append(
                [
                    _quantile_sketch(column, batch["weight"].to_numpy())
                    for column in as_matrix(batch["_values"]).T
                ]
            )
        for feature_idx, feature_sketches in zip(dense_indices, zip(*sketches)):
            values, weights = _quantile_sketch(*np.hstack(feature_sketches))
            yield pa.record_batch(
                [np.full(len(values), feature_idx), values, weights],
                ["place", "value", "weight"],
            )

    def find_cuts(sketches: pa.Table) -> pa.Table:
        ordered = sketches.sort_by([("value", "ascending"), ("weight", "ascending")])
        cuts = _equal_frequency_thresholds(
            *_quantile_sketch(ordered["value"].to_numpy(), ordered["weight"].to_numpy())
        )
        return pa.table(
            {
                "place": sketches["place"][:1],
                "cuts": pa.array([cuts], pa.list_(pa.float64())),
            }
        )

    sketch_df = training_set.map_batches(
        sketch_partition, "place bigint, value double, weight double"
    )
    thresholds = dict(
        sketch_df.groupBy("place")
        .applyInArrow(find_cuts, "place bigint, cuts array<double>")
        .collect()
    )
    return [
        thresholds.get(feature_idx, [0.5])
        for feature_idx in range(len(training_set.layout.features))
    ]


def _quantile_sketch(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return distinct values and weights. If there are too many, merge each into the next evenly spaced quantile."""
    distinct, inverse = np.unique(values, return_inverse=True)
    cum_weights = np.bincount(inverse, weights).cumsum()
    if len(distinct) > _SKETCH_SIZE:
        quantile_indices = cum_weights.searchsorted(
            np.linspace(0, cum_weights[-1], _SKETCH_SIZE // 2)
        )
        # Also keep each quantile's predecessor, so that a very frequent value can still get its own bin.
        sketch_indices = np.union1d(
            quantile_indices, np.maximum(quantile_indices - 1, 0)
        )
        distinct = distinct[sketch_indices]
        cum_weights = cum_weights[sketch_indices]
    return np.array([distinct, np.diff(cum_weights, prepend=0)])


def _equal_frequency_thresholds(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return thresholds midway between adjacent values. Each bin targets an equal share of the remaining weight."""
    bin_ends = np.arange(len(values) - 1)
    if len(values) > BINS:
        cum_weights = weights.cumsum()
        binned_weight = 0
        bin_ends = [-1]
        while len(bin_ends) < BINS and bin_ends[-1] < len(values) - 2:
            target_weight = binned_weight + (cum_weights[-1] - binned_weight) / (
                BINS + 1 - len(bin_ends)
            )
            bin_ends.append(
                bin_ends[-1]
                + 1
                + np.abs(cum_weights[bin_ends[-1] + 1 : -1] - target_weight).argmin()
            )
            binned_weight = cum_weights[bin_ends[-1]]
        bin_ends = np.array(bin_ends[1:])
    return values[bin_ends] / 2 + values[bin_ends + 1] / 2


def to_bins(
    values: pa.Array,
    flags: pa.Array,
    dense_indices: Sequence[int],
    thresholds: Sequence[Sequence[float]],
) -> np.ndarray:
    """Bin the output of `VectorLayout.gather` as `[feature, row]`. A value's bin counts the thresholds below it."""
    bins = np.zeros((len(thresholds), len(values)), np.uint8)
    for feature_idx, column in zip(dense_indices, as_matrix(values).T, strict=True):
        bins[feature_idx] = np.searchsorted(thresholds[feature_idx], column)
    bins[
        flags.flatten().to_numpy(),
        np.repeat(np.arange(len(flags)), flags.value_lengths().to_numpy()),
    ] = 1
    return bins


def cache_blocks(rdd: RDD) -> RDD:
    """Persist an RDD with one item per block. A batch size of 1 avoids an extra copy and reserialization in `zip`."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


@contextmanager
def binned_blocks(
    training_set: TrainingSet, thresholds: Sequence[Sequence[float]], width: int
) -> Iterator[RDD]:
    """Wait for cluster capacity, then yield the training set as a cached RDD of `Block`s that is released on exit."""
    dense_indices = training_set.layout.dense
    sizes = bin_counts(thresholds)

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _USERS_PER_BLOCK):
            bins = to_bins(batch["_values"], batch["_flags"], dense_indices, thresholds)
            labels = batch["label"].to_numpy().astype(np.uint8)
            yield pa.record_batch(
                [[bins.tobytes()], [labels.tobytes()]], ["bins", "labels"]
            )

    def build_blocks(partition_id: int, rows: Iterable[Row]) -> Iterator[Block]:
        for block_idx, row in enumerate(rows):
            codes = bundles_of(sizes, width).encode(
                np.frombuffer(row.bins, np.uint8).reshape(len(sizes), -1)
            )
            yield Block(
                (partition_id, block_idx), codes, np.frombuffer(row.labels, np.uint8)
            )

    with fitting_turn(
        training_set.rows.sparkSession, training_set.partitions // _FITS_PER_CORE
    ):
        binned_df = training_set.map_batches(bin_batches, "bins binary, labels binary")
        blocks = cache_blocks(binned_df.rdd.mapPartitionsWithIndex(build_blocks))
        blocks.checkpoint()
        try:
            blocks.count()
            yield blocks
        finally:
            release_rdd(blocks)
