"""Random forest training, using histograms that Spark aggregates over binned blocks.

All trees are grown together, level by level. Histograms are shuffled by tree and splits are chosen on the executors,
so only the trees are collected to the driver. Bootstrap samples are regenerated on each pass rather than stored.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
from pyspark import RDD

from holdfast.models.binned_trees import BinnedForest, BinnedTree
from holdfast.models.bins import (
    BINS,
    Block,
    FeatureBundles,
    bin_counts,
    binned_blocks,
    bundles_of,
    find_thresholds,
    take_unchecked,
)
from holdfast.models.vectors import TrainingSet

# Trees are batched so that each pass covers up to this many histogram cells in total.
_MAX_CELLS_PER_PASS = 16_000_000

# Maps a uniform 16-bit random value to a row's bootstrap count, which follows a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(10)])
_BOOTSTRAP_COUNT_LOOKUP = _POISSON_CDF.searchsorted(np.arange(2**16) + 0.5).astype(
    np.uint8
)


def grow_forest(
    training_set: TrainingSet,
    trees: int,
    max_depth: int,
    min_leaf_rows: int,
    tried: int,
    seed: int,
) -> BinnedForest:
    """Fit `trees` trees, each on its own bootstrap sample, with `tried` candidate features per split."""
    if min(trees, min_leaf_rows, tried) < 1 or max_depth < 0:
        raise ValueError(
            "A forest needs trees, features, a row per leaf and a depth of 0 or more"
        )
    thresholds, forest = find_thresholds(training_set), dict.fromkeys(
        range(trees), BinnedTree.root()
    )
    split_params = (
        bin_counts(thresholds),
        training_set.label_weights,
        min_leaf_rows if max_depth else math.inf,
        tried,
        seed,
    )
    with binned_blocks(training_set, thresholds, BINS) as blocks:
        for _ in range(max(1, max_depth)):
            active_trees = [
                (tree_no, tree) for tree_no, tree in forest.items() if tree.open_nodes
            ]
            cells_per_tree = (
                2
                * tried
                * BINS
                * max((tree.open_nodes for _, tree in active_trees), default=1)
            )
            for tree_batch in batched(
                active_trees, max(1, _MAX_CELLS_PER_PASS // cells_per_tree)
            ):
                forest |= _grow_one_level(blocks, dict(tree_batch), *split_params)
    pruned_trees = [_prune_tree(tree) for tree in forest.values()]
    scaled_trees = [tree._replace(value=tree.value / trees) for tree in pruned_trees]
    return BinnedForest(scaled_trees, thresholds, training_set.layout.features)


def _grow_one_level(
    blocks: RDD,
    tree_batch: Mapping[int, BinnedTree],
    bins_per_feature: tuple[int, ...],
    weights: Sequence[float],
    min_cover: float,
    tried: int,
    seed: int,
) -> dict[int, BinnedTree]:
    """Grow each tree in the batch by one level and return the results keyed by tree number."""
    broadcast_trees = blocks.context.broadcast(tree_batch)

    def compute_histograms(
        partition: Iterable[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        partition_blocks = list(partition)
        bundles = bundles_of(bins_per_feature)
        for tree_no, tree in broadcast_trees.value.items():
            candidates = tree.candidates(len(bins_per_feature), tried, seed, tree_no)
            counts = np.zeros((tried, 2, tree.open_nodes + 1, BINS))
            for block in partition_blocks:
                _accumulate_block_histogram(
                    counts,
                    tree,
                    candidates,
                    bundles,
                    block,
                    _bootstrap(block, seed, tree_no),
                )
            yield tree_no, counts[:, :, 1:].astype(
                np.min_scalar_type(int(counts.max()))
            )

    def split_nodes(keyed_histogram: tuple[int, np.ndarray]) -> tuple[int, BinnedTree]:
        tree_no, histogram = keyed_histogram
        tree = broadcast_trees.value[tree_no]
        counts = histogram.transpose(1, 2, 0, 3).cumsum(axis=-1, dtype=np.int64)
        label_sums = np.stack([np.zeros_like(counts[0]), counts[1]])
        candidates = tree.candidates(len(bins_per_feature), tried, seed, tree_no)
        return tree_no, tree.deepened(
            candidates, counts, label_sums, weights, min_cover
        )

    trees_rdd = (
        blocks.mapPartitions(compute_histograms)
        .reduceByKey(lambda acc, x: np.add(acc, x, dtype=np.int64))
        .map(split_nodes)
    )
    updated_trees = trees_rdd.collectAsMap()
    trees_rdd.cleanShuffleDependencies()
    broadcast_trees.destroy()
    return updated_trees


def _bootstrap(block: Block, seed: int, tree_no: int) -> np.ndarray:
    """Return how many times each row in the block appears in the tree's bootstrap sample."""
    random_bits = block.generator(seed, tree_no).bit_generator.random_raw(
        math.ceil(len(block.labels) / 4)
    )
    return take_unchecked(
        _BOOTSTRAP_COUNT_LOOKUP, random_bits.view(np.uint16)[: len(block.labels)]
    )


def _accumulate_block_histogram(
    counts: np.ndarray,
    tree: BinnedTree,
    candidates: np.ndarray,
    bundles: FeatureBundles,
    block: Block,
    bootstrap_counts: np.ndarray,
) -> None:
    """Add the bootstrap counts to `counts[candidate, label, slot, bin]`. Slot 0 holds rows that reach no open node."""
    row_indices = np.flatnonzero(bootstrap_counts > 0)
    slots = tree.reach(bundles, block.codes, row_indices)
    slots -= len(tree.left) - tree.open_nodes - 1
    np.maximum(slots, 0, out=slots)
    offsets = take_unchecked(block.labels, row_indices) * np.intp(tree.open_nodes + 1)
    offsets += slots
    offsets *= BINS
    sample_weights = take_unchecked(bootstrap_counts, row_indices).astype(float)
    candidate_offsets = np.vstack([candidates[0], candidates]).T * len(bootstrap_counts)
    for histogram, column_offsets in zip(
        counts.reshape(len(counts), -1), candidate_offsets, strict=True
    ):
        flat_indices = take_unchecked(column_offsets, slots)
        flat_indices += row_indices
        np.add(offsets, take_unchecked(block.codes, flat_indices), out=flat_indices)
        histogram += np.bincount(flat_indices, sample_weights, len(histogram))


def _prune_tree(tree: BinnedTree) -> BinnedTree:
    """Collapse subtrees whose leaves all predict the same class, as MLlib's random forest does."""
    nodes = np.arange(len(tree.left))
    is_leaf = tree.left == nodes
    predicts_churn = tree.value > 0.5
    left, right = tree.left, tree.left + ~is_leaf
    for _ in range(tree.depth):
        is_leaf = (
            is_leaf[left]
            & is_leaf[right]
            & (predicts_churn[left] == predicts_churn[right])
        )
    retained_nodes = np.unique([0, *left[~is_leaf], *right[~is_leaf]])
    split_bins = np.where(is_leaf, BINS, tree.cut)
    gain = np.where(is_leaf, 0, tree.gain)
    node_arrays = (
        tree.feature,
        split_bins,
        retained_nodes.searchsorted(np.where(is_leaf, nodes, left)),
        gain,
        tree.cover,
        tree.value,
    )
    return BinnedTree(
        *(values[retained_nodes] for values in node_arrays),
        depth=tree.depth,
        open_nodes=0,
    )
