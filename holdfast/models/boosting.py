"""Gradient boosting with log loss, using histograms that Spark aggregates over binned blocks.

Each tree level takes one pass. Histograms are computed only for the smaller child of each split; the sibling's is
derived by subtracting from the parent's. All sums are integers, so they are exact and independent of task order.

Blocks are cached once and stay on their executors. Only the margins and sample masks are cached again for each tree.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD

from holdfast.models.binned_trees import BinnedBoosting, BinnedTree
from holdfast.models.bins import (
    Block,
    bin_counts,
    binned_blocks,
    bundles_of,
    expect_short_tasks,
    find_thresholds,
    cache_blocks,
    take_unchecked,
)
from holdfast.models.vectors import TrainingSet
from holdfast.sources.scratch import release_rdd

# Sized so that a code fits in one byte and a level's histograms fit in the CPU cache.
_CODE_WIDTH = 256
_RESIDUAL_UNIT = 2.0**-30
_TREES_PER_CHECKPOINT = 10
# Maximum number of histograms merged by any one task or by the driver.
_REDUCE_FAN_IN = 64

# For each row in a block: the current margin, and whether the row is sampled for the next tree.
BoostingState = tuple[np.ndarray, np.ndarray]
ScoredBlock = tuple[Block, BoostingState]


def boost(
    training_set: TrainingSet,
    num_trees: int,
    max_depth: int,
    learning_rate: float,
    subsample: float,
    max_features: int,
    seed: int,
) -> BinnedBoosting:
    """Fit trees sequentially, each on the residuals of its own row sample, with `max_features` candidates per split."""
    features = training_set.layout.features
    if not (
        num_trees > 0
        and max_depth >= 0
        and 0 < learning_rate <= 1
        and 0 < subsample <= 1
        and 0 < max_features <= len(features)
    ):
        raise ValueError(
            "Boosting needs trees, a depth of 0 or more, and a rate and shares above 0 and at most 1"
        )
    thresholds = find_thresholds(training_set)
    trees = []
    samplers = [
        _TreeSampler(bin_counts(thresholds), subsample, max_features, seed, tree_no)
        for tree_no in range(num_trees)
    ]
    with binned_blocks(training_set, thresholds, _CODE_WIDTH) as blocks:
        cached_states = [cache_blocks(blocks.map(partial(_start, samplers[0])))]
        scored_blocks = blocks.zip(cached_states[-1])
        try:
            for tree_no, sampler in enumerate(samplers):
                if trees:
                    cached_states.append(
                        cache_blocks(
                            scored_blocks.mapPartitions(
                                partial(_update_margins, sampler, trees[-1])
                            )
                        )
                    )
                    scored_blocks = blocks.zip(cached_states[-1])
                    if tree_no % _TREES_PER_CHECKPOINT == 0:
                        cached_states[-1].checkpoint()
                tree = _grow(
                    scored_blocks, sampler, max_depth, training_set.label_weights
                )
                # Match MLlib's step sizes in log-odds: the first tree fits the labels at full weight, the rest fit the gradient.
                trees.append(
                    tree._replace(
                        value=tree.value * (8 * learning_rate if trees else 4)
                    )
                )
                if tree_no % _TREES_PER_CHECKPOINT == 0:
                    while len(cached_states) > 1:
                        release_rdd(cached_states.pop(0))
                else:
                    cached_states[-2].unpersist()
        finally:
            while cached_states:
                release_rdd(cached_states.pop())
    return BinnedBoosting(trees, thresholds, features)


@dataclass(frozen=True)
class _TreeSampler:
    """Row and feature sampling settings for one tree."""

    sizes: tuple[int, ...]
    row_share: float
    tried: int
    seed: int
    tree_no: int

    def sees(self, block: Block) -> np.ndarray:
        """Return a boolean mask of the rows in the block that are sampled for this tree."""
        return (
            block.generator(self.seed, self.tree_no).random(
                len(block.labels), np.float32
            )
            < self.row_share
        )


def _grow(
    blocks: RDD, draw: _TreeSampler, max_depth: int, class_weights: Sequence[float]
) -> BinnedTree:
    """Grow a single tree whose node values are weighted mean residuals."""
    tree, cell_indices = BinnedTree.root(), bundles_of(draw.sizes, _CODE_WIDTH).cells
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _REDUCE_FAN_IN))
    )

    def aggregate_histograms(nodes: np.ndarray) -> np.ndarray:
        return blocks.mapPartitions(
            partial(_compute_histograms, draw, tree, nodes)
        ).treeReduce(np.add, reduce_depth)

    histograms = aggregate_histograms(np.array([0]))
    while True:
        num_nodes = len(tree.left)
        open_indices = np.arange(tree.open_nodes)
        candidates = tree.candidates(
            len(draw.sizes), draw.tried, draw.seed, draw.tree_no
        )
        counts, residual_sums = histograms[
            :, :, open_indices[:, None, None], cell_indices[candidates]
        ]
        tree = tree.deepened(
            candidates,
            counts,
            residual_sums * _RESIDUAL_UNIT,
            class_weights,
            1 if max_depth else math.inf,
        )
        if not tree.open_nodes or tree.depth == max_depth:
            return tree
        parent_histograms = histograms[
            :, :, tree.left[num_nodes - len(open_indices) : num_nodes] >= num_nodes
        ]
        smaller_children = np.arange(0, tree.open_nodes, 2) + tree.cover[
            num_nodes:
        ].reshape(-1, 2).argmin(axis=1)
        histograms = parent_histograms.repeat(2, axis=2)
        histograms[:, :, smaller_children] = aggregate_histograms(
            num_nodes + smaller_children
        )
        histograms[:, :, smaller_children ^ 1] -= histograms[:, :, smaller_children]


def _compute_histograms(
    draw: _TreeSampler,
    tree: BinnedTree,
    nodes: np.ndarray,
    blocks: Iterable[ScoredBlock],
) -> Iterator[np.ndarray]:
    """Yield cumulative histograms of a partition's sampled rows that reach `nodes`.

    The result is indexed by `[row count or residual sum, label, node, cell]`; see `FeatureBundles.left_sums`.
    """
    expect_short_tasks()
    bundles = bundles_of(draw.sizes, _CODE_WIDTH)
    cells_per_label = len(nodes) * _CODE_WIDTH
    node_offsets = np.full(len(tree.left), -1)
    node_offsets[nodes] = np.arange(0, cells_per_label, _CODE_WIDTH)
    histograms = np.zeros((bundles.count, 2, 2 * cells_per_label))
    for block, (margins, is_sampled) in blocks:
        offsets = take_unchecked(node_offsets, tree.reach(bundles, block.codes))
        row_indices = np.flatnonzero(is_sampled & (offsets >= 0))
        labels = take_unchecked(block.labels, row_indices)
        offsets = take_unchecked(offsets, row_indices)
        offsets += labels * np.intp(cells_per_label)
        probabilities = 0.5 + 0.5 * np.tanh(0.5 * take_unchecked(margins, row_indices))
        residuals = np.rint((labels - probabilities) * (1 / _RESIDUAL_UNIT)).astype(
            np.int64
        )
        # Pack the row count into the low bits and the residual sum into the high bits, so one addition updates both.
        count_bits = len(row_indices).bit_length()
        packed_values = residuals << count_bits | 1
        packed_histograms = np.zeros((bundles.count, 2 * cells_per_label), np.int64)
        for codes, histogram in zip(block.codes, packed_histograms, strict=True):
            np.add.at(
                histogram, offsets + take_unchecked(codes, row_indices), packed_values
            )
        histograms[:, 0] += packed_histograms & (2**count_bits - 1)
        histograms[:, 1] += packed_histograms >> count_bits
    cumulative_sums = bundles.left_sums(
        histograms.reshape(bundles.count, -1, _CODE_WIDTH)
    )
    yield cumulative_sums.astype(np.int64).reshape(2, 2, len(nodes), -1)


def _start(first: _TreeSampler, block: Block) -> BoostingState:
    """Return a block's initial state: zero margins and the first tree's sample mask."""
    return np.zeros(len(block.labels)), first.sees(block)


def _update_margins(
    following: _TreeSampler, tree: BinnedTree, blocks: Iterable[ScoredBlock]
) -> list[BoostingState]:
    """Return each block's margins with the tree's predictions added, along with the next tree's sample mask."""
    expect_short_tasks()
    bundles = bundles_of(following.sizes, _CODE_WIDTH)
    return [
        (
            margins + take_unchecked(tree.value, tree.reach(bundles, block.codes)),
            following.sees(block),
        )
        for block, (margins, _) in blocks
    ]
