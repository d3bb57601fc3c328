"""Exact Shapley values for tree ensembles, as defined by path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018).

The value function is a sum of one term per leaf. Each term is the leaf value times one factor per feature on
its path: for a feature in the coalition, 1 if the user passes its split conditions and 0 otherwise; for any
other feature, the fraction of training rows that passed them. By Owen's formula (1972), a feature's Shapley
value in such a product is

    value * (passed - fraction) * integral over t in [0, 1] of prod_others (fraction + t * (passed - fraction))

and Gauss-Legendre quadrature integrates that polynomial exactly. The result depends only on which conditions
the user passes, so it is precomputed in a lookup table and applied to a whole batch of users at once. Adjacent
leaves have most of their conditions in common, so they share one table.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.batches import rebatch
from holdfast.functions.sql import array, literal, aliased_columns
from holdfast.models.bins import take_unchecked
from holdfast.models.trees import Node, Trees
from holdfast.operators.features import model_input_exprs
from holdfast.operators.skew import ensure_parallelism
from holdfast.shipping import ship_library

# Per-task memory budget for cached lookup tables. Tables that do not fit are recomputed for each batch.
_TABLE_BYTES = 128 * 1024**2
_BATCH_USERS = 131_072
_OUTPUT_BATCH_USERS = 16_384
# The same few split conditions recur across trees, so cache the results of up to this many per batch.
_MAX_CACHED_CONDITIONS = 400
# Base limit on split conditions per group: enough for the eight leaves below a node at depth 2 in a tree of depth 5.
_GROUP_QUESTIONS = 9
# A long path could exhaust that limit alone, so each extra feature on the longest path raises it by one, up to a cap.
_SHORT_PATH, _MORE_QUESTIONS = 5, 4
# Row index of the ensemble output, which follows the feature rows.
_OUTPUT_INDEX = -1

# A path's conditions, merged by feature index: the interval (low, high] and the fraction of training rows that passed.
Tests = dict[int, tuple[float, float, float]]
Leaf = tuple[float, Tests]
# (feature index, low, high): true when the feature's value is in (low, high].
SplitCondition = tuple[int, float, float]
LeafGroup = tuple[list[SplitCondition], list[Leaf]]


def _extract_leaves(trees: Trees, features: Sequence[str]) -> list[Leaf]:
    feature_indices = {name: index for index, name in enumerate(features)}

    def iter_leaves(node: Node, path: Tests) -> Iterator[Leaf]:
        if node.is_leaf:
            yield node.leaf_value, path
            return
        feature = feature_indices[node.feature]
        low, high, fraction = path.get(feature, (-math.inf, math.inf, 1.0))
        child_bounds = {
            node.left_id: (low, min(high, node.threshold)),
            node.right_id: (max(low, node.threshold), high),
        }
        for child_id, bounds in child_bounds.items():
            child = trees.nodes[child_id]
            yield from iter_leaves(
                child, path | {feature: (*bounds, fraction * child.cover / node.cover)}
            )

    return [leaf for root in trees.roots for leaf in iter_leaves(root, {})]


def _build_shapley_table(
    fractions: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return Shapley values `[feature, bitmask]` for a leaf of value 1. Bit k is set if condition k passed."""
    passed = (np.arange(2 ** len(fractions)) >> np.arange(len(fractions))[:, None]) & 1
    deltas = passed - fractions[:, None]
    # Shape `[condition, failed or passed, point]`. Each condition has two factors, so each step doubles the rows.
    factors = (
        fractions[:, None, None]
        + (np.arange(2) - fractions[:, None])[:, :, None] * points
    )
    products = weights[None]
    for factor_pair in factors:
        products = (factor_pair[:, None] * products).reshape(-1, len(points))
    integrals = (1 / factors) @ products.T
    return deltas * np.where(passed, integrals[:, 1], integrals[:, 0])


def _group_leaves(leaves: Sequence[Leaf]) -> list[LeafGroup]:
    """Group adjacent leaves up to a limit on distinct conditions. A single-leaf group uses its merged conditions."""
    groups: list[tuple[set[SplitCondition], list[Leaf]]] = []
    max_path_length = max((len(path) for _, path in leaves), default=0)
    max_conditions = _GROUP_QUESTIONS + min(
        max(max_path_length - _SHORT_PATH, 0), _MORE_QUESTIONS
    )
    for leaf in leaves:
        bounds = (
            (feature, bound)
            for feature, (low, high, _) in leaf[1].items()
            for bound in (low, high)
        )
        conditions = {
            (feature, -math.inf, bound)
            for feature, bound in bounds
            if not math.isinf(bound)
        }
        if groups and len(groups[-1][0] | conditions) <= max_conditions:
            groups[-1][0].update(conditions)
            groups[-1][1].append(leaf)
        else:
            groups.append((conditions, [leaf]))
    return [
        (
            (
                sorted(conditions)
                if len(group) > 1
                else [(feature, *cond[:2]) for feature, cond in group[0][1].items()]
            ),
            group,
        )
        for conditions, group in groups
    ]


class _Explainer:
    """Computes Shapley values for batches of users, caching each leaf group's lookup table across batches."""

    def __init__(self, groups: list[LeafGroup]):
        self.groups = groups
        max_path_length = max(
            (len(path) for _, leaves in groups for _, path in leaves), default=0
        )
        nodes, weights = np.polynomial.legendre.leggauss(max_path_length // 2 + 1)
        self._quadrature = (nodes + 1) / 2, weights / 2
        self._tables: dict[int, dict[int, np.ndarray]] = {}
        self._free_bytes = _TABLE_BYTES

    def explain(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the contributions `[feature, user]` and the ensemble output for `values[feature, user]`."""

        @lru_cache(_MAX_CACHED_CONDITIONS)
        def is_at_most(feature: int, bound: float) -> np.ndarray:
            return values[feature] <= bound

        totals = np.zeros((len(values) + 1, values.shape[1]))
        for group_index, (conditions, _) in enumerate(self.groups):
            bitmasks = np.zeros(
                values.shape[1], np.min_scalar_type(2 ** len(conditions) - 1)
            )
            for feature, low, high in reversed(conditions):
                at_most_high = is_at_most(feature, high)
                bitmasks += bitmasks
                bitmasks += (
                    at_most_high
                    if low == -math.inf
                    else at_most_high > is_at_most(feature, low)
                ).view(np.uint8)
            bitmasks = bitmasks.astype(np.intp)
            for row, entries in self._table(group_index).items():
                totals[row] += take_unchecked(entries, bitmasks)
        return totals[:_OUTPUT_INDEX], totals[_OUTPUT_INDEX]

    def _table(self, number: int) -> dict[int, np.ndarray]:
        """Return a group's lookup table of contributions and output. Bit k of an index is the result of condition k."""
        if number in self._tables:
            return self._tables[number]
        conditions, leaves = self.groups[number]
        bitmasks = np.arange(
            2 ** len(conditions), dtype=np.min_scalar_type(2 ** len(conditions) - 1)
        )
        condition_bits = {
            condition: bitmasks >> bit & 1 for bit, condition in enumerate(conditions)
        }

        def is_at_most(feature: int, bound: float) -> np.ndarray | int:
            return (
                int(bound > 0)
                if math.isinf(bound)
                else condition_bits[feature, -math.inf, bound]
            )

        lookup = defaultdict(lambda: np.zeros(len(bitmasks)))
        for value, path in leaves:
            leaf_masks = bitmasks
            if len(leaves) > 1:
                leaf_masks = np.zeros_like(bitmasks)
                for feature, (low, high, _) in reversed(path.items()):
                    leaf_masks += leaf_masks
                    leaf_masks += is_at_most(feature, high) > is_at_most(feature, low)
            leaf_table = value * _build_shapley_table(
                np.array([fraction for _, _, fraction in path.values()]),
                *self._quadrature,
            )
            lookup[_OUTPUT_INDEX][leaf_masks == 2 ** len(path) - 1] += value
            leaf_masks = leaf_masks.astype(np.intp)
            for feature, contributions in zip(path, leaf_table, strict=True):
                lookup[feature] += take_unchecked(contributions, leaf_masks)
        if (
            size_bytes := sum(entries.nbytes for entries in lookup.values())
        ) <= self._free_bytes:
            self._tables[number] = lookup
            self._free_bytes -= size_bytes
        return lookup


def compute_shapley_values(
    trees: Trees,
    table: DataFrame,
    features: Sequence[str] | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return `extra_columns`, `feature_value`, `contribution`, `base_value` and `margin` per user and feature.

    The base value and a user's contributions sum to the margin. `features` defaults to those used in splits.
    """
    features = list(trees.tested_features if features is None else features)
    leaves = _extract_leaves(trees, features)
    base_value = math.fsum(
        value * math.prod(fraction for _, _, fraction in path.values())
        for value, path in leaves
    )
    ship_library(table.sparkSession)
    broadcast_groups = table.sparkSession.sparkContext.broadcast(_group_leaves(leaves))

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        explainer = _Explainer(broadcast_groups.value)
        for batch in rebatch(batches, _BATCH_USERS):
            values = (
                batch["values"]
                .flatten()
                .to_numpy()
                .reshape(batch.num_rows, len(features))
            )
            contributions, margins = explainer.explain(np.ascontiguousarray(values.T))
            for start in range(0, batch.num_rows, _OUTPUT_BATCH_USERS):
                row_slice = slice(start, start + _OUTPUT_BATCH_USERS)
                offsets = np.arange(len(margins[row_slice]) + 1, dtype=np.int32) * len(
                    features
                )
                user_contributions = pa.ListArray.from_arrays(
                    offsets, contributions[:, row_slice].T.ravel()
                )
                output_batch = batch[row_slice].append_column(
                    "contributions", user_contributions
                )
                yield output_batch.append_column("margin", pa.array(margins[row_slice]))

    values_expr = (
        f"CAST({array(model_input_exprs(table, features).values())} AS ARRAY<DOUBLE>)"
    )
    users_df = ensure_parallelism(
        table.select("user_id", *extra_columns, *aliased_columns(values=values_expr)),
        "user_id",
    )
    shapley_df = users_df.mapInArrow(
        explain_batches,
        f"{users_df.schema.toDDL()}, contributions array<double>, margin double",
    )
    return shapley_df.selectExpr(
        "*", "posexplode(contributions) AS (place, contribution)"
    ).select(
        "user_id",
        *extra_columns,
        *aliased_columns(
            feature=f"string({array(map(literal, features))}[place])",
            feature_value="values[place]",
        ),
        "contribution",
        *aliased_columns(base_value=literal(base_value)),
        "margin",
    )


def rank_mean_contributions(shapley_df: DataFrame, places: int = 20) -> DataFrame:
    """Return the top `places` features from `compute_shapley_values`, ranked by mean absolute contribution."""
    means_df = shapley_df.groupBy("feature").agg(
        *aliased_columns(mean_abs_contribution="avg(abs(contribution))")
    )
    rank_expr = "row_number() OVER (ORDER BY mean_abs_contribution DESC, feature)"
    return means_df.select("*", *aliased_columns(importance_rank=rank_expr)).filter(
        f"importance_rank <= {places}"
    )
