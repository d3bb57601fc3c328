"""Built-in and permutation feature importance."""

import math
import statistics
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.batches import as_matrix
from holdfast.functions.sql import array, literal, aliased_columns
from holdfast.models.base import Model
from holdfast.models.linear import LinearModel
from holdfast.models.splits import SEED
from holdfast.operators.evaluation import roc_auc
from holdfast.operators.features import model_input_exprs
from holdfast.operators.ordering import with_random_rank
from holdfast.operators.skew import choose_task_count
from holdfast.operators.trials import (
    listed_scores,
    compute_score_boundaries,
    trial_areas,
)
from holdfast.sources.constants import create_literal_table
from holdfast.sources.scratch import materialize

_MIN_TASK_USERS = 5000
# Repeats are batched up to this many scores. Each batch's shuffle files are cleaned up before the next one starts.
_PASS_SCORES = 200_000_000
# Target users per range when partitioning a trial's scores, and users sampled per range to estimate the boundaries.
_RANGE_USERS, _EDGE_USERS = 250_000, 200


def rank_feature_importances(spark: SparkSession, model: Model) -> DataFrame:
    """Rank the model's built-in importances (impurity decrease or absolute weight) in descending order."""
    sorted_importances = sorted(
        model.importances().items(), key=lambda item: (-item[1], item[0])
    )
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(sorted_importances, start=1)
    ]
    return create_literal_table(
        spark, rows, feature="string", importance="double", importance_rank="int"
    )


def compute_permutation_importance(
    model: Model, df: DataFrame, repeats: int = 10, seed: int = SEED
) -> DataFrame:
    """Compute the exact drop in ROC-AUC when each feature is individually permuted across all users.

    Permuting a constant or missing feature has no effect, so those get an importance of 0 without being evaluated.
    """
    num_users, baseline_auc = roc_auc(
        model.score(df).withColumnRenamed("churn", "actual"), score="margin"
    ).first()
    if baseline_auc is None:
        raise ValueError("Permutation importance needs both churned and retained users")
    importance_stats = {}
    if varying_features := _find_non_constant_features(df, model.features):
        for name, aucs in _compute_permuted_aucs(
            model, df, num_users, varying_features, repeats, seed
        ).items():
            importance_stats[name] = statistics.fmean(
                baseline_auc - auc for auc in aucs
            ), statistics.pstdev(aucs)
    rows = [
        (name, baseline_auc, *importance_stats.get(name, (0.0, 0.0)))
        for name in model.features
    ]
    metric_types = dict.fromkeys(
        ("baseline_auc", "importance_mean", "importance_std"), "double"
    )
    return create_literal_table(df.sparkSession, rows, feature="string", **metric_types)


def build_permutations(df: DataFrame, repeats: int, seed: int = SEED) -> DataFrame:
    """Map each `(repeat, user_id)` to the source user (`lender`) that supplies its permuted value.

    Each repeat is a uniform permutation, built by joining a new pseudo-random ranking of the users to a fixed one.
    Only the keys are sorted.
    """
    keys_df = df.select("user_id")
    target_df = with_random_rank(keys_df, [], ["user_id"], seed, "borrow").select(
        "rank", "user_id"
    )
    repeated_keys_df = keys_df.selectExpr(
        "user_id AS lender", f"explode(sequence(1, {repeats})) AS repeat"
    )
    source_df = with_random_rank(
        repeated_keys_df, ["repeat"], ["repeat", "lender"], seed, "lend"
    )
    return target_df.join(source_df.hint("merge"), "rank").select(
        "repeat", "user_id", "lender"
    )


def _find_non_constant_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    exploded_df = df.selectExpr(
        f"posexplode({array(model_input_exprs(df, features).values())}) AS (place, value)"
    )
    variation_df = exploded_df.groupBy("place").agg(
        *aliased_columns(varies="min(value) < max(value)")
    )
    return [
        features[row.place] for row in sorted(variation_df.filter("varies").collect())
    ]


def _compute_permuted_aucs(
    model: Model,
    df: DataFrame,
    count: int,
    varying_features: Sequence[str],
    repeats: int,
    seed: int,
) -> dict[str, list[float]]:
    """Return the ROC-AUC over all `count` users for every permutation of each feature in `varying_features`."""
    is_linear = isinstance(model, LinearModel)
    score_fn = _score_linear_permutations if is_linear else listed_scores
    input_exprs = (
        model.terms(df) if is_linear else model_input_exprs(df, model.features)
    )
    ordered_features = [
        *varying_features,
        *(name for name in input_exprs if name not in varying_features),
    ]
    num_varying = len(varying_features)
    users_df = materialize(
        df.select(
            "user_id",
            *aliased_columns(
                actual="churn",
                own=array(input_exprs[name] for name in ordered_features),
            ),
        )
    )

    def build_trials(
        input_df: DataFrame, first_repeat: int, last_repeat: int, num_partitions: int
    ) -> DataFrame:
        # Spark estimates an array's size as a single element, so without the merge hints it would broadcast all users.
        source_df = input_df.selectExpr(
            "user_id AS lender", f"slice(own, 1, {num_varying}) AS lent"
        )
        permuted_df = (
            build_permutations(input_df, last_repeat, seed)
            .filter(f"repeat >= {first_repeat}")
            .join(source_df.hint("merge"), "lender")
        )
        pairs_df = permuted_df.repartition(num_partitions, "user_id").join(
            input_df.repartition(num_partitions, "user_id").hint("merge"), "user_id"
        )
        trials_df = pairs_df.selectExpr(
            f"(repeat - 1) * {num_varying} AS first_trial", "actual", "own", "lent"
        )
        return (
            trials_df
            if is_linear
            else _score_permutations(model, trials_df, ordered_features)
        )

    trial_boundaries = {}
    if (num_ranges := math.ceil(count / _RANGE_USERS)) > 1:
        sample_df = materialize(
            users_df.sample(min(1.0, num_ranges * _EDGE_USERS / count), seed)
        )
        for i, boundaries in compute_score_boundaries(
            build_trials(sample_df, 1, 1, num_ranges), num_ranges, score_fn
        ).items():
            trial_boundaries |= dict.fromkeys(
                range(i, repeats * num_varying, num_varying), boundaries
            )

    # Set the partition count explicitly: Spark would size tasks before each user is expanded into hundreds of trials.
    num_partitions = choose_task_count(df, count, _MIN_TASK_USERS)
    repeats_per_pass = max(1, _PASS_SCORES // (count * num_varying))
    aucs = {}
    for offset in range(0, repeats, repeats_per_pass):
        auc_rdd = trial_areas(
            build_trials(
                users_df,
                offset + 1,
                min(offset + repeats_per_pass, repeats),
                num_partitions,
            ),
            trial_boundaries,
            score_fn,
        ).rdd
        aucs |= auc_rdd.collectAsMap()
        auc_rdd.cleanShuffleDependencies(blocking=True)
    return {
        name: [aucs[repeat * num_varying + i] for repeat in range(repeats)]
        for i, name in enumerate(varying_features)
    }


def _score_permutations(
    model: Model, pairs: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return margins as `(first_trial, actual, scores)`, replacing one `own` value at a time with its `lent` value."""
    exploded_df = pairs.selectExpr("*", "posexplode(lent) AS (shuffled, value)")
    feature_exprs = {
        name: f"if(shuffled = {i}, value, own[{i}])" for i, name in enumerate(features)
    }
    scored_df = model.score(
        exploded_df.select(
            "first_trial", "shuffled", "actual", *aliased_columns(**feature_exprs)
        )
    )
    return scored_df.selectExpr(
        "first_trial + shuffled AS first_trial",
        "actual",
        "array(double(margin)) AS scores",
    )


def _score_linear_permutations(pairs: pa.RecordBatch) -> np.ndarray:
    """Compute margins like `_score_permutations`, but by summing linear terms. Returns a `[row, feature]` array."""
    permuted_terms = as_matrix(pairs["lent"])
    # Sum the other terms again each time. Subtracting one from the margin would add rounding errors that break ties.
    original_terms = np.ascontiguousarray(as_matrix(pairs["own"]).T)
    prefix_sum = np.zeros(len(permuted_terms))
    margins = []
    for i, permuted_term in enumerate(permuted_terms.T):
        other_terms_sum = prefix_sum.copy()
        for term in original_terms[i + 1 :]:
            other_terms_sum += term
        margins.append(other_terms_sum + permuted_term)
        prefix_sum += original_terms[i]
    return np.array(margins).T
