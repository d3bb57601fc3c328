"""Exact ROC-AUC for hundreds of trials that score the same users.

A global sort of one row per user and trial would be too expensive. Instead, each task sorts its scores locally,
range-partitions them and shuffles each chunk as one binary value. Concordant pairs are counted directly within
each range, and derived from the ranges' class counts across ranges.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.batches import as_matrix, rebatch
from holdfast.functions.sql import array, literal, aliased_columns
from holdfast.operators.ordering import with_window_running_totals
from holdfast.shipping import ship_library

_SORT_BATCH_ROWS = 65_536
_SCORE_CHUNK_SCHEMA = pa.schema(
    {
        "trial": pa.int32(),
        "part": pa.int32(),
        "actual": pa.int32(),
        "scores": pa.binary(),
        "users": pa.binary(),
    }
)

# Returns a batch's scores as a `[row, trial offset]` matrix. Runs in the same task that sorts them.
Scorer = Callable[[pa.RecordBatch], np.ndarray]


def listed_scores(batch: pa.RecordBatch) -> np.ndarray:
    """Return the `scores` array column as a matrix."""
    return as_matrix(batch["scores"])


def compute_score_boundaries(
    rows: DataFrame, num_ranges: int, scores_of: Scorer = listed_scores
) -> dict[int, list[float]]:
    """Compute the boundaries that split each trial's scores into `num_ranges` ranges of roughly equal size.

    `rows` has the same layout as the input to `trial_areas`.
    """

    def explode_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = scores_of(batch)
            trials = batch["first_trial"].to_numpy()[:, None] + np.arange(
                scores.shape[1]
            )
            yield pa.record_batch([trials.ravel(), scores.ravel()], ["trial", "score"])

    ship_library(rows.sparkSession)
    quantile_levels = array(literal(i / num_ranges) for i in range(1, num_ranges))
    trial_scores = rows.mapInArrow(explode_scores, "trial bigint, score double")
    return dict(
        trial_scores.groupBy("trial")
        .agg(*aliased_columns(edges=f"percentile_approx(score, {quantile_levels})"))
        .collect()
    )


def trial_areas(
    rows: DataFrame,
    edges: Mapping[int, Sequence[float]],
    scores_of: Scorer = listed_scores,
) -> DataFrame:
    """Compute the exact ROC-AUC of each trial, returning `(trial, roc_auc)` rows.

    Each input row has an `actual` label and scores for consecutive trials starting at `first_trial`.
    `edges` holds each trial's ascending range boundaries, which affect partitioning but not the result.
    """

    def partition_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _SORT_BATCH_ROWS):
            yield pa.record_batch(
                list(
                    zip(
                        *_partition_scores_by_range(batch, scores_of(batch), edges),
                        strict=True,
                    )
                ),
                schema=_SCORE_CHUNK_SCHEMA,
            )

    ship_library(rows.sparkSession)
    labelled_rows = rows.filter("actual IN (0, 1)").withColumn(
        "actual", rows["actual"].cast("int")
    )
    score_chunks = labelled_rows.mapInArrow(
        partition_scores, "trial int, part int, actual int, scores binary, users binary"
    )
    range_counts = score_chunks.groupBy("trial", "part").applyInArrow(
        _count_concordant_pairs,
        "trial bigint, part bigint, positives bigint, negatives bigint, wins double",
    )
    cumulative_counts = with_window_running_totals(
        range_counts, ["trial"], ["part"], {"seen": "negatives"}
    )
    auc_expr = "try_divide(sum(wins + double(positives) * (seen - negatives)), double(sum(positives)) * sum(negatives))"
    return cumulative_counts.groupBy("trial").agg(*aliased_columns(roc_auc=auc_expr))


def _partition_scores_by_range(
    batch: pa.RecordBatch,
    score_matrix: np.ndarray,
    edges: Mapping[int, Sequence[float]],
) -> Iterator[tuple]:
    """Yield a chunk of sorted scores per trial, range and label.

    Each distinct score is emitted once with its user count, so ties cannot cause partition skew.
    """
    group_keys = 2 * batch["first_trial"].to_numpy() + batch["actual"].to_numpy()
    for group_key in np.unique(group_keys).tolist():
        first_trial, actual = divmod(group_key, 2)
        for trial, trial_scores in enumerate(
            score_matrix[group_keys == group_key].T, start=first_trial
        ):
            scores, user_counts = np.unique(trial_scores, return_counts=True)
            offsets = [0, *scores.searchsorted(edges.get(trial, [])), len(scores)]
            for range_id, (start, end) in enumerate(pairwise(offsets)):
                if start < end:
                    yield trial, range_id, actual, scores[
                        start:end
                    ].tobytes(), user_counts[start:end].astype(np.int32).tobytes()


def _count_concordant_pairs(pieces: pa.Table) -> pa.Table:
    """Count the positives, negatives and concordant pairs (`wins`) in one score range. Tied pairs count as 0.5."""

    def decode_sorted_scores(actual: int) -> tuple[np.ndarray, np.ndarray]:
        class_chunks = pieces.filter(pieces["actual"].to_numpy() == actual)
        score_bytes, count_bytes = (
            b"".join(class_chunks[name].to_pylist()) for name in ("scores", "users")
        )
        order = np.frombuffer(score_bytes).argsort()
        return np.frombuffer(score_bytes)[order], np.frombuffer(count_bytes, np.int32)[
            order
        ].astype(np.int64)

    (neg_scores, neg_counts), (pos_scores, pos_counts) = decode_sorted_scores(
        0
    ), decode_sorted_scores(1)
    cum_neg_counts = np.append(0, neg_counts.cumsum())
    concordant_pairs = pos_counts @ (
        (
            cum_neg_counts[neg_scores.searchsorted(pos_scores, "left")]
            + cum_neg_counts[neg_scores.searchsorted(pos_scores, "right")]
        )
        / 2
    )
    keys = {name: pieces[name][0].as_py() for name in ("trial", "part")}
    return pa.Table.from_pylist(
        [
            keys
            | {
                "positives": pos_counts.sum(),
                "negatives": cum_neg_counts[-1],
                "wins": concordant_pairs,
            }
        ]
    )
