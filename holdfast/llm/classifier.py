"""Shared logic for the compression classifiers: sampling labelled texts, cross-fitting and calibration.

A feature extractor maps each text to a vector of bounded features and is trained on a size-limited sample.
Calibration uses out-of-fold features for every labelled text, because a dictionary overfits the texts that it was
trained on. Platt scaling (Platt, 1999) then converts the features to probabilities.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, lit, octet_length

from holdfast.functions.sql import aliased_columns
from holdfast.llm.batches import (
    MEGABYTE,
    Batches,
    map_batches,
    prepare_workers,
    split_batches_by_bytes,
    slice_ranges,
)
from holdfast.llm.frames import filter_by_text, select_exact, texts
from holdfast.llm.sparse_lookup import SparseLookup
from holdfast.operators.skew import ensure_parallelism
from holdfast.sources.scratch import stage_as_parquet

FOLDS = 5
SAMPLE_BYTES = 8 * MEGABYTE
EXCERPT_CHARS = 50_000

FeatureExtractor = Callable[[Sequence[str]], np.ndarray]

_SCORES_SCHEMA = pa.schema({"doc_id": pa.int64(), "score": pa.float64()})
_FEATURES_SCHEMA = pa.schema({"label": pa.int32(), "values": pa.list_(pa.float64())})
# Features are binned by rounding to this many decimals, so the histogram stays small regardless of corpus size.
_BIN_DIGITS = 2
_MAX_NEWTON_ITERATIONS = 100


class TrainingExample(NamedTuple):
    """A sampled training text with its label and fold."""

    text: str
    label: int
    fold: int


# Returns one feature extractor per fold, trained with that fold held out, followed by one trained on the full sample.
Trainer = Callable[[list[TrainingExample]], list[FeatureExtractor]]


@dataclass(frozen=True)
class TextClassifier:
    """A fitted feature extractor and the logistic model that maps its features to the probability of label 1."""

    measure: FeatureExtractor
    slopes: np.ndarray
    intercept: float

    def probabilities(self, batch: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each text, independent of the rest of the batch."""
        return _sigmoid(
            (self.measure(batch) * self.slopes).sum(axis=1) + self.intercept
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` for every row, including empty texts. Identical texts get the same score."""

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                yield pa.record_batch(
                    [batch["doc_id"], self._score(batch["text"])], schema=_SCORES_SCHEMA
                )

        # With a scalar UDF, Spark would buffer a copy of every text until its score is returned.
        return map_batches(
            ensure_parallelism(texts(docs)), score_batches, _SCORES_SCHEMA
        )

    def filter(
        self, docs: DataFrame, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Return the rows of `docs` whose score satisfies `predicate`, in a single pass without a join."""
        prepare_workers(docs.sparkSession)
        # Mark the UDF as nondeterministic so that the score filter is not pushed down below the repartition.
        score_udf = arrow_udf(self._score, "double").asNondeterministic()
        return filter_by_text(
            ensure_parallelism(docs), lambda text: predicate(score_udf(text))
        )

    def _score(self, values: pa.Array) -> pa.Array:
        chunks = (
            values.slice(*slice_range).to_pylist()
            for slice_range in slice_ranges(values, MEGABYTE)
        )
        return pa.array(np.concatenate([[], *map(self.probabilities, chunks)]))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    trainer: Trainer,
    default_label: int,
    sample_bytes: int = SAMPLE_BYTES,
) -> TextClassifier:
    """Fit a classifier on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    `trainer` receives at most `sample_bytes` of distinct texts per label, each truncated to `EXCERPT_CHARS`.
    Calibration uses the full text of all labelled documents. Null labels and ids are ignored, and conflicting labels
    resolve to 1. If only one label occurs, it is every text's score; with no labels, the score is `default_label`.
    """
    labels_by_doc = (
        select_exact(labels, "doc_id", "label")
        .dropna()
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
    )
    labelled = SparseLookup(
        labels_by_doc.agg(expr("max(int(boolean(label))) AS label")), "doc_id"
    ).join(texts(docs))
    examples = stage_as_parquet(
        labelled.selectExpr(
            "text", "label", f"int(pmod(xxhash64(text), {FOLDS})) AS fold"
        ),
        "labelled",
    )
    *fold_extractors, extractor = trainer(_sample_examples(examples, sample_bytes))

    def extract_out_of_fold_features(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", FOLDS * MEGABYTE):
            for fold, fold_extractor in enumerate(fold_extractors):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                features = fold_extractor(held_out["text"].to_pylist()).round(
                    _BIN_DIGITS
                )
                yield pa.record_batch(
                    [held_out["label"], features.tolist()], schema=_FEATURES_SCHEMA
                )

    out_of_fold_features = map_batches(
        ensure_parallelism(examples), extract_out_of_fold_features, _FEATURES_SCHEMA
    )
    bins = sorted(
        out_of_fold_features.groupBy("values")
        .agg(*aliased_columns(texts="count(*)", positives="sum(label)"))
        .collect()
    )
    if 0 < sum(row.positives for row in bins) < sum(row.texts for row in bins):
        return TextClassifier(
            extractor, *fit_platt_scaling(*map(np.array, zip(*bins, strict=True)))
        )
    is_positive = bins[0].positives if bins else default_label
    return TextClassifier(extractor, np.zeros(1), np.inf if is_positive else -np.inf)


def fit_platt_scaling(
    features: np.ndarray, totals: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic model to the positive rate of each feature bin and return its slopes and intercept.

    Uses Platt's label smoothing so that the slopes stay finite on separable data.
    """
    negatives = totals - positives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    feature_means = np.average(features, axis=0, weights=totals)
    inputs = np.column_stack([features - feature_means, np.ones(len(features))])

    def loss(coefficients: np.ndarray) -> float:
        return totals @ np.logaddexp(0, inputs @ coefficients) - targets @ (
            inputs @ coefficients
        )

    coefficients = np.zeros(inputs.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        predictions = _sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (totals * predictions * (1 - predictions))[:, None]
        )
        step = np.linalg.lstsq(hessian, inputs.T @ (totals * predictions - targets))[0]
        best = min(
            (coefficients - step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(best) >= loss(coefficients):
            break
        coefficients = best
    return coefficients[:-1], float(
        coefficients[-1] - coefficients[:-1] @ feature_means
    )


def _sample_examples(examples: DataFrame, max_bytes: int) -> list[TrainingExample]:
    """Sample distinct excerpts in pseudo-random order.

    Executors sample about `max_bytes` per label, and the driver trims any excess.
    """
    draw_expr = "shiftrightunsigned(xxhash64(text, 'sample'), 11) / pow(2, 53) AS draw"
    excerpts = examples.selectExpr(
        f"left(text, {EXCERPT_CHARS}) AS text", "label", "fold", draw_expr
    )
    bytes_by_label = dict(
        excerpts.groupBy("label").agg(F.sum(octet_length("text") + 1)).collect()
    )
    sampling_rates = array(
        *(lit(max_bytes / bytes_by_label.get(label, 1)) for label in (0, 1))
    )
    sample, cumulative_bytes = [], [0, 0]
    sampled_rows = (
        excerpts.filter(col("draw") < sampling_rates[col("label")]).distinct().collect()
    )
    for row in sorted(sampled_rows, key=lambda row: (row.draw, row.label)):
        cumulative_bytes[row.label] += len(row.text.encode())
        if cumulative_bytes[row.label] <= max_bytes:
            sample.append(TrainingExample(row.text, row.label, row.fold))
    return sample


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
