"""L2-regularised logistic regression using Newton's method, with sums aggregated by Spark over the training set.

Each pass computes the loss, gradient and Hessian, and the fit converges in about seven passes. MLlib's
quasi-Newton optimiser needs hundreds on near-collinear features, such as stake, payout and net result, and stops
early on an extreme outlier. Tasks emit only partial sums: one for each pair of co-occurring features.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from holdfast.models.vectors import TrainingSet

# Sentinel column index for the gradient in the aggregated sums. The loss uses it as both row and column index.
_GRADIENT_INDEX = -1
# Relative tolerances for rounding error: damping on the Hessian's diagonal, and slack when accepting a step.
_DAMPING = _ROUNDING = 1e-12


class NotConvergedError(ArithmeticError):
    """Raised when a fit fails to converge."""


class _QuadraticApproximation(NamedTuple):
    """Second-order approximation of the objective. The symmetric Hessian is in COO format; duplicates are summed."""

    value: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    entries: np.ndarray


def fit_logistic(
    training_set: TrainingSet,
    centers: np.ndarray,
    spreads: np.ndarray,
    c: float,
    max_passes: int,
    tolerance: float,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise `c` times the weighted log loss plus half the squared weights.

    With the L2 penalty, half the squared gradient norm bounds the remaining improvement from the weights. The fit
    converges when that is at most `tolerance` times the objective, or raises `NotConvergedError` after `max_passes`.
    """
    dense_idx = np.array([0, *(index + 1 for index in training_set.layout.dense)])
    # Centering a one-hot feature would make it dense. It only shifts the unpenalised intercept, so it is applied last.
    sparse_offsets = np.append(0, centers / spreads)
    sparse_offsets[dense_idx] = 0

    def approximate_at(coefs: np.ndarray) -> _QuadraticApproximation:
        return _compute_quadratic_approximation(
            training_set,
            dense_idx,
            np.append(0, centers),
            np.append(1, spreads),
            c,
            coefs,
        )

    coefs = np.zeros(len(centers) + 1)
    current, step = approximate_at(coefs), None
    for _ in range(max_passes):
        if not np.isfinite(current.entries).all():
            raise NotConvergedError(
                "A feature has values too large for the logistic fit's arithmetic"
            )
        if current.gradient @ current.gradient / 2 <= tolerance * current.value:
            return float(coefs[0] + coefs @ sparse_offsets), coefs[1:]
        step = _solve_newton_step(current, dense_idx) if step is None else step / 2
        candidate = approximate_at(coefs + step)
        if candidate.value <= current.value * (1 + _ROUNDING):
            coefs, current, step = coefs + step, candidate, None
    raise NotConvergedError(
        f"The logistic fit has not reached its optimum after {max_passes} passes"
    )


def _compute_quadratic_approximation(
    training_set: TrainingSet,
    dense_idx: np.ndarray,
    centers: np.ndarray,
    spreads: np.ndarray,
    c: float,
    coefs: np.ndarray,
) -> _QuadraticApproximation:
    """Approximate the objective at `coefs` in one pass. `dense_idx` indexes the intercept (0) and dense features."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for triplet in _compute_batch_sums(
                batch, dense_idx, centers, spreads, coefs
            ):
                yield pa.record_batch(
                    [part.ravel() for part in np.broadcast_arrays(*triplet)],
                    ["row", "col", "sum"],
                )

    partial_sums_df = training_set.map_batches(
        compute_partial_sums, "row bigint, col bigint, sum double"
    )
    totals = partial_sums_df.groupBy("row", "col").agg(F.sum("sum")).toArrow()
    sorted_totals = totals.sort_by([("row", "ascending"), ("col", "ascending")])
    rows, columns, sums = (column.to_numpy() for column in sorted_totals.columns)

    is_hessian = columns != _GRADIENT_INDEX
    loss, *gradient = np.bincount(
        rows[~is_hessian] + 1, c * sums[~is_hessian], len(coefs) + 1
    )
    is_off_diagonal = is_hessian & (rows != columns)
    weights = np.append(0, coefs[1:])
    penalised_idx = np.arange(1, len(coefs))
    return _QuadraticApproximation(
        loss + weights @ weights / 2,
        gradient + weights,
        np.concatenate([rows[is_hessian], columns[is_off_diagonal], penalised_idx]),
        np.concatenate([columns[is_hessian], rows[is_off_diagonal], penalised_idx]),
        np.concatenate(
            [
                c * sums[is_hessian],
                c * sums[is_off_diagonal],
                np.ones(len(penalised_idx)),
            ]
        ),
    )


def _compute_batch_sums(
    batch: pa.RecordBatch,
    dense_idx: np.ndarray,
    centers: np.ndarray,
    spreads: np.ndarray,
    coefs: np.ndarray,
) -> Iterator[tuple]:
    """Yield a batch's loss, gradient and Hessian as `(row, column, sum)`. Symmetric entries are emitted only once."""
    num_rows = batch.num_rows
    values = batch["_values"].flatten().to_numpy().reshape(num_rows, len(dense_idx) - 1)
    inputs = (
        np.column_stack([np.ones(num_rows), values]) - centers[dense_idx]
    ) / spreads[dense_idx]
    row_idx = np.repeat(np.arange(num_rows), batch["_flags"].value_lengths().to_numpy())
    sparse_idx = batch["_flags"].flatten().to_numpy().astype(np.int64) + 1
    sparse_vals = 1 / spreads[sparse_idx]

    weights = batch["weight"].to_numpy()
    signs = 1 - 2 * batch["label"].to_numpy()
    neg_margins = signs * (
        inputs @ coefs[dense_idx]
        + np.bincount(row_idx, sparse_vals * coefs[sparse_idx], num_rows)
    )
    losses = np.logaddexp(0, neg_margins)
    flipped_losses = np.logaddexp(0, -neg_margins)
    grad = weights * signs * np.exp(-flipped_losses)
    hess = weights * np.exp(-flipped_losses - losses)

    yield _GRADIENT_INDEX, _GRADIENT_INDEX, np.array([weights @ losses])
    yield dense_idx, _GRADIENT_INDEX, grad @ inputs
    tril_rows, tril_cols = np.tril_indices(len(dense_idx))
    yield dense_idx[tril_rows], dense_idx[tril_cols], ((inputs.T * hess) @ inputs)[
        tril_rows, tril_cols
    ]
    if not len(sparse_idx):
        return
    active_idx, inverse_idx = np.unique(sparse_idx, return_inverse=True)
    yield active_idx, _GRADIENT_INDEX, np.bincount(
        inverse_idx, grad[row_idx] * sparse_vals
    )
    yield active_idx, active_idx, np.bincount(
        inverse_idx, hess[row_idx] * sparse_vals**2
    )
    cross_terms = [
        np.bincount(inverse_idx, (hess * column)[row_idx] * sparse_vals)
        for column in inputs.T
    ]
    yield active_idx, dense_idx[:, None], np.array(cross_terms)
    for offset in range(1, np.bincount(row_idx).max()):
        left = np.flatnonzero(row_idx[:-offset] == row_idx[offset:])
        yield sparse_idx[left], sparse_idx[left + offset], hess[
            row_idx[left]
        ] * sparse_vals[left] * sparse_vals[left + offset]


def _solve_newton_step(
    objective: _QuadraticApproximation, dense_idx: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step using preconditioned conjugate gradients.

    The preconditioner inverts the dense block directly, so without sparse features the first iteration is exact.
    """
    _, gradient, rows, columns, entries = objective
    num_coefs = len(gradient)
    scales = (
        np.bincount(rows[rows == columns], entries[rows == columns], num_coefs) ** -0.5
    )
    entries = entries * scales[rows] * scales[columns]
    in_block = np.isin(rows, dense_idx) & np.isin(columns, dense_idx)
    block = np.eye(len(dense_idx)) * _DAMPING
    np.add.at(
        block,
        (
            dense_idx.searchsorted(rows[in_block]),
            dense_idx.searchsorted(columns[in_block]),
        ),
        entries[in_block],
    )
    block_inverse = np.linalg.inv(block)

    step = np.zeros(num_coefs)
    direction = np.zeros(num_coefs)
    residual = -gradient * scales
    squared_norms = [np.inf]
    for _ in range(num_coefs):
        preconditioned = residual.copy()
        preconditioned[dense_idx] = block_inverse @ residual[dense_idx]
        squared_norms.append(residual @ preconditioned)
        if squared_norms[-1] <= _ROUNDING * squared_norms[1]:
            break
        direction = preconditioned + squared_norms[-1] / squared_norms[-2] * direction
        hessian_product = (
            np.bincount(rows, entries * direction[columns], num_coefs)
            + _DAMPING * direction
        )
        step_size = squared_norms[-1] / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
    return step * scales
