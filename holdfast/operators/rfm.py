"""Marketing segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from holdfast.concurrency import run_concurrently
from holdfast.functions.sql import case_when, aliased_columns, elapsed_days
from holdfast.operators.binning import bins_by_rank, bins_by_sketch, bins_by_value
from holdfast.operators.labels import CHURN_MEASURES
from holdfast.operators.skew import overall
from holdfast.sources.scratch import materialize

# Each segment's condition on the three scores. The first match wins.
SEGMENTS = {
    "Champions": "r_score >= 4 AND f_score >= 4 AND m_score >= 4",
    "Loyal Customers": "r_score >= 4 AND f_score >= 3",
    "Potential Loyalists": "r_score >= 3 AND f_score >= 3 AND m_score >= 3",
    "New Customers": "r_score >= 4 AND f_score <= 2",
    "At Risk": "r_score <= 2 AND f_score >= 3 AND m_score >= 3",
    "Hibernating": "r_score <= 2 AND f_score <= 2",
    "Need Attention": "true",
}


def with_rfm_values(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add `recency`, `frequency` and `monetary` to the user statistics, dropping users without a timestamp.

    Recency is measured to the start of the latest date in `sessions` (raw or rolled up), so it can be negative.
    """
    with_reference_date = users.withColumn(
        "_today", overall(sessions, "CAST(max(date) AS TIMESTAMP_NTZ)")
    )
    rfm_columns = aliased_columns(
        recency=elapsed_days("last_session", "_today"),
        frequency="total_sessions",
        monetary="round(total_deposits, 2)",
    )
    return (
        with_reference_date.select("*", *rfm_columns)
        .drop("_today")
        .filter("recency IS NOT NULL")
    )


def segment_users(rfm_df: DataFrame) -> DataFrame:
    """Add exact scores from 1 to 5, their three-digit code and the segment to the output of `with_rfm_values`.

    Recency is binned by value. Frequency and monetary value have too many ties, so they are binned by rank.
    """
    scored = _score(
        rfm_df, recency=bins_by_value, frequency=bins_by_rank, monetary=bins_by_rank
    )
    segment = case_when({condition: name for name, condition in SEGMENTS.items()})
    return scored.select(
        "*",
        *aliased_columns(
            rfm_score="concat(r_score, f_score, m_score)", segment=segment
        ),
    )


def approximate_scores(rfm_df: DataFrame) -> DataFrame:
    """Add scores to the output of `with_rfm_values`, binning by value at approximate quintiles to avoid a sort."""
    return _score(
        rfm_df,
        recency=bins_by_sketch,
        frequency=bins_by_sketch,
        monetary=bins_by_sketch,
    )


def _score(
    rfm_df: DataFrame, **bin_fns: Callable[[DataFrame, str, int], str]
) -> DataFrame:
    users = materialize(rfm_df)
    quintile_exprs = run_concurrently(
        users.sparkSession,
        {name: partial(bin_fn, users, name, 5) for name, bin_fn in bin_fns.items()},
    )
    scores = aliased_columns(
        r_score=f"6 - {quintile_exprs['recency']}",
        f_score=quintile_exprs["frequency"],
        m_score=quintile_exprs["monetary"],
    )
    return users.select("*", *scores)


def summarise_segments(segmented_users: DataFrame) -> DataFrame:
    """Return the size, churn rate and mean RFM values of each segment of labelled users."""
    mean_exprs = {
        f"avg_{name}": f"avg({name})" for name in ("recency", "frequency", "monetary")
    }
    segments = segmented_users.groupBy("segment").agg(
        *aliased_columns(**CHURN_MEASURES, **mean_exprs)
    )
    return segments.selectExpr(
        "segment",
        "users",
        "100 * users / sum(users) OVER () AS users_pct",
        "churn_rate",
        "retention_rate",
        *mean_exprs,
    )
