"""From churn probabilities to lists of users who need attention. Inputs have a `probability`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.functions.economics import Economics
from holdfast.functions.risk import (
    ATTENTION_BANDS,
    DECISION_THRESHOLD,
    RISK_BANDS,
    outcome_name,
    risk_category,
)
from holdfast.functions.sql import (
    array,
    finite_or_null,
    literal,
    aliased_columns,
    struct,
)
from holdfast.operators.ordering import partition_by_clause

# How a scored user appears in a risk list.
RISK_COLUMNS = {
    "actual_outcome": outcome_name("actual"),
    "churn_probability": "probability",
    "retention_probability": "1 - probability",
    "risk_category": risk_category("probability"),
}
# How a user appears whose outcome is still open.
ALERT_COLUMNS = {
    "churn_probability": "probability",
    "risk_category": risk_category("probability"),
    "alert": f"probability > {DECISION_THRESHOLD}",
}


def risk_band_predicate(bands: Sequence[str]) -> str:
    """The condition for the named bands, written as ranges of the probability, which Parquet readers can apply."""
    ranges, ceiling = {}, "true"
    for band in RISK_BANDS:
        ranges[band.name] = f"(probability >= {band.floor}D AND {ceiling})"
        ceiling = f"probability < {band.floor}D"
    if unknown := [name for name in bands if name not in ranges]:
        raise ValueError(
            f"Unknown risk band {unknown[0]!r}; choose from {', '.join(ranges)}"
        )
    return " OR ".join(ranges[name] for name in bands) or "false"


def risk_list(scores: DataFrame, bands: Sequence[str] | None = None) -> DataFrame:
    """Each user's known outcome, probabilities and risk band; with `bands`, only the users in them."""
    chosen = scores if bands is None else scores.filter(risk_band_predicate(bands))
    return chosen.select("user_id", *aliased_columns(**RISK_COLUMNS))


def compute_band_distribution(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Users per risk band, empty bands included, with the recommended action."""
    bands = [
        struct(
            risk_category=literal(band.name),
            recommended_action=literal(band.action),
            users=f"count_if({risk_band_predicate([band.name])})",
        )
        for band in RISK_BANDS
    ]
    return (
        scores.groupBy(*by)
        .agg(*aliased_columns(bands=array(bands), scored="count(*)"))
        .selectExpr(*by, "inline(bands)", "scored")
        .selectExpr("* EXCEPT (scored)", "try_divide(users, scored) AS share")
    )


def compute_exposure(
    scores: DataFrame, by: Sequence[str] = (), economics: Economics = Economics()
) -> DataFrame:
    """The customer value that the Critical and High users put at risk, and what intervening could save."""
    clv = literal(economics.average_clv)
    success = literal(economics.success_rate)
    return scores.groupBy(*by).agg(
        *aliased_columns(
            high_risk_users=f"count_if({risk_band_predicate(ATTENTION_BANDS)})",
            value_at_risk=f"high_risk_users * {clv} * {literal(economics.high_risk_churn_rate)}",
            users_saved=f"floor(high_risk_users * {success})",
            value_saved=f"high_risk_users * {success} * {clv}",
        )
    )


def get_highest_risk_users(
    scores: DataFrame, by: Sequence[str] = (), places: int = 100
) -> DataFrame:
    """The Critical and High users with the highest probabilities, ties in `user_id` order."""
    # The rank filter is applied before the shuffle too, so each task sends only its own leaders.
    rank = f"row_number() OVER ({partition_by_clause(by)} ORDER BY probability DESC, user_id)"
    ranked = scores.filter(risk_band_predicate(ATTENTION_BANDS)).select(
        "*", *aliased_columns(risk_rank=rank)
    )
    return ranked.filter(f"risk_rank <= {places}").select(
        *by, "risk_rank", "user_id", *aliased_columns(**RISK_COLUMNS)
    )


def select_audience(
    scores: DataFrame,
    features: DataFrame,
    by: Sequence[str] = (),
    bands: Sequence[str] = ATTENTION_BANDS,
    min_vip_level: float | None = None,
    min_session_length: float | None = None,
) -> DataFrame:
    """The users in the chosen bands whose saved features meet the given minimums."""
    profiles = features.select(
        "user_id",
        *aliased_columns(
            vip_level=finite_or_null("first_session_vip_tier_encoded"),
            session_length=finite_or_null("first_session_length"),
        ),
    )
    for column, minimum in (
        ("vip_level", min_vip_level),
        ("session_length", min_session_length),
    ):
        if minimum is not None:
            profiles = profiles.filter(col(column) >= minimum)
    banding = aliased_columns(
        churn_probability="probability", risk_category=risk_category("probability")
    )
    chosen = scores.filter(risk_band_predicate(bands)).join(profiles, "user_id")
    return chosen.select(*by, "user_id", *banding, "vip_level", "session_length")
