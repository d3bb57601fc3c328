"""Churn risk bands and a fallback heuristic for when no suitable model is available."""

from typing import NamedTuple

from holdfast.functions.sql import case_when, lookup


class RiskBand(NamedTuple):
    """A probability range from `floor` (inclusive) to the next band's floor (exclusive)."""

    name: str
    floor: float
    action: str


# Bands in descending order of risk, each with its recommended action.
RISK_BANDS = (
    RiskBand("Critical", 0.7, "Personal outreach"),
    RiskBand("High", 0.5, "Bonus offers"),
    RiskBand("Medium", 0.3, "Email campaigns"),
    RiskBand("Low", 0.0, "Standard engagement"),
)
ATTENTION_BANDS = ("Critical", "High")

# Probabilities strictly above this threshold are classified as churn and raise alerts.
DECISION_THRESHOLD = 0.5


def risk_category(probability: str) -> str:
    """Map a churn probability to its risk band name."""
    return case_when(
        {f"{probability} >= {band.floor}D": band.name for band in RISK_BANDS}
    )


def outcome_name(label: str) -> str:
    """Map a churn label to its display name, or null if the label is unknown."""
    return lookup(label, {1: "Churned", 0: "Retained"})


def heuristic_churn_probability(
    won: str, minutes: str, bonus_used: str, games: str
) -> str:
    """Estimate churn probability from four first-session features. `won` is a boolean expression.

    The score is summed in integer points, so results on a band boundary are exact. Null conditions count as false.
    """
    points = f"""45
        + if({won}, -15, 10)
        + CASE WHEN {minutes} > 45 THEN -10 WHEN {minutes} < 15 THEN 10 ELSE 0 END
        + if({bonus_used} = 1, -5, 0)
        + if({games} > 10, -10, 0)"""
    return f"least(greatest({points}, 5), 95) / 100"
