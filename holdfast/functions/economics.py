"""Customer lifetime values, retention campaign costs and success rates."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from holdfast.functions.sql import literal, lookup, ratio_or_zero
from holdfast.schemas import TIER_LEVELS

# Customer lifetime value (CLV) by VIP tier, and cost per contacted user by retention campaign.
CLV_BY_TIER = {
    "bronze": 750.0,
    "silver": 1750.0,
    "gold": 4000.0,
    "platinum": 8000.0,
    "diamond": 15250.0,
}
CAMPAIGN_COSTS = {"email": 25.0, "bonus": 100.0, "phone": 137.5, "vip_manager": 375.0}


class RiskLevel(NamedTuple):
    """A risk level in a campaign plan, with its targeting condition, campaign and success rate."""

    name: str
    condition: str
    campaign: str
    success_rate: float


# Recommended campaign plan. Each user is assigned the first matching level.
TIERED_PLAN = (
    RiskLevel("critical", "probability > 0.8D", "vip_manager", 0.15),
    RiskLevel("high_risk", "probability >= 0.6D", "bonus", 0.20),
    RiskLevel("early_intervention", "probability >= 0.3D", "email", 0.275),
)


@dataclass(frozen=True)
class Economics:
    """Business assumptions used by all financial metrics. Override fields to model other scenarios."""

    clv_by_tier: Mapping[str, float] = field(default_factory=CLV_BY_TIER.copy)
    campaign_costs: Mapping[str, float] = field(default_factory=CAMPAIGN_COSTS.copy)
    unknown_tier_clv: float = 750.0
    unknown_campaign_cost: float = 100.0
    average_clv: float = 1000.0
    success_rate: float = 0.25
    high_risk_churn_rate: float = 0.5

    def clv_of_tier(self, tier: str) -> str:
        """Build an expression that looks up CLV by VIP tier name."""
        return lookup(tier, self.clv_by_tier, self.unknown_tier_clv)

    def clv_of_level(self, level: str) -> str:
        """Build an expression that looks up CLV by encoded VIP tier level."""
        clv_by_level = {
            TIER_LEVELS[tier]: clv for tier, clv in self.clv_by_tier.items()
        }
        return lookup(level, clv_by_level, self.unknown_tier_clv)

    def cost_of(self, campaign: str) -> str:
        """Build an expression that looks up the cost per user by campaign name."""
        return lookup(campaign, self.campaign_costs, self.unknown_campaign_cost)

    def campaign_return(self, cost_per_user: str) -> dict[str, str]:
        """Build ROI expressions for targeting `tp` churners and `fp` non-churners. Only churners can be saved."""
        return {
            "users_targeted": "tp + fp",
            "total_cost": f"users_targeted * {cost_per_user}",
            "users_saved": f"tp * {literal(float(self.success_rate))}",
            "value_saved": f"users_saved * {literal(float(self.average_clv))}",
            "net_value": "value_saved - total_cost",
            "roi_pct": ratio_or_zero("100 * net_value", "total_cost"),
        }

    def intervention(self, probability: str) -> dict[str, str]:
        """Build per-user expected value and ROI expressions from the `cost` and `clv` columns."""
        return {
            "expected_value": expected_value(
                probability, literal(float(self.success_rate))
            ),
            "roi_pct": ratio_or_zero("100 * expected_value", "cost"),
            "worth_intervening": "expected_value > 0",
        }


def expected_value(probability: str, success_rate: str) -> str:
    """Build an expression for a campaign's expected net value from the `clv` and `cost` columns."""
    return f"{probability} * {success_rate} * clv - cost"
