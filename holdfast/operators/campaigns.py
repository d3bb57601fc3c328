"""Costs and returns of retention campaigns targeted using model scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.economics import (
    TIERED_PLAN,
    Economics,
    RiskLevel,
    expected_value,
)
from holdfast.functions.sql import (
    array,
    case_when,
    literal,
    lookup,
    aliased_columns,
    struct,
)
from holdfast.operators.evaluation import (
    compute_classification_metrics,
    compute_confusion_counts,
)
from holdfast.operators.thresholds import find_best_thresholds


def _expand_by_campaign(df: DataFrame, economics: Economics) -> DataFrame:
    """Explode each row into one row per `campaign`, with its per-user `cost`."""
    campaign_structs = [
        struct(campaign=literal(name), cost=literal(float(cost)))
        for name, cost in economics.campaign_costs.items()
    ]
    return df.selectExpr("*", f"inline({array(campaign_structs)})")


def with_lifetime_value(
    scores: DataFrame, features: DataFrame, economics: Economics = Economics()
) -> DataFrame:
    """Add each user's `clv` based on their VIP level in the feature table. Unmatched users get the default."""
    vip_levels = features.selectExpr(
        "user_id", "first_session_vip_tier_encoded AS _level"
    )
    scores_with_clv = scores.join(vip_levels, "user_id", "left").select(
        "*", *aliased_columns(clv=economics.clv_of_level("_level"))
    )
    return scores_with_clv.drop("_level")


def compute_model_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    campaign: str = "bonus",
    economics: Economics = Economics(),
) -> DataFrame:
    """Compute classification metrics and the return of one campaign targeting the predicted churners."""
    return_exprs = economics.campaign_return(economics.cost_of(literal(campaign)))
    return compute_classification_metrics(predictions, by).select(
        "*", *aliased_columns(**return_exprs)
    )


def compare_campaigns(
    predictions: DataFrame, by: Sequence[str] = (), economics: Economics = Economics()
) -> DataFrame:
    """Compute each campaign's return when targeting the predicted churners."""
    return_exprs = economics.campaign_return("cost")
    audience_exprs = {
        "users_targeted": return_exprs.pop("users_targeted"),
        "true_churners": "tp",
        "false_alarms": "fp",
    }
    campaign_counts = _expand_by_campaign(
        compute_confusion_counts(predictions, by), economics
    )
    return campaign_counts.select(
        *by,
        "campaign",
        *aliased_columns(cost_per_user="cost", **audience_exprs, **return_exprs),
    )


def compute_tuned_returns(
    predictions: DataFrame,
    by: Sequence[str],
    target: str = "f2",
    economics: Economics = Economics(),
) -> DataFrame:
    """Compare each campaign's return at the best threshold for `target` with that of the default predictions."""

    def compute_returns(counts: DataFrame) -> DataFrame:
        return _expand_by_campaign(counts, economics).select(
            "*", *aliased_columns(**economics.campaign_return("cost"))
        )

    tuned_returns = compute_returns(
        find_best_thresholds(predictions, by, [target])
    ).selectExpr(
        *by,
        "campaign",
        "threshold",
        "users_targeted",
        "tp AS true_churners",
        "net_value",
        "roi_pct",
    )
    default_returns = compute_returns(
        compute_confusion_counts(predictions, by)
    ).selectExpr(*by, "campaign", "net_value AS default_net_value")
    return tuned_returns.join(default_returns, [*by, "campaign"])


def compute_intervention_values(
    scores_with_clv: DataFrame,
    by: Sequence[str] = (),
    economics: Economics = Economics(),
) -> DataFrame:
    """Compute the expected value per user and campaign from the output of `with_lifetime_value`."""
    intervention_columns = aliased_columns(**economics.intervention("probability"))
    return _expand_by_campaign(scores_with_clv, economics).select(
        *by, "user_id", "campaign", "clv", "cost", *intervention_columns
    )


def compute_tiered_budget(
    scores_with_clv: DataFrame,
    by: Sequence[str] = (),
    plan: Sequence[RiskLevel] = TIERED_PLAN,
    economics: Economics = Economics(),
) -> DataFrame:
    """Compute a plan's cost and expected gain from `with_lifetime_value`, contacting only users with positive gain."""
    campaign = lookup("risk_level", {level.name: level.campaign for level in plan})
    gain = expected_value(
        "probability",
        lookup("risk_level", {level.name: level.success_rate for level in plan}),
    )
    assignments = (
        scores_with_clv.select(
            "*",
            *aliased_columns(
                risk_level=case_when({level.condition: level.name for level in plan})
            ),
        )
        .filter("risk_level IS NOT NULL")
        .select(
            *by,
            "risk_level",
            *aliased_columns(
                campaign=campaign, cost=economics.cost_of("campaign"), gain=gain
            ),
        )
    )
    return assignments.groupBy(*by, "risk_level", "campaign").agg(
        *aliased_columns(
            users="count(*)",
            users_contacted="count_if(gain > 0)",
            total_cost="sum(if(gain > 0, cost, 0))",
            expected_net_value="sum(if(gain > 0, gain, 0))",
        )
    )
