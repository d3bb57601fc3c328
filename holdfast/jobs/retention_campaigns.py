"""Plan retention campaigns: select target users and estimate returns under given business assumptions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.economics import Economics
from holdfast.functions.risk import ATTENTION_BANDS
from holdfast.functions.sql import literal, aliased_columns
from holdfast.models.package import read_stored_model
from holdfast.operators import risk, thresholds
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_features


@dataclass(frozen=True)
class CampaignPlan:
    """A `campaign` targeting users in the risk `bands` who score at or above the optimal threshold for `metric`."""

    name: str = "standard"
    metric: str = "f2"
    bands: Sequence[str] = ATTENTION_BANDS
    campaign: str = "bonus"
    economics: Economics = Economics()


# The standard plan and two alternatives: a broad, low-cost plan and a narrow one for high-value customers.
DEFAULT_PLANS = (
    CampaignPlan(),
    CampaignPlan(
        "early",
        "f1",
        ("High", "Medium"),
        "email",
        Economics(success_rate=0.275, average_clv=750.0),
    ),
    CampaignPlan(
        "premium",
        "youden",
        ATTENTION_BANDS,
        "vip_manager",
        Economics(success_rate=0.15, average_clv=4000.0),
    ),
)


def plan_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plan: CampaignPlan = CampaignPlan(),
) -> DataFrame:
    """Export the target users for one campaign and return its cost and earnings."""
    return compare_campaign_plans(spark, data_dir, output_dir, [plan])


def compare_campaign_plans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plans: Sequence[CampaignPlan] = DEFAULT_PLANS,
) -> DataFrame:
    """Score the saved feature table once with the stored model and evaluate each plan independently.

    Writes each plan's target users to `targeted_<name>.csv`. Writes and returns `campaign_plans.csv`, with one row
    per plan. An unknown metric or band raises an error before anything is written.
    """
    names = [plan.name for plan in plans]
    if (
        not names
        or len(set(names)) < len(names)
        or not all(re.fullmatch(r"[\w -]+", name) for name in names)
    ):
        raise ValueError(
            f"Plans need distinct names that can be part of a file name, not {names}"
        )
    band_predicates = {
        plan.name: risk.risk_band_predicate(plan.bands) for plan in plans
    }
    scores = materialize(
        read_stored_model(spark, data_dir).predict(read_features(spark, data_dir))
    )
    best_thresholds = thresholds.find_best_thresholds(
        scores, targets=sorted({plan.metric for plan in plans})
    )
    threshold_by_metric = {
        row.metric: row.threshold for row in best_thresholds.collect()
    }

    target_lists, plan_results = {}, []
    for plan in plans:
        threshold = literal(
            threshold_by_metric.get(plan.metric, thresholds.DEFAULT_THRESHOLD_PCT / 100)
        )
        targeted = scores.filter(band_predicates[plan.name]).filter(
            f"probability >= {threshold}"
        )
        target_lists[f"targeted_{plan.name}"] = partial(risk.risk_list, targeted)
        financial_exprs = plan.economics.campaign_return(
            plan.economics.cost_of(literal(plan.campaign))
        )
        audience_exprs = {
            "users_targeted": financial_exprs.pop("users_targeted"),
            "true_churners": "tp",
        }
        plan_exprs = {
            "plan_name": literal(plan.name),
            "campaign": literal(plan.campaign),
            "threshold": threshold,
        }
        counts = targeted.agg(
            *aliased_columns(
                tp="count_if(actual = 1)", fp="count(*) - count_if(actual = 1)"
            )
        )
        plan_results.append(
            counts.select(
                *aliased_columns(**plan_exprs, **audience_exprs, **financial_exprs)
            )
        )
    summaries = {"campaign_plans": lambda: reduce(DataFrame.union, plan_results)}
    return OutputFolder(spark, output_dir).write_reports(target_lists, summaries)[
        "campaign_plans"
    ]
