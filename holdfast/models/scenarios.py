"""What-if analysis: score hypothetical first sessions submitted through a form."""

from pyspark.sql import DataFrame

from holdfast.functions.economics import Economics
from holdfast.functions.risk import risk_category
from holdfast.functions.sql import literal, aliased_columns, quote_identifier
from holdfast.models.base import Model
from holdfast.operators.features import add_cycles, model_input_exprs


def evaluate_scenarios(
    model: Model,
    requests: DataFrame,
    users: DataFrame,
    economics: Economics = Economics(),
) -> DataFrame:
    """Return each request's churn risk and the expected return of its `campaign_type` for its `vip_tier`.

    Requests supply only some features. The rest default to those of the row in `users` with the smallest
    `user_id`. Cyclical encodings are derived from the request's hour or weekday when provided.
    """
    defaults = (
        users.orderBy("user_id")
        .limit(1)
        .select(*aliased_columns(**model_input_exprs(users, model.features)))
        .first()
    )
    if defaults is None:
        raise ValueError(
            "The feature table is empty, so there is no user to complete the forms from"
        )

    encoded_df = add_cycles(requests)
    feature_exprs = {
        name: (
            f"coalesce({quote_identifier(name)}, {literal(value)})"
            if name in encoded_df.columns
            else literal(value)
        )
        for name, value in defaults.asDict().items()
    }
    scored_df = model.score(
        encoded_df.select(
            "request_id", "vip_tier", "campaign_type", *aliased_columns(**feature_exprs)
        )
    )
    return scored_df.select(
        "request_id",
        *aliased_columns(
            churn_probability="probability",
            risk_category=risk_category("probability"),
            clv=economics.clv_of_tier("vip_tier"),
            cost=economics.cost_of("campaign_type"),
            **economics.intervention("probability"),
        ),
    )
