"""Per-user feature attributions for linear and tree models."""

import math

from pyspark.sql import DataFrame

from holdfast.functions.sql import array, literal, aliased_columns
from holdfast.models.base import Model
from holdfast.models.linear import LinearModel
from holdfast.models.shapley import compute_shapley_values
from holdfast.models.trees import TreeModel
from holdfast.operators.features import model_input_exprs


def explain(
    model: Model, df: DataFrame, background_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return `passthrough_columns`, `feature_value`, `contribution`, `base_value` and `margin` per user and feature.

    A user's contributions plus the base value sum to their margin. Tree models use exact Shapley values relative to
    their training data. For linear models, a contribution is the feature's term minus its mean over `background_df`.
    """
    if isinstance(model, TreeModel):
        return compute_shapley_values(
            model.as_trees(df.sparkSession), df, model.features, passthrough_columns
        )
    if not isinstance(model, LinearModel):
        raise TypeError(
            f"A {type(model).__name__} uses no features, so there is nothing to explain"
        )

    terms_df = background_df.selectExpr(
        f"posexplode({array(model.terms(background_df).values())}) AS (place, term)"
    )
    term_means = [
        mean for _, mean in sorted(terms_df.groupBy("place").avg("term").collect())
    ]
    if not term_means:
        raise ValueError(
            "A linear model is explained against background users, and there are none"
        )
    feature_arrays = aliased_columns(
        feature=array(map(literal, model.features)),
        feature_value=array(model_input_exprs(df, model.features).values()),
        term=array(model.terms(df).values()),
        mean=array(map(literal, term_means)),
    )
    scored_df = model.score(df).select(
        "user_id", *passthrough_columns, "margin", *feature_arrays
    )
    exploded_df = scored_df.selectExpr(
        "user_id",
        *passthrough_columns,
        "margin",
        "inline(arrays_zip(feature, feature_value, term, mean))",
    )
    attribution_columns = aliased_columns(
        contribution="term - mean",
        base_value=literal(model.intercept + math.fsum(term_means)),
    )
    return exploded_df.select(
        "user_id",
        *passthrough_columns,
        "feature",
        "feature_value",
        *attribution_columns,
        "margin",
    )
