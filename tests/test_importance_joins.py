"""Tests that permutation importance joins do not broadcast user data."""

import numpy as np

from holdfast.models.importance import compute_permutation_importance
from holdfast.models.linear import LinearModel
from holdfast.models.scaling import Scaler
from tests.builders import make_features_df


def test_users_are_not_broadcast_despite_small_size_estimate(
    spark, tmp_path, monkeypatch
):
    values = np.random.default_rng(8).normal(size=(60, 2))
    make_features_df(spark, values, values[:, 0] > 0).write.parquet(
        str(tmp_path / "users")
    )
    features_df = spark.read.parquet(str(tmp_path / "users"))
    ones = {"x0": 1.0, "x1": 1.0}
    original_join, plans = type(features_df).join, []

    def spy_join(left_df, right_df, on, *how):
        joined_df = original_join(left_df, right_df, on, *how)
        if on in ("rank", "lender", "user_id"):
            plans.append(joined_df._jdf.queryExecution().executedPlan().toString())
        return joined_df

    monkeypatch.setattr(type(features_df), "join", spy_join)
    compute_permutation_importance(
        LinearModel(Scaler(ones, ones), ones, 0.0), features_df, repeats=2
    )
    assert len(plans) == 3 and not any("BroadcastExchange" in plan for plan in plans)
