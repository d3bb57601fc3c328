"""Tests for physical plan properties that affect scalability on a cluster."""

import re

import pytest

from holdfast.functions.sql import without_whole_stage_codegen
from holdfast.jobs import exploration
from holdfast.operators import ordering, skew
from holdfast.plans import features, retention, targeting
from holdfast.sources import tables
from tests.builders import (
    add_parquet_file,
    make_session_history,
    collect_by_key,
    get_physical_plan,
)


def extract_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


@pytest.mark.parametrize(
    "report",
    [retention.churn_label, features.feature_matrix, features.financial_features],
)
def test_users_are_partially_aggregated_before_single_shuffle(
    spark, sample_dir, report
):
    plan = get_physical_plan(report(spark, sample_dir))
    assert extract_shuffle_keys(plan) == ["user_id"]
    assert "partial_" in plan.split("Exchange")[1]
    assert "Window" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "report", [features.behavioral_features, features.engagement_features]
)
def test_modes_and_distinct_counts_share_shuffle_with_simple_aggregates(
    spark, tmp_path, report
):
    add_parquet_file(
        tables.table_path(tmp_path, tables.SESSIONS_TABLE),
        make_session_history("u", hour=[3, 9], game_type=["poker", None]),
    )
    plan = get_physical_plan(report(spark, str(tmp_path)))
    assert extract_shuffle_keys(plan) == ["user_id"]
    assert "partial_" in plan.split("Exchange")[1]
    assert not re.search("Expand|Join|Sort|ObjectHashAggregate", plan)


def test_cohort_report_prunes_columns_and_pushes_down_filter(spark, sample_dir):
    scan = re.search(
        r"FileScan parquet \[(.*?)\].*",
        get_physical_plan(retention.churn_by_campaign(spark, sample_dir)),
    )
    assert re.findall(r"(\w+)#", scan[1]) == [
        "user_id",
        "session_id",
        "timestamp",
        "campaign_type",
        "deposit_amount",
    ]
    assert "PushedFilters: [IsNotNull(user_id)]" in scan[0]


@pytest.mark.parametrize(
    "report",
    [targeting.top_risk_users, retention.top_cohorts, retention.churn_label_30_days],
)
def test_rank_filters_apply_before_shuffle(spark, sample_dir, report):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(report(spark, sample_dir))
    )


def test_running_totals_shuffle_once_and_broadcast_only_offsets(spark):
    df = spark.range(100_000).selectExpr("id % 2 AS team", "id AS place", "2 AS amount")
    totals_df = ordering.with_running_totals(
        df, ["team"], ["place"], {"so_far": "amount"}, tasks=3
    )
    totals_pdf = totals_df.toArrow().to_pandas()
    assert (totals_pdf.so_far == totals_pdf.place // 2 * 2 + 2).all() and set(
        totals_pdf.so_far_total
    ) == {100_000}

    final_plan = get_physical_plan(totals_df).split("== Initial Plan ==")[0]
    streamed_side, broadcast_side = final_plan.split("BroadcastExchange")
    assert "Exchange" not in streamed_side + broadcast_side and "Sort" not in final_plan
    assert "BuildRight" in streamed_side and "place#" not in broadcast_side


@pytest.mark.parametrize(
    ("key", "scans"),
    [
        ("nullif(id, 0)", 1),
        ("if(id < 20, NULL, id)", 2),
        ("if(id < 20, 7, nullif(id, 30))", 2),
    ],
    ids=["even", "many nulls", "hot key"],
)
def test_large_lookup_splits_input_only_when_join_key_is_skewed(
    spark, as_if_large, key, scans
):
    df = spark.range(60).selectExpr(f"{key} AS key", "id")
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS mark")
    joined_df = skew.SkewAwareLookup(lookup_df, "key").join(df, "left")
    assert get_physical_plan(joined_df).count("Range (0, 60") == scans
    assert collect_by_key(joined_df, "id") == collect_by_key(
        df.join(lookup_df, "key", "left"), "id"
    )


def test_lookup_measured_as_large_is_not_auto_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert "Broadcast" not in get_physical_plan(
        skew.SkewAwareLookup(spark.range(5), "id").join(spark.range(9))
    )


def test_wrapped_projection_is_excluded_from_whole_stage_codegen(spark):
    assert get_physical_plan(spark.range(1).selectExpr("sin(id)")).startswith(
        "*(1) Project"
    )
    assert get_physical_plan(
        spark.range(1).selectExpr(without_whole_stage_codegen("sin(id)"))
    ).startswith("Project")


@pytest.mark.parametrize(
    ("job", "most_scans"),
    [
        (exploration.explore_sessions, 6),
        (features.feature_matrix_full, 3),
        (retention.churn_box_stats, 1),
    ],
)
def test_sessions_table_scan_count_is_bounded(
    spark, sample_dir, monkeypatch, job, most_scans
):
    sessions_df = tables.read_table(spark, sample_dir, tables.SESSIONS_TABLE)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        tables,
        "read_table",
        lambda *_: sessions_df.mapInArrow(count_rows, sessions_df.schema),
    )
    job(spark, sample_dir).collect()
    assert 0 < rows_read.value <= most_scans * sessions_df.count()
