"""Tests for output writers, keyed tables, scratch storage and literal tables."""

import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from holdfast.sources import scratch
from holdfast.sources.constants import create_literal_table
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.tables import has_features, read_features
from tests.builders import INF, column, make_df
from tests.odd_tables import EDGE_CASE_STRINGS

ROUND_TRIP_STRINGS = [
    *EDGE_CASE_STRINGS,
    "two\nlines",
    "two\r\nlines",
    "#hash",
    "NaN",
    "null",
    '"',
    '""',
    "\\",
    "\t",
    "x," * 2000,
    None,
]


def create_amounts_df(spark, **amounts_by_key):
    return make_df(spark, amounts_by_key.items(), key="string", amount="int")


def create_failing_df(spark):
    return spark.range(1).selectExpr(
        "'a' AS key", "int(raise_error('made-up failure')) AS amount"
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (text, i, 0.1 + i * 1e-17 + i / 3, timestamp, date(2024, 2, 29))
        for i, text in enumerate(ROUND_TRIP_STRINGS)
    ]
    df = make_df(
        spark,
        rows,
        text="string",
        no="int",
        amount="double",
        moment="timestamp_ntz",
        day="date",
    )
    actual = OutputFolder(spark, str(tmp_path)).write_csv("table", df).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == rows


def test_rerun_overwrites_output_only_on_success(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    output = OutputFolder(spark, str(tmp_path))
    output.write_table("table", create_amounts_df(spark, a=1, b=2))
    output.write_table("table", create_amounts_df(spark, c=3))
    with pytest.raises(Exception, match="made-up failure"):
        output.write_table("table", create_failing_df(spark))

    assert column(
        spark.read.parquet(output.path("table.parquet")), "amount", "key"
    ) == {"c": 3}
    assert len(list((tmp_path / "_replaced").iterdir())) == 1
    assert (tmp_path / "unrelated.txt").exists()


@pytest.mark.parametrize("growth", [0, 0.5, 2])
def test_keyed_table_upsert_inserts_updates_and_deletes(spark, tmp_path, growth):
    table = KeyedTable(spark, str(tmp_path), "key", growth)
    batches = {
        "a/1": dict(a=1, b=1, c=-1),
        "a-2": dict(b=-1, d=2),
        "a 3": dict(d=3, a=-1),
        "a:4": dict(b=4),
    }
    for batch_id, changes in batches.items():
        assert table.upsert(
            create_amounts_df(spark, **changes), batch_id, delete_where="amount < 0"
        )
    assert not table.upsert(create_amounts_df(spark, z=9), "a-2")
    assert table.applied_batches() == list(batches)
    assert column(table.read(), "amount", "key") == {"b": 4, "d": 3}


def test_small_upserts_into_large_table_have_bounded_write_amplification(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.upsert(
        spark.range(5000).selectExpr("string(id) AS key", "0 AS amount"), "start"
    )
    for i in range(1, 101):
        table.upsert(spark.sql(f"SELECT '{i}' AS key, {i} AS amount"), str(i))

    layers_per_commit = [
        json.loads(commit.read_text())["layers"]
        for commit in tmp_path.glob("_commits/*.json")
    ]
    rows_written = {
        layer["folder"]: layer["rows"]
        for layers in layers_per_commit
        for layer in layers
    }
    assert table.batch_count() == len(layers_per_commit) == 101
    assert (
        max(map(len, layers_per_commit)) <= 7
        and sum(rows_written.values()) < 5000 + 100 * 7
    )
    assert table.read().selectExpr("count(*)", "sum(amount)").first() == (5000, 5050)


def test_failed_first_write_leaves_no_output(spark, tmp_path):
    with pytest.raises(Exception, match="made-up failure"):
        OutputFolder(spark, str(tmp_path)).write_csv(
            "stored_features", create_failing_df(spark)
        )
    assert not has_features(spark, str(tmp_path))


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.upsert(create_amounts_df(spark, a=1), "first")
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(create_failing_df(spark), "second")
    assert column(table.read(), "amount", "key") == {"a": 1}
    assert table.upsert(create_amounts_df(spark, a=2), "second")
    assert column(table.read(), "amount", "key") == {"a": 2}


def test_cluster_requires_shared_checkpoint_dir():
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(fake_spark)


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "anything"
    )


def test_materialize_checkpoints_to_shared_dir_and_truncates_lineage(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    source_path = tmp_path / "lines.txt"
    source_path.write_text("before")
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = scratch.materialize(spark.read.text(str(source_path)))
    source_path.write_text("after!")
    assert materialized_df.first().value == "before"
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints


def test_literals_round_trip_through_sql_parser(spark):
    rows = [
        (text, number)
        for text in ROUND_TRIP_STRINGS
        for number in (-0.1, 5e-324, 1.7e308, -INF, None)
    ]
    assert (
        list(
            map(
                tuple,
                create_literal_table(
                    spark, rows, text="string", number="double"
                ).collect(),
            )
        )
        == rows
    )
    assert create_literal_table(spark, [], text="string").collect() == []


def test_reads_features_from_csv_with_legacy_label_column(spark, tmp_path):
    (tmp_path / "stored_features.csv").write_text(
        "user_id,x,is_mobile,target\n007,1.5,True,1\n008,,False,0\n"
    )
    features_df = read_features(spark, str(tmp_path))
    assert features_df.dtypes == [
        ("user_id", "string"),
        ("x", "double"),
        ("is_mobile", "double"),
        ("churn", "int"),
    ]
    assert sorted(map(tuple, features_df.collect())) == [
        ("007", 1.5, 1.0, 1),
        ("008", None, 0.0, 0),
    ]
