"""Tests for streams and upserts: late-arriving data, restarts and idempotency."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from holdfast.jobs import ingest, scoring
from holdfast.jobs.user_table import refresh_user_stats
from holdfast.sources.keyed_table import KeyedTable
from holdfast.streaming import live_scores
from holdfast.streaming.runner import CheckpointMismatchError
from holdfast.streaming.sessions import (
    track_churn_labels,
    track_daily_sessions,
    track_first_session_alerts,
)
from tests.builders import (
    START_TIME,
    add_parquet_file,
    column,
    collect_by_key,
    make_session,
)
from tests.comparing import assert_matches_reference
from tests.odd_tables import write_edge_case_tables


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends sessions, runs a stream over all available input and returns its output table."""

    def run(stream, *rows):
        add_parquet_file(tmp_path / "bet_sessions.parquet", rows)
        return stream(spark, str(tmp_path), str(tmp_path / "out"))

    return run


def fail_after_next_upsert(monkeypatch):
    """Simulate a job crash by making the next upsert raise after it has written its rows."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        monkeypatch.undo()
        original_upsert(*args)
        raise RuntimeError("made-up stop")

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_fail)


def test_late_first_session_reclassifies_existing_deposit_as_redeposit(deliver):
    assert column(
        deliver(track_churn_labels, make_session("u", 90, deposit_amount=5.0)), "churn"
    ) == {"u": 1}
    user = collect_by_key(
        deliver(track_churn_labels, make_session("u", 0, session_id="late"))
    )["u"]
    assert tuple(user) == ("u", 2, "late", START_TIME, 0)


def test_late_sessions_create_update_and_retract_alerts(deliver):
    won = {"net_result": 5.0}
    lost = {"net_result": -5.0}
    short = {"session_length_minutes": 3.0}
    initial = [
        make_session("raised", 9, **won),
        make_session("replaced", 9, **lost),
        make_session("withdrawn", 9, **lost),
    ]
    late = [
        make_session("raised", **lost),
        make_session("replaced", **short),
        make_session("withdrawn", **won),
    ]
    assert set(collect_by_key(deliver(track_first_session_alerts, *initial))) == {
        "replaced",
        "withdrawn",
    }
    assert column(deliver(track_first_session_alerts, *late), "churn_probability") == {
        "raised": 0.55,
        "replaced": 0.65,
    }


def test_stream_counts_rows_exactly_once_after_mid_batch_failure(deliver, monkeypatch):
    fail_after_next_upsert(monkeypatch)
    with pytest.raises(Exception, match="made-up stop"):
        deliver(
            track_daily_sessions,
            make_session("a"),
            make_session(None),
            make_session("a", 1),
        )
    counts = column(
        deliver(track_daily_sessions, make_session("b")), "sessions", "date"
    )
    assert counts == {START_TIME.date(): 3, START_TIME.date() + timedelta(days=1): 1}


def test_new_users_are_scored_exactly_once(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    before = collect_by_key(
        live_scores.score_arriving_users(spark, str(tmp_path), str(tmp_path / "out"))
    )
    add_parquet_file(
        tmp_path / "stored_features.parquet", [("newcomer",)], {"user_id": "string"}
    )
    after = collect_by_key(
        live_scores.score_arriving_users(spark, str(tmp_path), str(tmp_path / "out"))
    )
    assert after.pop("newcomer").alert
    assert after == before


@pytest.mark.parametrize("lost", ["_progress", "_progress/{}/offsets", "{}"])
@pytest.mark.parametrize(
    ("stream", "name"),
    [
        (track_daily_sessions, "daily_sessions"),
        (live_scores.score_arriving_users, "user_scores"),
    ],
)
def test_stream_restart_fails_when_checkpoint_or_output_table_is_missing(
    spark, tmp_path, stream, name, lost
):
    write_edge_case_tables(tmp_path)
    stream(spark, str(tmp_path), str(tmp_path / "out"))
    (tmp_path / "out" / lost.format(name)).rename(tmp_path / "elsewhere")
    with pytest.raises(CheckpointMismatchError):
        stream(spark, str(tmp_path), str(tmp_path / "out"))


def test_scoring_stream_starts_with_empty_source(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    (tmp_path / "stored_features.parquet").rename(tmp_path / "on their way")
    (tmp_path / "stored_features.parquet").mkdir()
    assert live_scores.score_arriving_users(spark, str(tmp_path)).isEmpty()


def test_stream_matches_batch_when_feature_names_differ_only_in_case(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    terms = [
        ("first_session_Won", 5, 0.5, 1.0, 3.0),
        ("first_session_VIP_tier_encoded", 6, 0.0, 1.0, 1.0),
    ]
    schema = dict(
        feature="string",
        feature_no="int",
        center="double",
        spread="double",
        weight="double",
    )
    add_parquet_file(tmp_path / "linear_model.parquet", terms, schema)
    streamed_df = live_scores.score_arriving_users(spark, str(tmp_path))
    batch_df = scoring.score_users(spark, str(tmp_path))
    assert column(streamed_df, "churn_probability") == column(
        batch_df, "churn_probability"
    )
    assert_matches_reference(streamed_df, "score_arriving_users", str(tmp_path))


def test_incremental_refresh_matches_full_recompute_after_failure_and_rerun(
    spark, tmp_path, monkeypatch
):
    write_edge_case_tables(tmp_path)
    rows = pq.read_table(tmp_path / "bet_sessions.parquet").to_pylist()
    for batch_id in range(3):
        add_parquet_file(
            tmp_path / f"session_batches/batch={batch_id}", rows[batch_id::3]
        )
        (tmp_path / f"session_batches/batch={batch_id}/_SUCCESS").touch()
    add_parquet_file(tmp_path / "session_batches/unfinished", rows)

    fail_after_next_upsert(monkeypatch)
    with pytest.raises(RuntimeError, match="made-up stop"):
        refresh_user_stats(spark, str(tmp_path), str(tmp_path / "out"))
    for _ in range(2):
        user_stats_df = refresh_user_stats(spark, str(tmp_path), str(tmp_path / "out"))
        assert_matches_reference(user_stats_df, "running_user_stats", str(tmp_path))


def test_merge_is_resumable_and_idempotent_and_ignores_stale_records(
    spark, tmp_path, monkeypatch
):
    def merge(file_name, *records):
        data_dir = tmp_path / file_name.removesuffix(".csv")
        add_parquet_file(
            data_dir / "bet_sessions.parquet",
            [make_session("u", session_id=key, country="old") for key in "aab"],
        )
        (data_dir / "session_exports").mkdir(exist_ok=True)
        (data_dir / "session_exports" / file_name).write_text(
            "\n".join(["session_id,country", *records])
        )
        merged_df = ingest.merge_session_exports(
            spark, str(data_dir), str(tmp_path / "out")
        )
        return column(merged_df, "country", "session_id")

    fail_after_next_upsert(monkeypatch)
    with pytest.raises(RuntimeError, match="made-up stop"):
        merge("2.csv", "a,first", "a,second")
    assert (
        merge("2.csv", "a,first", "a,second")
        == merge("2.csv", "a,first", "a,second")
        == {"a": "second", "b": "old"}
    )
    assert len(list((tmp_path / "out/merged_sessions").glob("0*"))) == 2
    assert merge("1.csv", "a,stale", "c,new") == {"a": "second", "b": "old", "c": "new"}
