"""Tests for every job and pipeline stage on edge-case tables, empty tables and known positive cases."""

import base64
import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

import corpus_pipeline
from holdfast.llm import __main__ as command_line
from holdfast.llm import jobs
from holdfast.llm.frames import texts
from tests.builders import add_parquet_file, large_table_paths
from tests.comparing import assert_matches_reference
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    generate_toxic_text,
    generate_text,
    replace_words,
    collect_sorted_rows,
)

LONG = generate_text("long", 60_000)
LEAK = generate_text("leak", 30)
# Document 8 is toxic, 9 is a near-duplicate of 5, and 10 ends with a benchmark item.
DOCS = [
    (1, None),
    (2, ""),
    (3, "same  text"),
    (3, "same  text"),
    (4, "same text"),
    (5, LONG),
]
DOCS += [(6, "one"), (6, "another")]
DOCS += [
    (8, generate_toxic_text(8)),
    (9, replace_words(LONG, 5)),
    (10, f"{generate_text(10, 30_000)} {LEAK}"),
    (None, "one"),
    (None, "no id"),
]
TRAINING_DOCS = [
    (i, generate_toxic_text(i) if i < 130 else generate_text(i))
    for i in range(100, 220)
]
PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://a/", "<p>x"),
    (3, "http://a/", "<p>x"),
    (None, "?", "<p>x"),
]
PAGES += [(4, "http://a/long", f"<nav>menu</nav><p>{LONG}")]
CONFLICTING_COLUMNS = "row_key fingerprint score digest count size rank length ids label fold start host sha1 column_0".split()


def write_tables(data_dir, docs, pages, labels, benchmark_items):
    """Write the input tables with extra columns whose names collide with the operators' internal columns."""
    tables = {
        "documents": (docs, dict(doc_id="bigint", text="string")),
        "pages": (pages, dict(page_id="bigint", url="string", html="string")),
        "labels": (labels, dict(doc_id="bigint", quality="int", toxic="int")),
        "benchmark": (benchmark_items, dict(item_id="bigint", text="string")),
    }
    for name, (rows, types) in tables.items():
        padded_rows = [(*row, None, *CONFLICTING_COLUMNS[1:]) for row in rows]
        add_parquet_file(
            data_dir / f"{name}.parquet",
            padded_rows,
            types | dict.fromkeys(CONFLICTING_COLUMNS, "string"),
        )
    return str(data_dir)


def run_all(spark, data_dir):
    jobs_by_name = {"pipeline": corpus_pipeline.run} | command_line.JOBS
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for name, job in jobs_by_name.items()
        }


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, tokenizer_dir):
    labels = [
        (doc_id, int(doc_id >= 130), int(doc_id < 130)) for doc_id, _ in TRAINING_DOCS
    ] * 2 + [(1, None, None), (None, 1, 1)]
    benchmark_items = [(1, LEAK), (1, LEAK), (None, None), (2, "")]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        DOCS + TRAINING_DOCS,
        PAGES,
        labels,
        benchmark_items,
    )


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    """Run all jobs on the edge-case tables via large-table code paths; return a getter for a job's result columns."""
    with large_table_paths(spark):
        futures = run_all(spark, odd_dir)
    return lambda name, *columns: sorted(
        zip(*futures[name].result().select(columns).to_pydict().values()), key=repr
    )


def build_expected_rows(compute_expected, rows=DOCS + TRAINING_DOCS):
    return sorted(((row[0], *compute_expected(*row)) for row in rows), key=repr)


def checksum(ids):
    return zlib.crc32(brute_force.pack_token_ids(ids))


def test_store_token_ids_writes_contiguously_in_doc_id_order(odd):
    def compute_expected(_, text):
        ids = [*brute_force.encode_text(text), 2]
        return len(ids), checksum(ids)

    assert odd(
        "store_token_ids", "doc_id", "n_tokens", "ids_crc32"
    ) == build_expected_rows(compute_expected)
    starts, sizes, doc_ids = zip(
        *sorted(odd("store_token_ids", "start", "n_tokens", "doc_id")), strict=True
    )
    assert list(starts) == [sum(sizes[:i]) for i in range(len(sizes))]
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]


def test_archive_pages_reports_digests_and_revisit_records(odd):
    def compute_expected(page_id, _, html):
        payload = (html or "").encode()
        original_id = {2: 1, None: 3}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    actual = odd(
        "archive_pages",
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == build_expected_rows(compute_expected, PAGES)


def test_find_benchmark_leaks_flags_only_contaminated_documents(odd):
    actual = odd(
        "find_benchmark_leaks", "doc_id", "contaminated", "overlaps", "matched_words"
    )
    assert actual == build_expected_rows(
        lambda doc_id, _: (True, 1, 30) if doc_id == 10 else (False, 0, None)
    )


def test_plan_sequences_packs_all_pieces_into_fewest_sequences(odd):
    documents = [
        (doc_id, [*brute_force.encode_text(text, jobs.PACKING_TOKENIZER), 1])
        for doc_id, text in DOCS + TRAINING_DOCS
    ]
    pieces = [
        (doc_id, start, ids[start : start + 4096])
        for doc_id, ids in documents
        for start in range(0, len(ids), 4096)
    ]
    expected = build_expected_rows(
        lambda _, start, ids: (start // 4096, start, len(ids), checksum(ids)), pieces
    )
    assert (
        odd("plan_sequences", "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequence_lengths = {}
    for sequence_id, offset, length in sorted(
        odd("plan_sequences", "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths.get(sequence_id, 0) <= 4096 - length
        sequence_lengths[sequence_id] = offset + length
    assert len(sequence_lengths) == -(-sum(sequence_lengths.values()) // 4096)


def test_find_exact_duplicates_keeps_one_row_per_group(odd):
    actual = odd("find_exact_duplicates", "doc_id", "keep_id", "group_size", "kept")
    duplicate_rows = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 3, False),
        (3, 3, 3, True),
        (4, 3, 3, False),
        (6, 6, 2, True),
    ]
    assert [row for row in actual if row[1:] != (row[0], 1, True)] == [
        *duplicate_rows,
        (None, 6, 2, False),
    ]
    assert len(actual) == len(DOCS + TRAINING_DOCS)


def test_find_near_duplicates_assigns_fingerprints_and_components(odd):
    def compute_expected(doc_id, text):
        return f"{brute_force.simhash(text):016x}", (
            6 if text == "one" else {2: 1, 4: 3, 9: 5}.get(doc_id, doc_id)
        )

    assert odd(
        "find_near_duplicates", "doc_id", "fingerprint", "component_id"
    ) == build_expected_rows(compute_expected)


@pytest.mark.parametrize("name", ["score_quality", "score_toxicity"])
def test_scoring_jobs_return_valid_score_for_every_row(odd, name):
    assert odd(name, "doc_id") == build_expected_rows(lambda *_: ())
    scores = odd(name, "doc_id", "held_out", "score", "predicted")
    for _, held_out, score, predicted in scores:
        assert held_out is not None and 0 <= score <= 1 and predicted == (score >= 0.3)
    assert len({score for doc_id, _, score, _ in scores if doc_id in (1, 2)}) == 1


def test_extract_articles_strips_markup_and_boilerplate(odd):
    def compute_expected(page_id, url, html):
        text = LONG if page_id == 4 else (html or "")[3:]
        return url, text, len(text)

    assert odd(
        "extract_articles", "page_id", "url", "text", "n_chars"
    ) == build_expected_rows(compute_expected, PAGES)


def test_pipeline_packs_only_clean_documents(odd):
    packed_doc_ids = sorted(
        (doc_id for doc_id, piece in odd("pipeline", "doc_id", "piece") if piece == 0),
        key=repr,
    )
    assert packed_doc_ids == sorted([1, 3, 5, 6, 6, None, *range(130, 220)], key=repr)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [(0, [8]), (1, [1, 3, 4, 11]), (2, [1, 3, 4, 9, 11]), (3, [10])],
)
def test_stage_drops_expected_rows_and_preserves_columns(
    spark, odd_dir, stage, dropped
):
    extra_columns = [
        "'x' AS TEXT",
        "0 AS Doc_Id",
        "map(1, 2) AS `a.b`",
        "true AS one_stays",
    ]
    docs = create_docs_df(spark, DOCS).selectExpr(
        *extra_columns, "NULL AS row_key", "1 AS row_key", "*"
    )
    filtered_docs = corpus_pipeline.STAGES[stage][1](spark, docs, odd_dir)
    assert filtered_docs.columns == docs.columns
    expected = [
        ("x", 0, {1: 2}, True, None, 1, *row)
        for i, row in enumerate(DOCS)
        if i not in dropped
    ]
    assert sorted(map(tuple, filtered_docs.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_tables_give_empty_results(spark, tmp_path, tokenizer_dir):
    futures = run_all(spark, write_tables(tmp_path, [], [], [], []))
    assert {
        name: future.result().num_rows for name, future in futures.items()
    } == dict.fromkeys(futures, 0)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    assert collect_sorted_rows(
        texts(spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text"))
    ) == [(1, "a\ufffdb")]


@pytest.mark.parametrize("job", [jobs.archive_pages, jobs.find_exact_duplicates])
def test_results_match_reference_sql(spark, training_dir, job):
    assert_matches_reference(job(spark, training_dir), job.__name__, training_dir)


def test_cli_writes_job_output_and_report(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda settings: spark)
    command_line.main(["archive_pages", "--data", odd_dir, "--output", str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "archive_pages.parquet")) == len(PAGES)
    assert (tmp_path / "archive/_SUCCESS").exists()
