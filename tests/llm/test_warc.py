"""Tests for writing WARC files and reading them in byte-range splits."""

import gzip
import io
import random
from datetime import UTC, datetime

import pytest

from holdfast.llm import warc
from holdfast.llm.warc_format import GZIP_MAGIC, Archive, gzip_record
from tests.builders import collect_by_key
from tests.llm.corpora import create_pages_df, generate_text


def build_resource_record(block, level=6):
    return gzip_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(content, split_bytes):
    archive = Archive(io.BytesIO(content), len(content), "test")
    return [
        record.block
        for start in range(0, len(content), split_bytes)
        for record in archive.records(start, start + split_bytes)
    ]


@pytest.mark.parametrize("size", [1, 7, 100, 10_000])
def test_splits_read_each_record_once_despite_false_boundaries_in_payloads(size):
    payloads = [
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        build_resource_record(b"inner") + build_resource_record(b"archive"),
        b"",
        b"\r\n\r\n",
    ]
    assert (
        read_in_ranges(
            b"".join(build_resource_record(block, level=0) for block in payloads), size
        )
        == payloads
    )


def test_large_nested_archive_is_not_parsed_as_records():
    rng = random.Random(1)
    nested_archive = b"".join(
        build_resource_record(rng.randbytes(3000)) for _ in range(80)
    )
    blocks = [b"before", nested_archive, *(rng.randbytes(9000) for _ in range(20))]
    assert (
        read_in_ranges(
            b"".join(build_resource_record(block, level=0) for block in blocks), 20_000
        )
        == blocks
    )


@pytest.mark.parametrize("size", [50, 10_000])
def test_raises_on_corrupt_archive(size):
    valid_record = build_resource_record(b"some content")
    # These archives are intentionally corrupted.
    multi_record_member = gzip.compress(gzip.decompress(valid_record) * 2)
    for content in (
        b"junk" + valid_record,
        valid_record * 2 + b"junk" + valid_record,
        valid_record + valid_record[:-3],
        multi_record_member,
    ):
        with pytest.raises(ValueError, match="damaged"):
            read_in_ranges(content, size)


def test_parses_headers_from_third_party_writers(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n <http://a.example/>\r\n"
    record = (
        header
        + b"content-type: application/http\r\ncontent-length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n"
    )
    (tmp_path / "one 100%.warc.gz").write_bytes(gzip.compress(record))
    (tmp_path / "empty.warc.gz").touch()
    (row,) = warc.read_warc(spark, str(tmp_path)).collect()
    assert (row.record_type, row.url, row.page_id, row.payload) == (
        "response",
        "http://a.example/",
        None,
        b"hi",
    )


def test_pages_round_trip_with_revisit_records_and_small_splits(
    spark, tmp_path, as_if_large
):
    html_by_id = {
        page_id: "<p>même</p>" if page_id % 3 == 1 else generate_text(page_id)
        for page_id in range(60)
    }
    pages_df = create_pages_df(
        spark,
        [
            (page_id, f"http://a.example/{page_id}\r\nInjected: 1", html)
            for page_id, html in html_by_id.items()
        ],
    )
    warc.write_warc(
        pages_df, f"{tmp_path}/out", captured_at=datetime(2024, 5, 1, tzinfo=UTC)
    )
    records_df = warc.read_warc(spark, f"{tmp_path}/out", split_bytes=333)
    actual = collect_by_key(warc.resolve_revisits(records_df, "payload"), "page_id")

    assert {
        page_id: row.payload.decode() for page_id, row in actual.items()
    } == html_by_id
    revisits = {
        page_id: row.refers_to
        for page_id, row in actual.items()
        if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(range(4, 60, 3), 1)
    assert (actual[7].url, actual[7].captured_at) == (
        "http://a.example/7%0D%0AInjected:%201",
        "2024-05-01T00:00:00Z",
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n"),
        decompressed.count(html_by_id[1].encode()),
    ) == (60, 1)


def test_payloads_below_min_size_are_not_deduplicated(spark, tmp_path):
    pages_df = create_pages_df(
        spark, [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")]
    )
    warc.write_warc(pages_df, f"{tmp_path}/out", revisit_min_bytes=3)
    records = warc.read_warc(spark, f"{tmp_path}/out").orderBy("page_id").collect()
    assert [row.record_type for row in records] == ["response"] * 3 + [
        "revisit"
    ] and records[0].url == warc.PLACEHOLDER_URL
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, f"{tmp_path}/out")
