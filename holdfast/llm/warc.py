"""Write pages as WARC files, and read WARC files of any size in parallel using byte-range splits."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    length,
    lit,
    lpad,
    nullif,
    sequence,
    struct,
    substring,
    translate,
    when,
)

from holdfast.llm.batches import (
    MEGABYTE,
    Batches,
    rows_to_batch,
    map_batches,
    rows_of,
    split_batches_by_bytes,
    resolve_file_system,
)
from holdfast.llm.frames import first_by_id, select_exact, sanitize_text
from holdfast.llm.sparse_lookup import SparseLookup
from holdfast.llm.warc_format import Archive, Record, gzip_record
from holdfast.operators.skew import SkewAwareLookup, ensure_parallelism
from holdfast.sources import files
from holdfast.sources.scratch import stage_as_parquet

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"

# The base-32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_PAGE_ID_PATTERN = re.compile(r"-?[0-9]{1,19}")
_BATCH_BYTES = 8 * MEGABYTE

_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "captured_at": pa.string(),
        "declared_digest": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 of a binary column as uppercase Base32, the format used in WARC headers."""
    return _hex_to_base32(F.sha1(payload))


def write_warc(
    pages: DataFrame,
    path: str,
    revisit_min_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 6,
) -> None:
    """Write one record per row to a new directory, with one `.warc.gz` file per task. `_SUCCESS` is written last.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `revisit_min_bytes` are deduplicated:
    the first row by `page_id`, then `url`, becomes a response record, and the rest become revisit records that
    reference it and have no payload. Rows that match on all three columns produce identical records. A missing URL is
    written as `about:blank`, and header-unsafe characters are percent-encoded. `captured_at` defaults to now.

    Each task writes a temporary file and renames it on completion, so retries never duplicate records.
    """
    spark = pages.sparkSession
    path = files.qualify_path(spark, path)
    if files.exists(spark, path):
        raise FileExistsError(path)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, out_dir = resolve_file_system(path)
        file_system.create_dir(out_dir)
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        tmp_path = f"{out_dir}/_{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(tmp_path, buffer_size=MEGABYTE) as output:
            for batch in split_batches_by_bytes(
                chain([first_batch], batches), "payload", _BATCH_BYTES
            ):
                for page in rows_of(batch):
                    output.write(
                        gzip_record(*_build_page_record(warc_date, *page), level)
                    )
        file_system.move(tmp_path, f"{out_dir}/{name}")
        yield pa.record_batch({"file": [name]})

    url = coalesce(nullif(sanitize_text(col("url")), lit("")), lit(PLACEHOLDER_URL))
    payload = sanitize_text(col("html")).cast("binary")
    df = ensure_parallelism(select_exact(pages, "page_id", "url", "html"))
    df = df.select(
        col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    df = df.withColumn("sha1", F.sha1("payload"))
    by_hash = df.filter(length("payload") >= revisit_min_bytes).groupBy("sha1")
    dupes = by_hash.agg(
        first_by_id("page_id", "url").alias("original"), count("*").alias("size")
    ).filter("size > 1")
    joined = SparseLookup(dupes.drop("size"), "sha1").join(df, "left")
    records = joined.select(
        "page_id",
        "url",
        "payload",
        _hex_to_base32(col("sha1")).alias("digest"),
        "original",
    )
    map_batches(
        records, write_partition, pa.schema({"file": pa.string()})
    ).write.format("noop").mode("append").save()
    files.write_text(spark, f"{path}/_SUCCESS", "")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 32 * MEGABYTE
) -> DataFrame:
    """Read the `.warc.gz` files at `path` (a file, directory or glob) in splits of `split_bytes`, one row per record.

    No index is needed: each task scans for the gzip magic bytes and reads the records that start within its split.
    Returns `file`, `offset`, compressed `size`, `record_type`, `record_id`, `refers_to_record`, `captured_at`,
    `declared_digest`, `url`, `page_id` and `payload`. Missing headers are null. Corrupt files raise an error.
    """

    def read_splits(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for file, file_size, start in chain.from_iterable(map(rows_of, batches)):
            for record in _read_split(
                file, file_size, start, min(file_size, start + split_bytes)
            ):
                rows.append(_record_to_row(file, record))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= _BATCH_BYTES:
                    yield rows_to_batch(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield rows_to_batch(rows, _RECORDS_SCHEMA)

    # Spark only lists the files here; it does not read them unless `content` is selected.
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    split_starts = sequence(
        lit(0).cast("long"), col("length") - 1, lit(split_bytes).cast("long")
    )
    splits = listing.filter("length > 0").select(
        "path", "length", explode(split_starts).alias("start")
    )
    total_bytes = listing.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // max(split_bytes, MEGABYTE)
    )
    return map_batches(splits.repartition(num_partitions), read_splits, _RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from the response it references, and add that response's page ID as `refers_to`.

    `records` is the output of `read_warc` and is materialized once. Revisits with no matching response get nulls.
    """
    records = stage_as_parquet(records, "warc-records")
    is_revisit = col("record_type") == "revisit"
    ref_ids = (
        records.filter(is_revisit)
        .select(col("refers_to_record").alias("record_id"))
        .distinct()
    )
    responses = records.join(ref_ids, "record_id", "left_semi").groupBy(
        col("record_id").alias("refers_to_record")
    )
    originals = responses.agg(any_value(struct("page_id", *columns)).alias("_original"))
    resolved_cols = {
        name: when(is_revisit, col("_original")[name]).otherwise(col(name))
        for name in columns
    }
    refers_to = when(is_revisit, col("_original.page_id"))
    joined = SkewAwareLookup(originals, "refers_to_record").join(records, "left")
    return joined.withColumns({**resolved_cols, "refers_to": refers_to}).drop(
        "_original"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to Base32 in chunks of 10 hex digits (8 Base32 digits each)."""
    chunks = (
        lpad(conv(substring(sha1, offset + 1, 10), 16, 32), 8, "0")
        for offset in range(0, 40, 10)
    )
    return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> tuple[dict, bytes]:
    """Build the headers and content block of a page's response or revisit record."""
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_header_url(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or (original["page_id"], original["url"]) == (page_id, url):
        return headers, http_head.encode() + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Truncated": "length",
    }
    return headers | revisit_headers, http_head.encode()


def _record_id(page_id: int | None, url: str, digest: str) -> str:
    """Return a deterministic record ID, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _escape_header_url(url: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _read_split(file: str, file_size: int, start: int, end: int) -> Iterator[Record]:
    file_system, path = resolve_file_system(file)
    with io.BufferedReader(file_system.open_input_file(path), MEGABYTE) as stream:
        yield from Archive(stream, file_size, file).records(start, end)


def _record_to_row(file: str, record: Record) -> tuple:
    get_header = record.headers.get
    fields = map(
        get_header,
        (
            "warc-type",
            "warc-record-id",
            "warc-refers-to",
            "warc-date",
            "warc-payload-digest",
        ),
    )
    # Some WARC 1.0 writers wrap the URL in angle brackets.
    url = get_header("warc-target-uri", "").strip("<>") or None
    page_id = (
        int(get_header("page-id"))
        if _PAGE_ID_PATTERN.fullmatch(get_header("page-id", ""))
        else None
    )
    return (
        file,
        record.offset,
        record.end - record.offset,
        *fields,
        url,
        page_id,
        record.payload,
    )
