"""Tests for reading CSV session exports. The corrupted lines are synthetic test data."""

import gzip
import logging
from datetime import date, datetime

import pytest

from holdfast.sources.csv_exports import SessionExports, read_export_lines, read_lines
from tests.builders import make_df, collect_by_key
from tests.odd_tables import LINE_TYPES

LONG_TEXT = 'a "b", ' * 2000

VALID_VALUES = [
    ("timestamp", "2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
    ("timestamp", "2024-03-10T02:30:00Z", datetime(2024, 3, 10, 2, 30)),
    ("timestamp", "2024-01-01 01:00:00+05:45", datetime(2023, 12, 31, 19, 15)),
    ("timestamp", "2024-01-01T23:45:00-00:30", datetime(2024, 1, 2, 0, 15)),
    ("date", "2024-02-29", date(2024, 2, 29)),
    ("hour", "-07", -7),
    ("bet_amount", "-12", -12.0),
    ("bet_amount", '"1.50"', 1.5),
    ("bet_amount", "NaN", None),
    ("is_weekend", "True", 1),
    ("bonus_used", "False", 0),
    ("country", " BR ", " BR "),
    ("country", "NaN", None),
    ("country", '""', None),
    ("country", '""""', '"'),
    ("country", '"a,""b"",c"', 'a,"b",c'),
    ("country", "back\\slash", "back\\slash"),
    ("country", '"' + LONG_TEXT.replace('"', '""') + '"', LONG_TEXT),
]
MALFORMED_VALUES = [
    ("timestamp", "2024-01-01"),
    ("timestamp", "2024-01-01 24:00:00"),
    ("timestamp", "2024-01-01 10:00:00.5"),
    ("timestamp", "2024-04-31 10:00:00"),
    ("timestamp", "2024-01-01 10:00:00+0100"),
    ("date", "2023-02-29"),
    ("date", "2024-1-1"),
    ("hour", "7.0"),
    ("hour", " 7"),
    ("hour", "+7"),
    ("hour", "2147483648"),
    ("bet_amount", "1e3"),
    ("bet_amount", "5d"),
    ("bet_amount", "Infinity"),
    ("bet_amount", "9" * 400),
    ("bet_amount", '"1.250,75"'),
    ("is_weekend", "true"),
    ("is_holiday", "2"),
]


def create_session_exports(spark, files):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return SessionExports(make_df(spark, rows, **LINE_TYPES))


@pytest.fixture(scope="module")
def records(spark):
    """Return parsed records keyed by file name, with one file named after each test case."""
    files = {
        f"{name}={text}": [f"extra,{name}", f"?,{text}"]
        for name, text, *_ in VALID_VALUES + MALFORMED_VALUES
    }
    return collect_by_key(create_session_exports(spark, files).records(), "file_name")


@pytest.mark.parametrize(
    ("name", "text", "value"), VALID_VALUES, ids=lambda param: str(param)[:30]
)
def test_parses_valid_field(records, name, text, value):
    record = records[f"{name}={text}"]
    assert (record[name], record.problem) == (value, None)


@pytest.mark.parametrize(
    ("name", "text"), MALFORMED_VALUES, ids=lambda param: param[:30]
)
def test_flags_malformed_field(records, name, text):
    record = records[f"{name}={text}"]
    assert (record.problem, record.line_text) == (f"unreadable {name}", f"?,{text}")


def test_field_count_must_match_header(spark):
    lines = ['"user_id",hour', "a,", "", "b", "c,1,2", "user_id,hour"]
    errors = {
        row.line_no: row.problem
        for row in create_session_exports(spark, {"f": lines}).records().collect()
    }
    assert errors == {
        2: None,
        4: "wrong field count",
        5: "wrong field count",
        6: "unreadable hour",
    }


def test_warns_about_missing_columns(spark, caplog):
    with caplog.at_level(logging.WARNING):
        create_session_exports(
            spark, {"a.csv": ["user_id,Hour"], "b.csv": ["user_id,hour"]}
        ).warn_of_absent_columns()
    assert "Column hour is absent from 1 file(s), e.g. a.csv" in caplog.messages
    assert not any("user_id" in message for message in caplog.messages)


def test_raises_on_missing_exports(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export_lines(spark, str(tmp_path))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no != 7 else "" for line_no in range(1, 501)]
    (tmp_path / "a b+c.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, line_no, line)
        for name in ("a b+c.csv", "packed.csv.gz")
        for line_no, line in enumerate(lines, start=1)
    ]
    assert sorted(map(tuple, rows)) == expected
