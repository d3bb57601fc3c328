"""Helpers for building small test inputs and reading results."""

import itertools
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.operators import skew
from holdfast.schemas import SESSION_COLUMNS
from holdfast.sources.tables import clean_sessions

START_TIME = datetime(2024, 3, 1, 12)
NAN, INF = float("nan"), float("inf")
SCORE_TYPES = dict(
    user_id="string",
    model_name="string",
    actual="int",
    predicted="int",
    probability="double",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = itertools.count()


def make_arrow_table(rows, types):
    """Build an Arrow table from tuple or dict rows and a mapping of column names to Spark types."""
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()})
    )


def make_df(spark, rows, /, **types):
    return spark.createDataFrame(
        make_arrow_table(rows, types),
        ", ".join(f"{name} {dtype}" for name, dtype in types.items()),
    )


def add_parquet_file(table_dir, rows, types=SESSION_COLUMNS):
    """Write the rows as a new Parquet part file in the table directory."""
    Path(table_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, types),
        f"{table_dir}/part-{next(_id_counter):06d}.parquet",
    )


def make_session(user_id, day=0, **values):
    """Build a session `day` days after START_TIME (null timestamp if None). Unspecified columns are null."""
    timestamp = None if day is None else START_TIME + timedelta(days=day)
    ids = {"user_id": user_id, "session_id": f"s{next(_id_counter):06d}"}
    return (
        ids | {"timestamp": timestamp, "date": timestamp and timestamp.date()} | values
    )


def make_session_history(user_id, **columns):
    """Build one session per day from equal-length lists of column values."""
    days = enumerate(zip(*columns.values(), strict=True))
    return [
        make_session(user_id, day, **dict(zip(columns, values, strict=True)))
        for day, values in days
    ]


def make_sessions_df(spark, rows):
    return clean_sessions(make_df(spark, rows, **SESSION_COLUMNS))


def make_predictions_df(spark, actuals, probabilities, model_name="m"):
    """Build one model's predictions, with churn predicted for probabilities above 0.5."""
    pairs = enumerate(zip(actuals, probabilities, strict=True))
    rows = [
        (f"u{i:05d}", model_name, int(actual), int(score > 0.5), float(score))
        for i, (actual, score) in pairs
    ]
    return make_df(spark, rows, **SCORE_TYPES)


def make_features_df(spark, values, labels):
    """Build a labelled DataFrame with features x0, x1, ... from a matrix with one row per user."""
    types = {f"x{i}": "double" for i in range(len(values[0]))}
    rows = [(f"u{i:05d}", int(labels[i]), *row) for i, row in enumerate(values)]
    return make_df(spark, rows, user_id="string", churn="int", **types)


def collect_by_key(df, key="user_id"):
    """Collect rows into a dict indexed by the key column, asserting that keys are unique."""
    rows = df.collect()
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def column(df, name, key="user_id"):
    """Collect one column into a dict indexed by a unique key column."""
    return {key_value: row[name] for key_value, row in collect_by_key(df, key).items()}


def read_output(output_dir, name):
    """Read a CSV output with pandas, as a consumer outside Spark would."""
    parts = Path(output_dir, f"{name}.csv").glob("part-*.csv")
    return pd.concat([pd.read_csv(part) for part in parts], ignore_index=True)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def large_table_paths(spark):
    """Force large-table code paths on small inputs: hot keys, no broadcast joins and no partition coalescing."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with mock.patch.multiple(skew, HOT_KEY_ROWS=12, MAX_BROADCAST_BYTES=0):
            yield
    finally:
        for name in settings:
            spark.conf.unset(name)
