"""Shared fixtures: one local Spark session and the landed test tables.

The folder that holds sf0.001, sf0.01, sf0.1 and odd comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from featurestream.session import build_session

TABLES = ["user_events", "event_messages", "content_changes", "feature_log", "fallback_categories"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="featurestream-tests",
        shuffle_partitions=4,
        conf={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="featurestream-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir(scale), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, numeric: bool):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        value = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return pd.Timestamp(value).tz_convert("UTC").tz_localize(None).to_pydatetime()
    if numeric and isinstance(value, str):
        try:
            return float(value)
        except ValueError:
            return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame, columns: list[str], numeric_text=()) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, c in numeric_text) for v, c in zip(rec, columns)))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, numeric_text=(), rel=1e-9):
    """Multiset equality of two frames on the expected frame's columns."""
    columns = list(expected.columns)
    assert sorted(actual.columns) == sorted(columns), (list(actual.columns), columns)
    a = sorted(rows_of(actual, columns, numeric_text), key=_sort_key)
    e = sorted(rows_of(expected, columns, numeric_text), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
