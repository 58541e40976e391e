"""Shared fixtures: a local Spark session, the test data folder and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from martlet.session import build_session
from martlet.sources.feeds import FEEDS


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="martlet-tests",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martlet-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_over(path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the six raw feeds of ``path`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_over(sf_dir)


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if v.hour == v.minute == v.second == v.microsecond == 0 and v.tzinfo is None:
            return v.date().isoformat()
        return pd.Timestamp(v).tz_localize(None).isoformat() if v.tzinfo else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: [_value(v) for v in df[c].astype(object)] for c in df.columns}, dtype=object)
    return out


def _same(a, b, rel: float, abs_: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a))
    b_null = b is None or (isinstance(b, float) and math.isnan(b))
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def assert_frames_match(actual, expected: pd.DataFrame, rel=1e-9, abs_=1e-6, ordered=False):
    """Compare a Spark DataFrame (or pandas) with expected rows, column by column."""
    got = actual.toPandas() if hasattr(actual, "toPandas") else actual
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got = _normalise(got)
    exp = _normalise(expected)
    if not ordered:
        keys = list(got.columns)
        got = got.sort_values(keys, na_position="last", key=lambda s: s.astype(str)).reset_index(drop=True)
        exp = exp.sort_values(keys, na_position="last", key=lambda s: s.astype(str)).reset_index(drop=True)
    bad = []
    for i in range(len(got)):
        for c in got.columns:
            if not _same(got.at[i, c], exp.at[i, c], rel, abs_):
                bad.append((i, c, got.at[i, c], exp.at[i, c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
