"""Each job with reference SQL equals DuckDB's answer over the same tables."""

import os

import datetime as dt

import duckdb
import pandas as pd
import pytest

from logwarden import jobs
from logwarden.sql.reference import STATEMENTS, reference_sql

TABLES = ["access_lines", "auth_lines", "winevent_lines", "log_sources", "alert_history"]


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _plain(v):
    """One spelling per value: None for every kind of missing, rounded floats, ints for whole floats."""
    if v is None or (not isinstance(v, (list, dict, tuple)) and pd.isna(v)):
        return None
    if isinstance(v, float):
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 6)
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    return v


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if "datetime" in str(df[c].dtype):
            df[c] = df[c].astype("datetime64[us]")
        df[c] = df[c].astype(object).map(_plain)
    key = [df[c].map(lambda v: (v is not None, str(v))) for c in df.columns]
    order = sorted(range(len(df)), key=lambda i: tuple(k.iloc[i] for k in key))
    return df.iloc[order].reset_index(drop=True)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, duck, tables_dir, name):
    expected = _norm(duck.sql(reference_sql(name)).df())
    got = getattr(jobs, name)(spark, tables_dir).toPandas()
    assert list(got.columns) == list(expected.columns)
    got = _norm(got)
    assert len(got) == len(expected) > 0
    for c in expected.columns:
        a, b = [_plain(v) for v in got[c]], [_plain(v) for v in expected[c]]
        assert a == b, f"column {c} differs"
