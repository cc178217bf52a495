"""Helpers for tests: building envelopes and comparing results with DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from trackflow.schemas import ENVELOPE

TABLES = ["message_log", "legacy_archive", "consumer_commits", "trace_files", "trace_manifest", "protocol_routes"]
T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def envelopes(spark, rows):
    """Envelope rows from (value text or None, topic, partition, offset, seconds after T0)."""
    data = [
        (None, None if v is None else v.encode(), topic, part, off, T0 + dt.timedelta(seconds=sec), 0)
        for v, topic, part, off, sec in rows
    ]
    return spark.createDataFrame(data, ENVELOPE)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET timezone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _null(x) -> bool:
    if x is None or x is pd.NA or x is pd.NaT:
        return True
    return isinstance(x, float) and math.isnan(x)


def _text(x):
    if _null(x):
        return None
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x).hex()
    if isinstance(x, dict):
        if set(x) == {"key", "value"} and isinstance(x["key"], list):
            x = dict(zip(x["key"], x["value"]))
        return str(sorted(x.items()))
    if hasattr(x, "__len__") and not isinstance(x, str):
        return str([_text(v) for v in list(x)])
    return str(x)


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.map(lambda x: None if _null(x) else repr(round(float(x), 9)))
        else:
            out[c] = s.map(_text)
    out = out.astype(object).where(pd.notna(out), None).astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = normalise(got), normalise(want)
    if not a.equals(b):
        m = a.merge(b, how="outer", indicator=True)
        raise AssertionError(f"rows differ:\n{m[m['_merge'] != 'both'].head(20).to_string()}")
