"""Helpers that compare a Spark result with the same query written as DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["repositories", "file_versions", "file_texts", "repost_sightings"]


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, root: str) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, list(got.columns)), rows_of(want, list(want.columns))
    if g != w:
        gs, ws = set(g), set(w)
        missing = [r for r in w if r not in gs][:5]
        extra = [r for r in g if r not in ws][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; missing {missing}; extra {extra}")
