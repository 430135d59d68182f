"""Helpers that run reference SQL in DuckDB over the raw tables and compare
the result with a Spark job's DataFrame as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ("patient", "consultation", "diagnostic", "professionnel_de_sante",
                 "specialites", "mutuelle", "admissions", "sejour_dates", "deces",
                 "etablissement", "satisfaction", "departements")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(r) for r in df.select(*cols).collect()], cols


def sql_rows(con, sql, drop=()):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return [tuple(r[i] for i in keep) for r in rows], [cols[i] for i in keep]


def assert_same(df, con, sql, drop=()):
    got, gcols = spark_rows(df, drop)
    want, wcols = sql_rows(con, sql, drop)
    assert gcols == wcols, f"columns differ: {gcols} vs {wcols}"
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first differing row:\n spark {a}\n sql   {b}"
