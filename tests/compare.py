"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
import math
import os

import duckdb

PLAN_MODULES = ["accounts", "maintained", "workload", "billing", "catalog", "members", "retail", "apps", "text"]


def find_job(name: str):
    for m in PLAN_MODULES + ["streaming"]:
        path = "ledgerlake.streaming.jobs" if m == "streaming" else f"ledgerlake.plans.{m}"
        mod = importlib.import_module(path)
        f = getattr(mod, name, None)
        if inspect.isfunction(f) and f.__module__ == mod.__name__:
            return f
    raise KeyError(name)


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=key)


def assert_same(spark_rows, duck_rows, rel=1e-6):
    a, b = canon(spark_rows), canon(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
