"""Comparing a job's DataFrame with its reference SQL run by DuckDB over the
same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["activity_log", "workspace_snapshots", "capacity_snapshots", "setting_snapshots",
          "refreshables", "git_connections", "scan_results", "region_sites",
          "deployment_files", "api_responses", "model_datasources"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def compare(df, base_dir: str, sql: str) -> list[str]:
    """Differences between the job's rows and the SQL's rows, as text."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    sa = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=repr)
    da = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=repr)
    if sa != da:
        only_s = [r for r in sa if r not in set(da)][:5]
        only_d = [r for r in da if r not in set(sa)][:5]
        problems.append(f"rows differ: {len(sa)} vs {len(da)}; job only {only_s}; sql only {only_d}")
    return problems
