"""Helpers that compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("log_lines", "log_files", "domain_registry", "country_map", "billing_periods", "registry_snapshots")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(spark_df, con, sql, name=""):
    left = bag(spark_rows(spark_df))
    right = bag(duck_rows(con, sql))
    if left != right:
        only_left = [r for r in left if r not in right][:5]
        only_right = [r for r in right if r not in left][:5]
        raise AssertionError(
            f"{name}: {len(left)} Spark rows vs {len(right)} DuckDB rows\n"
            f"only in Spark: {only_left}\nonly in DuckDB: {only_right}"
        )
