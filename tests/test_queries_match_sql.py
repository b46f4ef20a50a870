"""Every deterministic plan matches an independent DuckDB statement of the same rules."""

from __future__ import annotations

import pytest

from edgemeter.plans import (
    accounts,
    backfill,
    billing,
    billing_steps,
    copies,
    files,
    graph,
    incremental,
    reports,
    traffic,
)
from edgemeter.plans.duckdb_sql import BY_QUERY

from .compare import assert_same, duck

PLANS = {}
for module in (billing_steps, billing, reports, traffic, files, graph, backfill, incremental, accounts, copies):
    for name in BY_QUERY:
        if hasattr(module, name) and name not in PLANS:
            PLANS[name] = getattr(module, name)
PLANS["ingest_access_logs"] = billing_steps.ingest_access_logs_written


def test_every_statement_has_a_plan():
    assert sorted(PLANS) == sorted(BY_QUERY)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_matches_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = PLANS[name](spark, tables_dir)
    assert_same(df, duck(tables_dir), BY_QUERY[name], name)


TIME_SENSITIVE = [
    "file_arrival_lag",
    "late_usage_adjustments",
    "hourly_region_usage",
    "weekly_account_growth",
    "late_lines_by_file",
    "client_sessions",
    "boundary_second_lines",
    "peak_five_minute_bandwidth",
    "classify_log_lines",
]


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_results_do_not_depend_on_session_time_zone(spark, data_root, name):
    tables_dir = f"{data_root}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(PLANS[name](spark, tables_dir), duck(tables_dir), BY_QUERY[name], name)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("name", ["hourly_traffic_anomalies", "client_sessions", "burstable_95th_percentile"])
def test_sparse_plans_match_sql_at_larger_scale(spark, data_root, name):
    tables_dir = f"{data_root}/sf0.1"
    df = PLANS[name](spark, tables_dir)
    if name == "hourly_traffic_anomalies":
        assert df.count() > 0, "the larger tables hold flagged hours"
    assert_same(df, duck(tables_dir), BY_QUERY[name], name)
