"""Reports read from the typed request table equal reports parsed from raw lines."""

from __future__ import annotations

import pytest

from edgemeter.plans import billing_steps, models, reports, traffic
from edgemeter.sources.tables import Tables

from .compare import bag, spark_rows

REPORTS = [
    reports.unregistered_domain_traffic,
    reports.usage_by_country,
    reports.top_uris_by_domain,
    reports.top_referer_hosts_by_domain,
    reports.status_class_mix,
    reports.distinct_clients_by_domain,
    reports.response_size_histogram,
    reports.latency_percentiles_by_pop,
    reports.repeated_request_lines,
    traffic.daily_domain_usage,
    traffic.hourly_region_usage,
    traffic.pop_hourly_usage,
    traffic.burstable_95th_percentile,
    traffic.peak_five_minute_bandwidth,
    traffic.rolling_7day_domain_usage,
    traffic.hourly_traffic_anomalies,
    traffic.weekly_account_growth,
    traffic.first_seen_domains,
    traffic.daily_error_rate,
    traffic.client_sessions,
    traffic.boundary_second_lines,
    models.learned_traffic_anomalies,
]


@pytest.fixture(scope="module")
def typed_tables(spark, data_root, tmp_path_factory):
    root = f"{data_root}/odd"
    path = str(tmp_path_factory.mktemp("requests") / "requests")
    billing_steps.ingest_request_table(Tables(spark, root).log_lines, path)
    return Tables(spark, root, requests=path)


@pytest.mark.parametrize("plan", REPORTS, ids=lambda f: f.__name__)
def test_typed_table_gives_the_same_report(spark, data_root, typed_tables, plan):
    raw = plan(spark, f"{data_root}/odd")
    typed = plan(spark, typed_tables)
    assert bag(spark_rows(typed)) == bag(spark_rows(raw))


def test_typed_scan_prunes_dates_and_columns(spark, typed_tables):
    df = reports.usage_by_country(spark, typed_tables)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert "user_agent" not in text.split("ReadSchema:")[1].split("\\n")[0]
