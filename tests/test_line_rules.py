"""The line rules on hand-made lines: one change at a time to a valid request."""

from __future__ import annotations

import pytest

from edgemeter import config as C
from edgemeter.operators import dimensions as D
from edgemeter.operators import parse as P
from edgemeter.operators import usage as U

PERIOD = C.BillingPeriod("2015-03-30T12:00:00Z", "2015-03-31T12:00:00Z")


def line(date="2015-03-30", time="13:00:00", uri="/a.test.cdn.example/x", bytes_="100",
         country='"US"', extra=(), fields=None):
    # Made-up access-log line for the tests.
    parts = [date, time, "192.0.2.1", "GET", uri, "200", bytes_, "5", '"-"', '"agent"', '"-"', country]
    parts += list(extra)
    if fields is not None:
        parts = parts[:fields]
    return "\t".join(parts)


CASES = [
    ("#Version: 1.0", C.COMMENT),
    ("", C.BLANK_LINE),
    (line(date="2015-02-30"), C.BAD_TIMESTAMP),
    (line(time="12:00"), C.BAD_TIMESTAMP),
    (line(time="12:00:00.5"), C.BAD_TIMESTAMP),
    (line(fields=1), C.BAD_TIMESTAMP),
    (line(date="02015-03-30"), C.BAD_TIMESTAMP),
    (line(date="2015-3-30", time="13:2:3"), C.OK),
    (line(time="12:00:00"), C.OK),
    (line(date="2015-03-31", time="12:00:00"), C.OK),
    (line(time="11:59:59"), C.OUT_OF_PERIOD),
    (line(date="2015-03-31", time="12:00:01"), C.OUT_OF_PERIOD),
    (line(fields=4), C.TOO_FEW_FIELDS),
    (line(fields=11), C.TOO_FEW_FIELDS),
    (line(extra=["x"]), C.OK),
    (line(uri="/healthz"), C.NO_DOMAIN),
    (line(uri="/a.test.cdn.example"), C.NO_DOMAIN),
    (line(uri="/a.test.CDN.EXAMPLE/"), C.NO_DOMAIN),
    (line(uri="/a.testXcdnYexample/"), C.OK),
    (line(bytes_="-"), C.BAD_BYTES),
    (line(bytes_=""), C.BAD_BYTES),
    (line(bytes_="1.5"), C.BAD_BYTES),
    (line(bytes_=" 5"), C.BAD_BYTES),
    (line(bytes_="9223372036854775808"), C.BAD_BYTES),
    (line(bytes_="-", time="11:00:00"), C.OUT_OF_PERIOD),
    (line(bytes_="-", uri="/healthz"), C.NO_DOMAIN),
    (line(bytes_="-", fields=11), C.TOO_FEW_FIELDS),
]


@pytest.fixture(scope="module")
def statuses(spark):
    rows = [("f", i, v) for i, (v, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    out = P.classify_log_lines(lines, PERIOD).collect()
    return {r["line_no"]: r["line_status"] for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_line_status(statuses, i):
    assert statuses[i] == CASES[i][1], CASES[i][0]


def test_domain_extraction(spark):
    uris = ["http://a.test.cdn.example/", "/A.test.cdn.example/", "/a.testXcdnYexample/", "/a\u0085b.cdn.example/"]
    lines = spark.createDataFrame(
        [("f", i, line(uri=u)) for i, u in enumerate(uris)], "file_name string, line_no bigint, value string"
    )
    got = {r["line_no"]: r["domain"] for r in P.extract_domain(lines).collect()}
    assert got == {0: "/a.test", 1: "A.test", 2: "a.test", 3: "a\u0085b"}


def test_signed_and_padded_bytes(spark):
    values = ["0", "+5", "-5", "007"]
    lines = spark.createDataFrame(
        [("f", i, line(bytes_=b)) for i, b in enumerate(values)], "file_name string, line_no bigint, value string"
    )
    got = {r["line_no"]: r["bytes"] for r in P.parse_bytes(lines).collect()}
    assert got == {0: 0, 1: 5, 2: -5, 3: 7}


def test_time_is_not_shifted_by_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = spark.createDataFrame(
            [("f", 1, line(date="2015-03-08", time="02:30:00"))], "file_name string, line_no bigint, value string"
        )
        ts = P.parse_event_time(lines).collect()[0]["ts"]
        assert (ts.hour, ts.minute) == (2, 30)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def _records(spark, values, country_rows):
    lines = spark.createDataFrame(
        [("f", i, v) for i, v in enumerate(values)], "file_name string, line_no bigint, value string"
    )
    cm = spark.createDataFrame(country_rows, "line_no bigint, country_code string, region string")
    classified = P.classified_lines(lines, PERIOD)
    return U.usage_records(classified, D.country_map_last_wins(cm))


def test_region_lookup_rules(spark):
    # Made-up country map: a later line overrides an earlier one for "CA".
    country_rows = [(1, '"US"', "North America"), (2, '"CA"', "EMEA"), (3, '"CA"', "North America"), (4, '"NA"', "APAC")]
    values = [line(country='"US"'), line(country="US"), line(country='"ZZ"'), line(country='"CA"'),
              line(country='"NA"'), line(uri="/healthz")]
    got = {r["line_no"]: (r["domain"], r["region"], r["bytes"]) for r in _records(spark, values, country_rows).collect()}
    assert got == {
        0: ("a.test", "North America", 100),
        1: ("a.test", "None", 100),
        2: ("a.test", "None", 100),
        3: ("a.test", "North America", 100),
        4: ("a.test", "APAC", 100),
        5: ("Invalid/Error", "None", 0),
    }


def test_duplicate_registry_rows_bill_twice_and_sentinel_can_be_billed(spark):
    country_rows = [(1, '"US"', "North America")]
    values = [line(), line(), line(uri="/healthz")]
    records = _records(spark, values, country_rows)
    dense = U.dense_usage_by_domain(U.usage_totals(records))
    # Made-up registry: one domain on two identical rows, and the sentinel domain registered.
    registry = spark.createDataFrame(
        [("a.test", "1", "p", None), ("a.test", "1", "p", None), ("Invalid/Error", "2", "q", "null"), ("idle.test", "3", "r", "sni")],
        "domain string, account_id string, project_id string, ssl_type string",
    )
    rows = sorted(U.all_domain_usage(registry, dense).collect(), key=lambda r: r["domain"])
    assert [r["domain"] for r in rows] == ["Invalid/Error", "a.test", "a.test", "idle.test"]
    assert rows[0]["request_count"]["None"] == 1 and rows[0]["bandwidth"]["None"] == 0
    assert rows[1]["bandwidth"]["North America"] == 200 and rows[2]["request_count"]["North America"] == 2
    assert all(v == 0 for v in rows[3]["bandwidth"].values())


def test_start_after_end_bills_nothing(spark):
    lines = spark.createDataFrame([("f", 1, line())], "file_name string, line_no bigint, value string")
    reversed_period = C.BillingPeriod("2015-03-31T12:00:00Z", "2015-03-30T12:00:00Z")
    statuses = {r["line_status"] for r in P.classify_log_lines(lines, reversed_period).collect()}
    assert statuses == {C.OUT_OF_PERIOD}


def _summary_rows(df):
    return sorted(
        (r["domain"], r["account_id"], r["project_id"], r["ssl_type"],
         tuple(sorted(r["bandwidth"].items())), tuple(sorted(r["request_count"].items())))
        for r in df.collect()
    )


def test_union_form_equals_left_join_form(spark, sf01):
    from edgemeter.plans import billing_steps

    registry = D.project_registry(spark.read.parquet(f"{sf01}/domain_registry.parquet"))
    dense = billing_steps.dense_usage_by_domain(spark, sf01)
    idle = U.idle_domains(registry, dense.select("domain"))
    union = U.union_usage(U.active_domain_usage(registry, dense), U.zero_usage_rows(idle))
    joined = U.all_domain_usage(registry, dense)
    assert _summary_rows(union) == _summary_rows(joined)


def test_partitioning_does_not_change_totals(spark, sf01):
    from edgemeter.plans import billing_steps

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = {tuple(r) for r in billing_steps.bandwidth_by_region(spark, sf01).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = {tuple(r) for r in billing_steps.bandwidth_by_region(spark, sf01).collect()}
    assert a == b


def test_sessions_span_hours_and_split_on_long_gaps(spark, scratch_dir):
    import datetime as dt
    import os

    from edgemeter.plans import traffic

    start = dt.datetime(2026, 3, 10, 9, 50, 0)
    # Made-up client activity: every 20 minutes for five hours (crossing hour
    # boundaries), then exactly 1800 s later (same session), then 1801 s later.
    times = [start + dt.timedelta(minutes=20 * i) for i in range(16)]
    times.append(times[-1] + dt.timedelta(seconds=1800))
    times.append(times[-1] + dt.timedelta(seconds=1801))
    values = [line(date=t.strftime("%Y-%m-%d"), time=t.strftime("%H:%M:%S"), bytes_="10") for t in times]
    lines = spark.createDataFrame(
        [("edge-x1-0001/access_2026031009.log.gz", i + 1, v) for i, v in enumerate(values)],
        "file_name string, line_no bigint, value string",
    )
    lines.write.parquet(os.path.join(scratch_dir, "log_lines.parquet"))
    spark.createDataFrame([("a.test", "1", "p", None)], "domain string, account_id string, project_id string, ssl_type string") \
        .write.parquet(os.path.join(scratch_dir, "domain_registry.parquet"))
    period = C.BillingPeriod("2026-03-10T00:00:00Z", "2026-03-11T00:00:00Z")
    got = sorted(
        (r["session_start"], r["session_end"], r["requests"], r["bytes"])
        for r in traffic.client_sessions(spark, scratch_dir, period).collect()
    )
    assert got == [(times[0], times[16], 17, 170), (times[17], times[17], 1, 10)]
