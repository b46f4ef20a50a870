"""Randomised lines: Spark's classification and usage records equal DuckDB's."""

from __future__ import annotations

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edgemeter import config as C
from edgemeter.operators import dimensions as D
from edgemeter.operators import parse as P
from edgemeter.operators import usage as U
from edgemeter.plans.duckdb_sql import CLASSIFY_LOG_LINES, USAGE_RECORDS

from .compare import bag

# Made-up field values for generated log lines, valid and broken ones mixed.
DATES = st.sampled_from(["2026-03-10", "2026-3-9", "2026-02-30", "2026-03-07", "2026-03-22", "02026-03-10", "", "x"])
TIMES = st.sampled_from(["00:00:00", "12:3:4", "23:59:59", "12:00", "12:00:00.5", "24:00:00", "7:03:09", ""])
URIS = st.sampled_from([
    "/a.test.cdn.example/x", "/healthz", "/a.test.cdn.example", "/A.test.CDN.EXAMPLE/", "http://b.test.cdn.example/",
    "/a.testXcdnYexample/?q=1", "/cé.test.cdn.example/", "", "/ /.cdn.example/",
])
BYTES = st.sampled_from(["100", "0", "-5", "+7", "007", "-", "", "1.5", " 5", "9223372036854775807", "9223372036854775808"])
COUNTRIES = st.sampled_from(['"US"', "US", '"-"', '"XX"', '"NA"', ""])


@st.composite
def log_line(draw):
    fields = [draw(DATES), draw(TIMES), "192.0.2.1", "GET", draw(URIS), "200", draw(BYTES), "1",
              '"-"', '"ua"', '"-"', draw(COUNTRIES)]
    extra = draw(st.sampled_from([[], ["x"]]))
    n = draw(st.sampled_from([1, 2, 4, 5, 7, 11, 12, 12, 12, 12]))
    kind = draw(st.sampled_from(["line"] * 8 + ["blank", "comment"]))
    if kind == "blank":
        return ""
    if kind == "comment":
        return "#" + "\t".join(fields)
    return "\t".join((fields + extra)[: n if n < 12 else 12 + len(extra)])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(log_line(), min_size=1, max_size=40))
def test_random_lines_match_sql(spark, values):
    rows = [("edge-x1-0001/access_2026031000.log.gz", i + 1, v) for i, v in enumerate(values)]
    # Repeat a few rows at the same position, as a redelivered file would.
    rows += rows[: len(rows) // 4]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    country = [(1, '"US"', "North America"), (2, '"NA"', "APAC"), (3, "US", "EMEA")]
    country_map = spark.createDataFrame(country, "line_no bigint, country_code string, region string")
    con = duckdb.connect()
    con.register("log_lines", lines.toPandas())
    con.register("country_map", country_map.toPandas())
    con.execute("CREATE VIEW domain_registry AS SELECT 'a.test' AS domain, '1' AS account_id, NULL AS ssl_type, 'p' AS project_id")

    classified = P.classified_lines(lines, C.DEFAULT_PERIOD)
    statuses = classified.select("file_name", "line_no", "line_status").distinct()
    assert bag(map(tuple, statuses.collect())) == bag(con.execute(CLASSIFY_LOG_LINES).fetchall())

    records = U.usage_records(classified, D.country_map_last_wins(country_map)).distinct()
    assert bag(map(tuple, records.collect())) == bag(con.execute(USAGE_RECORDS).fetchall())
