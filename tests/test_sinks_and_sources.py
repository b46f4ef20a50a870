"""Sinks round-trip exactly; sources refuse empty or malformed input."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.operators.usage import dense_usage_by_domain
from edgemeter.plans import billing_steps
from edgemeter.plans.billing import BillingPaths, run_billing
from edgemeter.functions import seconds_between
from edgemeter.sources import sinks
from edgemeter.sources.tables import InvalidRegionError, NoLogInputError, scan_access_logs, scan_country_map
from .compare import bag, spark_rows
from edgemeter.sources.text_files import (
    MalformedDimensionError,
    read_access_log_files,
    read_country_map_file,
    read_domain_registry_file,
)


def test_summary_round_trip(spark, sf01, scratch_dir):
    summary = billing_steps.all_domain_usage(spark, sf01)
    path = os.path.join(scratch_dir, "summary")
    sinks.sink_usage_summary(summary, path)
    back = sinks.read_usage_summary(spark, path)
    assert bag(spark_rows(back)) == bag(spark_rows(summary))
    with pytest.raises(Exception):
        sinks.sink_usage_summary(summary, path)


def test_events_round_trip_and_overwrite(spark, sf01, scratch_dir):
    events = billing_steps.event_ids(spark, sf01)
    path = os.path.join(scratch_dir, "events")
    sinks.sink_billing_events(events, path)
    sinks.sink_billing_events(events, path)
    back = sinks.read_billing_events(spark, path)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_empty_log_input_is_an_error(spark):
    empty = spark.createDataFrame([], "file_name string, line_no bigint, value string")
    with pytest.raises(NoLogInputError):
        scan_access_logs(empty)


def test_unknown_region_fails(spark):
    # Made-up map with a region outside the eight billing regions.
    cm = spark.createDataFrame([(1, '"AA"', "EMEA"), (2, '"BB"', "Mars")], "line_no bigint, country_code string, region string")
    with pytest.raises(InvalidRegionError):
        scan_country_map(cm)


def _line(day, clock, domain, size, country):
    # A made-up request for the test.
    return f'{day}\t{clock}\t10.1.2.3\tGET\t/{domain}.cdn.example/x.bin\t206\t{size}\t9\t"-"\t"probe"\t"-"\t"{country}"'


def _write_raw_inputs(root, line_end):
    """Made-up raw files: two log files, three registered domains, three countries."""
    night = ["#made for this test", _line("2026-05-02", "23:59:59", "video.test", 700, "JP"), _line("2026-05-03", "00:00:00", "video.test", 40, "JP")]
    day = [_line("2026-05-03", "09:30:00", "video.test", 5, "BR"), "#end", _line("2026-05-03", "10:00:01", "music.test", 900, "DE")]
    for name, lines in (("access_2026050223", night), ("access_2026050309", day)):
        os.makedirs(os.path.join(root, "logs", "edge-q7-0002"), exist_ok=True)
        with gzip.open(os.path.join(root, "logs", "edge-q7-0002", f"{name}.log.gz"), "wb") as f:
            f.write("".join(x + line_end for x in lines).encode())
    with open(os.path.join(root, "registry.tsv"), "w", newline="") as f:
        f.write("".join(f"{d}\t{a}\tsni\t{p}{line_end}" for d, a, p in (("music.test", "7", "m"), ("quiet.test", "8", "q"), ("video.test", "7", "v"))))
    with open(os.path.join(root, "countries.tsv"), "w", newline="") as f:
        f.write("".join(f'"{c}"\t{r}{line_end}' for c, r in (("BR", "South America"), ("DE", "EMEA"), ("JP", "Japan"))))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_raw_files_through_text_sources_and_sinks(spark, scratch_dir, line_end):
    _write_raw_inputs(scratch_dir, line_end)
    lines = read_access_log_files(spark, os.path.join(scratch_dir, "logs"))
    assert {(r["file_name"], r["line_no"]) for r in lines.collect()} == {
        (f"edge-q7-0002/access_{stamp}.log.gz", n) for stamp in ("2026050223", "2026050309") for n in (1, 2, 3)
    }
    registry = read_domain_registry_file(spark, os.path.join(scratch_dir, "registry.tsv"))
    country_map = read_country_map_file(spark, os.path.join(scratch_dir, "countries.tsv"))
    period = C.BillingPeriod("2026-05-03T00:00:00Z", "2026-05-04T00:00:00Z")
    paths = BillingPaths.under(os.path.join(scratch_dir, "out"))
    assert run_billing(lines, registry, country_map, period, paths) == {}
    events = sinks.read_billing_events(spark, paths.events)
    assert events.count() == 3 * 16
    assert {tuple(r) for r in events.filter("quantity <> 0").select("domain", "metric", "region", "quantity").collect()} == {
        ("music.test", "bandwidthOut", "EMEA", 900),
        ("music.test", "requestCount", "EMEA", 1),
        ("video.test", "bandwidthOut", "Japan", 40),
        ("video.test", "requestCount", "Japan", 1),
        ("video.test", "bandwidthOut", "South America", 5),
        ("video.test", "requestCount", "South America", 1),
    }


def test_dense_usage_refuses_unknown_regions(spark):
    # Made-up totals with a region outside the eight billing regions.
    totals = spark.createDataFrame([("a.test", "Mars", 5, 1)], "domain string, region string, bytes bigint, requests bigint")
    with pytest.raises(Exception, match="not a billing region: Mars"):
        dense_usage_by_domain(totals).collect()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_differences_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("SELECT timestamp_ntz'2026-03-08 01:50:00' AS a, timestamp_ntz'2026-03-08 03:05:00.9' AS b")
        assert row.select(seconds_between(F.col("a"), F.col("b"))).first()[0] == 75 * 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_missing_log_glob_fails(spark, scratch_dir):
    with pytest.raises(NoLogInputError):
        read_access_log_files(spark, os.path.join(scratch_dir, "nothing-here"))


def test_short_registry_line_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad_registry.tsv")
    with open(path, "w") as f:
        f.write("a.test\t1\tnull\tp\n\n")
    with pytest.raises(MalformedDimensionError):
        read_domain_registry_file(spark, path)


def test_ingest_records_unparseable_counts(spark, sf01):
    from edgemeter.plans.duckdb_sql import INGEST_ACCESS_LOGS

    from .compare import duck

    typed = billing_steps.ingest_access_logs_written(spark, sf01)
    path = typed.inputFiles()[0].split("/event_date=")[0]
    quality = spark.read.parquet(f"{path}_quality").collect()[0]
    rows = duck(sf01).execute(
        f"SELECT count(*), count(*) FILTER (WHERE ts IS NULL), count(*) FILTER (WHERE bytes IS NULL), "
        f"count(*) FILTER (WHERE domain IS NULL) FROM ({INGEST_ACCESS_LOGS})"
    ).fetchone()
    assert tuple(quality) == rows


def test_missing_log_table_fails(spark, scratch_dir):
    with pytest.raises(Exception):
        billing_steps.scan_access_logs(spark, scratch_dir).count()


def test_country_map_file_keeps_positions_and_last_wins(spark, scratch_dir):
    from edgemeter.operators.dimensions import country_map_last_wins

    path = os.path.join(scratch_dir, "cmap.tsv")
    # Made-up map: "CA" listed twice, the later line wins; NA is a real key.
    with open(path, "w") as f:
        f.write('"US"\tNorth America\n"CA"\tEMEA\n"NA"\tAPAC\n"CA"\tNorth America\n')
    cm = read_country_map_file(spark, path)
    assert [tuple(r) for r in cm.orderBy("line_no").collect()] == [
        (1, '"US"', "North America"), (2, '"CA"', "EMEA"), (3, '"NA"', "APAC"), (4, '"CA"', "North America"),
    ]
    assert dict(map(tuple, country_map_last_wins(cm).collect())) == {
        '"US"': "North America", '"CA"': "North America", '"NA"': "APAC",
    }


def test_command_line_bills_raw_files(spark, scratch_dir):
    from edgemeter.__main__ import main

    _write_raw_inputs(scratch_dir, "\r\n")
    raw = os.path.join(scratch_dir, "logs")
    os.rename(os.path.join(scratch_dir, "registry.tsv"), os.path.join(raw, "domain_registry_00.tsv"))
    os.rename(os.path.join(scratch_dir, "countries.tsv"), os.path.join(raw, "country_map.tsv"))
    out = os.path.join(scratch_dir, "out")
    period = ["--start", "2026-05-03T00:00:00Z", "--end", "2026-05-04T00:00:00Z"]
    assert main(["bill", "--raw", raw, *period, "--out", out, "--domain-pattern", "/(video.+?)[.]cdn[.]example/"]) == 0
    events = sinks.read_billing_events(spark, f"{out}/events").filter("quantity <> 0 AND metric = 'bandwidthOut'")
    assert {tuple(r) for r in events.select("domain", "region", "quantity").collect()} == {
        ("video.test", "Japan", 40), ("video.test", "South America", 5),
    }
