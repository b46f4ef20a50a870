"""Bills from raw files and their corrections, against an unpacking of the same files in plain Python."""

from __future__ import annotations

import datetime as dt
import gzip

import duckdb
import pandas as pd
import pytest

from edgemeter import BillingPeriod
from edgemeter.__main__ import main
from edgemeter.plans.duckdb_sql import LINE_CTES
from edgemeter.plans.raw_billing import bill_corrections, billing_corrections, billing_run_raw_files
from edgemeter.sources.raw_files import log_lines_of, unpacked_lines
from edgemeter.sources.sinks import read_billing_events

from .compare import bag

BILLED = f"""WITH {LINE_CTES}
SELECT metric, project_id, domain, coalesce(ssl_type, '') AS ssl_type, region,
       CAST(sum(CASE metric WHEN 'bandwidthOut' THEN bytes ELSE requests END) AS BIGINT) AS quantity
FROM summary_long CROSS JOIN (VALUES ('bandwidthOut'), ('requestCount')) m(metric)
GROUP BY ALL"""


def plain_bill(path: str, until: dt.datetime) -> dict[tuple, int]:
    con = duckdb.connect()
    files = {}
    for name, at, content in con.execute(f"SELECT path, written_at, content FROM '{path}' ORDER BY written_at").fetchall():
        if at <= until:
            files[name] = bytes(content)
    lines, registry, country_map = [], [], []
    for name, content in files.items():
        text = (gzip.decompress(content) if name.endswith(".gz") else content).decode().replace("\r\n", "\n")
        rows = text.removesuffix("\n").split("\n")
        if name.endswith(".log.gz"):
            lines += [(name, i, row) for i, row in enumerate(rows, 1)]
        elif name == "country_map.tsv":
            country_map += [(i, *row.split("\t")[:2]) for i, row in enumerate(rows, 1)]
        else:
            registry += [tuple(row.split("\t")[:4]) for row in rows]
    for table, columns, given in (
        ("log_lines", "file_name VARCHAR, line_no BIGINT, value VARCHAR", lines),
        ("country_map", "line_no BIGINT, country_code VARCHAR, region VARCHAR", country_map),
        ("domain_registry", "domain VARCHAR, account_id VARCHAR, ssl_type VARCHAR, project_id VARCHAR", registry),
    ):
        con.execute(f"CREATE TABLE {table} ({columns})")
        names = [c.split()[0] for c in columns.split(", ")]
        frame = {n: list(c) for n, c in zip(names, zip(*given, strict=True), strict=True)}
        con.register("given", pd.DataFrame(frame))
        con.execute(f"INSERT INTO {table} SELECT * FROM given")
        con.unregister("given")
    return {r[:5]: r[5] for r in con.execute(BILLED).fetchall()}


LATER = dt.datetime(2100, 1, 1)


def summed(events) -> dict[tuple, int]:
    found: dict[tuple, int] = {}
    for r in events.select("metric", "project_id", "domain", "ssl_type", "region", "quantity").collect():
        found[tuple(r)[:5]] = found.get(tuple(r)[:5], 0) + r["quantity"]
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_bill_of_raw_files(spark, data_root, scale):
    events = billing_run_raw_files(spark, f"{data_root}/{scale}")
    assert summed(events) == plain_bill(f"{data_root}/{scale}/raw_files.parquet", LATER)
    assert events.select("event_id").distinct().count() == events.count()


def test_command_line_bills_a_table_of_raw_files(spark, sf01, scratch_dir):
    arguments = ["bill", "--raw-files", f"{sf01}/raw_files.parquet", "--out", f"{scratch_dir}/bill", "--on-error", "quarantine"]
    assert main([*arguments, "--start", "2026-03-08T00:00:00Z", "--end", "2026-03-22T00:00:00Z"]) == 0
    written = read_billing_events(spark, f"{scratch_dir}/bill/events")
    assert summed(written) == plain_bill(f"{sf01}/raw_files.parquet", LATER)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_corrections_lead_from_the_first_bill_to_the_new_one(spark, data_root, scale):
    path = f"{data_root}/{scale}/raw_files.parquet"
    first, new = plain_bill(path, dt.datetime(2026, 3, 23)), plain_bill(path, LATER)
    expected = [
        (*k, first.get(k, 0), new.get(k, 0), new.get(k, 0) - first.get(k, 0))
        for k in first.keys() | new.keys()
        if first.get(k, 0) != new.get(k, 0)
    ]
    assert bag([tuple(r) for r in billing_corrections(spark, f"{data_root}/{scale}").collect()]) == bag(expected)


def test_first_bill_without_any_file_is_empty(spark, sf001):
    files = spark.read.parquet(f"{sf001}/raw_files.parquet")
    period = BillingPeriod("2026-03-08T00:00:00Z", "2026-03-22T00:00:00Z")
    rows = bill_corrections(files, "2020-01-01 00:00:00", period).collect()
    assert rows and all(r["billed"] == 0 and r["corrected"] == r["difference"] for r in rows)


def test_unpacking_odd_gzip_files(spark):
    # Texts made up for this test: several members, padding, no last line end, a file that breaks off.
    long = "\n".join(f"line {i} é" for i in range(40_000))
    two = gzip.compress(b"a\r\n\nb") + b"\0" * 9 + gzip.compress(b"c\n")
    assert [x for part in unpacked_lines(two) for x in part] == ["a", "", "bc"]
    assert [x for part in unpacked_lines(gzip.compress(long.encode())) for x in part] == long.split("\n")
    assert list(unpacked_lines(gzip.compress(b""))) == [] == list(unpacked_lines(b""))
    cut = [x for part in unpacked_lines(gzip.compress(long.encode())[:50_000]) for x in part]
    assert len(cut) > 100 and cut[:-1] == long.split("\n")[: len(cut) - 1]
    files = spark.createDataFrame([("x/a.log.gz", two), ("notes.txt", b"?")], "path string, content binary")
    assert sorted(tuple(r) for r in log_lines_of(files).collect()) == [("x/a.log.gz", 1, "a"), ("x/a.log.gz", 2, ""), ("x/a.log.gz", 3, "bc")]
