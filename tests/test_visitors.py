"""Customer deliveries, the anonymous archive, visitor summaries, networks, routes and copied files."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from edgemeter.functions.addresses import address_parts
from edgemeter.plans.accounts import customer_log_delivery
from edgemeter.plans.copies import contained_files
from edgemeter.plans.duckdb_sql import LINE_CTES, RENAMED_LOG_COPIES
from edgemeter.plans.networks import heavy_client_networks
from edgemeter.plans.routes import common_routes, common_session_paths, session_steps
from edgemeter.plans.visitors import anonymized_request_archive, visitors_by_day_range
from edgemeter.sources.sinks import sink_text_by_group

from .compare import assert_same, bag, duck


def test_delivered_files_hold_the_returned_lines(spark, sf001, scratch_dir):
    rows = customer_log_delivery(spark, sf001, f"{scratch_dir}/out")
    written = spark.read.option("recursiveFileLookup", "true").text(f"{scratch_dir}/out/files", lineSep="\n")
    parts = [F.regexp_extract(F.col("_metadata.file_path"), f"{name}=([^/]+)/", 1) for name in ("account_id", "day")]
    assert bag(written.select(*parts, "value").collect()) == bag(rows.select("account_id", F.col("day").cast("string"), "value").collect())
    assert all(r[0].endswith(".gz") for r in written.select("_metadata.file_name").distinct().collect())


def test_customer_folders_hold_only_whole_log_files(spark, scratch_dir):
    # Made-up accounts, with characters that folder names can't hold as they are.
    rows = [("a/b=c %41", "x"), ("a/b=c %41", "x"), ("", "y"), (None, "z"), ("Ünal:[1]", "tab\there"), ("q", "")]
    lines = spark.createDataFrame(rows, "account string, value string")
    sink_text_by_group(lines.repartition(3), f"file://{scratch_dir}/logs", "account")
    lines.write.partitionBy("account").text(f"{scratch_dir}/expected")
    written, expected = (spark.read.text(f"{scratch_dir}/{name}") for name in ("logs", "expected"))
    assert bag(written.select("account", "value").collect()) == bag(expected.select("account", "value").collect())
    folders = [f for f in Path(scratch_dir, "logs").iterdir() if f.name.startswith("account=")]
    assert sorted(f.name for f in folders) == sorted(f.name for f in Path(scratch_dir, "expected").iterdir() if f.is_dir())
    assert all(re.fullmatch(r"part-\d+\.txt\.gz", f.name) for folder in folders for f in folder.iterdir())
    with pytest.raises(FileExistsError):
        sink_text_by_group(lines, f"file://{scratch_dir}/logs", "account")


def test_delivery_leaves_no_side_files(spark, sf001, scratch_dir):
    customer_log_delivery(spark, sf001, f"{scratch_dir}/out put")
    files = [f for f in Path(scratch_dir, "out put", "files").glob("account_id=*/day=*/*") if f.is_file()]
    assert files and all(f.name.endswith(".gz") for f in files)


def test_archive_keeps_visitors_apart_by_day(spark, sf01, scratch_dir):
    archive = anonymized_request_archive(spark, sf01, f"{scratch_dir}/archive")
    con = duck(sf01)
    requests = con.execute(
        f"""WITH {LINE_CTES} SELECT file_name, line_no, ts, domain, method, split_part(uri, '?', 1), status, bytes,
        country_code FROM usable"""
    ).fetchall()
    assert bag(archive.drop("client_key").collect()) == bag(requests)
    address = dict(((f, n), ip) for f, n, ip in con.execute(f"WITH {LINE_CTES} SELECT file_name, line_no, client_ip FROM usable").fetchall())
    seen = defaultdict(set)
    for r in archive.collect():
        seen[r["client_key"]].add((r["ts"].date(), address[r["file_name"], r["line_no"]]))
    assert all(len(v) == 1 for v in seen.values())
    assert len(seen) == len({next(iter(v)) for v in seen.values()})
    again = anonymized_request_archive(spark, sf01)
    assert archive.select("client_key").intersect(again.select("client_key")).isEmpty()


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_visitors_of_day_ranges(spark, data_root, scale):
    exact = duck(f"{data_root}/{scale}").execute(
        f"""WITH {LINE_CTES} SELECT period_name, domain, count(DISTINCT client_ip), count(*)
        FROM usable JOIN billing_periods ON CAST(ts AS DATE) BETWEEN CAST(left(start_text, 10) AS DATE) AND CAST(left(end_text, 10) AS DATE)
        WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY ALL"""
    ).fetchall()
    found = {(r["period_name"], r["domain"]): r for r in visitors_by_day_range(spark, f"{data_root}/{scale}").collect()}
    assert found.keys() == {(p, d) for p, d, _, _ in exact}
    for period, domain, clients, requests in exact:
        assert found[period, domain]["requests"] == requests
        assert abs(found[period, domain]["clients"] - clients) <= (2 if clients < 40 else 0.05 * clients)


def test_address_spellings(spark):
    texts = ["10.0.0.1", "256.1.1.1", "1.2.3", "::", "::1", "2001:DB8::A", "2001:db8:0:0:0:0:0:a", "1::2::3", "1:2:3:4:5:6:7:8:9"]
    texts += ["::ffff:10.1.2.3", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8::", ":::", "12345::", "", "-", "01.2.3.4", "a:b", "::1%eth0", ":1:2:3:4:5:6:7"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", address_parts(F.col("t")).alias("p")).collect()
    for r in rows:
        try:
            known = ipaddress.ip_address(r["t"])
            digits = f"{int(known):032x}"
            expected = r["t"].split(".") if known.version == 4 else [digits[i : i + 4] for i in range(0, 32, 4)]
            expected = None if "%" in r["t"] else expected
        except ValueError:
            expected = None
        assert r["p"] == expected, r["t"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_heavy_networks(spark, data_root, scale):
    own: Counter = Counter()
    for ip, size in duck(f"{data_root}/{scale}").execute(f"WITH {LINE_CTES} SELECT client_ip, greatest(bytes, 0) FROM ok").fetchall():
        try:
            own[ipaddress.ip_address(ip)] += size
        except ValueError:
            pass
    everything, least, expected = own.copy(), own.total() / 100, []
    for lengths in ({4: 32, 6: 128}, {4: 24, 6: 64}, {4: 16, 6: 48}, {4: 8, 6: 32}):
        network = {ip: ipaddress.ip_network((ip, lengths[ip.version]), strict=False) for ip in own}
        total, rest = Counter(), Counter()
        for ip, size in everything.items():
            total[network[ip]] += size
            rest[network[ip]] += own[ip]
        heavy = {n for n, size in rest.items() if size > 0 and size >= least}
        expected += [(n.exploded, total[n], rest[n]) for n in heavy]
        own = Counter({ip: 0 if network[ip] in heavy else size for ip, size in own.items()})
    assert bag(heavy_client_networks(spark, f"{data_root}/{scale}").collect()) == bag(expected)


def plain_routes(lines: list[tuple], least: int) -> list[tuple]:
    clients = defaultdict(list)
    for domain, ip, agent, ts, section, file_name, line_no in lines:
        clients[domain, ip, agent].append((ts, file_name, line_no, section))
    held = defaultdict(set)
    for client, rows in clients.items():
        sessions, last = [], None
        for ts, _, _, section in sorted(rows):
            if last is None or (ts - last).total_seconds() > 1800:
                sessions.append([])
            if not sessions[-1] or sessions[-1][-1] != section:
                sessions[-1].append(section)
            last = ts
        for number, steps in enumerate(sessions):
            for i in range(len(steps)):
                for j in range(i + 2, len(steps) + 1):
                    held[client[0], "/".join(steps[i:j]), j - i].add((client, number))
    return [(*k, len(v)) for k, v in held.items() if len(v) >= least]


def test_common_routes(spark):
    # Requests made up for this test: few sections, so that routes repeat, and times near the session gap.
    rng = random.Random(5)
    lines = []
    for client in range(30):
        at = dt.datetime(2026, 3, 9)
        for i in range(rng.randrange(1, 40)):
            at += dt.timedelta(seconds=rng.choice([0, 1, 60, 900, 1800, 1801]))
            lines.append((f"d{client % 2}", f"ip{client}", "agent", at, rng.choice(["a", "b", "", "c"]), "f", i))
    given = spark.createDataFrame(
        lines, "domain string, client_ip string, user_agent string, ts timestamp_ntz, section string, file_name string, line_no long"
    )
    assert bag(common_routes(session_steps(given), 3).collect()) == bag(plain_routes(lines, 3))
    assert common_routes(session_steps(given.limit(0))).collect() == []


def test_common_session_paths(spark, data_root):
    lines = duck(f"{data_root}/sf0.1").execute(
        f"""WITH {LINE_CTES} SELECT domain, client_ip, user_agent, ts, regexp_extract(uri, '/(.+?).cdn.example/([^/?]*)', 2),
        file_name, line_no FROM ok WHERE domain IN (SELECT domain FROM reg_domains)"""
    ).fetchall()
    assert bag(common_session_paths(spark, f"{data_root}/sf0.1").collect()) == bag(plain_routes(lines, 5))


def test_contained_files(spark):
    # Files made up for this test: copies, parts and files that share only common lines.
    rng = random.Random(2)
    rows = []
    for f in range(40):
        texts = [f"own {f} {i}" for i in range(rng.randrange(0, 12))] + [f"common {i}" for i in range(rng.randrange(0, 4))]
        if f % 3 == 0:
            texts += [f"own {f // 2} {i}" for i in range(rng.randrange(0, 12))]
        rows += [(f"f{f}", i, t) for i, t in enumerate(["#header", "", *texts, *texts[:2]])]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    con = duckdb.connect()
    con.register("log_lines", lines.toPandas())
    assert_same(contained_files(lines), con, RENAMED_LOG_COPIES)
    assert contained_files(lines).count() > 20
