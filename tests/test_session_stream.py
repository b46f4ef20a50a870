"""Sessions on a stream of written files, against plain Python over the latest files."""

import gzip
from datetime import datetime, timedelta

from edgemeter.streaming.sessions import RAW_FILE_SCHEMA, SessionStream, read_raw_file_stream

START = datetime(2026, 3, 10, 12)


def log_line(minute, client="192.0.2.1", size=10):
    """A made-up log line."""
    at = START + timedelta(minutes=minute)
    return "\t".join([f"{at:%Y-%m-%d}", f"{at:%H:%M:%S}", client, "GET", "/shop.cdn.example/a", "200", str(size), "1", "-", "agent", "-", "US"])


def written(path, hour, lines):
    return (path, START + timedelta(hours=hour), gzip.compress("".join(f"{x}\n" for x in lines).encode()))


def expected(files, gap=30):
    latest = {}
    for path, at, content in files:
        if path.endswith(".log.gz") and (path not in latest or at > latest[path][0]):
            latest[path] = (at, content)
    requests = []
    for _, content in latest.values():
        for line in gzip.decompress(content).decode().splitlines():
            t = line.split("\t")
            requests.append((t[2], datetime.fromisoformat(f"{t[0]} {t[1]}"), int(t[6])))
    sessions = []
    for client, at, size in sorted(requests):
        if sessions and sessions[-1][0] == client and at - sessions[-1][2] <= timedelta(minutes=gap):
            sessions[-1][2:] = [at, sessions[-1][3] + 1, sessions[-1][4] + size]
        else:
            sessions.append([client, at, at, 1, size])
    return sorted(map(tuple, sessions))


def test_late_and_rewritten_files(spark, tmp_path):
    files = [
        written("a.log.gz", 1, [log_line(0), log_line(20)]),
        written("b.log.gz", 1, [log_line(80), log_line(80, client="192.0.2.2")]),
        written("notes.txt", 1, ["not a log"]),
        # Joins the two sessions of the first client, and comes twice.
        written("late.log.gz", 2, [log_line(50)]),
        written("late.log.gz", 2, [log_line(50)]),
        # Replaces a file that broke off, then one whose lines were wrong.
        written("a.log.gz", 3, [log_line(0), log_line(20), log_line(25, size=7)]),
        written("b.log.gz", 4, []),
        written("c.log.gz", 4, [log_line(300)]),
    ]
    registry = spark.createDataFrame([("shop", "1"), ("shop", "2"), ("idle", "3")], "domain string, account_id string")
    stream = SessionStream(str(tmp_path / "state"))
    assert stream.sessions_so_far(spark, registry).count() == 0
    landing = str(tmp_path / "landing")
    # An older write may land after a newer one; the stream restarts before each part.
    order = [files[5], *files[:3], *files[3:5], *files[6:]]
    for start, end in ((0, 2), (2, 5), (5, len(order))):
        spark.createDataFrame(order[start:end], RAW_FILE_SCHEMA).repartition(2).write.mode("append").parquet(landing)
        stream.start(read_raw_file_stream(spark, landing)).awaitTermination()
        rows = stream.sessions_so_far(spark, registry).collect()
        found = sorted((r.client_ip, r.session_start, r.session_end, r.requests, r.bytes) for r in rows)
        assert found == expected(order[:end])
        assert {r.domain for r in rows} == {"shop"}
