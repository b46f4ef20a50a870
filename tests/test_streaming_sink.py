"""The streaming sink counts each line position once, whatever is replayed or delivered again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from edgemeter.streaming.deliveries import LANDED_SCHEMA, DeliveryStream


def _landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def _count_lines(lines):
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def test_replayed_and_redelivered_batches_add_nothing(spark, scratch_dir):
    t0 = dt.datetime(2026, 3, 10, 12, 0, 0)
    # Made-up deliveries: file a twice (the second a redelivery), file b once,
    # and one line of b repeated at the same position.
    first = [
        ("a.log.gz", 1, "x", 1, t0),
        ("a.log.gz", 2, "y", 1, t0),
        ("b.log.gz", 1, "z", 1, t0),
        ("b.log.gz", 1, "z", 1, t0),
    ]
    redelivery = [("a.log.gz", 1, "x", 2, t0 + dt.timedelta(hours=5)), ("a.log.gz", 2, "y", 2, t0 + dt.timedelta(hours=5))]
    both_in_one = [("c.log.gz", 1, "w", 1, t0), ("c.log.gz", 1, "w", 2, t0 + dt.timedelta(hours=1))]

    def per_batch(lines):
        return _count_lines(lines.dropDuplicates(["file_name", "line_no"]))

    stream = DeliveryStream(scratch_dir, per_batch)
    stream._process(_landed(spark, first), 0)
    stream._process(_landed(spark, first), 0)  # replay of the same micro-batch
    stream._process(_landed(spark, redelivery), 1)
    stream._process(_landed(spark, both_in_one), 2)
    totals = {
        r["file_name"]: r["lines"]
        for r in stream.partial_rows(spark).groupBy("file_name").agg(F.sum("lines").alias("lines")).collect()
    }
    assert totals == {"a.log.gz": 2, "b.log.gz": 1, "c.log.gz": 1}


def test_delivery_spanning_micro_batches_counts_whole(spark, scratch_dir):
    t0 = dt.datetime(2026, 3, 10, 12, 0, 0)
    # Made-up delivery of four lines in two parts, with a whole redelivery between them.
    stream = DeliveryStream(scratch_dir, _count_lines)
    parts = [[(n, 1) for n in (1, 2)], [(n, 2) for n in (1, 2, 3, 4)], [(n, 1) for n in (3, 4)]]
    for batch_id, part in enumerate(parts):
        rows = [("a.log.gz", line_no, "x", delivery, t0) for line_no, delivery in part]
        stream._process(_landed(spark, rows), batch_id)
    assert stream.partial_rows(spark).agg(F.sum("lines")).first()[0] == 4


def test_redelivery_adds_what_a_broken_delivery_lacked(spark, scratch_dir):
    t0 = dt.datetime(2026, 3, 10, 12, 0, 0)
    # Made-up deliveries: file a breaks off after two of four lines, file b within one micro-batch.
    batches = [[("a", 2, 1), ("b", 1, 1), ("b", 3, 2)], [("a", 4, 2)], [("a", 4, 3), ("b", 3, 3)]]
    stream = DeliveryStream(scratch_dir, _count_lines)
    for batch_id, batch in enumerate(batches):
        rows = [(name, i, "x", delivery, t0) for name, size, delivery in batch for i in range(1, size + 1)]
        stream._process(_landed(spark, rows), batch_id)
    found = stream.partial_rows(spark).groupBy("file_name").agg(F.sum("lines").alias("n")).collect()
    assert {r["file_name"]: r["n"] for r in found} == {"a": 4, "b": 3}


def test_lines_are_not_shuffled_before_the_job_parses_them(spark, scratch_dir):
    plans = []

    def per_batch(lines):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        return _count_lines(lines)

    # A made-up delivery.
    DeliveryStream(scratch_dir, per_batch)._process(_landed(spark, [("a.log.gz", i, "x", 1, None) for i in range(1, 9)]), 0)
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]
