"""Client sessions: requests of one client to one domain without a long pause.

Built in two steps, so that one very busy client never lands in a single task:

1. ``client_slices``: totals per client and slice of time as long as the gap. Lines of
   one slice always share a session, so this is a plain aggregation that Spark starts
   before the shuffle, however many lines the client has.
2. ``stitched_sessions``: per client, slices ordered by start join the previous one
   when they begin at most the gap after it ended. This sees one row per active slice,
   not the client's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgemeter.functions import seconds_between

#: Inactivity that ends a session: a gap longer than this starts a new one.
SESSION_GAP_SECONDS = 1800

CLIENT = ("domain", "client_ip", "user_agent")


def client_slices(lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """First and last time, requests and bytes per client and time slice, also per value of ``keep``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    time_slice = F.floor(seconds_between(epoch, F.col("ts")) / max(gap_seconds, 1))
    return lines.groupBy(*keep, *CLIENT, time_slice.alias("time_slice")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes"),
    )


def merged_slices(slices: DataFrame) -> DataFrame:
    """One row per client and slice out of slices that were totalled separately."""
    return slices.groupBy(*CLIENT, "time_slice").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
    )


def stitched_sessions(slices: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions from one row per client and slice."""
    order = Window.partitionBy(*CLIENT).orderBy("first_ts", "last_ts")
    previous_end = F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = (
        previous_end.isNull() | (seconds_between(previous_end, F.col("first_ts")) > gap_seconds)
    ).cast("int")
    numbered = slices.withColumn("_new", starts_new).withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*CLIENT, "_session").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
    )
