"""The routes that visitors take through a site."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.functions import seconds_between
from edgemeter.operators.dimensions import only_registered
from edgemeter.operators.sessions import SESSION_GAP_SECONDS
from edgemeter.plans.common import ok_lines
from edgemeter.session import cut_lineage
from edgemeter.sources.tables import Tables

_CLIENT = ["domain", "client_ip", "user_agent"]


def session_steps(lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``domain, session, place, section``: the sections of each session in order, repeats in a row once.

    ``lines`` has the client columns, ``ts``, ``section``, ``file_name`` and ``line_no``.
    Lines are ordered within slices of time as long as the gap; then one row per
    slice tells which session it belongs to and at which place it begins. So no
    client's lines have to meet in one task.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    sliced = lines.withColumn("slice", F.floor(seconds_between(epoch, F.col("ts")) / max(gap_seconds, 1)))
    order = Window.partitionBy(*_CLIENT, "slice").orderBy("ts", "file_name", "line_no")
    previous = F.lag("section").over(order)
    marked = sliced.withColumn("starts", (previous.isNull() | (previous != F.col("section"))).cast("int"))
    numbered = marked.withColumn("step", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    steps = cut_lineage(numbered.select(*_CLIENT, "slice", "ts", "section", "starts", "step"))

    slices = steps.groupBy(*_CLIENT, "slice").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("section", "step").alias("first_section"),
        F.max_by("section", "step").alias("last_section"),
        F.max("step").alias("steps"),
    )
    in_time = Window.partitionBy(*_CLIENT).orderBy("slice")
    gap = seconds_between(F.lag("last_ts").over(in_time), F.col("first_ts"))
    new = F.coalesce(gap > gap_seconds, F.lit(True))
    goes_on = ~new & (F.lag("last_section").over(in_time) == F.col("first_section"))
    stitched = slices.withColumns({"new": new.cast("int"), "joined": goes_on.cast("int")}).withColumn("number", F.sum("new").over(in_time))
    in_session = Window.partitionBy(*_CLIENT, "number").orderBy("slice")
    places = stitched.select(
        *_CLIENT,
        "slice",
        "joined",
        F.unhex(F.md5(F.concat_ws("\x1f", *_CLIENT, "number"))).alias("session"),
        (F.sum(F.col("steps") - F.col("joined")).over(in_session) - F.col("steps")).alias("before"),
    )
    # The first step of a slice may go on from the slice before.
    fresh = (F.col("starts") == 1) & ~((F.col("step") == 1) & (F.col("joined") == 1))
    return steps.join(places, [*_CLIENT, "slice"]).where(fresh).select(
        "domain", "session", (F.col("before") + F.col("step")).alias("place"), "section"
    )


def common_routes(steps: DataFrame, least_sessions: int = 5) -> DataFrame:
    """``domain, route, steps, sessions``: runs of two or more steps that enough sessions hold.

    Routes grow by one step a round. Only where two common routes overlap can a
    longer one be common, so each round looks at fewer places than the last.
    """
    at = steps.select("domain", "session", "place", F.col("section").alias("route"), F.col("section").alias("last"))
    common, length = [], 1
    while True:
        following = at.select("session", (F.col("place") - 1).alias("place"), F.col("last").alias("next"))
        longer = at.join(following, ["session", "place"]).select(
            "domain", "session", "place", F.concat_ws("/", "route", "next").alias("route"), F.col("next").alias("last")
        )
        length += 1
        longer = cut_lineage(longer)
        sessions = longer.select("domain", "route", "session").distinct().groupBy("domain", "route").agg(F.count(F.lit(1)).alias("sessions"))
        found = cut_lineage(sessions.where(F.col("sessions") >= least_sessions))
        common.append(found.select("domain", "route", F.lit(length).alias("steps"), "sessions"))
        if found.isEmpty():
            return reduce(DataFrame.union, common)
        at = longer.join(found.select("domain", "route"), ["domain", "route"], "left_semi")


def common_session_paths(spark: SparkSession, tables_dir: str, period: C.BillingPeriod = C.DEFAULT_PERIOD) -> DataFrame:
    """Routes through the sections of each registered domain that at least five sessions took."""
    t = Tables.of(spark, tables_dir)
    pattern = C.DEFAULT_DOMAIN_PATTERN
    section = F.regexp_extract("uri", f"(?d){pattern}([^/?]*)", re.compile(pattern).groups + 1)
    lines = ok_lines(t, period, *_CLIENT, "ts", section.alias("section"))
    return common_routes(session_steps(only_registered(lines, t.domain_registry)))
