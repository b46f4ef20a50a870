"""Health of the delivered log files: arrival, lateness, redelivery and bad lines.

These reports guard the bill: they show which files arrived late or twice, and
which lines a billing run would reject or stop on. Per-file aggregates are small
(one row per file), so joins between them and the manifest stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.functions import file_window_start, pop_of, seconds_between
from edgemeter.operators import dimensions as D
from edgemeter.operators.parse import classified_lines, parse_lines
from edgemeter.sources.tables import Tables, distinct_positions

Period = C.BillingPeriod


def first_arrivals(log_files: DataFrame) -> DataFrame:
    """Per file: number of deliveries and earliest recorded arrival (null if none)."""
    return log_files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("arrived_at").alias("first_arrived_at")
    )


def file_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each file's newest valid line time to its first arrival.

    The newest line time is a maximum, which repeated rows cannot change, so the
    lines are not de-duplicated first.
    """
    t = Tables.of(spark, tables_dir)
    newest = (
        parse_lines(t.log_lines.select("file_name", "value"))
        .filter((F.col("value") != "") & ~F.col("value").startswith("#"))
        .groupBy("file_name")
        .agg(F.max("ts").alias("newest_line"))
    )
    arrivals = first_arrivals(t.log_files)
    return arrivals.join(newest, "file_name", "left").select(
        "file_name",
        "deliveries",
        "first_arrived_at",
        "newest_line",
        seconds_between(F.col("newest_line"), F.col("first_arrived_at")).alias("lag_seconds"),
    )


def late_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose time is before the start of the hour their file covers."""
    t = Tables.of(spark, tables_dir)
    parsed = parse_lines(t.log_lines).filter(
        (F.col("value") != "") & ~F.col("value").startswith("#")
    )
    late = parsed.filter(F.col("ts") < file_window_start(F.col("file_name")))
    once = distinct_positions(late.select("file_name", "line_no", "ts"))
    return once.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("late_lines"), F.min("ts").alias("oldest")
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, by the manifest or by repeated line positions."""
    t = Tables.of(spark, tables_dir)
    per_position = t.log_lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    per_file = per_position.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("_rows")
    )
    deliveries = t.log_files.groupBy("file_name").agg(F.count(F.lit(1)).alias("deliveries"))
    zero = F.lit(0).cast("bigint")
    joined = per_file.join(deliveries, "file_name", "full")
    result = joined.select(
        "file_name",
        F.coalesce("deliveries", zero).alias("deliveries"),
        F.coalesce("lines", zero).alias("lines"),
        (F.coalesce("_rows", zero) - F.coalesce("lines", zero)).alias("repeated_rows"),
    )
    return result.filter((F.col("deliveries") > 1) | (F.col("repeated_rows") > 0))


def header_only_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose every line is empty or a '#' header: delivered but without requests.

    Whether all lines are headers cannot change with repeated rows, so candidate
    files are found with a map-side-combined per-file aggregate over all lines;
    only the lines of those few files are then de-duplicated to count positions.
    """
    t = Tables.of(spark, tables_dir)
    header = (F.col("value") == "") | F.col("value").startswith("#")
    candidates = (
        t.log_lines.groupBy("file_name")
        .agg(F.bool_and(header).alias("_all"))
        .filter(F.col("_all"))
        .select("file_name")
    )
    lines = t.log_lines.select("file_name", "line_no").join(candidates, "file_name", "left_semi")
    return distinct_positions(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def files_with_fatal_lines(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Files holding lines that would stop a strict billing run, counted per reason."""
    t = Tables.of(spark, tables_dir)
    fatal = classified_lines(t.log_lines, period).filter(F.col("line_status").isin(*C.FATAL_STATUSES))
    once = distinct_positions(fatal.select("file_name", "line_no", "line_status"))
    return once.groupBy("file_name").agg(
        F.count_if(F.col("line_status") == C.BLANK_LINE).alias("blank_lines"),
        F.count_if(F.col("line_status") == C.BAD_TIMESTAMP).alias("bad_timestamp_lines"),
        F.count_if(F.col("line_status") == C.BAD_BYTES).alias("bad_bytes_lines"),
    )


def reject_reason_counts(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Lines of the logs per status for the period: the first health check of a run."""
    t = Tables.of(spark, tables_dir)
    once = distinct_positions(
        classified_lines(t.log_lines, period).select("file_name", "line_no", "line_status")
    )
    return once.groupBy("line_status").agg(F.count(F.lit(1)).alias("lines"))


def late_usage_adjustments(
    spark: SparkSession,
    tables_dir: str,
    period: Period = C.DEFAULT_PERIOD,
    close_after_hours: int = 24,
) -> DataFrame:
    """Usage a bill closed ``close_after_hours`` after the period end would miss.

    Late lines belong to files first delivered after the cut-off, or never
    recorded as delivered. Lines of the other files go before anything is parsed.
    """
    t = Tables.of(spark, tables_dir)
    cutoff = F.lit(period.end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    cutoff = F.timestamp_add("HOUR", F.lit(close_after_hours), cutoff)
    in_time = first_arrivals(t.log_files).filter(F.col("first_arrived_at") <= cutoff).select("file_name")
    outcomes = classified_lines(t.log_lines.join(in_time, "file_name", "left_anti"), period)
    status = F.col("line_status")
    ok = status == C.OK
    billable = outcomes.filter(status.isin(*C.BILLABLE_STATUSES)).select(
        "file_name",
        "line_no",
        F.when(ok, F.col("domain")).otherwise(F.lit(C.SENTINEL_DOMAIN)).alias("domain"),
        F.when(ok, F.col("country_code")).alias("country_code"),
        F.when(ok, F.col("bytes")).otherwise(F.lit(0).cast("bigint")).alias("bytes"),
    )
    per_code = distinct_positions(billable).groupBy("domain", "country_code").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")
    )
    per_region = (
        D.region_lookup(per_code, D.country_map_last_wins(t.country_map))
        .groupBy("domain", "region")
        .agg(F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests"))
    )
    return D.only_registered(per_region, t.domain_registry).select("domain", "region", "bytes", "requests")


def rejects_by_file_and_reason(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Rejected and fatal lines of the period per log file and reason, with the
    file's edge location: tells edge operations which files to fix or resend."""
    t = Tables.of(spark, tables_dir)
    rejected = classified_lines(t.log_lines, period).filter(F.col("line_status").isin(*C.REJECT_STATUSES))
    once = distinct_positions(rejected.select("file_name", "line_no", "line_status"))
    return once.groupBy("file_name", F.col("line_status").alias("reason")).agg(
        F.count(F.lit(1)).alias("lines")
    ).select("file_name", pop_of(F.col("file_name")).alias("pop"), "reason", "lines")


def edge_log_gaps(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Runs of whole hours of the period in which an edge node logged no request.

    Such a gap hints at lost logs and unbilled traffic. A node is the folder of its
    files; one that is only in the manifest, or has no line in the period, is silent
    throughout. Lines shrink to (node, hour) before the shuffle, so the window that
    looks for the next active hour sees at most one row per hour of the period.
    """
    t = Tables.of(spark, tables_dir)
    start = F.lit(period.start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hours = int((period.end - period.start).total_seconds() // 3600)
    node = F.substring_index("file_name", "/", 1).alias("node")
    hour = F.floor(seconds_between(start, F.col("ts")) / 3600)
    request = ~F.col("value").startswith("#") & hour.between(0, hours - 1)
    # Hour -1 stands for the period's start and gives every node a first row.
    active = parse_lines(t.log_lines).select(
        node, F.explode(F.array(F.lit(-1).cast("bigint"), F.when(request, hour))).alias("hour")
    )
    delivered = t.log_files.select(node, F.lit(-1).cast("bigint").alias("hour"))
    seen = active.filter(F.col("hour").isNotNull()).unionByName(delivered).distinct()
    following = F.lead("hour", 1, hours).over(Window.partitionBy("node").orderBy("hour"))
    return (
        seen.withColumn("gap_hours", following - F.col("hour") - 1)
        .filter(F.col("gap_hours") > 0)
        .select(
            "node",
            F.timestamp_add("HOUR", (F.col("hour") + 1).cast("int"), start).alias("gap_start"),
            "gap_hours",
        )
    )
