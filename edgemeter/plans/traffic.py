"""Traffic over time: daily, hourly and five-minute usage, sessions and anomalies.

Usable lines are those the billing classifier marks ``ok`` with no period limit,
so late lines land in their own hour or day. Per-domain windows always run over
pre-aggregated time buckets (at most one row per domain and hour, day or five
minutes), so their partitions are bounded by the time span, never by traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.functions import hour_start, is_status_class, period_bound, pop_of, seconds_between, week_start
from edgemeter.operators import dimensions as D
from edgemeter.operators.parse import period_bounds
from edgemeter.operators.sessions import CLIENT, SESSION_GAP_SECONDS, client_slices, stitched_sessions
from edgemeter.plans.common import ok_lines, ok_lines_any_copy
from edgemeter.sources.tables import Tables

Period = C.BillingPeriod

# Width of a burstable-billing sample interval.
FIVE_MINUTES = 300


def _ntz(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _registered_daily(t: Tables) -> DataFrame:
    lines = ok_lines(t, None, "domain", F.to_date("ts").alias("day"), "bytes")
    daily = lines.groupBy("domain", "day").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")
    )
    return D.only_registered(daily, t.domain_registry)


def daily_domain_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and requests per registered domain and calendar day, all usable traffic."""
    return _registered_daily(Tables.of(spark, tables_dir)).select("domain", "day", "bytes", "requests")


def hourly_region_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and requests per billing region and hour, registered or not.

    Lines are totalled per (country, hour) before the region lookup.
    """
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(t, None, "country_code", hour_start(F.col("ts")).alias("hour_start"), "bytes")
    per_code = lines.groupBy("country_code", "hour_start").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")
    )
    with_region = D.region_lookup(per_code, D.country_map_last_wins(t.country_map))
    return with_region.groupBy("region", "hour_start").agg(
        F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests")
    )


def pop_hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and requests per edge location (from the file path) and hour."""
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(
        t, None, pop_of(F.col("file_name")).alias("pop"), hour_start(F.col("ts")).alias("hour_start"), "bytes"
    )
    return lines.groupBy("pop", "hour_start").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")
    )


def _five_minute_buckets(t: Tables, period: Period) -> DataFrame:
    start, _ = period_bounds(period)
    lines = ok_lines(t, period, "domain", "ts", "bytes")
    bucket = F.floor(seconds_between(start, F.col("ts")) / FIVE_MINUTES).cast("bigint")
    per_bucket = lines.groupBy("domain", bucket.alias("bucket")).agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")
    )
    return D.only_registered(per_bucket, t.domain_registry)


def burstable_95th_percentile(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """95th-percentile five-minute bytes per registered domain, as burstable billing uses.

    The period has N five-minute buckets; sorting the N bucket sums descending
    (empty buckets are 0), the value at position floor(0.05 N) + 1 is billed.
    Each domain holds at most N bucket sums, a bound set by the period length.
    """
    t = Tables.of(spark, tables_dir)
    span = int((period.end - period.start).total_seconds())
    n_buckets = span // FIVE_MINUTES + 1 if span >= 0 else 0
    position = n_buckets // 20 + 1
    per_bucket = _five_minute_buckets(t, period)
    sums = per_bucket.groupBy("domain").agg(F.collect_list("bytes").alias("_sums"))
    padded = F.concat(
        F.col("_sums"),
        F.array_repeat(F.lit(0).cast("bigint"), F.lit(n_buckets) - F.size("_sums")),
    )
    p95 = F.try_element_at(F.sort_array(padded, asc=False), F.lit(position))
    domains = D.registered_domains(t.domain_registry)
    return domains.join(sums.select("domain", p95.alias("p95_bytes")), "domain", "left").select(
        "domain",
        F.coalesce("p95_bytes", F.lit(0).cast("bigint")).alias("p95_bytes"),
        (F.coalesce("p95_bytes", F.lit(0).cast("bigint")) * 8 / FIVE_MINUTES).alias("bits_per_second"),
    )


def peak_five_minute_bandwidth(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Busiest five-minute interval by bytes of each registered domain with traffic.

    Ties go to the earliest interval: the maximum of (bytes, -bucket) picks it in a
    single hash aggregation.
    """
    t = Tables.of(spark, tables_dir)
    start, _ = period_bounds(period)
    per_bucket = _five_minute_buckets(t, period)
    best = per_bucket.groupBy("domain").agg(
        F.max(F.struct("bytes", (-F.col("bucket")).alias("neg_bucket"), "requests")).alias("_b")
    )
    return best.select(
        "domain",
        F.timestamp_add("SECOND", -F.col("_b.neg_bucket") * FIVE_MINUTES, start).alias("bucket_start"),
        F.col("_b.bytes").alias("peak_bytes"),
        F.col("_b.requests").alias("requests"),
    )


def rolling_7day_domain_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day bytes per registered domain on each day it had traffic."""
    daily = _registered_daily(Tables.of(spark, tables_dir))
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("domain").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "domain",
        "day",
        F.sum("bytes").over(w).alias("bytes_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_active"),
    )


def hourly_traffic_anomalies(
    spark: SparkSession,
    tables_dir: str,
    first_hour: str = "2026-03-02 00:00:00",
    last_hour: str = "2026-03-31 23:00:00",
    baseline_hours: int = 24,
    sigmas: float = 3.0,
    min_requests: int = 10,
) -> DataFrame:
    """Hours where a registered domain's requests jump above its previous day.

    The baseline is the mean and population standard deviation of the preceding
    ``baseline_hours`` hourly counts, silent hours counting as 0. Both come from
    running sums of the count and its square over a range window, so silent
    hours need no rows; variance is formed from exact integer sums.
    """
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(t, None, "domain", hour_start(F.col("ts")).alias("hour_start"))
    hourly = D.only_registered(
        lines.groupBy("domain", "hour_start").agg(F.count(F.lit(1)).alias("requests")),
        t.domain_registry,
    )
    hour_no = F.floor(seconds_between(_ntz("1970-01-01 00:00:00"), F.col("hour_start")) / 3600)
    w = Window.partitionBy("domain").orderBy(hour_no).rangeBetween(-baseline_hours, -1)
    n = float(baseline_hours)
    with_base = hourly.select(
        "domain",
        "hour_start",
        "requests",
        F.coalesce(F.sum("requests").over(w), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(F.col("requests") * F.col("requests")).over(w), F.lit(0)).alias("_q"),
    )
    mean = F.col("_s") / n
    var = (F.col("_q") * baseline_hours - F.col("_s") * F.col("_s")) / (n * n)
    scored = with_base.select(
        "domain",
        "hour_start",
        "requests",
        mean.alias("baseline_mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("baseline_std"),
    )
    return scored.filter(
        F.col("hour_start").between(_ntz(first_hour), _ntz(last_hour))
        & (F.col("requests") >= min_requests)
        & (F.col("requests") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
    )


def weekly_account_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change in bytes per account (weeks start on Monday)."""
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(t, None, "domain", week_start(F.col("ts")).alias("week_start"), "bytes")
    weekly = lines.groupBy("domain", "week_start").agg(F.sum("bytes").alias("bytes"))
    accounts = t.domain_registry.select("account_id", "domain").distinct()
    per_account = (
        weekly.join(accounts, "domain", "inner")
        .groupBy("account_id", "week_start")
        .agg(F.sum("bytes").alias("bytes"))
    )
    previous = per_account.select(
        "account_id",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("bytes").alias("prev_bytes"),
    )
    zero = F.lit(0).cast("bigint")
    joined = per_account.filter(F.col("bytes") > 0).join(previous, ["account_id", "week_start"], "left")
    prev = F.coalesce("prev_bytes", zero)
    return joined.select(
        "account_id",
        "week_start",
        "bytes",
        prev.alias("prev_bytes"),
        F.when(prev != 0, F.col("bytes") / prev - 1).alias("growth"),
    )


def first_seen_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last traffic time and active days of each registered domain.

    Minimum, maximum and distinct days cannot change with repeated rows, so this
    report skips the de-duplicating shuffle.
    """
    t = Tables.of(spark, tables_dir)
    lines = ok_lines_any_copy(t, None, "domain", "ts")
    per_domain = lines.groupBy("domain").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_distinct(F.to_date("ts")).cast("int").alias("active_days"),
    )
    return D.only_registered(per_domain, t.domain_registry)


def daily_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server-error (5xx) rate per registered domain and day."""
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(t, None, "domain", F.to_date("ts").alias("day"), "status")
    daily = lines.groupBy("domain", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_status_class(F.col("status"), "5")).alias("errors"),
    )
    return D.only_registered(daily, t.domain_registry).select(
        "domain", "day", "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_rate")
    )


# -- client sessions -------------------------------------------------------------------

def client_sessions(
    spark: SparkSession,
    tables_dir: str,
    period: Period = C.DEFAULT_PERIOD,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Sessions of each client (address plus user agent) on each registered domain."""
    t = Tables.of(spark, tables_dir)
    return D.only_registered(all_client_sessions(t, period, gap_seconds), t.domain_registry).select(
        "domain", "client_ip", "user_agent", "session_start", "session_end", "requests", "bytes"
    )


def all_client_sessions(t: Tables, period: Period, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each client on every domain, registered or not."""
    lines = ok_lines(t, period, *CLIENT, "ts", "bytes")
    return stitched_sessions(client_slices(lines, gap_seconds), gap_seconds)


def session_stats_by_domain(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Number of sessions, mean requests and mean duration per registered domain."""
    t = Tables.of(spark, tables_dir)
    per_domain = all_client_sessions(t, period).groupBy("domain").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("requests").alias("avg_requests"),
        F.avg(seconds_between(F.col("session_start"), F.col("session_end"))).alias("avg_duration_s"),
    )
    return D.only_registered(per_domain, t.domain_registry)


# -- boundaries between billing periods ----------------------------------------------


def boundary_second_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage on seconds where one billing period ends and another starts.

    Inclusive bounds bill such a second in both periods.
    """
    t = Tables.of(spark, tables_dir)
    periods = t.billing_periods.select(
        "period_name",
        period_bound(F.col("start_text")).alias("start"),
        period_bound(F.col("end_text")).alias("end"),
    )
    ends = periods.select("period_name", F.col("end").alias("boundary"))
    starts = periods.select(F.col("period_name").alias("other"), F.col("start").alias("boundary"))
    shared = (
        ends.join(starts, "boundary")
        .filter(F.col("period_name") != F.col("other"))
        .select("boundary")
        .distinct()
    )
    ending = periods.groupBy(F.col("end").alias("boundary")).agg(F.count(F.lit(1)).alias("periods_ending"))
    starting = periods.groupBy(F.col("start").alias("boundary")).agg(
        F.count(F.lit(1)).alias("periods_starting")
    )
    bounds = shared.join(ending, "boundary", "left").join(starting, "boundary", "left")
    lines = ok_lines(t, None, F.col("ts").alias("boundary"), "bytes")
    at_bounds = (
        lines.join(bounds.select("boundary"), "boundary", "left_semi")
        .groupBy("boundary")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"))
    )
    zero = F.lit(0).cast("bigint")
    return bounds.join(at_bounds, "boundary", "left").select(
        "boundary",
        "periods_ending",
        "periods_starting",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("bytes", zero).alias("bytes"),
    )

