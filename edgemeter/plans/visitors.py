"""Long-term archives and summaries that keep visitors countable without keeping them."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.functions import period_bound
from edgemeter.operators.dimensions import only_registered
from edgemeter.plans.common import ok_lines
from edgemeter.session import fresh_dir
from edgemeter.sources.tables import Tables

#: Days with secrets of their own; also the number of rows that each task receives.
SECRET_DAYS = 1024
#: Binary logarithm of a sketch's registers; the standard error is about 0.8 %.
SKETCH_SIZE = 14


def _secret_slot(day: Column) -> Column:
    return F.pmod(F.datediff(day, F.lit("1970-01-01").cast("date")), F.lit(SECRET_DAYS))


def fresh_secrets(spark: SparkSession) -> DataFrame:
    """``slot, secret``: a random secret for each day; days 1,024 apart share one.

    They are rows and not constants, so no plan or event log shows them. Nothing
    stores them: without this DataFrame no client key can be made or checked again.
    """
    return spark.createDataFrame([(i, secrets.token_hex(32)) for i in range(SECRET_DAYS)], "slot int, secret string")


def anonymized_requests(t: Tables, day_secrets: DataFrame) -> DataFrame:
    """Every usable request without address, cookie, referer, agent and query string.

    ``client_key`` is a keyed digest of the address with the day's secret and the day
    itself: equal for equal addresses within a day, different from day to day.
    """
    day = F.to_date("ts")
    lines = ok_lines(
        t, None, "ts", "client_ip", "domain", "method", F.substring_index("uri", "?", 1).alias("uri_path"), "status", "bytes", "country_code"
    )
    keyed = lines.withColumn("slot", _secret_slot(day)).join(F.broadcast(day_secrets), "slot")
    key = F.sha2(F.concat_ws("|", "secret", day.cast("string"), F.sha2(F.concat("secret", "client_ip"), 256)), 256)
    return keyed.select(
        "file_name", "line_no", "ts", key.alias("client_key"), "domain", "method", "uri_path", "status", "bytes", "country_code"
    )


def anonymized_request_archive(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the archive, partitioned by day, to ``path`` (default: a fresh folder) and return it."""
    path = path or fresh_dir(spark, "request-archive")
    requests = anonymized_requests(Tables.of(spark, tables_dir), fresh_secrets(spark))
    requests.withColumn("day", F.to_date("ts")).hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.parquet(path).drop("day")


def daily_visitor_summaries(t: Tables) -> DataFrame:
    """``day, domain, requests, clients``: exact requests and a mergeable sketch of the addresses."""
    lines = ok_lines(t, None, "domain", F.to_date("ts").alias("day"), "client_ip")
    daily = lines.groupBy("day", "domain").agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("client_ip", F.lit(SKETCH_SIZE)).alias("clients")
    )
    return only_registered(daily, t.domain_registry).select("day", "domain", "requests", "clients")


def visitors_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Clients and requests per named range and domain, from stored summaries alone.

    ``ranges`` has ``period_name, first_day, last_day``, both days included; a client
    of several days counts once. Ranges that end before they start give nothing.
    """
    days = ranges.where("first_day <= last_day").select("period_name", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return (
        summaries.join(days, "day")
        .groupBy("period_name", "domain")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients"), F.sum("requests").alias("requests"))
    )


def visitors_by_day_range(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the daily summaries in ``path`` (default: a fresh folder), then answer the billing periods."""
    t = Tables.of(spark, tables_dir)
    path = path or fresh_dir(spark, "visitor-summaries")
    daily_visitor_summaries(t).write.parquet(path)
    ranges = t.billing_periods.select(
        "period_name",
        F.to_date(period_bound(F.col("start_text"))).alias("first_day"),
        F.to_date(period_bound(F.col("end_text"))).alias("last_day"),
    )
    return visitors_in_ranges(spark.read.parquet(path), ranges)
