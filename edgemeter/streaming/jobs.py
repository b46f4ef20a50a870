"""The streaming jobs: running usage totals, hourly usage with an arrival cut-off,
and a monitor of rejected lines per edge location.

Each job is a ``DeliveryStream`` with a per-micro-batch aggregation and a final
reduction over the stored partials; the reduction can run at any time while
the stream is live and gives the totals so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.functions import hour_start, pop_of
from edgemeter.operators.dimensions import country_map_last_wins, only_registered, region_lookup
from edgemeter.operators.parse import classified_lines
from edgemeter.sources.tables import distinct_positions
from edgemeter.streaming.deliveries import DeliveryStream

# A line counts for its hour only if its file arrived within this many hours
# after the hour started (the hour itself plus two hours of grace).
ARRIVAL_GRACE_HOURS = 3


# -- running usage totals -----------------------------------------------------------


def usage_totals_stream(
    state_dir: str,
    country_map: DataFrame,
    period: C.BillingPeriod = C.DEFAULT_PERIOD,
) -> DeliveryStream:
    """Per micro-batch: billed bytes and requests per (domain, region); fatal lines skipped."""
    country_regions = country_map_last_wins(country_map)

    def per_batch(lines: DataFrame) -> DataFrame:
        classified = classified_lines(lines, period, fields=("country_code",))
        status = F.col("line_status")
        ok = status == C.OK
        billable = classified.filter(status.isin(*C.BILLABLE_STATUSES)).select(
            "file_name",
            "line_no",
            F.when(ok, F.col("domain")).otherwise(F.lit(C.SENTINEL_DOMAIN)).alias("domain"),
            F.when(ok, F.col("country_code")).alias("country_code"),
            F.when(ok, F.col("bytes")).otherwise(F.lit(0).cast("bigint")).alias("bytes"),
        )
        per_code = distinct_positions(billable).groupBy("domain", "country_code").agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")
        )
        return (
            region_lookup(per_code, country_regions)
            .groupBy("domain", "region")
            .agg(F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests"))
        )

    return DeliveryStream(state_dir, per_batch)


def usage_totals_so_far(
    spark: SparkSession, stream: DeliveryStream, registry: DataFrame
) -> DataFrame:
    """Totals per registered domain and region over every committed micro-batch."""
    partials = stream.partial_rows(spark)
    if partials is None:
        return spark.createDataFrame([], "domain string, region string, bytes bigint, requests bigint")
    totals = partials.groupBy("domain", "region").agg(
        F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests")
    )
    return only_registered(totals, registry).select("domain", "region", "bytes", "requests")


# -- hourly usage with an arrival cut-off ---------------------------------------------


def hourly_usage_cutoff_stream(state_dir: str, grace_hours: int = ARRIVAL_GRACE_HOURS) -> DeliveryStream:
    """Per micro-batch: hourly bytes and requests per domain of lines that arrived in time.

    A line counts only if the first delivery that held it came at most ``grace_hours``
    after the start of the line's hour; a delivery with no recorded time is late.
    """

    def per_batch(lines: DataFrame) -> DataFrame:
        usable = classified_lines(lines, None, fields=()).filter(F.col("line_status") == C.OK)
        hour = hour_start(F.col("ts"))
        in_time = usable.filter(
            F.col("delivered_at").isNotNull()
            & (F.col("delivered_at") <= F.timestamp_add("HOUR", F.lit(grace_hours), hour))
        )
        once = distinct_positions(
            in_time.select("file_name", "line_no", "domain", hour.alias("hour_start"), "bytes")
        )
        return once.groupBy("domain", "hour_start").agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")
        )

    return DeliveryStream(state_dir, per_batch)


def hourly_usage_so_far(spark: SparkSession, stream: DeliveryStream) -> DataFrame:
    partials = stream.partial_rows(spark)
    if partials is None:
        return spark.createDataFrame(
            [], "domain string, hour_start timestamp_ntz, bytes bigint, requests bigint"
        )
    return partials.groupBy("domain", "hour_start").agg(
        F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests")
    )


# -- rejected-line monitor -----------------------------------------------------------


def reject_monitor_stream(state_dir: str, period: C.BillingPeriod = C.DEFAULT_PERIOD) -> DeliveryStream:
    """Per micro-batch: rejected and fatal lines per edge location and reason."""

    def per_batch(lines: DataFrame) -> DataFrame:
        rejected = classified_lines(lines, period, fields=()).filter(
            F.col("line_status").isin(*C.REJECT_STATUSES)
        )
        once = distinct_positions(rejected.select("file_name", "line_no", "line_status"))
        return once.groupBy(pop_of(F.col("file_name")).alias("pop"), "line_status").agg(
            F.count(F.lit(1)).alias("lines")
        )

    return DeliveryStream(state_dir, per_batch)


def rejects_so_far(spark: SparkSession, stream: DeliveryStream) -> DataFrame:
    partials = stream.partial_rows(spark)
    if partials is None:
        return spark.createDataFrame([], "pop string, line_status string, lines bigint")
    return partials.groupBy("pop", "line_status").agg(F.sum("lines").alias("lines"))
