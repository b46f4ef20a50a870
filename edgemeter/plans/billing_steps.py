"""Each step of the billing run as a plan of its own over a folder of tables.

These let a data team inspect any intermediate relation of a bill (the parsed
fields, the usage records, the idle domains, ...) for a period, computed exactly
as the run computes it. Every plan takes ``(spark, tables_dir)`` plus an optional
period and returns a lazy DataFrame; line-level plans remove redelivered copies
after projecting to their output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.operators import dimensions as D
from edgemeter.operators import events as E
from edgemeter.operators import parse as P
from edgemeter.operators import usage as U
from edgemeter.plans.billing import events_of, line_outcomes, usage_summary_of, usage_totals_of
from edgemeter.session import fresh_dir
from edgemeter.sources import sinks as K
from edgemeter.sources.tables import (
    Tables,
    dealt_by_position,
    distinct_positions,
    scan_access_logs as _scan_access_logs,
    scan_country_map as _scan_country_map,
    scan_domain_registry as _scan_domain_registry,
)

Period = C.BillingPeriod


# -- sources -------------------------------------------------------------------------


def scan_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered log line once per position; fails when there is none."""
    return _scan_access_logs(Tables.of(spark, tables_dir).log_lines)


def scan_domain_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry as given, duplicates included."""
    return _scan_domain_registry(Tables.of(spark, tables_dir).domain_registry)


def scan_country_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country map with positions; fails on a region outside the eight."""
    return _scan_country_map(Tables.of(spark, tables_dir).country_map)


# -- line-level steps ------------------------------------------------------------------


def _dealt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log lines with all copies of a position in one task; a bucketed table has them so."""
    t = Tables.of(spark, tables_dir)
    return t.log_lines if t.log_table is not None else dealt_by_position(t.log_lines)


def drop_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines without '#' headers, wherever the headers sit."""
    return distinct_positions(P.drop_comment_lines(_dealt_lines(spark, tables_dir)))


def parse_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field count and fields f1..f12 of each non-header line."""
    return distinct_positions(P.parse_log_fields(_dealt_lines(spark, tables_dir)))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-less time of each request line, null when invalid."""
    return distinct_positions(P.parse_event_time(Tables.of(spark, tables_dir).log_lines))


def filter_billing_period(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Lines whose valid time lies within the period, bounds included."""
    return distinct_positions(P.filter_billing_period(_dealt_lines(spark, tables_dir), period))


def extract_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer domain named by each request URI."""
    return distinct_positions(P.extract_domain(Tables.of(spark, tables_dir).log_lines))


def parse_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte count of each line with at least seven fields."""
    return distinct_positions(P.parse_bytes(Tables.of(spark, tables_dir).log_lines))


def classify_log_lines(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Status of every log line for the period."""
    return distinct_positions(P.classify_log_lines(Tables.of(spark, tables_dir).log_lines, period))


def ingest_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request table of every request line, in any period."""
    return distinct_positions(P.ingest_access_logs(_dealt_lines(spark, tables_dir)))


def ingest_request_table(lines: DataFrame, path: str) -> None:
    """Parse raw log lines once into the typed request table at ``path``.

    One row per line position, partitioned by event date. Reports read it
    through ``Tables(spark, root, requests=path)`` instead of parsing the raw
    lines again, with the period's dates pruning partitions at the scan.
    """
    write_request_table(distinct_positions(P.ingest_access_logs(lines)), path)


def write_request_table(requests: DataFrame, path: str) -> None:
    """Store the typed request table as Parquet partitioned by event date.

    Lines whose time did not parse go to the ``event_date=__HIVE_DEFAULT_PARTITION__``
    partition, so no line is lost. Dates are brought together first, and busy ones split,
    so that a date gets a few large files instead of one from every task.
    """
    dated = requests.withColumn("event_date", F.to_date("ts")).hint("rebalance", F.col("event_date"))
    dated.write.mode("overwrite").partitionBy("event_date").parquet(path)


def ingest_access_logs_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the logs into a date-partitioned request table and read it back.

    Next to the table (``<path>_quality``) it stores how many request lines had
    an unparseable time, byte count or domain, counted on the written table.
    """
    typed = ingest_access_logs(spark, tables_dir)
    path = fresh_dir(spark, "requests")
    write_request_table(typed, path)
    written = spark.read.parquet(path).select(*typed.columns)
    unparseable_counts(written).write.parquet(f"{path}_quality")
    return written


def unparseable_counts(requests: DataFrame) -> DataFrame:
    """Counts of request lines in all and with a time, bytes or domain that did not parse."""
    return requests.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("ts").isNull()).alias("bad_time"),
        F.count_if(F.col("bytes").isNull()).alias("bad_bytes"),
        F.count_if(F.col("domain").isNull()).alias("no_domain"),
    )


def _classified(spark: SparkSession, tables_dir: str, period: Period) -> DataFrame:
    return P.classified_lines(Tables.of(spark, tables_dir).log_lines, period)


def _country_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.country_map_last_wins(Tables.of(spark, tables_dir).country_map)


def usage_records(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """(domain, region, bytes) for each billable in-period line."""
    projected = distinct_positions(
        P.billable_projection(_classified(spark, tables_dir, period))
    )
    return D.region_lookup(projected, _country_regions(spark, tables_dir)).select(
        "file_name", "line_no", "domain", "region", "bytes"
    )


def rejected_records(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Quarantine table of the period: lines not billed, with reason and raw text."""
    return distinct_positions(P.rejected_records(_classified(spark, tables_dir, period)))


def region_lookup(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Billing region of every in-period line with twelve fields and a valid time."""
    start, end = P.period_bounds(period)
    parsed = P.parse_lines(Tables.of(spark, tables_dir).log_lines)
    in_period = parsed.filter(
        ~F.col("value").startswith("#")
        & (F.col("n_fields") >= C.LOG_FIELD_COUNT)
        & F.col("ts").isNotNull()
        & F.col("ts").between(start, end)
    )
    once = distinct_positions(in_period.select("file_name", "line_no", "country_code"))
    return D.region_lookup(once, _country_regions(spark, tables_dir)).select(
        "file_name", "line_no", "country_code", "region"
    )


# -- dimensions ----------------------------------------------------------------------


def project_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry fields in their billing roles."""
    return D.project_registry(Tables.of(spark, tables_dir).domain_registry)


def country_map_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One region per country code, the latest line winning."""
    return D.country_map_last_wins(Tables.of(spark, tables_dir).country_map)


# -- usage ---------------------------------------------------------------------------


def _outcomes(spark: SparkSession, tables_dir: str, period: Period) -> DataFrame:
    return line_outcomes(Tables.of(spark, tables_dir).log_lines, period)


def _totals(spark: SparkSession, tables_dir: str, period: Period) -> DataFrame:
    return usage_totals_of(_outcomes(spark, tables_dir, period), _country_regions(spark, tables_dir))


def bandwidth_by_region(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Billed bytes per (domain, region), registered or not."""
    return _totals(spark, tables_dir, period).select("domain", "region", "bytes")


def requests_by_region(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Billed requests per (domain, region), registered or not."""
    return _totals(spark, tables_dir, period).select("domain", "region", "requests")


def dense_usage_by_domain(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Eight-region bytes and requests per active domain."""
    return U.dense_usage_by_domain(_totals(spark, tables_dir, period))


def idle_domains(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Registry rows whose domain had no usage record in the period."""
    registry = D.project_registry(Tables.of(spark, tables_dir).domain_registry)
    return U.idle_domains(registry, _totals(spark, tables_dir, period))


def attach_domain_details(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Per-region totals of each registry row with traffic."""
    registry = D.project_registry(Tables.of(spark, tables_dir).domain_registry)
    return U.attach_domain_details(_totals(spark, tables_dir, period), registry)


def zero_usage_rows(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Idle registry rows with all-zero eight-region maps."""
    return U.zero_usage_rows(idle_domains(spark, tables_dir, period))


def all_domain_usage(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """The usage summary: one row per registry row."""
    t = Tables.of(spark, tables_dir)
    return usage_summary_of(
        _outcomes(spark, tables_dir, period), t.domain_registry, _country_regions(spark, tables_dir)
    )


# -- events --------------------------------------------------------------------------


def bandwidth_events(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """One bandwidth event per registry row and region."""
    return E.bandwidth_events(all_domain_usage(spark, tables_dir, period))


def request_count_events(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """One request-count event per registry row and region."""
    return E.request_count_events(all_domain_usage(spark, tables_dir, period))


def event_envelope(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Both metrics' events stamped with offer model and period texts."""
    return E.event_envelope(E.usage_events(all_domain_usage(spark, tables_dir, period)), period)


def event_ids(spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD) -> DataFrame:
    """Stamped events with two fresh identifiers each, materialised once.

    Identifiers are random, so the events are written and read back: every later
    action sees the same values.
    """
    events = events_of(all_domain_usage(spark, tables_dir, period), period)
    path = fresh_dir(spark, "event-ids")
    events.write.parquet(path)
    return spark.read.parquet(path)


# -- sinks ---------------------------------------------------------------------------


def sink_usage_summary(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Write the summary as JSON lines to a fresh path and read it back."""
    path = fresh_dir(spark, "usage-summary")
    K.sink_usage_summary(all_domain_usage(spark, tables_dir, period), path)
    return K.read_usage_summary(spark, path)


def sink_billing_events(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Write the billing events as 11-field TSV and read them back."""
    path = fresh_dir(spark, "billing-events")
    K.sink_billing_events(events_of(all_domain_usage(spark, tables_dir, period), period), path)
    return K.read_billing_events(spark, path)
