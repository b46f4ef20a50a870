"""Bills made from a table of raw files, and their corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.operators.dimensions import country_map_last_wins
from edgemeter.operators.events import event_envelope, event_ids, usage_events
from edgemeter.plans.billing import BillingPaths, line_outcomes, run_billing, usage_summary_of
from edgemeter.session import cut_lineage, fresh_dir
from edgemeter.sources.raw_files import country_map_of, domain_registry_of, latest_writes, log_lines_of
from edgemeter.sources.sinks import read_billing_events, sink_billing_events
from edgemeter.sources.tables import read_table, validate_regions

#: A bill is closed a day after its period ends.
FIRST_BILL_CLOSED = "2026-03-23 00:00:00"

_BILLED_FOR = ["metric", "project_id", "domain", "ssl_type", "region"]


def run_billing_of_raw_files(
    raw_files: DataFrame,
    period: C.BillingPeriod,
    paths: BillingPaths,
    on_error: str = "fail",
    domain_pattern: str = C.DEFAULT_DOMAIN_PATTERN,
) -> dict[str, int]:
    """Bill a period from the latest write of every file; see ``run_billing``."""
    files = latest_writes(raw_files)
    return run_billing(
        log_lines_of(files), domain_registry_of(files), country_map_of(files), period, paths, on_error, domain_pattern
    )


def billing_run_raw_files(spark: SparkSession, tables_dir: str, period: C.BillingPeriod = C.DEFAULT_PERIOD) -> DataFrame:
    """Bill the period from ``raw_files`` in quarantine mode and return the written events."""
    paths = BillingPaths.under(fresh_dir(spark, "billing-raw"))
    run_billing_of_raw_files(read_table(spark, tables_dir, "raw_files"), period, paths, on_error="quarantine")
    return read_billing_events(spark, paths.events)


def _billed(outcomes: DataFrame, files: DataFrame) -> DataFrame:
    """Quantities of a bill per metric, project, domain, SSL type and region."""
    country_map = country_map_of(files)
    validate_regions(country_map)
    summary = usage_summary_of(outcomes, domain_registry_of(files), country_map_last_wins(country_map))
    return usage_events(summary).groupBy(*_BILLED_FOR).agg(F.sum("quantity").alias("quantity"))


def bill_corrections(raw_files: DataFrame, closed_at: str, period: C.BillingPeriod) -> DataFrame:
    """What a bill made at ``closed_at`` lacks against one made of the latest files.

    One row per metric, project, domain, SSL type and region whose quantity changed,
    with ``billed``, ``corrected`` and their ``difference``. Without registry files a
    bill is empty; without a country map all traffic bills to region None.

    Log files that both bills use are unpacked and parsed once: both bills are put
    together from the totals of three sets of files (dropped since, kept, new).
    """
    first, new = latest_writes(raw_files, closed_at), latest_writes(raw_files)
    write = ["path", "written_at"]
    sets = {
        "dropped": first.join(new.select(write), write, "left_anti"),
        "kept": first.join(new.select(write), write, "left_semi"),
        "added": new.join(first.select(write), write, "left_anti"),
    }
    totals = [
        line_outcomes(log_lines_of(files), period)
        .where(F.col("line_status").isin(*C.BILLABLE_STATUSES))
        .groupBy("line_status", "domain", "country_code")
        .agg(F.sum("bytes").alias("bytes"), F.sum("lines").alias("lines"))
        .withColumn("files", F.lit(name))
        for name, files in sets.items()
    ]
    outcomes = cut_lineage(reduce(DataFrame.union, totals))
    before = _billed(outcomes.where("files != 'added'"), first).withColumnRenamed("quantity", "billed")
    after = _billed(outcomes.where("files != 'dropped'"), new).withColumnRenamed("quantity", "corrected")
    both = before.unionByName(after, allowMissingColumns=True).groupBy(*_BILLED_FOR)
    sums = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("billed", "corrected")])
    return sums.where("billed != corrected").withColumn("difference", F.col("corrected") - F.col("billed"))


def correction_events(corrections: DataFrame, period: C.BillingPeriod) -> DataFrame:
    """The differences as billing events; a credit has a negative quantity."""
    return event_ids(event_envelope(corrections.withColumn("quantity", F.col("difference")), period))


def billing_corrections(
    spark: SparkSession, tables_dir: str, closed_at: str = FIRST_BILL_CLOSED, period: C.BillingPeriod = C.DEFAULT_PERIOD
) -> DataFrame:
    """Corrections of the period's bill; also written as events to a fresh folder."""
    corrections = cut_lineage(bill_corrections(read_table(spark, tables_dir, "raw_files"), closed_at, period))
    sink_billing_events(correction_events(corrections, period), fresh_dir(spark, "billing-corrections"))
    return corrections
