"""Plans that give each request to the account behind its domain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.operators.dimensions import country_map_last_wins, region_lookup
from edgemeter.operators.parse import billable_projection, classified_lines
from edgemeter.plans.common import ok_lines
from edgemeter.session import fresh_dir
from edgemeter.sources.sinks import sink_text_by_group
from edgemeter.sources.tables import Tables, distinct_positions


def snapshot_of_each_day(snapshots: DataFrame, period: C.BillingPeriod) -> DataFrame:
    """``day, snapshot_date``: the registry that applies on each day of the period.

    That is the newest snapshot of the day or before, else the oldest of all.
    """
    order = Window.orderBy("snapshot_date")  # one row per snapshot, not per registry entry
    start, end = F.lit(period.start.date()), F.lit(period.end.date())
    first = F.when(F.lag("snapshot_date").over(order).isNull(), start).otherwise(F.greatest("snapshot_date", start))
    last = F.least(F.coalesce(F.date_sub(F.lead("snapshot_date").over(order), 1), end), end)
    spans = snapshots.select("snapshot_date").distinct().select("snapshot_date", first.alias("first"), last.alias("last"))
    return spans.where("first <= last").select(F.explode(F.sequence("first", "last")).alias("day"), "snapshot_date")


def usage_by_account_of_the_day(
    lines: DataFrame, snapshots: DataFrame, country_map: DataFrame, period: C.BillingPeriod
) -> DataFrame:
    """Bytes and requests per domain, account, project and region, each day by its own registry.

    Lines are summed per domain, country and day before any join, so a busy domain
    meets the registry as a few rows. A domain on several rows of a snapshot bills
    each of them in full.
    """
    classified = classified_lines(lines, period)
    billable = billable_projection(classified.withColumn("file_name", F.struct("file_name", F.to_date("ts").alias("day"))))
    daily = (
        distinct_positions(billable)
        .groupBy(F.col("file_name.day").alias("day"), "domain", "country_code")
        .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests"))
    )
    dated = region_lookup(daily, country_map_last_wins(country_map)).join(snapshot_of_each_day(snapshots, period), "day")
    sums = [F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests")]
    per_snapshot = dated.groupBy("snapshot_date", "domain", "region").agg(*sums)
    owners = snapshots.select("snapshot_date", "domain", "account_id", "project_id")
    return per_snapshot.join(owners, ["snapshot_date", "domain"]).groupBy("domain", "account_id", "project_id", "region").agg(*sums)


def billing_across_registry_changes(
    spark: SparkSession, tables_dir: str, period: C.BillingPeriod = C.DEFAULT_PERIOD
) -> DataFrame:
    """The period's usage, billed to whoever held each domain on the day of the request."""
    t = Tables.of(spark, tables_dir)
    return usage_by_account_of_the_day(t.log_lines, t.registry_snapshots, t.country_map, period)


def customer_lines(t: Tables) -> DataFrame:
    """Every usable line once for each account that has registered its domain."""
    lines = ok_lines(t, None, "domain", F.to_date("ts").alias("day"), "value")
    accounts = t.domain_registry.select("domain", "account_id").distinct()
    return lines.join(accounts, "domain").select("account_id", "day", "domain", "file_name", "line_no", "value")


def customer_log_delivery(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Deliver the logs to ``path`` (default: a fresh folder) and return the delivered lines.

    The lines are stored beside the files first, so that the files hold exactly what
    is returned, even if a task is repeated.
    """
    path = path or fresh_dir(spark, "customer-logs")
    customer_lines(Tables.of(spark, tables_dir)).write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    # Spark's full address of the folder, however ``path`` names it.
    address = index.inputFiles()[0].rsplit("/index/", 1)[0]
    sink_text_by_group(index, f"{address}/files", "account_id", "day")
    return index
