"""Restartable and incremental jobs that take log files in order of arrival.

Files are grouped into batches by the day of their earliest recorded arrival
(files never recorded as arrived come last). A job works batch by batch and
records, per batch, the files it has committed, in a state folder under the
session's shared checkpoint folder. Every write is an overwrite of the batch's
own partition, and a batch counts as done only once its committed-file list is
written, so a job stopped at any point (or killed with its executors) resumes
by redoing at most the unfinished batch, never counting a file twice or missing
one. Copies of a redelivered file belong to the file's first batch and collapse
there by line position.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.operators.dimensions import country_map_last_wins, only_registered
from edgemeter.operators.parse import classified_lines
from edgemeter.plans.billing import (
    BillingPaths,
    events_of,
    lines_in_outcomes,
    outcomes_of,
    rejects_of,
    usage_summary_of,
)
from edgemeter.session import cut_lineage, fresh_dir
from edgemeter.sources import sinks
from edgemeter.sources.tables import Tables, distinct_positions, require_log_lines

# Batch keys are 'd' and the arrival day (d20260305), which partition discovery
# keeps as text; files with no recorded arrival get a key that sorts after them.
UNARRIVED = "~unarrived"


def file_batches(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """(file_name, first_arrived_at, batch) for every file that has lines."""
    arrivals = log_files.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrived_at"))
    files = log_lines.select("file_name").distinct()
    return files.join(arrivals, "file_name", "left").select(
        "file_name",
        "first_arrived_at",
        F.coalesce(
            F.concat(F.lit("d"), F.date_format("first_arrived_at", "yyyyMMdd")), F.lit(UNARRIVED)
        ).alias("batch"),
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _overwrite_partition(df: DataFrame, path: str, column: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


@dataclass(frozen=True)
class BatchState:
    """Folders of one incremental job's state."""

    root: str

    @property
    def plan(self) -> str:
        return f"{self.root}/file_batches"

    @property
    def lines(self) -> str:
        return f"{self.root}/lines_by_batch"

    @property
    def results(self) -> str:
        return f"{self.root}/batch_results"

    @property
    def committed(self) -> str:
        return f"{self.root}/committed_files"


def _planned_batches(
    spark: SparkSession,
    state: BatchState,
    log_lines: DataFrame,
    log_files: DataFrame,
    needed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """The file-to-batch plan, fixed at the first start and reused on every restart.

    What is needed of the lines is stored by batch before it, so each batch reads only
    its own, and whole lines are neither shuffled nor stored.
    """
    plan = _read_or_none(spark, state.plan)
    if plan is None:
        batches = file_batches(log_lines, log_files)
        by_batch = needed(log_lines).join(batches.select("file_name", "batch"), "file_name")
        by_batch.write.mode("overwrite").partitionBy("batch").parquet(state.lines)
        batches.write.mode("overwrite").parquet(state.plan)
        plan = spark.read.parquet(state.plan)
    return plan


def run_in_batches(
    spark: SparkSession,
    state: BatchState,
    log_lines: DataFrame,
    log_files: DataFrame,
    needed: Callable[[DataFrame], DataFrame],
    process: Callable[[DataFrame, str], None],
    max_batches: int | None = None,
) -> bool:
    """Process pending batches in order; returns True once every batch is committed.

    ``needed(log_lines)`` picks and parses what the job needs of each line, with
    ``file_name`` and ``line_no``. ``process(lines, batch)`` gets these rows and writes whatever the job keeps for one batch, as an
    overwrite of that batch's own output. The batch's files are committed after
    it returns. With ``max_batches`` the job stops after that many batches, as a
    stopped run would; calling again resumes after the last committed batch.
    """
    plan = _planned_batches(spark, state, log_lines, log_files, needed)
    batches = sorted(r["batch"] for r in plan.select("batch").distinct().collect())
    committed = _read_or_none(spark, state.committed)
    done_batches = set() if committed is None else {
        r["batch"] for r in committed.select("batch").distinct().collect()
    }
    done_now = 0
    for batch in batches:
        if batch in done_batches:
            continue
        if max_batches is not None and done_now >= max_batches:
            return False
        files = plan.filter(F.col("batch") == batch).select("file_name")
        lines = spark.read.parquet(state.lines).filter(F.col("batch") == batch).drop("batch")
        process(lines, batch)
        _overwrite_partition(files.withColumn("batch", F.lit(batch)), state.committed, "batch")
        done_now += 1
    return True


def _committed_results(spark: SparkSession, state: BatchState) -> DataFrame:
    committed = spark.read.parquet(state.committed).select("batch").distinct()
    return spark.read.parquet(state.results).join(committed, "batch", "left_semi").drop("batch")


# -- restartable billing run ---------------------------------------------------------


def resume_billing(
    spark: SparkSession,
    tables: Tables,
    period: C.BillingPeriod,
    state_dir: str,
    output_dir: str,
    max_batches: int | None = None,
) -> bool:
    """Advance a restartable billing run; True when it has finished and written.

    Per batch it keeps the same per-(status, domain, country) totals and rejected
    lines the one-shot run computes; once all batches are committed it sums them
    and writes summary, rejects and events, replacing any earlier partial output.
    """
    state = BatchState(state_dir)
    require_log_lines(tables.log_lines)

    def keep_outcomes(lines: DataFrame, batch: str) -> None:
        rows = outcomes_of(distinct_positions(lines)).withColumn("batch", F.lit(batch))
        _overwrite_partition(rows, state.results, "batch")

    finished = run_in_batches(
        spark,
        state,
        tables.log_lines,
        tables.log_files,
        lambda lines: lines_in_outcomes(lines, period),
        keep_outcomes,
        max_batches,
    )
    if not finished:
        return False
    parts = _committed_results(spark, state)
    outcomes = parts.groupBy(
        "line_status", "domain", "country_code", "file_name", "line_no", "raw_line"
    ).agg(F.sum("bytes").alias("bytes"), F.sum("lines").alias("lines"))
    summary = usage_summary_of(outcomes, tables.domain_registry, country_map_last_wins(tables.country_map))
    paths = BillingPaths.under(output_dir)
    summary.write.mode("overwrite").json(paths.summary)
    sinks.sink_rejects(rejects_of(outcomes), paths.rejects, mode="overwrite")
    written = sinks.read_usage_summary(spark, paths.summary)
    sinks.sink_billing_events(events_of(written, period), paths.events)
    return True


def billing_run_resume(
    spark: SparkSession,
    tables_dir: str,
    period: C.BillingPeriod = C.DEFAULT_PERIOD,
    batches_per_start: int = 2,
) -> DataFrame:
    """Run the period as a job that stops every ``batches_per_start`` batches and is
    restarted until done; returns the final events, read back."""
    tables = Tables.of(spark, tables_dir)
    state_dir = fresh_dir(spark, "billing-resume-state")
    output_dir = fresh_dir(spark, "billing-resume-output")
    while not resume_billing(spark, tables, period, state_dir, output_dir, batches_per_start):
        pass
    return sinks.read_billing_events(spark, BillingPaths.under(output_dir).events)


# -- incremental daily usage ---------------------------------------------------------


def dated_usage_lines(lines: DataFrame) -> DataFrame:
    """Domain, day and bytes of each usable line."""
    usable = classified_lines(lines, None, fields=()).filter(F.col("line_status") == C.OK)
    return usable.select("file_name", "line_no", "domain", F.to_date("ts").alias("day"), "bytes")


def daily_usage_of(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Bytes and requests per registered domain and day over ``dated_usage_lines``."""
    daily = distinct_positions(lines).groupBy("domain", "day").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")
    )
    return only_registered(daily, registry)


def merge_daily(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add a batch's (domain, day) usage to the existing day rows."""
    if current is None:
        return batch
    zero = F.lit(0).cast("bigint")
    joined = current.alias("c").join(batch.alias("b"), ["domain", "day"], "full")
    return joined.select(
        "domain",
        "day",
        (F.coalesce("c.bytes", zero) + F.coalesce("b.bytes", zero)).alias("bytes"),
        (F.coalesce("c.requests", zero) + F.coalesce("b.requests", zero)).alias("requests"),
    )


def merge_daily_usage(
    spark: SparkSession,
    tables: Tables,
    state_dir: str,
    max_batches: int | None = None,
) -> DataFrame | None:
    """Advance the incremental daily table; returns it once every batch is merged.

    A batch merges with the days it has usage for and writes only these, as new
    versions of whole days, then commits its files. The table is the last committed
    version of every day, so a batch redone after a stop merges into the same rows
    and nothing is added twice.
    """
    state = BatchState(state_dir)
    versions = f"{state_dir}/day_versions"

    def merge_batch(lines: DataFrame, batch: str) -> None:
        usage = cut_lineage(daily_usage_of(lines, tables.domain_registry))
        days = [r["day"] for r in usage.select("day").distinct().collect()]
        current = committed_days(spark, state, versions, days)
        merged = merge_daily(current, usage).hint("rebalance", F.col("day"))
        merged.write.mode("overwrite").partitionBy("day").parquet(f"{versions}/batch={batch}")

    if not run_in_batches(spark, state, tables.log_lines, tables.log_files, dated_usage_lines, merge_batch, max_batches):
        return None
    return committed_days(spark, state, versions)


def committed_days(
    spark: SparkSession, state: BatchState, versions: str, days: list[date] | None = None
) -> DataFrame | None:
    """The last committed version of every day, or only of ``days``; None before there is one.

    Batch and day are folders. The wanted ones, one per day, are named in the filter, so
    only these are read, and the table isn't shuffled to pick them.
    """
    committed = _read_or_none(spark, state.committed)
    stored = None if committed is None else _read_or_none(spark, versions)
    if stored is None:
        return None
    held = stored.select("batch", "day").distinct().join(committed.select("batch"), "batch", "left_semi")
    if days is not None:
        held = held.filter(F.col("day").isin(days))
    days_of: dict[str, list[date]] = {}
    for row in held.groupBy("day").agg(F.max("batch").alias("batch")).collect():
        days_of.setdefault(row["batch"], []).append(row["day"])
    wanted = [(F.col("batch") == batch) & F.col("day").isin(found) for batch, found in days_of.items()]
    return stored.filter(reduce(or_, wanted, F.lit(False))).drop("batch")


def daily_usage_incremental_merge(
    spark: SparkSession, tables_dir: str, batches_per_start: int = 2
) -> DataFrame:
    """Build the daily usage table batch by batch, restarting every few batches."""
    tables = Tables.of(spark, tables_dir)
    state_dir = fresh_dir(spark, "daily-usage-state")
    while True:
        table = merge_daily_usage(spark, tables, state_dir, batches_per_start)
        if table is not None:
            return table.select("domain", "day", "bytes", "requests")
