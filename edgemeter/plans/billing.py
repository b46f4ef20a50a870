"""The billing run: logs, registry and country map in; summary, rejects and events out.

Plan (one scan of the logs):

1. Parse and classify every line for the period with expressions that cannot
   throw; drop comment and out-of-period lines right after the scan.
2. Project each remaining line to (status, domain, country, bytes) plus, for lines
   that are not billed, their position and raw text, and remove redelivered copies.
3. Aggregate by (status, domain, country, reject position). Billed lines collapse
   to a few rows per (domain, country); every rejected line stays its own row.
   This aggregate is persisted: it is small and feeds every later step.
4. Count fatal lines by reason **before writing anything**. In strict mode any
   fatal line aborts the run.
5. Look up regions of the per-country totals, reshape to eight
   regions per domain, left-join from the registry with zero fill, expand to 16
   events per registry row, stamp the envelope and identifiers, and write.

Outputs are written summary first (it refuses to overwrite), then rejects, then
events, so a run that cannot write its summary writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.operators.dimensions import country_map_last_wins, project_registry, region_lookup
from edgemeter.operators.events import event_envelope, event_ids, usage_events
from edgemeter.operators.parse import classified_lines
from edgemeter.operators.usage import all_domain_usage, dense_usage_by_domain
from edgemeter.session import cut_lineage, fresh_dir
from edgemeter.sources.sinks import (
    read_billing_events,
    read_usage_summary,
    sink_billing_events,
    sink_rejects,
    sink_usage_summary,
)
from edgemeter.sources.tables import Tables, distinct_positions, require_log_lines, validate_regions


class FatalLinesError(RuntimeError):
    """A strict billing run found lines that must abort it; nothing was written."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        detail = ", ".join(f"{k}={v}" for k, v in sorted(counts.items()))
        super().__init__(f"billing run aborted by fatal log lines: {detail}")


@dataclass(frozen=True)
class BillingPaths:
    """Where one billing run writes its three outputs."""

    summary: str
    rejects: str
    events: str

    @staticmethod
    def under(root: str) -> "BillingPaths":
        root = root.rstrip("/")
        return BillingPaths(f"{root}/usage_summary", f"{root}/rejects", f"{root}/events")


def lines_in_outcomes(
    lines: DataFrame, period: C.BillingPeriod, domain_pattern: str = C.DEFAULT_DOMAIN_PATTERN
) -> DataFrame:
    """What a bill needs of each line of the period; only rejected lines keep their text.

    Copies of redelivered lines are still there.
    """
    classified = classified_lines(lines, period, domain_pattern, fields=("country_code",)).filter(
        ~F.col("line_status").isin(C.COMMENT, C.OUT_OF_PERIOD)
    )
    status = F.col("line_status")
    ok = status == C.OK
    return classified.select(
        "file_name",
        "line_no",
        "line_status",
        F.when(ok, F.col("domain"))
        .when(status.isin(*C.SENTINEL_STATUSES), F.lit(C.SENTINEL_DOMAIN))
        .alias("domain"),
        F.when(ok, F.col("country_code")).alias("country_code"),
        F.when(ok, F.col("bytes")).otherwise(F.lit(0).cast("bigint")).alias("bytes"),
        F.when(status.isin(*C.REJECT_STATUSES), F.col("value")).alias("raw_line"),
    )


def outcomes_of(once: DataFrame) -> DataFrame:
    """Sum the rows of ``lines_in_outcomes``, each line given once."""
    rejected = F.col("line_status").isin(*C.REJECT_STATUSES)
    return once.groupBy(
        "line_status",
        "domain",
        "country_code",
        F.when(rejected, F.col("file_name")).alias("file_name"),
        F.when(rejected, F.col("line_no")).alias("line_no"),
        "raw_line",
    ).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("lines"))


def line_outcomes(
    lines: DataFrame, period: C.BillingPeriod, domain_pattern: str = C.DEFAULT_DOMAIN_PATTERN
) -> DataFrame:
    """Steps 1-3: per (status, domain, country) totals, plus one row per rejected line.

    Columns: line_status, domain, country_code, file_name, line_no, raw_line, bytes,
    lines. ``file_name``/``line_no``/``raw_line`` are set only for rejected lines.
    """
    return outcomes_of(distinct_positions(lines_in_outcomes(lines, period, domain_pattern)))


def fatal_counts_of(outcomes: DataFrame) -> DataFrame:
    """Number of lines per fatal status that occurs."""
    return (
        outcomes.filter(F.col("line_status").isin(*C.FATAL_STATUSES))
        .groupBy("line_status")
        .agg(F.sum("lines").alias("lines"))
    )


def rejects_of(outcomes: DataFrame) -> DataFrame:
    """The quarantine table: each line not billed as usage, with reason and raw text."""
    return outcomes.filter(F.col("line_status").isin(*C.REJECT_STATUSES)).select(
        "file_name", "line_no", F.col("line_status").alias("reason"), "raw_line"
    )


def usage_totals_of(outcomes: DataFrame, country_regions: DataFrame) -> DataFrame:
    """Billed bytes and requests per (domain, region) from the line outcomes.

    The region lookup runs on per-(domain, country) totals, not on lines.
    """
    billed = (
        outcomes.filter(F.col("line_status").isin(*C.BILLABLE_STATUSES))
        .groupBy("domain", "country_code")
        .agg(F.sum("bytes").alias("bytes"), F.sum("lines").alias("requests"))
    )
    return (
        region_lookup(billed, country_regions)
        .groupBy("domain", "region")
        .agg(F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests"))
    )


def usage_summary_of(
    outcomes: DataFrame, registry: DataFrame, country_regions: DataFrame
) -> DataFrame:
    """One summary row per registry row with its eight-region bytes and requests.

    The eight-region reshape sums its input, so it takes per-(domain, country)
    totals with their regions directly, without a per-(domain, region) step.
    """
    billed = (
        outcomes.filter(F.col("line_status").isin(*C.BILLABLE_STATUSES))
        .groupBy("domain", "country_code")
        .agg(F.sum("bytes").alias("bytes"), F.sum("lines").alias("requests"))
    )
    dense = dense_usage_by_domain(region_lookup(billed, country_regions))
    return all_domain_usage(project_registry(registry), dense)


def events_of(
    summary: DataFrame,
    period: C.BillingPeriod,
    offer_model: str = C.DEFAULT_OFFER_MODEL,
    id_mode: str = "random",
) -> DataFrame:
    """Sixteen stamped events per summary row, with identifiers (see ``event_ids``)."""
    return event_ids(event_envelope(usage_events(summary), period, offer_model), id_mode=id_mode)


@dataclass(frozen=True)
class BillingFrames:
    """The three relations of a billing run, as lazy DataFrames."""

    summary: DataFrame
    events: DataFrame
    rejects: DataFrame
    fatal_counts: DataFrame


def billing_frames(
    lines: DataFrame,
    registry: DataFrame,
    country_map: DataFrame,
    period: C.BillingPeriod,
    domain_pattern: str = C.DEFAULT_DOMAIN_PATTERN,
    offer_model: str = C.DEFAULT_OFFER_MODEL,
    id_mode: str = "random",
) -> BillingFrames:
    """Plan a billing run without writing: summary, events, rejects and fatal counts.

    All four share one line-outcome plan; persist it (or use ``run_billing``)
    when more than one of them is computed.
    """
    outcomes = line_outcomes(lines, period, domain_pattern)
    summary = usage_summary_of(outcomes, registry, country_map_last_wins(country_map))
    return BillingFrames(
        summary=summary,
        events=events_of(summary, period, offer_model, id_mode),
        rejects=rejects_of(outcomes),
        fatal_counts=fatal_counts_of(outcomes),
    )


def run_billing(
    lines: DataFrame,
    registry: DataFrame,
    country_map: DataFrame,
    period: C.BillingPeriod,
    paths: BillingPaths,
    on_error: str = "fail",
    domain_pattern: str = C.DEFAULT_DOMAIN_PATTERN,
    offer_model: str = C.DEFAULT_OFFER_MODEL,
) -> dict[str, int]:
    """Bill one period and write summary, rejects and events under ``paths``.

    ``on_error="fail"`` (strict) raises ``FatalLinesError`` before writing anything
    when fatal lines exist; ``"quarantine"`` bills the rest and lists the fatal
    lines in the rejects table. Returns the fatal line counts per reason.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    require_log_lines(lines)
    validate_regions(country_map)
    country_regions = country_map_last_wins(country_map)

    outcomes = line_outcomes(lines, period, domain_pattern).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fatal = {r["line_status"]: int(r["lines"]) for r in fatal_counts_of(outcomes).collect()}
        if fatal and on_error == "fail":
            raise FatalLinesError(fatal)
        sink_usage_summary(usage_summary_of(outcomes, registry, country_regions), paths.summary)
        sink_rejects(rejects_of(outcomes), paths.rejects)
        written = read_usage_summary(lines.sparkSession, paths.summary)
        sink_billing_events(events_of(written, period, offer_model), paths.events)
    finally:
        outcomes.unpersist()
    return fatal


# -- plans over a folder of tables ------------------------------------------------------


def billing_run(
    spark: SparkSession, tables_dir: str, period: C.BillingPeriod = C.DEFAULT_PERIOD
) -> DataFrame:
    """Bill the period in quarantine mode and return the written events, read back.

    Outputs go to a fresh folder under the session's shared checkpoint folder.
    """
    t = Tables.of(spark, tables_dir)
    paths = BillingPaths.under(fresh_dir(spark, "billing-run"))
    run_billing(t.log_lines, t.domain_registry, t.country_map, period, paths, on_error="quarantine")
    return read_billing_events(spark, paths.events)


def fatal_line_counts(
    lines: DataFrame, period: C.BillingPeriod, domain_pattern: str = C.DEFAULT_DOMAIN_PATTERN
) -> DataFrame:
    """Lines per fatal status that a strict run would stop on."""
    classified = classified_lines(lines, period, domain_pattern).filter(
        F.col("line_status").isin(*C.FATAL_STATUSES)
    )
    once = distinct_positions(classified.select("file_name", "line_no", "line_status"))
    return once.groupBy("line_status").agg(F.count(F.lit(1)).alias("lines"))


def billing_run_strict(
    spark: SparkSession, tables_dir: str, period: C.BillingPeriod = C.DEFAULT_PERIOD
) -> DataFrame:
    """Validate the period in strict mode and return the fatal line counts found.

    The fatal lines are counted first, in one pass; if there are any the run stops
    there and writes nothing. Otherwise it bills the period as usual, writing to a
    fresh folder under the shared checkpoint folder, and the result is empty.
    """
    t = Tables.of(spark, tables_dir)
    counts = cut_lineage(fatal_line_counts(t.log_lines, period))
    if not counts.isEmpty():
        return counts
    paths = BillingPaths.under(fresh_dir(spark, "billing-strict"))
    run_billing(t.log_lines, t.domain_registry, t.country_map, period, paths, on_error="fail")
    return counts
