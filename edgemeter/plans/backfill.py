"""Billing many periods in one pass over the logs, and an idempotent billing ledger.

A backfill bills every period of a ``billing_periods`` table exactly as separate
runs would, but reads the logs once: each line is classified without a period,
then fanned out to every period whose bounds contain its time (a line on a
shared boundary second goes to both periods). The periods table is a short
parameter list; it is shipped to the tasks as a literal array,
so the fan-out is a ``Generate`` with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.operators.dimensions import country_map_last_wins, region_lookup
from edgemeter.operators.events import event_ids, usage_events
from edgemeter.operators.parse import classified_lines, rejected_records
from edgemeter.operators.usage import all_domain_usage, dense_usage_by_domain
from edgemeter.session import fresh_dir
from edgemeter.sources.tables import Tables, distinct_positions, require_log_lines

_PERIOD_KEYS = ("period_name", "domain")


def load_periods(billing_periods: DataFrame) -> list[tuple[str, C.BillingPeriod]]:
    """The (name, period) pairs of a periods table, validated, in name order."""
    rows = billing_periods.select("period_name", "start_text", "end_text").collect()
    return sorted((r["period_name"], C.BillingPeriod(r["start_text"], r["end_text"])) for r in rows)


def _ntz(moment) -> Column:
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _period_array(periods: list[tuple[str, C.BillingPeriod]]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("period_name"),
                _ntz(p.start).alias("start"),
                _ntz(p.end).alias("end"),
                F.lit(p.start_text).alias("period_start"),
                F.lit(p.end_text).alias("period_end"),
            )
            for name, p in periods
        ]
    )


def period_usage_totals(
    lines: DataFrame,
    country_map: DataFrame,
    periods: list[tuple[str, C.BillingPeriod]],
    domain_pattern: str = C.DEFAULT_DOMAIN_PATTERN,
) -> DataFrame:
    """Billed bytes and requests per (period_name, domain, region).

    A line inside a period has the same status there as with no period limit, so
    lines are classified once and only the billable ones are fanned out.
    """
    classified = classified_lines(require_log_lines(lines), None, domain_pattern)
    status = F.col("line_status")
    ok = status == C.OK
    billable = classified.filter(status.isin(*C.BILLABLE_STATUSES)).select(
        "file_name",
        "line_no",
        "ts",
        F.when(ok, F.col("domain")).otherwise(F.lit(C.SENTINEL_DOMAIN)).alias("domain"),
        F.when(ok, F.col("country_code")).alias("country_code"),
        F.when(ok, F.col("bytes")).otherwise(F.lit(0).cast("bigint")).alias("bytes"),
    )
    once = distinct_positions(billable)
    containing = F.filter(
        _period_array(periods), lambda p: (F.col("ts") >= p["start"]) & (F.col("ts") <= p["end"])
    )
    fanned = once.select(
        F.explode(F.transform(containing, lambda p: p["period_name"])).alias("period_name"),
        "domain",
        "country_code",
        "bytes",
    )
    per_code = fanned.groupBy("period_name", "domain", "country_code").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")
    )
    return (
        region_lookup(per_code, country_map_last_wins(country_map))
        .groupBy("period_name", "domain", "region")
        .agg(F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests"))
    )


def period_summaries(
    registry: DataFrame,
    totals: DataFrame,
    periods: list[tuple[str, C.BillingPeriod]],
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One summary row per period and registry row, with the period texts attached.

    Each registry row is expanded to every period by a ``Generate`` over the
    literal period list, then left-joined to the per-period dense usage.
    """
    per_period = registry.select(
        "domain", "account_id", "project_id", "ssl_type", *carry, F.inline(_period_array(periods))
    )
    dense = dense_usage_by_domain(totals, keys=_PERIOD_KEYS)
    return all_domain_usage(
        per_period, dense, keys=_PERIOD_KEYS, carry=("period_start", "period_end", *carry)
    )


def backfill_events(
    lines: DataFrame,
    registry: DataFrame,
    country_map: DataFrame,
    periods: list[tuple[str, C.BillingPeriod]],
    offer_model: str = C.DEFAULT_OFFER_MODEL,
) -> DataFrame:
    """Sixteen events per period and registry row, with fresh identifiers."""
    summaries = period_summaries(registry, period_usage_totals(lines, country_map, periods), periods)
    events = usage_events(summaries, carry=("period_name", "period_start", "period_end"))
    envelope = events.select(
        "metric",
        "project_id",
        "domain",
        F.lit(offer_model).alias("offer_model"),
        "period_start",
        "period_end",
        "region",
        "ssl_type",
        "quantity",
        "period_name",
    )
    return event_ids(envelope, carry=("period_name",))


def backfill_rejects(lines: DataFrame, periods: list[tuple[str, C.BillingPeriod]]) -> DataFrame:
    """Lines that a run of any of the periods would reject, each once, with reason and text."""
    in_a_period = F.exists(
        _period_array(periods), lambda p: (F.col("ts") >= p["start"]) & (F.col("ts") <= p["end"])
    )
    classified = classified_lines(lines, None).filter(F.col("ts").isNull() | in_a_period)
    return distinct_positions(rejected_records(classified))


def run_backfill(tables: Tables, output_dir: str) -> None:
    """Bill every listed period; writes ``events`` and ``rejects`` under ``output_dir``."""
    periods = load_periods(tables.billing_periods)
    events = backfill_events(tables.log_lines, tables.domain_registry, tables.country_map, periods)
    events.write.parquet(f"{output_dir}/events")
    backfill_rejects(tables.log_lines, periods).write.parquet(f"{output_dir}/rejects")


def billing_backfill_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill every listed period in one run and return the written events, read back."""
    output_dir = fresh_dir(spark, "backfill")
    run_backfill(Tables.of(spark, tables_dir), output_dir)
    return spark.read.parquet(f"{output_dir}/events")


# -- ledger ------------------------------------------------------------------------------


def ledger_rows(
    lines: DataFrame,
    registry: DataFrame,
    country_map: DataFrame,
    periods: list[tuple[str, C.BillingPeriod]],
) -> DataFrame:
    """Ledger rows: billed quantity per period, metric, region and distinct registry tuple.

    Identical registry rows collapse into one tuple; ``registrations`` says how
    many rows hold it, so the billed total is ``quantity * registrations``.
    """
    tuples = registry.groupBy(
        "domain", "account_id", "project_id", F.coalesce("ssl_type", F.lit("")).alias("ssl_type")
    ).agg(F.count(F.lit(1)).alias("registrations"))
    summaries = period_summaries(
        tuples, period_usage_totals(lines, country_map, periods), periods, carry=("registrations",)
    )
    events = usage_events(summaries, carry=("period_name", "account_id", "registrations"))
    return events.select(
        "period_name",
        "metric",
        "region",
        "domain",
        "account_id",
        "project_id",
        "ssl_type",
        "quantity",
        "registrations",
    )


def upsert_ledger(rows: DataFrame, ledger_path: str) -> None:
    """Replace the ledger partitions of the periods in ``rows``; other periods stay.

    Dynamic partition overwrite makes a rerun of a period replace its rows
    instead of adding to them, so rerunning any set of periods is idempotent.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period_name")
        .parquet(ledger_path)
    )


def billing_ledger_upsert(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Bill every period into a ledger, run everything again, and read the ledger.

    The second run replaces each period's rows, leaving the ledger unchanged.
    """
    t = Tables.of(spark, tables_dir)
    periods = load_periods(t.billing_periods)
    ledger_path = fresh_dir(spark, "billing-ledger")
    rows = ledger_rows(t.log_lines, t.domain_registry, t.country_map, periods)
    for _ in range(runs):
        upsert_ledger(rows, ledger_path)
    # With the rows' own types: a period's name in a folder name may look like a number.
    return spark.read.schema(rows.schema).parquet(ledger_path).select(
        "period_name",
        "metric",
        "region",
        "domain",
        "account_id",
        "project_id",
        "ssl_type",
        "quantity",
        "registrations",
    )


def period_comparison(
    spark: SparkSession,
    tables_dir: str,
    first: str = "2026-03-w2",
    second: str = "2026-03-w3",
) -> DataFrame:
    """Billed bytes and requests of two listed periods side by side, per registered
    domain and region with traffic in either, and the change in bytes.

    Both periods are billed in the same single pass over the logs.
    """
    t = Tables.of(spark, tables_dir)
    chosen = [(name, p) for name, p in load_periods(t.billing_periods) if name in (first, second)]
    if {name for name, _ in chosen} != {first, second}:
        raise ValueError(f"billing_periods has no period named {first!r} or {second!r}")
    totals = period_usage_totals(t.log_lines, t.country_map, chosen)
    registered = totals.join(t.domain_registry.select("domain").distinct(), "domain", "left_semi")
    zero = F.lit(0).cast("bigint")

    def pick(name: str, col: str):
        return F.coalesce(F.sum(F.when(F.col("period_name") == name, F.col(col))), zero)

    wide = registered.groupBy("domain", "region").agg(
        pick(first, "bytes").alias("first_bytes"),
        pick(second, "bytes").alias("second_bytes"),
        pick(first, "requests").alias("first_requests"),
        pick(second, "requests").alias("second_requests"),
    )
    return wide.withColumn("bytes_change", F.col("second_bytes") - F.col("first_bytes"))
