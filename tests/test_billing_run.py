"""End-to-end billing runs: outputs, identifiers, strict mode and write safety."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.plans import backfill, billing
from edgemeter.plans.billing import BillingPaths, FatalLinesError, run_billing
from edgemeter.plans.duckdb_sql import BACKFILL_EVENTS_WITHOUT_IDS, EVENT_ENVELOPE
from edgemeter.sources.sinks import read_billing_events, read_usage_summary
from edgemeter.sources.tables import Tables

from .compare import assert_same, duck

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
ID_COLUMNS = ("event_id", "secondary_id")


def _without_ids(df):
    return df.select([c for c in df.columns if c not in ID_COLUMNS])


def _check_ids(df):
    ids = [v for r in df.select(*ID_COLUMNS).collect() for v in r]
    assert all(UUID.match(v) for v in ids)
    assert len(set(ids)) == len(ids)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_billing_run_events(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    events = billing.billing_run(spark, tables_dir)
    registry_rows = Tables(spark, tables_dir).domain_registry.count()
    assert events.count() == 16 * registry_rows
    assert_same(_without_ids(events), duck(tables_dir), EVENT_ENVELOPE, "billing_run")
    _check_ids(events)


def test_run_writes_summary_rejects_and_events(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    paths = BillingPaths.under(os.path.join(scratch_dir, "out"))
    fatal = run_billing(
        t.log_lines, t.domain_registry, t.country_map, C.DEFAULT_PERIOD, paths, on_error="quarantine"
    )
    assert fatal, "the test tables hold fatal lines"
    summary = read_usage_summary(spark, paths.summary)
    assert summary.count() == t.domain_registry.count()
    rejects = spark.read.parquet(paths.rejects)
    assert set(r["reason"] for r in rejects.select("reason").distinct().collect()) <= set(
        C.REJECT_STATUSES
    )
    fatal_rejects = rejects.filter(F.col("reason").isin(*C.FATAL_STATUSES)).count()
    assert fatal_rejects == sum(fatal.values())
    text = spark.read.text(paths.events)
    assert text.filter(F.size(F.split("value", "\t", -1)) != 11).count() == 0
    assert read_billing_events(spark, paths.events).count() == 16 * t.domain_registry.count()


def test_strict_run_aborts_before_writing(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    root = os.path.join(scratch_dir, "strict")
    with pytest.raises(FatalLinesError) as err:
        run_billing(t.log_lines, t.domain_registry, t.country_map, C.DEFAULT_PERIOD, BillingPaths.under(root))
    assert set(err.value.counts) <= set(C.FATAL_STATUSES)
    assert not os.path.exists(root)


def test_existing_summary_path_fails_before_events(spark, sf01, scratch_dir):
    t = Tables(spark, sf01)
    paths = BillingPaths.under(os.path.join(scratch_dir, "again"))
    run_billing(t.log_lines, t.domain_registry, t.country_map, C.DEFAULT_PERIOD, paths, on_error="quarantine")
    events_before = sorted(os.listdir(paths.events))
    with pytest.raises(Exception):
        run_billing(t.log_lines, t.domain_registry, t.country_map, C.DEFAULT_PERIOD, paths, on_error="quarantine")
    assert sorted(os.listdir(paths.events)) == events_before


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_matches_separate_periods(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    events = backfill.billing_backfill_periods(spark, tables_dir)
    assert_same(_without_ids(events), duck(tables_dir), BACKFILL_EVENTS_WITHOUT_IDS, "backfill")
    _check_ids(events)


def test_ledger_rerun_is_idempotent(spark, sf01):
    once = backfill.billing_ledger_upsert(spark, sf01, runs=1)
    twice = backfill.billing_ledger_upsert(spark, sf01, runs=2)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resumed_run_equals_one_run(spark, data_root, scale):
    from edgemeter.plans import incremental

    tables_dir = f"{data_root}/{scale}"
    events = incremental.billing_run_resume(spark, tables_dir, batches_per_start=3)
    assert_same(_without_ids(events), duck(tables_dir), EVENT_ENVELOPE, "billing_run_resume")
    _check_ids(events)


def test_redone_batch_does_not_count_twice(spark, sf01, scratch_dir):
    from edgemeter.plans import incremental
    from edgemeter.plans.duckdb_sql import DAILY_DOMAIN_USAGE

    tables = Tables(spark, sf01)
    state = os.path.join(scratch_dir, "daily")
    assert incremental.merge_daily_usage(spark, tables, state, max_batches=2) is None
    # Drop the commit of the last batch, as if the job died after writing its version.
    committed = spark.read.parquet(os.path.join(state, "committed_files"))
    last = committed.agg(F.max("batch")).collect()[0][0]
    import shutil

    shutil.rmtree(os.path.join(state, "committed_files", f"batch={last}"))
    table = None
    while table is None:
        table = incremental.merge_daily_usage(spark, tables, state, max_batches=3)
    assert_same(table.select("domain", "day", "bytes", "requests"), duck(sf01), DAILY_DOMAIN_USAGE, "daily")


def test_hash_ids_are_repeatable_and_frames_match_the_run(spark, sf01):
    from edgemeter.plans.billing import billing_frames

    t = Tables(spark, sf01)
    frames = billing_frames(t.log_lines, t.domain_registry, t.country_map, C.DEFAULT_PERIOD, id_mode="hash")
    a = sorted(map(tuple, frames.events.collect()))
    b = sorted(map(tuple, frames.events.collect()))
    assert a == b
    assert all(UUID.match(r[1]) and UUID.match(r[3]) for r in a)
    assert_same(_without_ids(frames.events), duck(sf01), EVENT_ENVELOPE, "billing_frames")
    assert frames.summary.count() == t.domain_registry.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciliation_difference_is_zero(spark, data_root, scale):
    from edgemeter.plans import reports

    rows = reports.period_reconciliation(spark, f"{data_root}/{scale}").collect()
    assert {r["metric"] for r in rows} == {C.METRIC_BANDWIDTH, C.METRIC_REQUESTS}
    assert all(r["difference"] == 0 for r in rows)


def test_command_line_bill(spark, sf01, scratch_dir):
    from edgemeter.__main__ import main

    out = os.path.join(scratch_dir, "cli")
    args = ["bill", "--tables", sf01, "--start", "2026-03-08T00:00:00Z", "--end", "2026-03-22T00:00:00Z", "--out", out]
    assert main(args) == 2 and not os.path.exists(out)
    assert main(args + ["--on-error", "quarantine"]) == 0
    assert read_billing_events(spark, os.path.join(out, "events")).count() == 16 * Tables(spark, sf01).domain_registry.count()


def test_daily_merge_writes_only_the_days_of_a_batch(spark, sf01, scratch_dir):
    from edgemeter.plans import incremental

    state = os.path.join(scratch_dir, "daily")
    while incremental.merge_daily_usage(spark, Tables(spark, sf01), state) is None:
        pass
    folders = [set(os.listdir(e)) for e in os.scandir(os.path.join(state, "day_versions"))]
    days = {d for f in folders for d in f if d.startswith("day=")}
    assert max(len(f & days) for f in folders) < len(days)
