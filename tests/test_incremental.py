"""The daily usage table that grows by batches of arrived files."""

from __future__ import annotations

from edgemeter.plans.incremental import BatchState, committed_days, merge_daily_usage
from edgemeter.sources.tables import Tables

from .test_plans import plan_text


def test_batches_keep_only_what_the_table_needs(spark, sf001, scratch_dir):
    merge_daily_usage(spark, Tables(spark, sf001), scratch_dir, max_batches=2)
    state = BatchState(scratch_dir)
    assert set(spark.read.parquet(state.lines).columns) == {"file_name", "line_no", "domain", "day", "bytes", "batch"}
    # Reading the table must not shuffle it, or each batch would move all earlier ones.
    table = plan_text(committed_days(spark, state, f"{scratch_dir}/day_versions"))
    assert "Join" not in table and "Exchange" not in table
