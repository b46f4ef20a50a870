"""Physical plans: built-ins only, broadcast lookups, one scan of the logs."""

from __future__ import annotations

import pytest

from edgemeter import config as C
from edgemeter.operators import parse
from edgemeter.operators.dimensions import country_map_last_wins
from edgemeter.plans import billing_steps, reports, traffic
from edgemeter.plans.billing import line_outcomes, usage_summary_of
from edgemeter.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "plan",
    [
        billing_steps.usage_records,
        billing_steps.all_domain_usage,
        reports.top_uris_by_domain,
        reports.latency_percentiles_by_pop,
        traffic.client_sessions,
        traffic.burstable_95th_percentile,
    ],
)
def test_no_python_on_the_lines(spark, sf01, plan):
    text = plan_text(plan(spark, sf01))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_region_lookup_is_a_broadcast_join(spark, sf01):
    text = plan_text(billing_steps.usage_records(spark, sf01))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_summary_scans_the_logs_once(spark, sf01):
    t = Tables(spark, sf01)
    summary = usage_summary_of(
        line_outcomes(t.log_lines, C.DEFAULT_PERIOD), t.domain_registry, country_map_last_wins(t.country_map)
    )
    summary.count()
    text = plan_text(summary)
    assert text.count("log_lines.parquet") == 1


def test_status_filter_does_not_repeat_the_parse(spark, sf01):
    t = Tables(spark, sf01)
    text = plan_text(line_outcomes(t.log_lines, C.DEFAULT_PERIOD))
    filters = [line for line in text.splitlines() if "Filter" in line]
    assert filters, "the status filter is in the plan"
    assert not any("regexp_extract" in f or "split(" in f or "RLIKE" in f for f in filters)


def test_bucketed_log_table_removes_the_dedup_shuffle(spark, sf01, scratch_dir):
    from edgemeter.sources.tables import store_bucketed_log_lines

    plain = Tables(spark, sf01)
    store_bucketed_log_lines(plain.log_lines, "log_lines_by_file", 4, path=f"{scratch_dir}/bucketed")
    bucketed = Tables(spark, sf01, log_table="log_lines_by_file")
    outcomes = line_outcomes(bucketed.log_lines, C.DEFAULT_PERIOD)
    outcomes.count()
    text = plan_text(outcomes)
    # Only the final aggregation by status, domain and country shuffles.
    assert text.count("Exchange hashpartitioning") == 1
    expected = sorted(map(tuple, line_outcomes(plain.log_lines, C.DEFAULT_PERIOD).collect()), key=repr)
    assert sorted(map(tuple, outcomes.collect()), key=repr) == expected


@pytest.mark.parametrize("plan", [reports.top_uris_by_domain, reports.top_referer_hosts_by_domain])
def test_busy_domains_are_ranked_in_slices(spark, sf01, plan):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(plan(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The plan prints the last step first: below the first ranking comes its own exchange.
    first_ranking = text[text.rindex("Window [row_number"):]
    exchange = next(line for line in first_ranking.splitlines() if "Exchange" in line)
    assert "domain" in exchange and "_slice" in exchange


def test_single_attributes_are_parsed_alone(spark, sf001):
    lines = Tables(spark, sf001).log_lines
    plan = parse.parse_event_time(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "user_agent" not in plan and "cdn.example" not in plan


def test_client_estimates_use_sketches_that_grow(spark, sf001):
    # A buffer of full size for each domain would make a task's memory grow with the domains.
    text = plan_text(reports.approx_distinct_clients_by_domain(spark, sf001))
    assert "hll_sketch_agg" in text
    assert "approx_count_distinct" not in text


def test_whole_lines_are_shuffled_before_they_are_compared(spark, sf001):
    # A comparison ahead of the shuffle would hold all of a task's input in memory.
    text = plan_text(billing_steps.parse_log_fields(spark, sf001))
    assert text.count("Exchange") == 1
    assert text.rindex("HashAggregate") < text.index("Exchange")
