"""Shared building blocks of the report plans."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.operators.parse import classified_lines, period_bounds
from edgemeter.sources.tables import Tables, distinct_positions


def _typed_ok_lines(tables: Tables, period: C.BillingPeriod | None) -> DataFrame:
    """``ok`` lines from the typed request table, pruned to the period's dates.

    The table holds one row per line position and no blank or header lines, so
    a line is ``ok`` when it has twelve fields, a time, a domain and a byte
    count. The filter on ``event_date`` prunes partitions at the scan, and only
    the columns a report selects are read.
    """
    requests = tables.spark.read.parquet(tables.requests)
    ok = (
        (F.col("n_fields") >= C.LOG_FIELD_COUNT)
        & F.col("ts").isNotNull()
        & F.col("domain").isNotNull()
        & F.col("bytes").isNotNull()
    )
    if period is not None:
        start, end = period_bounds(period)
        in_dates = F.col("event_date").between(F.lit(period.start.date()), F.lit(period.end.date()))
        ok = in_dates & ok & F.col("ts").between(start, end)
    return requests.filter(ok)


def _typed_table_serves(tables: Tables, columns) -> bool:
    return tables.requests is not None and "value" not in [c for c in columns if isinstance(c, str)]


def ok_lines(
    tables: Tables, period: C.BillingPeriod | None, *columns: str | Column
) -> DataFrame:
    """Lines with status ``ok`` (for the period, or for all time when ``None``).

    Projected to ``file_name``, ``line_no`` and ``columns``. From raw lines they
    are de-duplicated by position after the projection, so each shuffle carries
    only what the report needs; a typed request table (``Tables.requests``)
    already holds each position once and is read pruned instead.
    """
    if _typed_table_serves(tables, columns):
        return _typed_ok_lines(tables, period).select("file_name", "line_no", *columns)
    lines = classified_lines(tables.log_lines, period).filter(F.col("line_status") == C.OK)
    return distinct_positions(lines.select("file_name", "line_no", *columns))


def ok_lines_any_copy(
    tables: Tables, period: C.BillingPeriod | None, *columns: str | Column
) -> DataFrame:
    """Like ``ok_lines`` but without removing redelivered copies.

    Only for aggregates that a repeated row cannot change (min, max, distinct
    counts, boolean all/any); it saves the de-duplicating shuffle.
    """
    if _typed_table_serves(tables, columns):
        return _typed_ok_lines(tables, period).select(*columns)
    lines = classified_lines(tables.log_lines, period).filter(F.col("line_status") == C.OK)
    return lines.select(*columns)


def salted_top_k(
    df: DataFrame,
    group: str,
    order: list[Column],
    k: int,
    spread_by: str,
    salts: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each ``group`` under ``order``, with a ``rank`` column.

    Ranking runs in two steps so that one huge group never lands in a single task:
    first within (group, hash of ``spread_by`` mod ``salts``), keeping ``k`` rows
    per slice, then within the group over at most ``k * salts`` survivors. The
    global first ``k`` of a group are always among the first ``k`` of their slice,
    so the result is exact.
    """
    salt = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts))
    sliced = df.withColumn("_slice", salt)
    first_pass = (
        sliced.withColumn(
            "_r", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
        )
        .filter(F.col("_r") <= k)
        .drop("_r", "_slice")
    )
    ranked = first_pass.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k)


def run_seed() -> int:
    """A fresh seed for random sampling, drawn once per plan."""
    return random.SystemRandom().randrange(1, 2**31 - 1)
