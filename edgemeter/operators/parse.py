"""Line-level operators: parse, classify and filter access-log lines.

All of these are narrow (row-wise) transformations. They do not remove copies of
redelivered lines; plans project to the columns they need and then call
``distinct_positions`` so that the de-duplicating shuffle carries as little as
possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter import functions as LF

# Names of fields 1-12 of a log line, in file order.
FIELD_NAMES: tuple[str, ...] = (
    "log_date",
    "log_time",
    "client_ip",
    "method",
    "uri",
    "status",
    "bytes_raw",
    "time_taken",
    "referer",
    "user_agent",
    "cookie",
    "country_code",
)


def period_bounds(period: C.BillingPeriod) -> tuple[Column, Column]:
    """The period's two ends as zone-less timestamp literals."""
    start = F.lit(period.start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    end = F.lit(period.end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return start, end


def parse_lines(
    lines: DataFrame, domain_pattern: str = C.DEFAULT_DOMAIN_PATTERN, only: tuple[str, ...] | None = None
) -> DataFrame:
    """Add the parsed attributes of a line: its fields, time, bytes and domain.

    ``only`` names the attributes to add; the others are then not computed.

    Adds ``n_fields``, the twelve named fields (null when absent), ``ts``,
    ``bytes`` and ``domain``, each computed once per line (see ``evaluated_once``).
    """
    toks = LF.tokens("value")
    named = [LF.field(toks, i + 1).alias(name) for i, name in enumerate(FIELD_NAMES)]
    with_fields = lines.select("*", F.size(toks).alias("n_fields"), *named)
    parsed = with_fields.select(
        "*",
        F.when(F.col("n_fields") >= 2, LF.event_time(F.col("log_date"), F.col("log_time"))).alias("ts"),
        LF.signed_bigint(F.col("bytes_raw")).alias("bytes"),
        F.when(F.col("n_fields") >= 5, LF.domain_of(F.col("uri"), domain_pattern)).alias("domain"),
    )
    return evaluated_once(parsed if only is None else parsed.select(*lines.columns, *only))


def evaluated_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row-per-row ``Generate`` so later filters see plain columns.

    Catalyst pushes a filter below the projection that computes its columns by
    substituting their expressions; a filter on the line status would then redo
    the whole parse (splits and regular expressions) per row, outside common
    subexpression elimination. Filters on a generator's output cannot move below
    it, so the parse runs once per row and filters test ready values. The
    generator stays inside the same code-generated stage.

    The line position (``file_name``, ``line_no``) passes beside the generator
    unchanged, so a log table bucketed by ``file_name`` keeps its partitioning
    and removing redelivered copies needs no shuffle.
    """
    keys = [c for c in ("file_name", "line_no") if c in df.columns]
    rest = [c for c in df.columns if c not in keys]
    return df.select(*keys, F.inline(F.array(F.struct(*[F.col(c) for c in rest]))))


def with_line_status(
    parsed: DataFrame, period: C.BillingPeriod | None, column: str = "line_status"
) -> DataFrame:
    """Add the line's status for a billing period (``None``: no period limit)."""
    start, end = period_bounds(period) if period is not None else (None, None)
    status = LF.line_status(
        F.col("value"), F.col("n_fields"), F.col("ts"), F.col("domain"), F.col("bytes"), start, end
    )
    return parsed.withColumn(column, status)


def classified_lines(
    lines: DataFrame,
    period: C.BillingPeriod | None,
    domain_pattern: str = C.DEFAULT_DOMAIN_PATTERN,
    fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """Parse lines and give each its status; the common first step of most plans.

    ``fields`` names the only fields to add besides what the status is decided by
    (``n_fields``, ``ts``, ``domain``, ``bytes``); by default all are there.
    """
    only = None if fields is None else ("n_fields", "ts", "domain", "bytes", *fields)
    return with_line_status(parse_lines(lines, domain_pattern, only), period)


# -- operators with one row per line -------------------------------------------------


def drop_comment_lines(lines: DataFrame) -> DataFrame:
    """Remove '#' header lines anywhere in a file; blank lines stay."""
    return lines.filter(~F.col("value").startswith("#")).select("file_name", "line_no", "value")


def parse_log_fields(lines: DataFrame) -> DataFrame:
    """Split each non-header line on tabs: field count and fields f1..f12 by position."""
    toks = LF.tokens("value")
    return lines.filter(~F.col("value").startswith("#")).select(
        "file_name",
        "line_no",
        F.size(toks).alias("n_fields"),
        *[LF.field(toks, i).alias(f"f{i}") for i in range(1, C.LOG_FIELD_COUNT + 1)],
    )


def parse_event_time(lines: DataFrame) -> DataFrame:
    """Zone-less time of each non-empty, non-header line; null when invalid."""
    parsed = parse_lines(lines, only=("ts",))
    return parsed.filter((F.col("value") != "") & ~F.col("value").startswith("#")).select(
        "file_name", "line_no", "ts"
    )


def filter_billing_period(lines: DataFrame, period: C.BillingPeriod) -> DataFrame:
    """Lines with a valid time inside the period, both boundary seconds included."""
    start, end = period_bounds(period)
    parsed = parse_lines(lines, only=("ts",))
    return parsed.filter(
        ~F.col("value").startswith("#") & F.col("ts").isNotNull() & F.col("ts").between(start, end)
    ).select("file_name", "line_no", "ts", "value")


def extract_domain(lines: DataFrame, domain_pattern: str = C.DEFAULT_DOMAIN_PATTERN) -> DataFrame:
    """Customer domain named in the URI (field 5) of lines with at least 5 fields."""
    parsed = parse_lines(lines, domain_pattern, only=("n_fields", "uri", "domain"))
    return parsed.filter(~F.col("value").startswith("#") & (F.col("n_fields") >= 5)).select(
        "file_name", "line_no", "uri", "domain"
    )


def parse_bytes(lines: DataFrame) -> DataFrame:
    """Byte count (field 7) as a signed 64-bit integer, null when not a whole number."""
    parsed = parse_lines(lines, only=("n_fields", "bytes_raw", "bytes"))
    return parsed.filter(~F.col("value").startswith("#") & (F.col("n_fields") >= 7)).select(
        "file_name", "line_no", "bytes_raw", "bytes"
    )


def classify_log_lines(
    lines: DataFrame,
    period: C.BillingPeriod,
    domain_pattern: str = C.DEFAULT_DOMAIN_PATTERN,
) -> DataFrame:
    """Status of every line for the period: skipped, billed, rejected or fatal."""
    return classified_lines(lines, period, domain_pattern).select("file_name", "line_no", "line_status")


def ingest_access_logs(lines: DataFrame, domain_pattern: str = C.DEFAULT_DOMAIN_PATTERN) -> DataFrame:
    """Typed request table: every field, the time and the domain of each request line.

    Header and empty lines are left out; unparseable values become nulls.
    """
    parsed = parse_lines(lines, domain_pattern)
    return parsed.filter((F.col("value") != "") & ~F.col("value").startswith("#")).select(
        "file_name",
        "line_no",
        "n_fields",
        "log_date",
        "log_time",
        "ts",
        "client_ip",
        "method",
        "uri",
        "status",
        "bytes_raw",
        "bytes",
        "time_taken",
        "referer",
        "user_agent",
        "cookie",
        "country_code",
        "domain",
    )


def billable_projection(classified: DataFrame) -> DataFrame:
    """Reduce billable lines to (domain, country_code, bytes), sentinel rows included.

    ``ok`` lines keep their domain, country and bytes. ``too_few_fields`` and
    ``no_domain`` lines bill one request and no bytes to the sentinel domain; their
    country is null so that the region lookup yields the sentinel region.
    """
    ok = F.col("line_status") == C.OK
    return classified.filter(F.col("line_status").isin(*C.BILLABLE_STATUSES)).select(
        "file_name",
        "line_no",
        F.when(ok, F.col("domain")).otherwise(F.lit(C.SENTINEL_DOMAIN)).alias("domain"),
        F.when(ok, F.col("country_code")).alias("country_code"),
        F.when(ok, F.col("bytes")).otherwise(F.lit(0).cast("bigint")).alias("bytes"),
    )


def rejected_records(classified: DataFrame) -> DataFrame:
    """Quarantine table: every line not billed as usage, with its reason and raw text.

    Lines with a bad time are listed whatever the period; comment and
    out-of-period lines are skipped, not rejected.
    """
    return classified.filter(F.col("line_status").isin(*C.REJECT_STATUSES)).select(
        "file_name",
        "line_no",
        F.col("line_status").alias("reason"),
        F.col("value").alias("raw_line"),
    )
