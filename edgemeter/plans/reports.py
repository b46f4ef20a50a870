"""Billing reports built on the usage summary and on the period's billed lines.

Each plan takes ``(spark, tables_dir)`` and, where it concerns a billing period,
a ``period``. Reports aggregate first and only then touch the registry, so the
joins see per-domain totals, not raw lines.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.functions import is_status_class, pop_of, unsigned_bigint
from edgemeter.operators import dimensions as D
from edgemeter.operators.events import usage_events
from edgemeter.operators.usage import long_usage
from edgemeter.plans.billing import line_outcomes, usage_summary_of
from edgemeter.plans.common import ok_lines, run_seed, salted_top_k
from edgemeter.sources.tables import Tables, distinct_positions

Period = C.BillingPeriod


def _summary(t: Tables, period: Period) -> DataFrame:
    return usage_summary_of(
        line_outcomes(t.log_lines, period), t.domain_registry, D.country_map_last_wins(t.country_map)
    )


# -- usage by account, project and region ----------------------------------------------


def account_usage_by_region(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Billed bytes and requests per account and region; idle accounts show zeros.

    A domain registered twice counts twice, as it is billed twice.
    """
    rows = long_usage(_summary(Tables.of(spark, tables_dir), period))
    return rows.groupBy("account_id", "region").agg(
        F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests")
    )


def _map_total(m):
    """Sum of a region map's values."""
    return F.aggregate(F.map_values(m), F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def project_usage_totals(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Billed bytes and requests per project over all regions, and its domain count."""
    summary = _summary(Tables.of(spark, tables_dir), period)
    return summary.groupBy("project_id").agg(
        F.sum(_map_total(F.col("bandwidth"))).alias("bytes"),
        F.sum(_map_total(F.col("request_count"))).alias("requests"),
        F.count_distinct("domain").alias("domains"),
    )


def region_share_by_account(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Share of each account's billed bytes served in each region (null if it has none)."""
    usage = account_usage_by_region(spark, tables_dir, period)
    account_total = F.sum("bytes").over(Window.partitionBy("account_id"))
    return usage.select(
        "account_id",
        "region",
        F.when(account_total != 0, F.col("bytes") / account_total).cast("double").alias("share"),
    )


def usage_rollup_account_region(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Bytes and requests by account and region with account, region and grand totals."""
    rows = long_usage(_summary(Tables.of(spark, tables_dir), period))
    return rows.cube("account_id", "region").agg(
        F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests")
    )


def period_reconciliation(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Billed event totals against registered in-period usage, per metric.

    ``billed`` sums the events the run emits; ``expected`` sums, over every
    registry row, its domain's billable bytes and lines straight from the line
    outcomes, bypassing the region reshape, the registry join with zero fill and
    the event expansion that it checks. Both sides share one line-outcome plan,
    so Spark reuses its shuffle and the logs are read once. ``difference`` must
    be 0.
    """
    t = Tables.of(spark, tables_dir)
    outcomes = line_outcomes(t.log_lines, period)
    summary = usage_summary_of(outcomes, t.domain_registry, D.country_map_last_wins(t.country_map))
    billed = usage_events(summary).groupBy("metric").agg(F.sum("quantity").alias("billed"))
    per_domain = (
        outcomes.filter(F.col("line_status").isin(*C.BILLABLE_STATUSES))
        .groupBy("domain")
        .agg(F.sum("bytes").alias("bytes"), F.sum("lines").alias("requests"))
    )
    joined = per_domain.join(t.domain_registry.select("domain"), "domain", "inner")
    expected = joined.select(
        F.inline(
            F.array(
                F.struct(F.lit(C.METRIC_BANDWIDTH).alias("metric"), F.col("bytes").alias("q")),
                F.struct(F.lit(C.METRIC_REQUESTS).alias("metric"), F.col("requests").alias("q")),
            )
        )
    ).groupBy("metric").agg(F.sum("q").alias("expected"))
    zero = F.lit(0).cast("bigint")
    return (
        billed.join(expected, "metric", "full")
        .select(
            "metric",
            F.coalesce("billed", zero).alias("billed"),
            F.coalesce("expected", zero).alias("expected"),
            (F.coalesce("billed", zero) - F.coalesce("expected", zero)).alias("difference"),
        )
    )


# -- traffic that bills nothing --------------------------------------------------------

_EDGE_SPACE = r"^\s+|\s+$"


def _loose_key(domain):
    """A domain with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(domain, _EDGE_SPACE, ""))


def unregistered_domain_traffic(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Traffic of unregistered domains; ``near_match`` flags registry entries equal up
    to surrounding white space and letter case."""
    t = Tables.of(spark, tables_dir)
    per_domain = (
        ok_lines(t, period, "domain", "bytes")
        .groupBy("domain")
        .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests"))
    )
    unregistered = per_domain.join(D.registered_domains(t.domain_registry), "domain", "left_anti")
    near = t.domain_registry.select(_loose_key(F.col("domain")).alias("_key")).distinct().withColumn(
        "near_match", F.lit(True)
    )
    return (
        unregistered.withColumn("_key", _loose_key(F.col("domain")))
        .join(near, "_key", "left")
        .select("domain", "bytes", "requests", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )


def unmapped_country_codes(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Edge country codes of billed traffic that the country map lacks."""
    t = Tables.of(spark, tables_dir)
    per_code = (
        ok_lines(t, period, "country_code", "bytes")
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    )
    keys = t.country_map.select("country_code").distinct()
    return per_code.join(keys, "country_code", "left_anti").select("country_code", "requests", "bytes")


def usage_by_country(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Billed bytes and requests per edge country code, with the region it bills to."""
    t = Tables.of(spark, tables_dir)
    per_code = (
        ok_lines(t, period, "country_code", "bytes")
        .groupBy("country_code")
        .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests"))
    )
    return D.region_lookup(per_code, D.country_map_last_wins(t.country_map)).select(
        "country_code", "region", "bytes", "requests"
    )


# -- registry and country-map hygiene --------------------------------------------------


def registry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains on two or more registry rows; ``identical`` when all rows are equal."""
    reg = Tables.of(spark, tables_dir).domain_registry
    row = F.struct("domain", "account_id", "ssl_type", "project_id")
    return (
        reg.groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("account_id").alias("accounts"),
            F.count_distinct(row).alias("_variants"),
        )
        .filter(F.col("rows") > 1)
        .select("domain", "rows", "accounts", (F.col("_variants") == 1).alias("identical"))
    )


def country_map_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country codes on more than one map line, and the region that wins."""
    cm = Tables.of(spark, tables_dir).country_map
    return (
        cm.groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("region").alias("regions"),
            F.max_by("region", "line_no").alias("winning_region"),
        )
        .filter(F.col("lines") > 1)
    )


# -- rankings and samples --------------------------------------------------------------


def top_domains_by_bytes(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD, k: int = 20
) -> DataFrame:
    """The ``k`` registered domains that served the most billed bytes.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of at
    most ``k`` rows per partition; the final rank is over those ``k`` rows only.
    """
    t = Tables.of(spark, tables_dir)
    per_domain = (
        ok_lines(t, period, "domain", "bytes")
        .groupBy("domain")
        .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests"))
    )
    top = D.only_registered(per_domain, t.domain_registry).orderBy(
        F.col("bytes").desc(), F.col("domain").asc()
    ).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("bytes").desc(), F.col("domain").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "domain", "bytes", "requests")


def top_uris_by_domain(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD, k: int = 10
) -> DataFrame:
    """The ``k`` most requested URIs of each registered domain."""
    t = Tables.of(spark, tables_dir)
    per_uri = (
        ok_lines(t, period, "domain", "uri", "bytes")
        .groupBy("domain", "uri")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    )
    # Ranked before the registry join, which would put a busy domain's URIs in one task.
    ranked = salted_top_k(
        per_uri, "domain", [F.col("requests").desc(), F.col("uri").asc()], k, spread_by="uri"
    )
    return D.only_registered(ranked, t.domain_registry).select("domain", F.col("rank").cast("int"), "uri", "requests", "bytes")


def referer_host(referer: str = "referer"):
    """Host of a referer field: one pair of surrounding quotes removed, the text after
    the first '://' up to the next '/', lower-cased; null when there is no '://'."""
    col = F.col(referer)
    quoted = col.startswith('"') & col.endswith('"') & (F.length(col) >= 2)
    text = F.when(quoted, F.expr(f"substring(`{referer}`, 2, length(`{referer}`) - 2)")).otherwise(col)
    return F.when(
        F.instr(text, "://") > 0, F.lower(F.regexp_extract(text, r"(?d)^.*?://([^/]*)", 1))
    )


def top_referer_hosts_by_domain(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD, k: int = 5
) -> DataFrame:
    """The ``k`` referring hosts that send the most requests to each registered domain."""
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(t, period, "domain", "referer")
    host = referer_host("referer")
    per_host = (
        lines.select("domain", host.alias("host"))
        .filter(F.col("host").isNotNull())
        .groupBy("domain", "host")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    ranked = salted_top_k(
        per_host, "domain", [F.col("requests").desc(), F.col("host").asc()], k, spread_by="host"
    )
    return D.only_registered(ranked, t.domain_registry).select("domain", F.col("rank").cast("int"), "host", "requests")


def audit_sample_lines(
    spark: SparkSession,
    tables_dir: str,
    period: Period = C.DEFAULT_PERIOD,
    per_domain: int = 5,
    seed: int | None = None,
) -> DataFrame:
    """Up to ``per_domain`` billed lines per registered domain, uniformly at random.

    Each line gets a pseudo-random key from a hash of its position and a per-run
    seed; the lines with the smallest keys form a uniform sample without
    replacement. The key is a function of the data, so a recomputed task draws
    the same lines, and the two-step ranking keeps a hot domain out of one task.
    Positions are drawn for every domain and matched to the registry; only then is
    the text of the drawn lines fetched, so that no other text is shuffled.
    """
    t = Tables.of(spark, tables_dir)
    seed = run_seed() if seed is None else seed
    lines = ok_lines(t, period, "domain")
    keyed = lines.withColumn("_key", F.xxhash64("file_name", "line_no", F.lit(seed)))
    sample = salted_top_k(keyed, "domain", [F.col("_key").asc()], per_domain, spread_by="_key")
    drawn = D.only_registered(sample, t.domain_registry).select("domain", "file_name", "line_no")
    texts = t.log_lines.join(drawn, ["file_name", "line_no"])
    return distinct_positions(texts.select("domain", "file_name", "line_no", "value"))


# -- request mix -------------------------------------------------------------------------


def status_class_mix(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Billed requests per registered domain by HTTP status class."""
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(t, period, "domain", "status")
    classes = [F.count_if(is_status_class(F.col("status"), d)).alias(f"s{d}xx") for d in "2345"]
    per_domain = lines.groupBy("domain").agg(F.count(F.lit(1)).alias("requests"), *classes)
    mixed = per_domain.withColumn(
        "other", F.col("requests") - F.col("s2xx") - F.col("s3xx") - F.col("s4xx") - F.col("s5xx")
    )
    return D.only_registered(mixed, t.domain_registry).select(
        "domain", "requests", "s2xx", "s3xx", "s4xx", "s5xx", "other"
    )


def bot_traffic_share(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Share of each registered domain's requests and bytes from self-declared robots."""
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(t, period, "domain", "user_agent", "bytes")
    bot = F.lower(F.col("user_agent")).rlike("bot|crawler|spider")
    per_domain = lines.groupBy("domain").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(bot).alias("bot_requests"),
        F.coalesce(F.sum(F.when(bot, F.col("bytes"))), F.lit(0).cast("bigint")).alias("bot_bytes"),
    )
    return D.only_registered(per_domain, t.domain_registry).select(
        "domain",
        "requests",
        "bot_requests",
        "bot_bytes",
        (F.col("bot_requests") / F.col("requests")).alias("bot_share"),
    )


def distinct_clients_by_domain(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Exact distinct client addresses and requests per registered domain."""
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(t, period, "domain", "client_ip")
    per_domain = lines.groupBy("domain").agg(
        F.count_distinct("client_ip").alias("clients"), F.count(F.lit(1)).alias("requests")
    )
    return D.only_registered(per_domain, t.domain_registry).select("domain", "clients", "requests")


def approx_distinct_clients_by_domain(
    spark: SparkSession,
    tables_dir: str,
    period: Period = C.DEFAULT_PERIOD,
    relative_sd: float = 0.01,
) -> DataFrame:
    """Distinct client addresses per registered domain estimated with HyperLogLog sketches.

    A sketch grows with its clients up to a fixed size, so that many small domains need
    little memory and a busy one no more than the rest. ``relative_sd=0.01`` keeps
    estimates well inside a 5% error. Requests are counted exactly.
    """
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(t, period, "domain", "client_ip")
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_sd))))  # as a binary logarithm
    address = F.concat(F.lit("="), "client_ip")  # sketches leave out empty texts
    per_domain = lines.groupBy("domain").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(address, F.lit(registers))).alias("clients"),
        F.count(F.lit(1)).alias("requests"),
    )
    return D.only_registered(per_domain, t.domain_registry).select("domain", "clients", "requests")


def response_size_histogram(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Billed requests and bytes by power-of-two size bucket (-1 for sizes <= 0).

    The bucket of a positive size is its bit length minus one, computed exactly on
    64-bit integers rather than through a floating-point logarithm.
    """
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(t, period, "bytes")
    bucket = F.when(F.col("bytes") >= 1, F.length(F.bin("bytes")) - 1).otherwise(F.lit(-1))
    return (
        lines.select(bucket.cast("int").alias("bucket"), "bytes")
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    )


def repeated_request_lines(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Billed lines whose text repeats at another position of the same file.

    Texts are compared by SHA-256, so the shuffles carry digests, not lines.
    """
    t = replace(Tables.of(spark, tables_dir), requests=None)
    lines = ok_lines(t, period, "domain", F.sha2("value", 256).alias("digest"), "bytes")
    copies = lines.groupBy("file_name", "digest", "domain", "bytes").agg(
        F.count(F.lit(1)).alias("copies")
    )
    repeated = copies.filter(F.col("copies") > 1).groupBy("domain").agg(
        F.sum("copies").alias("repeated_lines"),
        F.sum(F.col("bytes") * F.col("copies")).alias("repeated_bytes"),
    )
    return D.only_registered(repeated, t.domain_registry)


# -- quantiles -------------------------------------------------------------------------


def approx_bytes_quantiles_by_region(
    spark: SparkSession,
    tables_dir: str,
    period: Period = C.DEFAULT_PERIOD,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quartiles of response size per region (Greenwald-Khanna sketch).

    ``percentile_approx`` keeps a bounded, mergeable summary per group with rank
    error about 1/``accuracy``; requests are counted exactly.
    """
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(t, period, "country_code", "bytes")
    with_region = D.region_lookup(lines, D.country_map_last_wins(t.country_map))
    q = F.percentile_approx("bytes", [0.25, 0.5, 0.75], accuracy)
    return (
        with_region.groupBy("region")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
        .select(
            "region",
            "requests",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )


def _latency_lines(t: Tables, period: Period, *columns: str) -> DataFrame:
    lines = ok_lines(t, period, *columns, "time_taken")
    return lines.withColumn("latency_ms", unsigned_bigint(F.col("time_taken"))).filter(
        F.col("latency_ms").isNotNull()
    )


def _nearest_rank(percent: int):
    """Smallest value whose running count reaches ``percent``% of the total."""
    return F.min(F.when(F.col("cum") * 100 >= F.col("total") * percent, F.col("latency_ms")))


def latency_percentiles_by_pop(
    spark: SparkSession, tables_dir: str, period: Period = C.DEFAULT_PERIOD
) -> DataFrame:
    """Exact nearest-rank median, 95th and 99th percentile response time per edge location.

    Lines are first counted per (pop, latency value); percentiles then come from a
    running count over the distinct values of each location, so no task ever
    holds the raw lines of a location.
    """
    t = Tables.of(spark, tables_dir)
    lines = _latency_lines(t, period, "file_name")
    counted = (
        lines.select(pop_of(F.col("file_name")).alias("pop"), "latency_ms")
        .groupBy("pop", "latency_ms")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("pop").orderBy("latency_ms")
    running = counted.select(
        "pop",
        "latency_ms",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("n").over(Window.partitionBy("pop")).alias("total"),
    )
    return running.groupBy("pop").agg(
        F.first("total").alias("requests"),
        _nearest_rank(50).alias("p50_ms"),
        _nearest_rank(95).alias("p95_ms"),
        _nearest_rank(99).alias("p99_ms"),
    )


def approx_latency_quantiles_by_domain(
    spark: SparkSession,
    tables_dir: str,
    period: Period = C.DEFAULT_PERIOD,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median and 99th percentile response time per registered domain."""
    t = Tables.of(spark, tables_dir)
    lines = _latency_lines(t, period, "domain")
    per_domain = lines.groupBy("domain").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("latency_ms", [0.5, 0.99], accuracy).alias("_q"),
    )
    return D.only_registered(per_domain, t.domain_registry).select(
        "domain", "requests", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms")
    )


def heavy_hitter_uris_approx(
    spark: SparkSession,
    tables_dir: str,
    period: Period = C.DEFAULT_PERIOD,
    share: float = 0.001,
) -> DataFrame:
    """URIs carrying at least ``share`` of all billed requests, with estimated counts.

    A frequent-items sketch tracks ``20 / share`` URIs, however many there are; its
    counts are off by less than 0.15 ``share`` of all requests. Listing what it puts
    at 0.75 ``share`` or more therefore misses no URI at or above ``share`` and lists
    none below half of it.
    """
    t = Tables.of(spark, tables_dir)
    tracked, most = math.ceil(20 / share), math.ceil(2 / share)
    sketch = ok_lines(t, period, "uri").agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(uri, {most}, {tracked})").alias("top")
    )
    return (
        sketch.select("total", F.explode("top").alias("top"))
        .filter(F.col("top.count") >= F.col("total") * (0.75 * share))
        .select(F.col("top.item").alias("uri"), F.col("top.count").alias("requests"))
    )


def registry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments of domains whose number of rows differs from one registry snapshot
    to the next: added, removed, or reassigned if the domain both gained and lost some.

    Every snapshot's counts are laid beside those of the snapshot before it by giving
    each count to its own date and to the next one, then adding up: no self-join.
    """
    assignment = ["domain", "account_id", "project_id"]
    snapshots = Tables.of(spark, tables_dir).registry_snapshots
    counts = snapshots.groupBy("snapshot_date", *assignment).agg(F.count(F.lit(1)).alias("n"))
    # One row per snapshot date, so the window over all of them stays small.
    by_date = Window.orderBy("date")
    dates = snapshots.select(F.col("snapshot_date").alias("date")).distinct().select(
        "date", F.lag("date").over(by_date).alias("previous"), F.lead("date").over(by_date).alias("next")
    )
    zero = F.lit(0).cast("bigint")
    sides = counts.join(dates, F.col("snapshot_date") == F.col("date")).select(
        *assignment,
        F.inline(
            F.array(
                F.struct(
                    F.col("date").alias("snapshot_date"), F.col("previous").alias("previous_date"),
                    zero.alias("before"), F.col("n").alias("after"),
                ),
                F.struct(
                    F.col("next").alias("snapshot_date"), F.col("date").alias("previous_date"),
                    F.col("n").alias("before"), zero.alias("after"),
                ),
            )
        ),
    )
    changed = (
        sides.filter(F.col("snapshot_date").isNotNull() & F.col("previous_date").isNotNull())
        .groupBy("snapshot_date", "previous_date", *assignment)
        .agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
        .filter("rows_before <> rows_after")
    )
    gained = F.col("rows_after") > F.col("rows_before")
    of_domain = Window.partitionBy("snapshot_date", "domain")
    moved = F.bool_or(gained).over(of_domain) & F.bool_or(~gained).over(of_domain)
    change = F.when(moved, "reassigned").when(gained, "added").otherwise("removed")
    return changed.select(
        "snapshot_date", "previous_date", *assignment, change.alias("change"), "rows_before", "rows_after"
    )
