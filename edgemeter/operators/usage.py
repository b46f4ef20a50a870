"""Usage operators: per-line usage records and their per-domain, per-region totals.

Totals are plain hash aggregations, so Spark sums each partition map-side before
the shuffle; a hot domain therefore ships one partial row per partition, never
its raw lines. Registry joins always take aggregated usage, whose size is bounded
by the number of (domain, region) pairs, not by the traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.operators.dimensions import region_lookup
from edgemeter.operators.parse import billable_projection


def usage_records(classified: DataFrame, country_regions: DataFrame) -> DataFrame:
    """One (domain, region, bytes) record per billable line, sentinel rows included."""
    return region_lookup(billable_projection(classified), country_regions).select(
        "file_name", "line_no", "domain", "region", "bytes"
    )


def usage_totals(records: DataFrame) -> DataFrame:
    """Bytes summed and records counted per (domain, region)."""
    return records.groupBy("domain", "region").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")
    )


def bandwidth_by_region(records: DataFrame) -> DataFrame:
    """Summed bytes per (domain, region); negative counts reduce the total."""
    return records.groupBy("domain", "region").agg(F.sum("bytes").alias("bytes"))


def requests_by_region(records: DataFrame) -> DataFrame:
    """Requests per (domain, region); zero-byte and error-status requests count too."""
    return records.groupBy("domain", "region").agg(F.count(F.lit(1)).alias("requests"))


def region_map(values: list[Column], regions: tuple[str, ...] = C.REGIONS) -> Column:
    """A map from each region name to the matching value column."""
    pairs: list[Column] = []
    for region, value in zip(regions, values):
        pairs += [F.lit(region), value]
    return F.create_map(*pairs)


def zero_region_map(regions: tuple[str, ...] = C.REGIONS) -> Column:
    """A map from every region to 0."""
    return region_map([F.lit(0).cast("bigint") for _ in regions], regions)


def dense_usage_by_domain(
    totals: DataFrame,
    regions: tuple[str, ...] = C.REGIONS,
    keys: tuple[str, ...] = ("domain",),
) -> DataFrame:
    """One row per active domain with bytes and requests for all regions, 0 where unused.

    ``totals`` holds (``keys``, region, bytes, requests); ``keys`` is the domain,
    optionally with further grouping columns such as a period name. The reshape
    is one aggregation with a conditional sum per region, which the planner runs
    as a partial and final hash aggregate.
    """
    sums = []
    # A region without a column would lose its traffic, so it fails the job.
    known = F.when(F.col("region").isin(*regions), F.col("region")).otherwise(
        F.raise_error(F.concat(F.lit("not a billing region: "), F.coalesce("region", F.lit("null"))))
    )
    for i, region in enumerate(regions):
        hit = known == region
        sums += [
            F.sum(F.when(hit, F.col("bytes"))).alias(f"_b{i}"),
            F.sum(F.when(hit, F.col("requests"))).alias(f"_r{i}"),
        ]
    wide = totals.groupBy(*keys).agg(*sums)
    zero = F.lit(0).cast("bigint")
    return wide.select(
        *keys,
        region_map([F.coalesce(F.col(f"_b{i}"), zero) for i in range(len(regions))], regions).alias(
            "bandwidth"
        ),
        region_map([F.coalesce(F.col(f"_r{i}"), zero) for i in range(len(regions))], regions).alias(
            "request_count"
        ),
    )


def idle_domains(registry: DataFrame, totals: DataFrame) -> DataFrame:
    """Registry rows whose domain has no usage record in the period; duplicates kept.

    The anti join probes the aggregated usage, one row per active domain.
    """
    active = totals.select("domain").distinct()
    return registry.join(active, "domain", "left_anti").select(
        "domain", "account_id", "project_id", "ssl_type"
    )


def attach_domain_details(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Totals per (domain, region) joined to every registry row of the domain.

    Traffic of unregistered domains drops out, and a domain registered twice gets
    its full usage on each of its rows.
    """
    return totals.join(registry, "domain", "inner").select(
        "domain", "account_id", "project_id", "ssl_type", "region", "bytes", "requests"
    )


def zero_usage_rows(idle: DataFrame, regions: tuple[str, ...] = C.REGIONS) -> DataFrame:
    """Idle registry rows with the usage shape and every value 0."""
    return idle.select(
        "domain",
        "account_id",
        "project_id",
        "ssl_type",
        zero_region_map(regions).alias("bandwidth"),
        zero_region_map(regions).alias("request_count"),
    )


def active_domain_usage(registry: DataFrame, dense: DataFrame) -> DataFrame:
    """Registry rows with traffic, each with its domain's dense usage maps."""
    return registry.join(dense, "domain", "inner").select(
        "domain", "account_id", "project_id", "ssl_type", "bandwidth", "request_count"
    )


def union_usage(active: DataFrame, idle_rows: DataFrame) -> DataFrame:
    """Bag union of active and idle summary rows; duplicates stay."""
    return active.unionByName(idle_rows)


def all_domain_usage(
    registry: DataFrame,
    dense: DataFrame,
    regions: tuple[str, ...] = C.REGIONS,
    keys: tuple[str, ...] = ("domain",),
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The usage summary: one row per registry row, idle and duplicate rows included.

    Equal to ``union_usage(active_domain_usage, zero_usage_rows(idle_domains))``
    but planned as a single left join from the registry with zero fill. ``keys``
    are the join columns and ``carry`` extra registry columns to keep.
    """
    joined = registry.join(dense, list(keys), "left")
    zero = zero_region_map(regions)
    return joined.select(
        *[k for k in keys if k != "domain"],
        "domain",
        "account_id",
        "project_id",
        "ssl_type",
        *carry,
        F.coalesce(F.col("bandwidth"), zero).alias("bandwidth"),
        F.coalesce(F.col("request_count"), zero).alias("request_count"),
    )


def long_usage(summary: DataFrame, regions: tuple[str, ...] = C.REGIONS) -> DataFrame:
    """Summary rows in long form: one row per registry row and region."""
    entries = F.array(
        *[
            F.struct(
                F.lit(r).alias("region"),
                F.try_element_at("bandwidth", F.lit(r)).alias("bytes"),
                F.try_element_at("request_count", F.lit(r)).alias("requests"),
            )
            for r in regions
        ]
    )
    return summary.select(
        "domain", "account_id", "project_id", "ssl_type", F.inline(entries)
    )
