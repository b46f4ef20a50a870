"""Event operators: expand the usage summary into billing events.

Each summary row becomes one ``bandwidthOut`` and one ``requestCount`` event per
region, zero quantities included. The expansion is a ``Generate`` over a fixed
array, so it stays in the executors and never touches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter import config as C

# Column order of a billing event, as written to the events file.
EVENT_COLUMNS: tuple[str, ...] = (
    "metric",
    "event_id",
    "project_id",
    "secondary_id",
    "domain",
    "offer_model",
    "period_start",
    "period_end",
    "region",
    "ssl_type",
    "quantity",
)

# Column order of an event before identifiers are stamped.
ENVELOPE_COLUMNS: tuple[str, ...] = tuple(
    c for c in EVENT_COLUMNS if c not in ("event_id", "secondary_id")
)


def _metric_events(
    summary: DataFrame, metric: str, map_column: str, regions: tuple[str, ...]
) -> DataFrame:
    per_region = F.array(
        *[
            F.struct(
                F.lit(r).alias("region"),
                F.try_element_at(map_column, F.lit(r)).alias("quantity"),
            )
            for r in regions
        ]
    )
    return summary.select(
        F.lit(metric).alias("metric"),
        "domain",
        "project_id",
        F.coalesce(F.col("ssl_type"), F.lit("")).alias("ssl_type"),
        F.inline(per_region),
    ).select("metric", "domain", "project_id", "ssl_type", "region", "quantity")


def bandwidth_events(summary: DataFrame, regions: tuple[str, ...] = C.REGIONS) -> DataFrame:
    """One ``bandwidthOut`` event per summary row and region; a null SSL type becomes ''."""
    return _metric_events(summary, C.METRIC_BANDWIDTH, "bandwidth", regions)


def request_count_events(summary: DataFrame, regions: tuple[str, ...] = C.REGIONS) -> DataFrame:
    """One ``requestCount`` event per summary row and region; a null SSL type becomes ''."""
    return _metric_events(summary, C.METRIC_REQUESTS, "request_count", regions)


def usage_events(
    summary: DataFrame, regions: tuple[str, ...] = C.REGIONS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Both metrics for every summary row and region in a single pass over the summary.

    ``carry`` names further summary columns copied onto every event.
    """
    per_region = F.array(
        *[
            F.struct(
                F.lit(metric).alias("metric"),
                F.lit(r).alias("region"),
                F.try_element_at(map_column, F.lit(r)).alias("quantity"),
            )
            for metric, map_column in (
                (C.METRIC_BANDWIDTH, "bandwidth"),
                (C.METRIC_REQUESTS, "request_count"),
            )
            for r in regions
        ]
    )
    return summary.select(
        "domain",
        "project_id",
        F.coalesce(F.col("ssl_type"), F.lit("")).alias("ssl_type"),
        *carry,
        F.inline(per_region),
    ).select("metric", "domain", "project_id", "ssl_type", "region", "quantity", *carry)


def event_envelope(
    events: DataFrame,
    period: C.BillingPeriod,
    offer_model: str = C.DEFAULT_OFFER_MODEL,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Stamp the offer model and the period texts, exactly as given, in event order."""
    return events.select(
        "metric",
        "project_id",
        "domain",
        F.lit(offer_model).alias("offer_model"),
        F.lit(period.start_text).alias("period_start"),
        F.lit(period.end_text).alias("period_end"),
        "region",
        "ssl_type",
        "quantity",
        *carry,
    )


def _hash_uuid(salt: str, columns: list[str]):
    """A UUID-shaped text from the md5 of a salt and the event's fields."""
    digest = F.md5(F.concat_ws("\u001f", F.lit(salt), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def event_ids(envelope: DataFrame, carry: tuple[str, ...] = (), id_mode: str = "random") -> DataFrame:
    """Add two identifiers to every event row.

    ``id_mode="random"`` (the default) draws fresh version-4 UUIDs with
    ``uuid()``, per row and per call, so the two columns and all rows differ,
    identical registry rows included. The values change whenever the rows are
    recomputed; write the result once and read the written copy.
    ``id_mode="hash"`` derives repeatable UUID-shaped identifiers from the md5 of
    the event's other fields (with a different salt per column), for comparing
    runs; identical registry rows then share identifiers.
    """
    if id_mode == "random":
        first, second = F.expr("uuid()"), F.expr("uuid()")
    elif id_mode == "hash":
        fields = list(ENVELOPE_COLUMNS) + list(carry)
        first, second = _hash_uuid("event_id", fields), _hash_uuid("secondary_id", fields)
    else:
        raise ValueError("id_mode must be 'random' or 'hash'")
    return envelope.select(
        "metric",
        first.alias("event_id"),
        "project_id",
        second.alias("secondary_id"),
        "domain",
        "offer_model",
        "period_start",
        "period_end",
        "region",
        "ssl_type",
        "quantity",
        *carry,
    )
