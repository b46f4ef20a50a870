"""Which client networks carry the traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.functions.addresses import address_parts, network_text
from edgemeter.plans.common import ok_lines
from edgemeter.session import cut_lineage
from edgemeter.sources.tables import Tables

#: Parts of an address that name its network, level by level (IPv4 of 8 bits, IPv6 of 16).
LEVELS = ((4, 8), (3, 4), (2, 3), (1, 2))


def heavy_networks(traffic: DataFrame, least_percent: int = 1) -> DataFrame:
    """``network, bytes, own_bytes`` of the networks where traffic concentrates.

    ``traffic`` has ``client_ip`` and ``bytes``; rows whose address isn't one are left
    out. Going from single addresses to larger networks, a network is reported once
    the bytes that no reported network inside it accounts for reach
    ``least_percent`` of all. Lines are summed per address first, so each level is a
    small aggregation of the one before.
    """
    addresses = (
        traffic.groupBy("client_ip")
        .agg(F.sum("bytes").alias("bytes"))
        .select(address_parts(F.col("client_ip")).alias("parts"), "bytes")
        .where(F.col("parts").isNotNull())
    )
    addresses = cut_lineage(addresses.select((F.size("parts") == 4).alias("v4"), "parts", "bytes", F.col("bytes").alias("own_bytes")))
    total = addresses.agg(F.sum("bytes")).first()[0] or 0
    least = max(1, -(-total * least_percent // 100))
    reported, level = None, addresses
    for v4_parts, v6_parts in LEVELS:
        network = F.slice("parts", F.lit(1), F.when(F.col("v4"), v4_parts).otherwise(v6_parts))
        level = level.groupBy("v4", network.alias("parts")).agg(F.sum("bytes").alias("bytes"), F.sum("own_bytes").alias("own_bytes"))
        heavy = level.where(F.col("own_bytes") >= least).select(network_text(F.col("parts"), F.col("v4")).alias("network"), "bytes", "own_bytes")
        reported = heavy if reported is None else reported.union(heavy)
        level = level.withColumn("own_bytes", F.when(F.col("own_bytes") >= least, 0).otherwise(F.col("own_bytes")))
    return reported


def heavy_client_networks(spark: SparkSession, tables_dir: str, period: C.BillingPeriod = C.DEFAULT_PERIOD) -> DataFrame:
    """Networks with at least 1 % of the period's bytes of their own."""
    lines = ok_lines(Tables.of(spark, tables_dir), period, "client_ip", "bytes")
    return heavy_networks(lines.select("client_ip", F.greatest("bytes", F.lit(0)).alias("bytes")))
