"""Dimension operators: the domain registry, the country map and region lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter import config as C


def project_registry(domain_registry: DataFrame) -> DataFrame:
    """Registry fields in their billing roles; every row kept, values unchanged.

    ``domain`` is the join key, ``account_id`` goes to the summary only, and
    ``project_id`` and ``ssl_type`` go to the events.
    """
    return domain_registry.select("domain", "account_id", "project_id", "ssl_type")


def registered_domains(domain_registry: DataFrame) -> DataFrame:
    """Distinct registry domains, compared as exact text."""
    return domain_registry.select("domain").distinct()


def only_registered(df: DataFrame, domain_registry: DataFrame) -> DataFrame:
    """Keep rows whose ``domain`` is registered (exact match), each row once.

    A semi join never multiplies rows, so a domain registered twice counts once.
    Plans call this after aggregating, when the left side is small.
    """
    return df.join(registered_domains(domain_registry), "domain", "left_semi")


def country_map_last_wins(country_map: DataFrame) -> DataFrame:
    """One region per country code: the entry on the highest line wins."""
    return country_map.groupBy("country_code").agg(
        F.max_by("region", "line_no").alias("region")
    )


def region_lookup(df: DataFrame, country_regions: DataFrame) -> DataFrame:
    """Attach ``region`` from ``country_code``; an unknown or null code bills to 'None'.

    Matching is exact text, quotes included. Spark ships the map to every task while
    it is below the session's broadcast threshold, so ``df`` isn't shuffled.
    """
    lookup = country_regions.select("country_code", F.col("region").alias("_mapped_region"))
    return df.join(lookup, "country_code", "left").select(
        *[c for c in df.columns],
        F.coalesce(F.col("_mapped_region"), F.lit(C.UNMAPPED_REGION)).alias("region"),
    )
