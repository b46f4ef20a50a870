"""Registry domains linked through shared accounts or projects.

Domains that share an account or a project belong together for consolidated
billing review, and links chain. The groups are the connected components of a
bipartite graph whose nodes are domains, accounts and projects, with one edge
per registry row and key. Routing links through the account and project nodes
keeps the edge count linear in the registry: no pair of domains is ever
emitted, however many domains share one account.

The number of rounds grows with the logarithm of the longest chain of domains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.operators.components import connected_components
from edgemeter.sources.tables import Tables

# Key kinds, so that an account and a project with equal texts stay apart.
DOMAIN, ACCOUNT, PROJECT = 0, 1, 2


def registry_links(registry: DataFrame) -> DataFrame:
    """Distinct (domain, key) links: each registry row links its domain to its
    account and to its project."""
    account = F.struct(F.lit(ACCOUNT).alias("kind"), F.col("account_id").alias("text"))
    project = F.struct(F.lit(PROJECT).alias("kind"), F.col("project_id").alias("text"))
    links = registry.select("domain", F.explode(F.array(account, project)).alias("key"))
    return links.filter(F.col("domain").isNotNull() & F.col("key.text").isNotNull()).distinct()


def connected_domain_groups(registry: DataFrame) -> DataFrame:
    """(domain, group_id, group_size): each distinct domain with its component.

    ``group_id`` is the smallest domain text (binary order) of the component.
    """
    # Domains are the lowest kind of node, so a component's smallest node is a domain.
    as_node = F.struct(F.lit(DOMAIN).alias("kind"), F.col("domain").alias("text"))
    found = connected_components(registry_links(registry).select(as_node.alias("domain"), "key"))
    grouped = found.filter(F.col("node.kind") == DOMAIN).select(
        F.col("node.text").alias("linked"), F.col("component.text").alias("group_id")
    )
    domains = registry.select("domain").filter(F.col("domain").isNotNull()).distinct()
    # The smallest domain of a group is no other node's neighbour in the result: it names itself.
    result = domains.join(grouped, F.col("domain") == F.col("linked"), "left").select(
        "domain", F.coalesce("group_id", "domain").alias("group_id")
    )
    sizes = result.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return result.join(sizes, "group_id").select("domain", "group_id", "group_size")


def registry_linked_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of registry domains linked by shared accounts or projects."""
    return connected_domain_groups(Tables.of(spark, tables_dir).domain_registry)
