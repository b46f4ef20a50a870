"""Connected components of large graphs, as joins and aggregations.

Edges are rewritten in rounds until every node hangs on the smallest node of its
component: each node first tells its larger neighbours of its smallest one, then
its smaller ones. The number of rounds grows with the logarithm of the longest
chain. Adaptive execution splits a node with very many edges over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter.operators.joins import join_uneven
from edgemeter.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node with an edge.

    ``edges`` has two columns of one orderable type; direction, repeats and loops
    do not matter, and edges with a null end link nothing. Nodes without a link to
    another node are left out.
    """
    a, b = edges.columns
    now = cut_lineage(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low")))
        .distinct()
    )
    state = _state(now)
    while True:
        both = now.union(now.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        larger = (
            join_uneven(both, least, "node")
            .where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = join_uneven(larger, least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        now = cut_lineage(
            smaller.union(least.select("node", F.col("least").alias("low")))
            .where(F.col("node") != F.col("low"))
            .distinct()
        )
        before, state = state, _state(now)
        if before == state:
            return now.withColumnRenamed("low", "component")


def _state(edges: DataFrame) -> tuple:
    """Tells edge sets apart: their number and two sums of hashes."""
    parts = [F.sum(F.xxhash64(F.lit(seed), "node", "low").cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count(F.lit(1)), *parts).first())
