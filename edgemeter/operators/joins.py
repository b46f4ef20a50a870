"""A join that stays even when one key holds a large share of the rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_uneven(rows: DataFrame, totals: DataFrame, *keys: str) -> DataFrame:
    """``rows`` joined to ``totals``, which has one row per key, on columns of both.

    Adaptive execution splits a crowded key over several tasks only where both
    inputs come straight from a shuffle. Totals grouped by the keys would be joined
    where they were grouped. Keys in a struct make Spark shuffle them, a row per
    key, once more. Null keys find nothing.
    """
    present = reduce(and_, [F.col(k).isNotNull() for k in keys])
    left = rows.where(present).withColumn("_joined", F.struct(*keys))
    right = totals.where(present).select(F.struct(*keys).alias("_joined"), *[c for c in totals.columns if c not in keys])
    return left.join(right, "_joined").drop("_joined")
