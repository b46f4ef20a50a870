"""Interleave sources so that every prefix of the mix holds them at target weights.

Each source is cut into blocks of equal size. In an ideal mix all sources flow
at once, each at its weight, until it runs dry; the others then share its part.
Block ``i`` of a source may start once the ideal flow has reached its beginning
(release) and must be done when the flow has passed its end (deadline). Filling
one slot after another with the released block of the earliest deadline meets
every deadline, so at any slot each source is less than one block from its ideal.

Blocks have a fixed size, so a larger corpus has more of them and is mixed as finely
as a small one. The weights are rounded to whole blocks of a cycle, about 1,000 in all.
After each cycle every source has exactly its share, so equal cycles have equal
schedules: only those in which another source runs dry, and those behind them, need
one of their own. The schedules stay small and are made in parallel, whatever the
number of blocks. They suit some hundred sources.

Documents find their block by a running total, which is summed in slices: a source
that holds a third of all rows is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter.session import cut_lineage

_SLICES = 1024

#: One row of sources -> the order of their blocks in one cycle. ``flow`` is the number of
#: blocks that the ideal mix has served when a source of weight w is at i / w.
_SCHEDULE = """
aggregate(
  sequence(0, cast(aggregate(sources, 0L, (n, s) -> n + s.blocks) as int) - 1),
  named_struct('next', transform(sources, s -> 0), 'picked', cast(array() as array<struct<source:int,block:int>>)),
  (state, slot) -> transform(
    array(array_min(transform(windows, (w, s) ->
      if(state.next[s] < size(w) and get(w, state.next[s]).release <= slot,
         struct(get(w, state.next[s]).deadline as deadline, s as source), null)))),
    best -> named_struct(
      'next', transform(state.next, (n, s) -> if(s = best.source, n + 1, n)),
      'picked', array_append(state.picked, named_struct('source', best.source, 'block', state.next[best.source])))
  )[0],
  state -> state.picked)
"""
_WINDOWS = """
transform(sources, s -> transform(sequence(0, cast(s.blocks as int) - 1), i -> named_struct(
  'release', cast(floor(aggregate(sources, 0D, (t, o) -> t + least(o.weight * i / s.weight, o.blocks)) + 1e-6) as int),
  'deadline', cast(ceil(aggregate(sources, 0D, (t, o) -> t + least(o.weight * (i + 1) / s.weight, o.blocks)) - 1e-6) as int))))
"""


#: What the sources still have to give in a cycle, by their shares.
_LIVE = """
filter(transform(every, s -> named_struct(
  'source', s.source, 'blocks', least(s.share, s.blocks - cycle * s.share), 'weight', cast(s.share as double))), s -> s.blocks > 0)
"""
#: Cycles from which on the schedule may differ from that of the cycle before.
_CHANGES = "array_sort(array_distinct(flatten(transform(every, s -> array(0L, s.blocks div s.share, s.blocks div s.share + 1)))))"


def cycle_schedules(sources: DataFrame) -> DataFrame:
    """The places of blocks in each kind of cycle, from one row per source: ``source, blocks, share``.

    ``cycle`` is the first cycle of its kind, ``before`` the number of slots that
    precede it, ``length`` that of its own. In it the source's block number ``place``
    takes ``slot``. The same holds for all cycles up to the next kind.
    """
    return (
        sources.groupBy()
        .agg(F.sort_array(F.collect_list(F.struct("source", "blocks", "share"))).alias("every"))
        .select("every", F.explode(F.expr(_CHANGES)).alias("cycle"))
        .withColumn("sources", F.expr(_LIVE))
        .where(F.size("sources") > 0)
        .withColumn("before", F.expr("aggregate(every, 0L, (n, s) -> n + least(s.blocks, cycle * s.share))"))
        .withColumn("length", F.expr("aggregate(sources, 0L, (n, s) -> n + s.blocks)"))
        .select("cycle", "before", "length", "sources")
        .repartition(64, "cycle")
        .withColumn("windows", F.expr(_WINDOWS))
        .select("cycle", "before", "length", "sources", F.posexplode(F.expr(_SCHEDULE)).alias("slot", "pick"))
        .select(
            "cycle",
            "before",
            "length",
            F.expr("sources[pick.source].source").alias("source"),
            F.col("pick.block").cast("long").alias("place"),
            F.col("slot").cast("long").alias("slot"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    size_col: str = "n_bytes",
    block_size: int = 1 << 16,
    cycle_blocks: int = 1000,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` plus ``mix_block``, ``mix_start`` and ``mix_slot``; ordered by slot and start they are the mix.

    ``mix_start`` is the size of what precedes a document in its source,
    ``mix_block`` the block of ``block_size`` where it starts. Weights are rounded to
    whole blocks in ``cycle_blocks``, at least one. Every row stays, once. ``weights``
    gives positive target weights by source; sources without one get the square
    root of their size, scaled to the given weights' mean, which lifts small
    sources without drowning the large ones. Rows without a source form a source
    of their own. A document's size is its size column plus one, so that empty
    ones (null sizes too) also have a place. Repeated rows each get their own
    place. Input columns named like the results give way to them. An empty table
    gives an empty result.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("target weights must be positive")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{source_col}`").cast("string").alias("source"),
        (F.greatest(F.coalesce(F.col(f"`{size_col}`").cast("long"), F.lit(0)), F.lit(0)) + 1).alias("size"),
    ).withColumn("slice", F.pmod(F.xxhash64("id", "size"), F.lit(_SLICES)))

    # At most _SLICES short rows a source; kept, so that the sizes are read once.
    slices = cut_lineage(rows.groupBy("source", "slice").agg(F.sum("size").alias("size")))
    by_source = Window.partitionBy("source")
    offsets = slices.select(
        F.col("source").alias("of_source"),
        F.col("slice").alias("of_slice"),
        (F.sum("size").over(by_source.orderBy("slice")) - F.col("size")).alias("before"),
        F.sum("size").over(by_source).alias("source_size"),
    )
    every = Window.partitionBy(F.lit(0))
    given = F.lit(None).cast("double")
    if weights:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        given = F.try_element_at(table, F.coalesce("source", F.lit(""))).cast("double")
    totals = (
        slices.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .withColumn("given", given)
        .withColumn("natural", F.sqrt("size"))
        .withColumn(
            "scale", F.coalesce(F.avg("given").over(every) / F.avg("natural").over(every), F.lit(1.0))
        )
        .withColumn("weight", F.coalesce("given", F.col("natural") * F.col("scale")))
        .select(
            "source",
            F.ceil(F.col("size") / block_size).alias("blocks"),
            F.greatest(F.round(F.col("weight") * cycle_blocks / F.sum("weight").over(every)), F.lit(1)).cast("long").alias("share"),
        )
    )
    schedule = cycle_schedules(totals).withColumnsRenamed({"source": "slot_source", "place": "slot_place"})
    shares = totals.select(
        F.col("source").alias("share_source"),
        "share",
        F.collect_list(F.struct("blocks", "share")).over(every).alias("every"),
    ).select("share_source", "share", F.expr(_CHANGES).alias("changes"))
    in_slice = (
        Window.partitionBy("source", "slice")
        .orderBy(F.xxhash64("size", "id"), "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        rows.withColumn("inside", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
        .join(shares, F.col("source").eqNullSafe(F.col("share_source")))
        .withColumn("start", F.col("before") + F.col("inside"))
        .withColumn("block", F.floor(F.col("start") / block_size))
        .withColumn("turn", F.expr("block div share"))
        .withColumn("kind", F.expr("array_max(filter(changes, c -> c <= turn))"))
        .withColumn("place", F.col("block") % F.col("share"))
        .drop("before", "changes")
        .join(
            schedule,
            F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("kind") == F.col("cycle")) & (F.col("place") == F.col("slot_place")),
        )
    )
    columns = [c for c in docs.columns if c.lower() not in ("mix_block", "mix_start", "mix_slot")]
    return placed.select(
        *[F.col(f"doc.`{c}`").alias(c) for c in columns],
        F.col("block").alias("mix_block"),
        F.col("start").alias("mix_start"),
        (F.col("before") + (F.col("turn") - F.col("cycle")) * F.col("length") + F.col("slot")).alias("mix_slot"),
    )


def source_mix_places(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in the mix of all sources."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", "source", F.octet_length("text").alias("n_bytes")
    )
    return mix_sources(docs)
