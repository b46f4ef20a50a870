"""Approximate nearest neighbours by cosine with multi-probe p-stable hashing.

On unit vectors the largest cosine is the smallest Euclidean distance, for which
rounded Gaussian projections are a hash: near vectors often share a bucket. A
query also visits the buckets next to its own, in the order in which they are
likely to hold a near vector (the squared distance to the borders crossed). The
candidates of all tables are ranked by their exact cosine.

Equal vectors are one entry with the few smallest ids that can matter, so copies
cost nothing. Large buckets are cut into slices that a query visits one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter.session import cut_lineage


@dataclass(frozen=True)
class Hashing:
    """``tables`` hash tables of ``projections`` projections, cut into steps of ``width``."""

    tables: int = 8
    projections: int = 6
    width: float = 1.5
    probes: int = 120
    slice_rows: int = 4096
    seed: int = 7


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in getattr(column, "chunks", [column])])
    return flat.astype(np.float64).reshape(len(column), -1)


def _buckets(hashing: Hashing, probes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``table`` and ``bucket`` to rows of ``entry, embedding, ids``: one row per bucket visited."""
    moves = np.array(list(product((0, -1, 1), repeat=hashing.projections)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = None
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                vectors = _matrix(part.column(1))
                if random is None:
                    random = np.random.default_rng(hashing.seed)
                    lines = random.standard_normal((hashing.tables, vectors.shape[1], hashing.projections))
                    shifts = random.random((hashing.tables, 1, hashing.projections))
                unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                steps = unit @ lines / hashing.width + shifts
                cells = np.floor(steps).astype(np.int64)
                inside = steps - cells
                # Cost of the moves 0, 1 and -1: nothing, or the squared way to the border crossed.
                cost = np.stack([np.zeros_like(inside), (1 - inside) ** 2, inside**2], axis=-1)
                total = sum(cost[:, :, p, moves[:, p]] for p in range(hashing.projections))
                best = np.argsort(total, axis=-1, kind="stable")[:, :, :probes]
                visited = (cells[:, :, None, :] + moves[best]) & 0xFF
                keys = (visited << (8 * np.arange(hashing.projections))).sum(axis=-1)
                table, row, _ = (x.ravel() for x in np.indices(keys.shape))
                yield pa.record_batch(
                    [*part.take(pa.array(row)).columns, pa.array(table), pa.array(keys.ravel())],
                    names=["entry", "embedding", "ids", "table", "bucket"],
                )

    return visit


def _best(queries: DataFrame, index: DataFrame, keys: list[str], k: int) -> DataFrame:
    """For rows that share ``keys``: each query entry's ``k`` nearest, as ``entry, vec_id, score``."""

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        none = pa.table({"entry": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(left) or not len(right):
            return none
        first = np.array([i[0] for i in right["ids"].to_pylist()])
        right = right.take(pa.array(np.argsort(first)))  # equal cosines: smaller ids first
        vectors, ids = _matrix(right["embedding"]), right["ids"].to_pylist()
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        found = []
        for at in range(0, len(left), 512):
            part = left.slice(at, 512)
            asked = _matrix(part["embedding"])
            asked_norms = np.sqrt((asked * asked).sum(axis=1))
            close = np.round(asked @ vectors.T / np.outer(asked_norms, norms), 12)
            order = np.argsort(-close, axis=1, kind="stable")[:, :k]
            for q, entry in enumerate(part["entry"].to_pylist()):
                # Summed pair by pair, so that a pair's score is the same in every bucket.
                exact = (vectors[order[q]] * asked[q]).sum(axis=1) / (norms[order[q]] * asked_norms[q])
                found += [(entry, i, s) for o, s in zip(order[q], exact.tolist(), strict=True) for i in ids[o]]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found, strict=True), none.schema.types, strict=True)], names=none.column_names)

    # New columns on one side: both sides may come from the same table.
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    return queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(rank, "entry long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 5,
    hashing: Hashing = Hashing(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest cosine found for each query row.

    ``is_query`` is an SQL condition on the input. A query is no neighbour of
    itself; equal scores rank by the smaller id. Rows without an id, and vectors
    that are null, zero, of another length than most, or hold a null or
    non-finite number take no part. A repeated id counts once per different
    vector. Queries whose buckets hold too few rows are compared with all rows,
    in blocks, so each gets ``k`` neighbours or all there are.
    """
    good = "forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    rows = (
        vectors.select(
            F.col(f"`{id_col}`").cast("long").alias("vec_id"),
            F.col(f"`{vector_col}`").cast("array<double>").alias("embedding"),
            F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
        )
        .where(F.col("vec_id").isNotNull() & F.expr(good))
        .distinct()
    )
    length = rows.agg(F.mode(F.size("embedding"))).first()[0]
    rows = rows.where(F.size("embedding") == F.lit(length))
    copies = Window.partitionBy("embedding", "asks").orderBy("vec_id")
    entries = cut_lineage(
        rows.withColumn("n", F.row_number().over(copies))
        .where(F.col("n") <= k + 1)
        .groupBy("embedding")
        .agg(
            F.slice(F.sort_array(F.collect_list("vec_id")), 1, k + 1).alias("ids"),
            F.bool_or("asks").alias("asks"),
        )
        .withColumn("entry", F.monotonically_increasing_id())
    )
    shape = "entry long, embedding array<double>, ids array<long>, table long, bucket long"
    listed = entries.select("entry", "embedding", "ids")
    index = listed.mapInArrow(_buckets(hashing, 1), shape)
    visits = entries.where("asks").select("entry", "embedding", "ids").mapInArrow(_buckets(hashing, hashing.probes), shape)
    # Kept, because both sides of the search need it.
    slices = cut_lineage(
        index.groupBy("table", "bucket").agg(F.ceil(F.count(F.lit(1)) / hashing.slice_rows).alias("slices"))
    )
    keys = ["table", "bucket", "slice"]
    near = _best(
        visits.join(slices, ["table", "bucket"]).withColumn("slice", F.explode(F.expr("sequence(0L, slices - 1)"))),
        index.join(slices, ["table", "bucket"]).withColumn("slice", F.expr("pmod(xxhash64(entry), slices)")),
        keys,
        k + 1,
    )
    near = cut_lineage(_smallest(near, k + 1))

    total = entries.agg(F.sum(F.size("ids"))).first()[0] or 0
    few = entries.where("asks").join(near.where(F.size("near") >= min(k + 1, total)), "entry", "left_anti")
    blocks = max(1, -(-entries.count() // hashing.slice_rows))
    rest = _best(
        few.select("entry", "embedding", "ids", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("slice")),
        listed.withColumn("slice", F.pmod(F.xxhash64("entry"), F.lit(blocks)).cast("int")),
        ["slice"],
        k + 1,
    )
    found = near.join(few, "entry", "left_anti").union(_smallest(rest, k + 1))
    return (
        rows.where("asks")
        .join(entries.select("embedding", "entry"), "embedding")
        .join(found, "entry")
        .select(
            F.col("vec_id").alias("query_id"),
            F.posexplode(F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("vec_id")), 1, k)).alias("at", "n"),
        )
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "n.vec_id", (-F.col("n.far")).alias("score"))
    )


def _smallest(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of what all buckets found for an entry, nearest first."""
    order = Window.partitionBy("entry").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("entry", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= k)
        .groupBy("entry")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near"))
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return nearest_neighbours(spark.read.parquet(f"{tables}/embeddings.parquet"), "vec_id % 50 = 0")
