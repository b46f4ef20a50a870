"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are compared by joining their binary trie with itself: pairs of
nodes go down together, the bits in which they differ add up, and a pair is
dropped once they exceed the limit. The top of the trie is cut into subtrees,
and each pair of subtrees within the limit is one group of rows for one task.
Equal fingerprints meet before that, so a group of copies is one entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter.operators.components import connected_components
from edgemeter.session import cut_lineage

_BITS = 64
#: Fingerprints of a subtree, about; subtrees double in number when it is exceeded.
_SUBTREE = 1 << 15
#: Node pairs handled at once, and the pairs of fingerprints below a node pair
#: from which on it is split further.
_PAIRS = 1 << 18
_SMALL = 8

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The majority bits of the XXH64 hashes of all word shingles; 0 without a word.

    Words are runs outside space and ``\\x09``-``\\x0D``, with A-Z lower-cased. A
    text with fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - shingle_words)
    shingles = zip(starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in shingles), np.uint64, last + 1)
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _with_fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)]
            signed = np.array(found, np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(signed)], names=["id", "version", "bits"])

    text = F.col(f"`{text_col}`")
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("version")).mapInArrow(
        hashed, "id long, version long, bits long"
    )


def _first_ones(values: np.ndarray, bit: int) -> np.ndarray:
    """For each place, the next one where ``bit`` is set."""
    places = np.where(values >> np.uint64(bit) & np.uint64(1), np.arange(len(values)), len(values))
    return np.append(np.minimum.accumulate(places[::-1])[::-1], len(values))


def trie_pairs(left: np.ndarray, right: np.ndarray, top: int, used: int, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``(i, j)`` with ``left[i]`` and ``right[j]`` at most ``limit`` bits apart.

    Both arrays are sorted and distinct, and each agrees in the bits above the
    ``top`` lowest, where the two differ in ``used`` bits. With ``left is right``
    each pair comes once.
    """
    same = left is right
    splits: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    stack = [(top, *(np.array([x]) for x in (0, len(left), 0, len(right), used)))]
    while stack:
        depth, a, a_end, b, b_end, differ = stack.pop()
        if len(a) > _PAIRS:
            half = len(a) // 2
            stack += [(depth, *(x[part] for x in (a, a_end, b, b_end, differ))) for part in (slice(half), slice(half, None))]
            continue
        size = (a_end - a) * (b_end - b)
        done = (size <= _SMALL) | (depth == 0)
        if done.any():
            width, n = (b_end - b)[done], size[done]
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            i = np.repeat(a[done], n) + inside // np.repeat(width, n)
            j = np.repeat(b[done], n) + inside % np.repeat(width, n)
            near = np.bitwise_count(left[i] ^ right[j]) <= limit
            if same:
                near &= i < j
            if near.any():
                yield i[near], j[near]
            a, a_end, b, b_end, differ = (x[~done] for x in (a, a_end, b, b_end, differ))
        if not len(a):
            continue
        depth -= 1
        if depth not in splits:
            ones = _first_ones(left, depth)
            splits[depth] = ones, ones if same else _first_ones(right, depth)
        a_mid, b_mid = np.minimum(splits[depth][0][a], a_end), np.minimum(splits[depth][1][b], b_end)
        mirrored = (a == b) if same else np.zeros(len(a), bool)
        children = []
        for x, x_end, y, y_end, more in (
            (a, a_mid, b, b_mid, 0),
            (a_mid, a_end, b_mid, b_end, 0),
            (a, a_mid, b_mid, b_end, 1),
            (a_mid, a_end, b, b_mid, 1),
        ):
            keep = (x < x_end) & (y < y_end) & (differ + more <= limit)
            if more and x is a_mid:
                keep &= ~mirrored
            children.append([v[keep] for v in (x, x_end, y, y_end, differ + more)])
        stack.append((depth, *(np.concatenate(c) for c in zip(*children, strict=True))))


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest linked place of each place; keeps one link per fingerprint, not one per pair."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(fingerprints: DataFrame, limit: int) -> DataFrame:
    """Links between distinct fingerprints that connect all pairs within the limit."""
    depth = max(2, math.ceil(math.log2(max(1, fingerprints.count()) / _SUBTREE)))
    masks = [sum(1 << b for b in bits) for n in range(limit + 1) for bits in combinations(range(depth), n)]
    top = F.shiftrightunsigned("bits", _BITS - depth)
    pairs = (
        fingerprints.select("bits", top.alias("own"), F.explode(F.array(*map(F.lit, masks))).alias("mask"))
        .withColumn("other", F.col("own").bitwiseXOR(F.col("mask")))
        .select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "bits")
    )

    def join(key: tuple, rows: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        bits = np.sort(rows.column("bits").to_numpy().view(np.uint64))
        cut = int(np.searchsorted(bits, np.uint64(high << (_BITS - depth)))) if high > low else 0
        left, right = (bits[:cut], bits[cut:]) if high > low else (bits, bits)
        found = trie_pairs(left, right, _BITS - depth, (low ^ high).bit_count(), limit) if len(left) and len(right) else iter(())
        root = _forest(len(bits), ((i, j + cut) for i, j in found))
        linked = np.flatnonzero(root != np.arange(len(bits)))
        return pa.table({"a": bits[linked].view(np.int64), "b": bits[root[linked]].view(np.int64)})

    return pairs.groupBy("low", "high").applyInArrow(join, "a long, b long")


def simhash_groups(
    docs: DataFrame,
    max_bits: int = 3,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents linked by near fingerprints, directly or in steps.

    ``component_id`` is the smallest id of the group, ``fingerprint`` 16 hex
    digits. Null, empty and blank texts have the fingerprint zero and link like
    any other. Repeated rows come back as often as they came; rows without an id
    can link others, and a group without any id has a null component. Other
    columns are left out.
    """
    hashed = cut_lineage(_with_fingerprints(docs, shingle_words, id_col, text_col))
    classes = hashed.groupBy("bits").agg(F.min("id").alias("first_id"))
    placed = _components(classes, max_bits)
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "component").select(F.col("bits").alias("class"), "component_id")
    return hashed.join(groups, F.col("bits") == F.col("class")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _components(classes: DataFrame, max_bits: int) -> DataFrame:
    """``classes``, which have a row per fingerprint ``bits``, with the ``component`` that each belongs to."""
    linked = connected_components(_links(classes.select("bits"), max_bits))
    return classes.join(linked, classes["bits"] == linked["node"], "left").select(
        *classes.columns, F.coalesce("component", "bits").alias("component")
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash_groups(spark.read.parquet(f"{tables}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame, max_bits: int = 3, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Of several texts with that id one stays, and of equal rows one. A document
    without an id stays only if its group has no other. Columns keep their names and
    order, whatever they are called. An empty table stays empty.
    """
    hashed = cut_lineage(_with_fingerprints(docs, shingle_words, "doc_id", "text"))
    one = F.struct(F.col("id").isNull().alias("without_id"), "id", "version")
    classes = hashed.groupBy("bits").agg(F.min(one).alias("one"))
    keepers = _components(classes, max_bits).groupBy("component").agg(F.min("one").alias("one"))
    keepers = keepers.select(F.col("one.id").alias("keeper"), F.col("one.version").alias("keeper_version"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("version"),
    )
    kept = rows.join(keepers, F.col("id").eqNullSafe(F.col("keeper")) & (F.col("version") == F.col("keeper_version")))
    # The join has left equal rows side by side, so this needs no further shuffle.
    first = F.row_number().over(Window.partitionBy("id", "version").orderBy("id"))
    return kept.withColumn("copy", first).where("copy = 1").select("doc.*")
