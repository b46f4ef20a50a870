"""Remove passages that stand in a corpus more than once, word for word.

A passage is a window of consecutive words. Every window belongs to the place of
the smallest hash among its short word groups, its anchor, so equal windows have
equal anchors wherever they stand. Windows in a row with the same anchor form a
segment. Only segments whose anchor occurs again can hold a repeated window; equal
ones are fetched once, with their number. They are dealt to shards by anchor. Each
shard builds an FM-index and streams its segments through it: where at least a
window's length is found again, the words go.

A crowded anchor doesn't crowd a task: a shard above a size is cut into blocks, and
each block's segments meet each other block's index in a task of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.llm.fm_index import FMIndex
from edgemeter.llm.word_scan import TextBuffer, mix, scan_words, slices_by_bytes
from edgemeter.session import fresh_dir

#: Words of an anchor, at most.
_ANCHOR = 8
#: Words that a shard aims at, and those from which on it is cut into blocks.
_SHARD_WORDS = 1 << 19
_BLOCK_WORDS = 1 << 21

_BLANKS = re.compile(r"[\x20\x09-\x0D]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def segments(words: np.ndarray, text: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``text, start, length, anchor, content`` of each segment.

    ``words`` are the words' hashes in reading order, ``text`` the number of the text
    that each is from. The windows of a segment share their anchor's place, the first
    one if the smallest hash comes twice, so no two of them are equal. ``content`` is
    a hash of the segment's words.
    """
    short = min(_ANCHOR, window)
    n = len(words) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    groups = np.zeros(len(words) - short + 1, np.uint64)
    for i in range(short):
        groups = groups * _ODD + words[i : i + len(groups)]
    least, at, most, span = mix(groups), np.arange(len(groups)), window - short + 1, 1
    while span < most:
        step = min(span, most - span)
        right = least[step:] < least[:-step]
        at = np.where(right, at[step:], at[:-step])
        least = np.where(right, least[step:], least[:-step])
        span += step
    whole = text[:n] == text[window - 1 :]
    new = np.ones(n, bool)
    new[1:] = (at[1:] != at[:-1]) | ~whole[:-1]
    start = np.flatnonzero(new & whole)
    last = np.ones(n, bool)
    last[:-1] = new[1:] | ~whole[1:]
    length = np.flatnonzero(last & whole) - start + window
    # Sums of hashes times powers of an odd number, brought to a common power.
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(words) - 1, _ODD)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(words * powers, dtype=np.uint64))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(words) - 1, _INVERSE)), dtype=np.uint64)
    content = mix((sums[start + length] - sums[start]) * inverse[start] + length.astype(np.uint64))
    return text[start], start, length, least[start], content


def _words_by_text(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of rows with their words' hashes, texts and each text's first word."""
    for some in slices_by_bytes(batch, column):
        words = scan_words(TextBuffer.of(some.column(column)))
        yield some, words.hash, words.text, np.searchsorted(words.text, np.arange(len(some)))


def _segment_places(docs: DataFrame, window: int) -> DataFrame:
    """Every segment of every text, without its words: ``id, version, anchor, content, start, length``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, words, text, first in _words_by_text(batch, 2):
                of, start, length, anchor, content = segments(words, text, window)
                yield pa.record_batch(
                    [
                        some.column(0).take(pa.array(of)),
                        some.column(1).take(pa.array(of)),
                        pa.array(anchor.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        pa.array((start - first[of]).astype(np.int32)),
                        pa.array(length.astype(np.int32)),
                    ],
                    names=["id", "version", "anchor", "content", "start", "length"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {kind}, version long, anchor long, content long, start int, length int")


def _fetched(places: DataFrame, docs: DataFrame) -> DataFrame:
    """``anchor, content, n, words``: the segments at ``places`` with their words' hashes, eight bytes each."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, words, _, first in _words_by_text(batch, 0):
                wanted = some.column(1)
                rows = np.repeat(np.arange(len(some)), wanted.value_lengths().to_numpy(zero_copy_only=False))
                anchor, content, n, start, length = (wanted.flatten().field(i) for i in range(5))
                begin = first[rows] + start.to_numpy()
                data = [words[b : b + size].tobytes() for b, size in zip(begin.tolist(), length.to_pylist(), strict=True)]
                yield pa.record_batch([anchor, content, n, pa.array(data, pa.binary())], names=["anchor", "content", "n", "words"])

    wanted = places.groupBy("id", "version").agg(
        F.collect_list(F.struct("anchor", "content", "n", "start", "length")).alias("wanted")
    )
    return _with_text(docs, wanted, "inner").select("text", "wanted").mapInArrow(
        fetch, "anchor long, content long, n long, words binary"
    )


def _with_text(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with what was found for each text."""
    right = found.withColumnsRenamed({"id": "found_id", "version": "found_version"})
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
    return docs.join(right, same, how).drop("found_id", "found_version")


def _search(window: int):
    """Looks the segments of one block up in the index of another; returns where windows are found again."""

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        index_block, query_block = key[1].as_py(), key[2].as_py()
        block, anchor, content, n = (rows.column(c).to_numpy() for c in ("own", "anchor", "content", "n"))
        values = np.frombuffer(b"".join(rows.column("words").to_pylist()), np.uint64)
        lengths = np.array([len(w) // 8 for w in rows.column("words").to_pylist()])

        def part(of: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            mine = block == of
            return values[np.repeat(mine, lengths)], lengths[mine], mine

        indexed, indexed_lengths, inside = part(index_block)
        queries, query_lengths, asked = part(query_block)
        if not len(indexed) or not len(queries):
            return pa.table({"anchor": [], "content": [], "from": [], "to": []}, _FOUND)
        index = FMIndex(indexed, indexed_lengths, n[inside])
        # In its own block a segment finds itself.
        matched = index.matching_statistics(queries, query_lengths, 2 if index_block == query_block else 1)
        at = np.flatnonzero(matched >= window)
        first = np.cumsum(query_lengths) - query_lengths
        segment = np.searchsorted(first, at, "right") - 1
        # Matches that begin one behind the other are one stretch.
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (segment[1:] != segment[:-1])
        last = np.append(new[1:], True)[: len(at)]
        start, end, segment = at[new] - first[segment[new]], (at + matched[at])[last] - first[segment[last]], segment[new]
        return pa.table(
            {"anchor": anchor[asked][segment], "content": content[asked][segment], "from": start, "to": end}, _FOUND
        )

    return search


_FOUND = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("from", pa.int64()), ("to", pa.int64())])


def _repeated_stretches(fetched: DataFrame, sizes: DataFrame, shards: int, window: int) -> DataFrame:
    """``anchor, content, from, to``: the stretches of each segment that occur again."""
    blocks = F.col("blocks")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), blocks - 1),
            lambda other: F.array_distinct(F.array(F.struct(F.col("own").alias("i"), other.alias("j")), F.struct(other.alias("i"), F.col("own").alias("j")))),
        )
    )
    dealt = (
        fetched.withColumn("shard", F.pmod("anchor", F.lit(shards)))
        .join(sizes, "shard")
        .withColumn("own", F.pmod(F.xxhash64("content"), blocks).cast("int"))
        .select("shard", "own", "anchor", "content", "n", "words", F.inline(pairs))
    )
    return dealt.groupBy("shard", "i", "j").applyInArrow(_search(window), "anchor long, content long, from long, to long")


def without_stretches(text: str, stretches: list[tuple[int, int]]) -> tuple[int, int, str]:
    """The number of words, of those inside the stretches, and the others joined by single blanks."""
    words = [w for w in _BLANKS.split(text) if w]
    if not stretches:
        return len(words), 0, " ".join(words)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, [s for s, _ in stretches], 1)
    np.add.at(edge, [e for _, e in stretches], -1)
    stays = np.cumsum(edge[:-1]) == 0
    kept = [w for w, k in zip(words, stays.tolist(), strict=True) if k]
    return len(words), len(words) - len(kept), " ".join(kept)


def drop_repeated_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` without the words that any repeated window covers.

    Words are runs outside space and ``\\x09``-``\\x0D``, compared exactly. A window
    counts as repeated if its words also begin at any other place, in the same text
    or another; all its copies go. What is left is joined by single blanks.

    A null text has no words. Texts shorter than a window stay. Repeated rows and
    rows that share an id or have none are texts of their own, so equal long texts
    empty each other. Other columns are left out.
    """
    folder = fresh_dir(docs.sparkSession, "passages")
    read = docs.sparkSession.read.parquet
    texts = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.xxhash64(f"`{text_col}`").alias("version"), F.coalesce(f"`{text_col}`", F.lit("")).alias("text")
    )
    _segment_places(texts, window).write.parquet(f"{folder}/places")
    places = read(f"{folder}/places")
    again = places.groupBy("anchor").agg(F.count(F.lit(1)).alias("all")).where(F.col("all") > 1).select("anchor")
    # Written first: Spark splits a crowded anchor only in a join of two plain tables.
    again.write.parquet(f"{folder}/anchors")
    places.join(read(f"{folder}/anchors"), "anchor", "left_semi").write.parquet(f"{folder}/suspects")
    suspects = read(f"{folder}/suspects")
    place = F.struct("id", "version", "start", "length")
    suspects.groupBy("anchor", "content").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("n")).select(
        "anchor", "content", "n", "place.*"
    ).write.parquet(f"{folder}/different")
    different = read(f"{folder}/different")

    words = different.agg(F.sum("length")).first()[0] or 0
    shards = words // _SHARD_WORDS + 1
    sizes = different.groupBy(F.pmod("anchor", F.lit(shards)).alias("shard")).agg(
        F.ceil(F.sum("length") / _BLOCK_WORDS).cast("int").alias("blocks")
    )
    found = _repeated_stretches(_fetched(different, texts), sizes, shards, window)
    stretches = (
        suspects.join(found, ["anchor", "content"])
        .groupBy("id", "version")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("stretches"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices_by_bytes(batch, 1):
                kept = [
                    without_stretches(text.as_py(), [(s["from"], s["to"]) for s in found.as_py() or []])
                    for text, found in zip(some.column(1), some.column(2), strict=True)
                ]
                n_words, n_removed, text = (list(c) for c in zip(*kept, strict=True))
                yield pa.record_batch(
                    [some.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(text, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return _with_text(texts, stretches, "left").select("id", "text", "stretches").mapInArrow(
        cut, f"doc_id {kind}, n_words long, n_removed long, text string"
    )


def repeated_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words lost per document and a digest of the text that stays."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
