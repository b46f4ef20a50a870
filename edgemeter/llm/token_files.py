"""Token files for training: all documents' tokens in ascending order of their ids.

A corpus is a row of files; each holds a range of documents:

* the number of documents without an id (they come first), the smallest id, the
  number of tokens and the bytes of a token (2 or 4), as 64-bit integers;
* the documents' ids, less the smallest, in Elias-Fano code;
* where each document ends in the token array, in Elias-Fano code;
* the tokens, one after another.

So a document is found by number without a table of 64-bit offsets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.llm.elias_fano import EliasFano
from edgemeter.llm.shared_files import map_file, write_parts
from edgemeter.llm.tokens import encoded_texts, tokenizer_path
from edgemeter.session import fresh_dir

#: Tokens in a file; a task writes as many files as its documents need.
_FILE_TOKENS = 1 << 25


@dataclass
class TokenFile:
    """One mapped file."""

    without_id: int
    smallest: int
    ids: EliasFano
    ends: EliasFano
    tokens: np.ndarray

    @classmethod
    def open(cls, uri: str) -> TokenFile:
        data = map_file(uri)
        without_id, smallest, count, width = (int(x) for x in data[:32].view("<i8"))
        ids, used = EliasFano.read(data[32:])
        ends, more = EliasFano.read(data[32 + used :])
        start = 32 + used + more
        return cls(without_id, smallest, ids, ends, data[start : start + count * width].view(f"<u{width}"))

    def documents(self, first: int, last: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, start in the file and tokens of the documents with these numbers."""
        index = np.arange(first, last)
        ends = self.ends.select(index)
        starts = np.append(self.ends.select(index[:1] - 1) if first else [0], ends[:-1]) if last > first else ends
        with_id = index >= self.without_id
        ids = np.zeros(len(index), np.int64)
        ids[with_id] = self.ids.select(index[with_id] - self.without_id)
        for known, doc, start, end in zip(with_id, ids, starts, ends, strict=True):
            yield (int(doc) + self.smallest if known else None), int(start), self.tokens[start:end]


def _write_file(folder: str, docs: list[int | None], tokens: list[np.ndarray]) -> str:
    known = np.array([d for d in docs if d is not None], dtype=np.int64)
    smallest = int(known[0]) if len(known) else 0
    ids = np.concatenate(tokens)
    width = 2 if ids.max() < 1 << 16 else 4
    uri = f"{folder}/{uuid.uuid4().hex}.tokens"
    header = np.array([len(docs) - len(known), smallest, len(ids), width], "<i8")
    ends = np.fromiter(accumulate(map(len, tokens)), np.int64, len(tokens))
    boundaries = [*EliasFano.encode(known - smallest).parts(), *EliasFano.encode(ends).parts()]
    write_parts(uri, [header, *boundaries, ids.astype(f"<u{width}")])
    return uri


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all documents to token files; returns the files in order.

    Columns: ``file, n_docs, n_tokens, tokens_before``. Each text (null: empty)
    ends with the token ``end``. Documents without an id come first, repeated ids
    stand next to each other. An empty table gives no file. Each file is written
    under a name of its own and listed only when its task succeeds, so a repeated
    task leaves no half-written or doubled data in the list.
    """
    schema = pa.schema([("part", pa.int64()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: list[int | None] = []
        tokens: list[np.ndarray] = []
        size = part = 0
        for batch in batches:
            part = batch.column(0)[0].as_py() if len(batch) else part
            for doc, ids in zip(batch.column(1).to_pylist(), encoded_texts(batch.column(2), tokenizer_file, end), strict=True):
                if size + len(ids) > _FILE_TOKENS and docs:
                    yield pa.record_batch([[part], [_write_file(folder, docs, tokens)], [len(docs)], [size]], schema=schema)
                    docs, tokens, size, part = [], [], 0, part + 1
                docs.append(doc)
                tokens.append(ids.astype("<u2") if ids.max() < 1 << 16 else ids)
                size += len(ids)
        if docs:
            yield pa.record_batch([[part], [_write_file(folder, docs, tokens)], [len(docs)], [size]], schema=schema)

    spark = docs.sparkSession
    in_order = (
        docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .select(F.monotonically_increasing_id().alias("part"), "id", "text")
    )
    listed = f"{folder}/files"
    in_order.mapInArrow(write, "part long, file string, n_docs long, n_tokens long").write.parquet(listed)
    # One short row per file: the list is as small as a folder listing.
    files = sorted(spark.read.parquet(listed).collect(), key=lambda r: r["part"])
    before = [0, *accumulate(r["n_tokens"] for r in files)]
    return spark.createDataFrame(
        [(r["file"], r["n_docs"], r["n_tokens"], b) for r, b in zip(files, before, strict=False)],
        "file string, n_docs long, n_tokens long, tokens_before long",
    )


def read_token_files(files: DataFrame, docs_per_read: int = 4096) -> DataFrame:
    """Every document of listed token files: ``doc_id, start, n_tokens, tokens``.

    ``start`` counts the tokens of all documents before it, over all files;
    ``tokens`` holds little-endian unsigned 32-bit integers. Files are read in
    stretches of documents, so one file is spread over many tasks.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                opened = TokenFile.open(row["file"])
                for first in range(row["first"], min(row["first"] + docs_per_read, row["n_docs"]), 256):
                    last = min(first + 256, row["first"] + docs_per_read, row["n_docs"])
                    found = [
                        (doc, row["tokens_before"] + start, len(ids), ids.astype("<u4").tobytes())
                        for doc, start, ids in opened.documents(first, last)
                    ]
                    yield pa.record_batch(
                        [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema
                    )

    stretches = files.select(
        "file", "n_docs", "tokens_before", F.explode(F.sequence(F.lit(0), F.col("n_docs") - 1, F.lit(docs_per_read))).alias("first")
    )
    return stretches.repartition(max(1, files.count()), "file", "first").mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")


def token_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents' token files and read every document back, with a checksum of its tokens."""
    folder = fresh_dir(spark, "token-files")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    files = write_token_files(docs, folder, tokenizer_path(), end=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
