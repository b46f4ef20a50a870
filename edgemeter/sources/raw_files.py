"""Reads the metering inputs out of a table of raw files.

The table has ``path, written_at, content`` and a row for each time a file was
written, as an object store's listing with contents gives. A later write replaces
an earlier one. Gzip logs are unpacked in pieces, so a file's text is never held
whole, and each line keeps its path and position.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.sources.text_files import require_fields

_PIECE = 1 << 16


def is_log_file(path: Column) -> Column:
    return path.endswith(".log.gz")


def latest_writes(raw_files: DataFrame, until: str | None = None) -> DataFrame:
    """The last write of each path, or the last one up to and including ``until``.

    Paths and times find them, so no content is shuffled unless there are very many
    files. Copies of a row stay copies.
    """
    writes = raw_files if until is None else raw_files.where(F.col("written_at") <= F.lit(until).cast("timestamp_ntz"))
    last = writes.groupBy("path").agg(F.max("written_at").alias("written_at"))
    return writes.join(last, ["path", "written_at"], "left_semi")


def unpacked_lines(content: bytes) -> Iterator[list[str]]:
    """The lines of a gzip file in stretches, without their ends (LF or CR LF).

    Members in a row are one file. A file that breaks off gives what it holds.
    """
    unpack, rest = zlib.decompressobj(31), b""
    between = True  # members may be followed by zero bytes
    for start in range(0, len(content), _PIECE):
        piece = content[start : start + _PIECE]
        while piece := piece.lstrip(b"\0") if between else piece:
            text = rest + unpack.decompress(piece)
            piece, between = unpack.unused_data, unpack.eof
            if between:
                unpack = zlib.decompressobj(31)
            whole, end, rest = text.rpartition(b"\n")
            if end:
                yield [line.removesuffix("\r") for line in whole.decode("utf-8", "replace").split("\n")]
    if rest:
        yield [rest.decode("utf-8", "replace").removesuffix("\r")]


def log_lines_of(raw_files: DataFrame) -> DataFrame:
    """``file_name, line_no, value`` for every line of the gzip logs among ``raw_files``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                before = 0
                for lines in unpacked_lines(content.as_py()):
                    numbers = pa.array(range(before + 1, before + len(lines) + 1), pa.int64())
                    names = pa.array([path.as_py()] * len(lines), pa.string())
                    yield pa.record_batch([names, numbers, pa.array(lines, pa.string())], names=["file_name", "line_no", "value"])
                    before += len(lines)

    logs = raw_files.where(is_log_file(F.col("path"))).select("path", "content")
    return logs.mapInArrow(unpack, "file_name string, line_no long, value string")


def _table_lines(raw_files: DataFrame, pattern: str) -> DataFrame:
    """``line_no, value, t`` for the lines of the matching text files, each file once; ``t`` holds the fields."""
    text = F.regexp_replace(F.col("content").cast("string"), r"\r?\n\z", "")
    once = raw_files.where(F.col("path").rlike(pattern) & (F.octet_length("content") > 0)).dropDuplicates(["path"])
    lines = once.select(F.posexplode(F.split(text, r"\r?\n", -1)).alias("at", "value"))
    return lines.select((F.col("at") + 1).cast("long").alias("line_no"), "value", F.split("value", "\t", -1).alias("t"))


def domain_registry_of(raw_files: DataFrame) -> DataFrame:
    """The registry that all ``domain_registry_*.tsv`` files make up; repeated rows stay."""
    lines = _table_lines(raw_files, r"(^|/)domain_registry_[^/]*\.tsv\z")
    require_fields(lines, 4, "domain registry")
    names = ("domain", "account_id", "ssl_type", "project_id")
    return lines.select(*[F.get("t", i).alias(name) for i, name in enumerate(names)])


def country_map_of(raw_files: DataFrame) -> DataFrame:
    """The lines of ``country_map.tsv`` with their positions."""
    lines = _table_lines(raw_files, r"(^|/)country_map\.tsv\z")
    require_fields(lines, 2, "country map")
    return lines.select("line_no", F.get("t", 0).alias("country_code"), F.get("t", 1).alias("region"))
