"""Writers (and matching readers) for the billing outputs.

* usage summary: JSON lines, one nested record per registry row; refuses to
  overwrite, so a finished bill is never silently replaced.
* billing events: headerless, unquoted, tab-separated text with eleven fields;
  replaces earlier output.
* rejects: Parquet quarantine table.
* customer logs: gzip text files in a folder per group, many and mostly small.

All writes run on the executors as part files; nothing is collected.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.operators.events import EVENT_COLUMNS
from edgemeter.session import native_address

SUMMARY_SCHEMA = (
    "domain string, account_id string, project_id string, ssl_type string, "
    "bandwidth map<string,bigint>, request_count map<string,bigint>"
)
REJECTS_SCHEMA = "file_name string, line_no bigint, reason string, raw_line string"


def sink_usage_summary(summary: DataFrame, path: str) -> None:
    """Write the summary as JSON lines; fails if ``path`` already exists."""
    summary.select(
        "domain", "account_id", "project_id", "ssl_type", "bandwidth", "request_count"
    ).write.mode("errorifexists").json(path)


def read_usage_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a written summary back with its declared schema."""
    return spark.read.schema(SUMMARY_SCHEMA).json(path)


def event_text(events: DataFrame) -> DataFrame:
    """Each event as one tab-joined text line, quantity in decimal, nulls as ''."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in EVENT_COLUMNS]
    return events.select(F.concat_ws("\t", *cols).alias("value"))


def sink_billing_events(events: DataFrame, path: str) -> None:
    """Write events as headerless 11-field TSV part files, replacing earlier output."""
    event_text(events).write.mode("overwrite").text(path, lineSep="\n")


def read_billing_events(spark: SparkSession, path: str) -> DataFrame:
    """Read event text back by splitting each line on tabs."""
    t = F.split(F.col("value"), "\t", -1)
    cols = [F.get(t, i).alias(name) for i, name in enumerate(EVENT_COLUMNS[:-1])]
    quantity = F.get(t, len(EVENT_COLUMNS) - 1).try_cast("bigint").alias("quantity")
    return spark.read.text(path, lineSep="\n").select(*cols, quantity)


def sink_rejects(rejects: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the quarantine table of lines that were not billed."""
    rejects.select("file_name", "line_no", "reason", "raw_line").write.mode(mode).parquet(path)


def partition_folder(column: str, value: str | None) -> str:
    """``column=value`` as Spark names the folder of a partition."""
    if value is None:
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    return f"{column}=" + re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


def sink_text_by_group(lines: DataFrame, path: str, *groups: str) -> None:
    """Gzip text files of the column ``value``, one line each, under ``group=value/...``.

    ``path`` is a full address; fails if it exists. Rows of a group are brought together,
    so that few files arise, and large groups are split over several tasks and files.

    Tasks write the files themselves: on mounted folders Spark's writer starts several
    processes for each file, to set its mode, which takes longer than a small file's
    lines. A file gets its name when it is whole, and a repeated task gives its files
    the same names, so no line is delivered in part or twice.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(native_address(path))
        name = f"part-{TaskContext.get().partitionId():05d}.txt.gz"
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for group, members in groupby(rows, lambda row: row[:-1]):
            folder = "/".join([root, *map(partition_folder, groups, group)])
            unfinished = f"{root}/_unfinished/{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished, compression=None) as out, gzip.open(out, "wb", 6) as file:
                file.writelines(f"{row[-1] or ''}\n".encode() for row in members)
            store.create_dir(folder)
            store.move(unfinished, f"{folder}/{name}")
        yield from ()

    store, root = fs.FileSystem.from_uri(native_address(path))
    if store.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} already exists")
    store.create_dir(f"{root}/_unfinished")
    named = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in groups]
    together = lines.select(*named, "value").hint("rebalance", *groups).sortWithinPartitions(*groups)
    together.mapInArrow(write, "file string").write.format("noop").mode("overwrite").save()
    store.open_output_stream(f"{root}/_SUCCESS").close()
