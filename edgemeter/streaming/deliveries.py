"""Streaming over delivered log files, each file counted once.

Log files land in a folder as they are delivered; each landed file holds the
lines of one or more deliveries with columns ``file_name``, ``line_no``,
``value``, ``delivery`` (1 for the first delivery of a file, 2 for a redelivery,
...) and ``delivered_at``. A delivery may span landed files and micro-batches, but
each block of ``BLOCK_LINES`` lines of it lands whole.

``DeliveryStream`` runs a Structured Streaming query whose ``foreachBatch`` sink

1. keeps the line positions that no earlier micro-batch and no lower delivery in
   this one has held: a redelivery adds what a delivery that broke off lacked;
2. stores how far each block of a file is counted with them, then hands the lines to
   a job-specific function, which removes repeated positions, and stores its result
   as the micro-batch's partial.

A line that was itself cut short stays as it first came.

Both writes overwrite the partition of the micro-batch id. Spark replays an
unfinished micro-batch with the same id after a restart, so a replay replaces
its earlier partial output instead of adding to it, and the checkpoint keeps
every landed file to exactly one micro-batch. State is one row per block of a
file, not per line. Results are the sum of the partials, read at any time.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LANDED_SCHEMA = (
    "file_name string, line_no bigint, value string, delivery int, delivered_at timestamp_ntz"
)


#: Lines of a delivery that always land together, so a huge file can spread over landed files.
BLOCK_LINES = 1_000_000


def line_block(line_no: Column) -> Column:
    """The block of its file that a line position belongs to."""
    return F.floor((line_no - 1) / BLOCK_LINES)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None while nothing has been written to it."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def overwrite_partition(df: DataFrame, path: str) -> None:
    """Store the rows of a micro-batch in place of an unfinished attempt's."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_batches(
    rows: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Hand the stream's micro-batches to ``process``: what is there now, or on and on each minute."""
    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def new_stretches(batch: DataFrame, counted: DataFrame | None) -> DataFrame:
    """``file_name, block, delivery, after, last_line``: which positions of each delivery are new.

    Those behind ``after`` are, up to ``last_line``. ``counted`` says how far each block
    was counted before.
    """
    stretches = batch.groupBy("file_name", line_block(F.col("line_no")).alias("block"), "delivery").agg(
        F.max("line_no").alias("last_line")
    )
    lower = Window.partitionBy("file_name", "block").orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("after", F.coalesce(F.max("last_line").over(lower), F.lit(0)))
    if counted is not None:
        before = counted.groupBy("file_name", "block").agg(F.max("last_line").alias("before"))
        stretches = stretches.join(before, ["file_name", "block"], "left").withColumn("after", F.greatest("after", "before")).drop("before")
    return stretches.where("last_line > after")


@dataclass(frozen=True)
class DeliveryStream:
    """A streaming job over landed deliveries, keeping per-micro-batch partials.

    ``per_batch(lines)`` maps the micro-batch's new lines (copies of a position may
    still be present; the job removes them if it needs to) to the rows to keep.
    ``state_dir`` holds the checkpoint, the partials and how far files are counted.
    """

    state_dir: str
    per_batch: Callable[[DataFrame], DataFrame]

    @property
    def checkpoint(self) -> str:
        return f"{self.state_dir}/checkpoint"

    @property
    def partials(self) -> str:
        return f"{self.state_dir}/partials"

    @property
    def counted(self) -> str:
        return f"{self.state_dir}/counted_lines"

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_or_none(spark, self.counted)
        if earlier is not None:
            earlier = earlier.filter(F.col("batch_id") != batch_id)
        overwrite_partition(new_stretches(batch, earlier).withColumn("batch_id", F.lit(batch_id)), self.counted)
        # Spark knows the size of a stored table: it sends a small one to the tasks that
        # read the lines, which then needn't be shuffled before they are parsed.
        new = read_or_none(spark, f"{self.counted}/batch_id={batch_id}")
        if new is None:
            return
        blocks = batch.withColumn("block", line_block(F.col("line_no")))
        lines = blocks.join(new, ["file_name", "block", "delivery"]).where("line_no > after").select(batch.columns)
        overwrite_partition(self.per_batch(lines).withColumn("batch_id", F.lit(batch_id)), self.partials)

    def start(self, landed: DataFrame, trigger_available_now: bool = True) -> StreamingQuery:
        """Start the query on a streaming DataFrame of landed deliveries."""
        return start_batches(landed, self._process, self.checkpoint, trigger_available_now)

    def partial_rows(self, spark: SparkSession) -> DataFrame | None:
        """All committed partial rows, or None before the first micro-batch."""
        partials = read_or_none(spark, self.partials)
        return None if partials is None else partials.drop("batch_id")


def read_landed(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the landed deliveries in order of landing, ``files_per_batch`` at a time."""
    return (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
