"""Client sessions kept up to date while log files are written, late or again.

The stream carries whole files: ``path``, ``written_at`` and gzip ``content``. Each
micro-batch unpacks its files and stores their totals per client and time slice, with
the file they came from, and notes which write of each file it holds. A later write
thus replaces all that an earlier one gave, without reading anything again, and
``sessions_so_far`` stitches sessions from the latest write of every file. A late file
can so lengthen a session or join two.

Both stores are overwritten by micro-batch id. Spark replays an unfinished
micro-batch with the same id after a restart, so no line is lost or counted twice.
The notes are written last: totals without a note don't count yet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgemeter import config as C
from edgemeter.operators.dimensions import only_registered
from edgemeter.operators.parse import classified_lines
from edgemeter.operators.sessions import (
    CLIENT,
    SESSION_GAP_SECONDS,
    client_slices,
    merged_slices,
    stitched_sessions,
)
from edgemeter.sources.raw_files import is_log_file, latest_writes, log_lines_of
from edgemeter.streaming.deliveries import overwrite_partition, read_or_none, start_batches

RAW_FILE_SCHEMA = "path string, written_at timestamp_ntz, content binary"

_SESSION_SCHEMA = (
    "domain string, client_ip string, user_agent string, session_start timestamp_ntz, "
    "session_end timestamp_ntz, requests bigint, bytes bigint"
)


def read_raw_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the written files that land as Parquet in a folder, in order of landing."""
    return (
        spark.readStream.schema(RAW_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


@dataclass(frozen=True)
class SessionStream:
    """Keeps the sessions of a period; ``state_dir`` holds the checkpoint and both stores."""

    state_dir: str
    period: C.BillingPeriod = C.DEFAULT_PERIOD
    gap_seconds: int = SESSION_GAP_SECONDS

    @property
    def slices(self) -> str:
        return f"{self.state_dir}/slices"

    @property
    def writes(self) -> str:
        return f"{self.state_dir}/writes"

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        logs = batch.where(is_log_file(F.col("path")))
        files = latest_writes(logs).dropDuplicates(["path"])
        lines = classified_lines(log_lines_of(files), self.period).where(F.col("line_status") == C.OK)
        number = F.lit(batch_id).alias("batch_id")
        slices = client_slices(lines, self.gap_seconds, keep=("file_name",))
        overwrite_partition(slices.select("*", number), self.slices)
        held = logs.groupBy("path").agg(F.max("written_at").alias("written_at"))
        overwrite_partition(held.select("*", number), self.writes)

    def start(self, raw_files: DataFrame, trigger_available_now: bool = True) -> StreamingQuery:
        """Start on a stream of written files, or go on where an earlier start ended."""
        return start_batches(raw_files, self._process, f"{self.state_dir}/checkpoint", trigger_available_now)

    def sessions_so_far(self, spark: SparkSession, registry: DataFrame) -> DataFrame:
        """Sessions on registered domains, from the latest write of every file that has come."""
        slices, writes = read_or_none(spark, self.slices), read_or_none(spark, self.writes)
        if slices is None or writes is None:
            return spark.createDataFrame([], _SESSION_SCHEMA)
        # A write that came twice counts from the last micro-batch that holds it.
        latest = writes.groupBy(F.col("path").alias("file_name")).agg(
            F.max_by("batch_id", F.struct("written_at", "batch_id")).alias("batch_id")
        )
        current = slices.join(latest, ["file_name", "batch_id"], "left_semi")
        sessions = stitched_sessions(merged_slices(only_registered(current, registry)), self.gap_seconds)
        return sessions.select(*CLIENT, "session_start", "session_end", "requests", "bytes")
