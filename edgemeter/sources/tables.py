"""Readers for the metering inputs stored as Parquet tables.

The five inputs are:

* ``log_lines``       file_name, line_no, value: one row per delivered log line
* ``log_files``       file_name, pop, arrived_at: the delivery manifest
* ``domain_registry`` domain, account_id, ssl_type, project_id
* ``country_map``     line_no, country_code, region
* ``billing_periods`` period_name, start_text, end_text

``registry_snapshots``, for the report of registry changes, holds dated copies of the
registry: its columns and snapshot_date.

Readers only declare scans; Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import config as C


class NoLogInputError(RuntimeError):
    """Raised when a billing input holds no access-log lines at all.

    An empty input must never turn into an all-zero bill.
    """


class InvalidRegionError(ValueError):
    """Raised when the country map names a region outside the eight billing regions."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The metering inputs of one folder, read lazily.

    ``log_table`` names a catalog table to read the log lines from instead of
    ``<root>/log_lines.parquet``, such as one written by ``store_bucketed_log_lines``.
    ``requests`` is the path of a typed request table written by
    ``write_request_table``; reports over billable lines then read it, pruned to
    the period's event dates and to the columns they use, instead of parsing
    the raw lines again.
    """

    spark: SparkSession
    root: str
    log_table: str | None = None
    requests: str | None = None

    @staticmethod
    def of(spark: SparkSession, tables: "str | Tables") -> "Tables":
        """``tables`` itself if it is a ``Tables``, else the tables of that folder."""
        return tables if isinstance(tables, Tables) else Tables(spark, tables)

    @property
    def log_lines(self) -> DataFrame:
        if self.log_table is not None:
            return self.spark.table(self.log_table).select("file_name", "line_no", "value")
        return read_table(self.spark, self.root, "log_lines")

    @property
    def log_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "log_files")

    @property
    def domain_registry(self) -> DataFrame:
        return read_table(self.spark, self.root, "domain_registry")

    @property
    def country_map(self) -> DataFrame:
        return read_table(self.spark, self.root, "country_map")

    @property
    def billing_periods(self) -> DataFrame:
        return read_table(self.spark, self.root, "billing_periods")

    @property
    def registry_snapshots(self) -> DataFrame:
        return read_table(self.spark, self.root, "registry_snapshots")


def store_bucketed_log_lines(
    lines: DataFrame, table: str, buckets: int, path: str | None = None
) -> None:
    """Store log lines as a catalog table bucketed and sorted by file.

    All copies of a line position then sit in the same bucket, so every later
    de-duplication by position runs inside the scan's tasks with no shuffle.
    Pick ``buckets`` so one bucket is a few hundred MB; ``path`` puts the data
    in shared storage.
    """
    writer = (
        lines.select("file_name", "line_no", "value")
        .write.bucketBy(buckets, "file_name")
        .sortBy("file_name", "line_no")
        .mode("overwrite")
        .format("parquet")
    )
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def distinct_positions(lines: DataFrame) -> DataFrame:
    """Collapse rows that share (file_name, line_no): a redelivered file counts once.

    Rows at the same position are copies of one line, so a plain ``distinct`` over a
    projection that includes both key columns removes exactly the copies. Call it
    after projecting to the columns a query needs, so the shuffle carries parsed
    values rather than whole raw lines; ``distinct`` plans a hash aggregate with a
    map-side partial step, which also folds copies that sit in the same partition.
    """
    return lines.distinct()


def dealt_by_position(lines: DataFrame) -> DataFrame:
    """Bring the copies of each line position together before any work on the lines.

    For steps that keep whole lines and then call ``distinct_positions``: it would
    otherwise hold all of a task's input in memory to look for copies ahead of its
    shuffle. Now there is just one shuffle, and then each task holds its share of it.
    """
    return lines.repartition("file_name", "line_no")


def require_log_lines(lines: DataFrame) -> DataFrame:
    """Fail fast when there is no log input; reads at most one row."""
    if lines.isEmpty():
        raise NoLogInputError("no access-log lines found; refusing to bill an empty input")
    return lines


def scan_access_logs(log_lines: DataFrame) -> DataFrame:
    """Every delivered line once per (file_name, line_no), value unchanged.

    Headers and blank lines are kept. No input at all raises ``NoLogInputError``.
    """
    require_log_lines(log_lines)
    return distinct_positions(dealt_by_position(log_lines.select("file_name", "line_no", "value")))


def scan_domain_registry(domain_registry: DataFrame) -> DataFrame:
    """The registry exactly as given: every row, duplicates and nulls kept."""
    return domain_registry.select("domain", "account_id", "ssl_type", "project_id")


def validate_regions(country_map: DataFrame, regions: tuple[str, ...] = C.REGIONS) -> None:
    """Raise ``InvalidRegionError`` if any map line names an unknown region.

    A region outside the list would otherwise be dropped silently by the fixed
    eight-region reshape, losing billed traffic.
    """
    bad = (
        country_map.filter(~F.col("region").isin(*regions) | F.col("region").isNull())
        .select("region")
        .distinct()
        .limit(20)
        .collect()
    )
    if bad:
        raise InvalidRegionError(
            "country map names regions outside the billing regions: "
            + ", ".join(repr(r["region"]) for r in bad)
        )


def scan_country_map(country_map: DataFrame, regions: tuple[str, ...] = C.REGIONS) -> DataFrame:
    """The country map with line positions, after checking every region is allowed."""
    validate_regions(country_map, regions)
    return country_map.select("line_no", "country_code", "region")
