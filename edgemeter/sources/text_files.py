"""Readers for the raw text inputs: gzip access logs and headerless TSV dimensions.

These produce the same shapes as the Parquet tables, so every operator runs on
either. Files are read line by line, and a line's 1-based position is its rank among
the lines of its file, so no file has to fit in memory. The shuffle by file that
this takes also serves the later removal of repeated positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter.sources.tables import NoLogInputError


class MalformedDimensionError(ValueError):
    """Raised when a registry or country-map line has too few fields."""


def _text_lines(spark: SparkSession, path: str, *extra: Column) -> DataFrame:
    """``extra`` and each line's text; lines end in LF or CR LF."""
    value = F.col("value")
    text = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(value)
    return spark.read.text(path, lineSep="\n").select(*extra, text.alias("value"))


def _lines_with_positions(spark: SparkSession, pattern: str, name_depth: int) -> DataFrame:
    path_parts = F.split(F.col("_metadata.file_path"), "/")
    lines = _text_lines(
        spark,
        pattern,
        F.array_join(F.slice(path_parts, -name_depth, name_depth), "/").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    in_file = Window.partitionBy("file_name").orderBy("block", "row")
    return lines.select("file_name", F.row_number().over(in_file).cast("bigint").alias("line_no"), "value")


def read_access_log_files(
    spark: SparkSession, root: str, glob: str = "*/access_*.log.gz"
) -> DataFrame:
    """(file_name, line_no, value) for every line of the log files under ``root``.

    ``file_name`` is the path relative to ``root`` (as many trailing components as
    the glob has). The glob is part of the path, so a glob that matches nothing
    fails instead of producing an empty, all-zero bill.
    """
    depth = glob.count("/") + 1
    try:
        lines = _lines_with_positions(spark, f"{root.rstrip('/')}/{glob}", depth)
    except Exception as exc:  # the reader raises when the glob matches no file
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise NoLogInputError(f"no log file matches {root}/{glob}") from exc
        raise
    return lines


def require_fields(tokens_df: DataFrame, n: int, what: str) -> None:
    short = tokens_df.filter(F.size("t") < n).limit(5).collect()
    if short:
        raise MalformedDimensionError(
            f"{what} has lines with fewer than {n} tab-separated fields: "
            + ", ".join(repr(r["value"]) for r in short)
        )


def read_domain_registry_file(spark: SparkSession, path: str) -> DataFrame:
    """Headerless registry TSV: domain, account_id, ssl_type, project_id.

    Extra fields are ignored; a line with fewer than four fields, blank lines
    included, fails the read. An empty SSL type becomes null, as in the table.
    """
    raw = _text_lines(spark, path).select("value", F.split("value", "\t", -1).alias("t"))
    require_fields(raw, 4, "domain registry")
    return raw.select(
        F.get("t", 0).alias("domain"),
        F.get("t", 1).alias("account_id"),
        F.nullif(F.get("t", 2), F.lit("")).alias("ssl_type"),
        F.get("t", 3).alias("project_id"),
    )


def read_country_map_file(spark: SparkSession, path: str) -> DataFrame:
    """Headerless country-map TSV as (line_no, country_code, region), quotes kept."""
    lines = _lines_with_positions(spark, path, 1).select(
        "line_no", "value", F.split("value", "\t", -1).alias("t")
    )
    require_fields(lines, 2, "country map")
    return lines.select(
        "line_no", F.get("t", 0).alias("country_code"), F.get("t", 1).alias("region")
    )
