"""Log files whose requests also came under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter.session import fresh_dir
from edgemeter.sources.tables import Tables

#: Share of a file's requests that another file must hold as well.
LEAST_SHARE = 0.5


def contained_files(lines: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``file_name, other_file, shared_requests, share`` for files that others hold in large part.

    Pairs are not compared one by one. A file with a share s of its n requests in
    another must share at least one of any n - ceil(s n) + 1 of them, so it is enough
    to look up its rarest ones. Most files have that many requests that no other
    file holds, and drop out at once; lines that all files share are never looked up
    unless a file has little else. The pairs found are then counted in full.

    Requests are distinct texts, neither empty nor headers, compared by two 64-bit
    hashes. ``least_share`` is above 0.
    """
    spark = lines.sparkSession
    folder = fresh_dir(spark, "shared-requests")
    requests = (
        lines.where((F.col("value") != "") & ~F.col("value").startswith("#"))
        .select("file_name", F.xxhash64("value").alias("h1"), F.xxhash64(F.lit(1), "value").alias("h2"))
        .distinct()
    )
    requests.write.parquet(f"{folder}/requests")
    requests = spark.read.parquet(f"{folder}/requests")
    sizes = requests.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    held = requests.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("files")).where("files > 1")
    requests.join(held, ["h1", "h2"]).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # Requests of one file alone are the rarest and find nothing; they only use up places.
    looked_up = F.col("n") - F.ceil(F.lit(least_share) * F.col("n")) + 1
    totals = shared.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_shared")).join(sizes, "file_name")
    to_find = totals.select("file_name", "n", (looked_up - F.col("n") + F.col("n_shared")).alias("places")).where("places > 0")
    rarest = Window.partitionBy("file_name").orderBy("files", "h1", "h2")
    probes = shared.join(to_find, "file_name").withColumn("place", F.row_number().over(rarest)).where("place <= places")
    others = shared.select("h1", "h2", F.col("file_name").alias("other_file"))
    different = F.col("file_name") != F.col("other_file")
    pairs = probes.join(others, ["h1", "h2"]).where(different).select("file_name", "n", "other_file").distinct()

    mine = shared.select("file_name", "h1", "h2").join(pairs, "file_name")
    counted = mine.join(others, ["other_file", "h1", "h2"]).groupBy("file_name", "other_file", "n").agg(F.count(F.lit(1)).alias("shared_requests"))
    share = F.col("shared_requests") / F.col("n")
    return counted.where(share >= least_share).select("file_name", "other_file", "shared_requests", share.alias("share"))


def renamed_log_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files delivered again, wholly or in part, under another name."""
    return contained_files(Tables.of(spark, tables_dir).log_lines)
