"""Drop lines that many documents share, such as menus, notices and licence texts.

A line's key is the line without blanks (space, ``\\x09``-``\\x0D``) at its ends
and with A-Z lower-cased. A key that is long enough and stands in enough
documents loses all its lines, except in the document with the largest id.

Only slim rows are shuffled to find the lines (two hashes, the id, a position);
a line that a third of all documents hold is one partial count per task, and
several tasks look up its places. The texts move once, to meet the positions that
they lose.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.operators.joins import join_uneven

_BLANKS = " \t\n\x0b\x0c\r"


def _lines(text: F.Column) -> F.Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with shared lines cut from the text, plus ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line and comes back as the empty text; a
    document may lose all lines. Rows that share an id are one document with
    several texts: they count once and keep their lines together. Rows without
    an id count as one document that ranks below all others. Input columns named
    like the two counts give way to them; all other columns stay.
    """
    base = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{text_col}`").alias("text"),
    )
    key = F.translate(
        F.btrim(F.col("line"), F.lit(_BLANKS)), string.ascii_uppercase, string.ascii_lowercase
    )
    lines = (
        base.select("id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .where(F.length(F.btrim(F.col("line"), F.lit(_BLANKS))) >= min_chars)
        .select("id", "version", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
    )
    shared = (
        lines.select("h1", "h2", "id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    lost = (
        join_uneven(lines, shared, "h1", "h2")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("lost_id"), F.col("version").alias("lost_version"))
        .agg(F.collect_set("pos").alias("lost"))
    )
    all_lines = _lines(F.col("text"))
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("lost")),
        lambda i: F.get(F.col("lines"), i),
    )
    joined = base.join(
        lost.hint("shuffle_hash"),
        F.col("id").eqNullSafe(F.col("lost_id")) & (F.xxhash64("text") == F.col("lost_version")),
        "left",
    ).withColumn("lines", all_lines)
    new = {
        text_col: F.when(F.col("lost").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("lost"), F.lit(0)).cast("long"),
    }
    columns = [c for c in docs.columns if c == text_col or c.lower() not in ("n_lines", "n_dropped")]
    return joined.select(
        *[new[c].alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in columns],
        new["n_lines"].alias("n_lines"),
        new["n_dropped"].alias("n_dropped"),
    )


def shared_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Lines lost per document and a digest of the text that stays."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256")
    )


#: The same report for DuckDB, over a view named ``documents``.
SHARED_LINE_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
), keyed AS (
  SELECT doc_id, pos, line,
         translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
  SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS dropped
  FROM keyed k LEFT JOIN shared s ON k.key = s.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
