"""The stages of the corpus pipeline keep what the stage before them has done."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from edgemeter.llm.simhash import drop_near_duplicates


def test_packing_follows_the_written_order(spark, scratch_dir):
    # Made-up texts, each longer than a sequence and in a file larger than the one before.
    rows = [(i, " ".join(str(j * 7919 % 10007 + i) for j in range(1100 * (i + 1)))) for i in range(6)]
    folder = os.path.join(scratch_dir, "mixed")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartitionByRange(6, "doc_id").write.parquet(folder)
    pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(folder), "").collect()
    begins = sorted((p.sequence_id, p.doc_id) for p in pieces if p.start == 0)
    assert [doc for _, doc in begins] == list(range(6))


def test_near_duplicates_lose_no_different_text(spark):
    # Documents made up for this test: ids that clash, equal rows, missing ids, columns named like the library's own.
    long = " ".join(f"word{i}" for i in range(200))
    other = " ".join(f"term{i}" for i in range(200))
    rows = [(1, long), (1, other), (2, long), (2, long), (None, long), (None, "nothing else says this at all"), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, 7, 8) for i, t in rows], "doc_id long, text string, keeper int, copy int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = sorted((tuple(r) for r in kept.collect()), key=str)
    assert found == sorted([(1, long, 7, 8), (1, other, 7, 8), (None, "nothing else says this at all", 7, 8), (3, None, 7, 8)], key=str)


def test_whole_pipeline_on_odd_documents(spark, data_root, scratch_dir):
    given = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    nulls = given.limit(40).withColumns({"text": F.lit(None).cast("string"), "source": F.lit(None).cast("string")})
    docs = given.union(nulls).union(given.limit(100)).withColumns({c: F.lit(1) for c in ("quality_score", "bytes", "mix_slot", "lost")})
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{data_root}/odd/labels.parquet").write.parquet(f"{scratch_dir}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir)
    documents = pieces.select("doc_id").distinct()
    assert 0 < documents.count() <= given.count()
    assert documents.join(given, "doc_id", "left_anti").isEmpty()
    per_sequence = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert per_sequence.where("n > 1024").isEmpty()
