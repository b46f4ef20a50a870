"""From raw documents to packed training sequences.

Documents of poor quality go, then lines that many documents share, then all but
one of each group of near duplicates. What is left is mixed to the sources'
target weights and packed into sequences of tokens. Every stage reads what the
stage before it wrote, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.llm.packing import pack_documents
from edgemeter.llm.quality_classifier import learned_quality_rules, score_quality
from edgemeter.llm.shared_lines import drop_shared_lines
from edgemeter.llm.simhash import drop_near_duplicates
from edgemeter.llm.source_mix import mix_sources
from edgemeter.llm.tokens import tokenizer_path
from edgemeter.session import fresh_dir


def _unused(name: str, docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have yet."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labels in ``sf_dir``, doesn't reject."""
    rules = learned_quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = _unused("quality_score", docs)
    return score_quality(docs, rules, score_col=score).where(F.col(score) >= 0.3).drop(score)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; their length follows."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def order_by_source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that holds the sources at their target weights throughout."""
    size = _unused("bytes", docs)
    sized = docs.withColumn(size, F.octet_length("text"))
    return mix_sources(sized, size_col=size).orderBy("mix_slot", "mix_start").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token sequences that hold every document, in the order in which ``docs`` was written.

    A scan takes large files first, so the order comes from the files' numbers and their rows.
    """
    file = F.col("_metadata.file_name")
    written = [F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long"), file, F.col("_metadata.row_index")]
    return pack_documents(docs.orderBy(*written), tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", order_by_source_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
