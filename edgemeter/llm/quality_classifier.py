"""A document quality classifier made of a few readable rules.

Trees are grown on simple statistics of labelled texts. Every path from a root
to a node is a rule, a conjunction of thresholds; a logistic model with a lasso
penalty keeps the rules that matter and weighs them. The result is one Spark
column, so scoring needs no Python and no model file.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.session import cut_lineage

#: (statistic, threshold, whether the statistic must exceed it)
Condition = tuple[str, float, bool]


def text_statistics(text: Column) -> dict[str, Column]:
    """Shares of characters and words that tell prose from debris; null texts are empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, " ", -1)

    def share(of: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, of, ""))) / chars

    return {
        "length": F.log1p(F.length(text).cast("double")),
        "capitals": share(string.ascii_uppercase),
        "digits": share(string.digits),
        "blanks": share(" \n\t"),
        "stops": share(".,;:"),
        "bars": share("|"),
        "exclamations": share("!?"),
        "symbols": share("#*$%&<>@^~=_+{}[]\\/"),
        "different_words": F.size(F.array_distinct(words)) / F.size(words),
    }


def _paths(node, names: list[str], above: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """The conditions that lead to each node of a fitted tree."""
    found = [above] if above else []
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, threshold = names[split.featureIndex()], float(split.threshold())
        found += _paths(node.leftChild(), names, (*above, (name, threshold, False)))
        found += _paths(node.rightChild(), names, (*above, (name, threshold, True)))
    return found


def _holds(rule: tuple[Condition, ...], statistics: dict[str, Column]) -> Column:
    met = F.lit(True)
    for name, threshold, above in rule:
        met = met & (statistics[name] > threshold if above else statistics[name] <= threshold)
    return met.cast("double")


class RuleEnsemble:
    """Weighted rules; ``score`` turns statistics into a probability of label 1."""

    def __init__(self, rules: list[tuple[Condition, ...]], weights: list[float], intercept: float) -> None:
        self.rules, self.weights, self.intercept = rules, weights, intercept

    def score(self, statistics: dict[str, Column]) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            total = total + F.lit(weight) * _holds(rule, statistics)
        return 1 / (1 + F.exp(-total))


def fit_rules(
    labelled: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    id_col: str = "doc_id",
    max_rows: int = 20_000,
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.002,
    seed: int = 7,
) -> RuleEnsemble:
    """Learn from labelled texts (labels 0 and 1; other rows are left out).

    At most ``max_rows`` rows are used, picked by a hash of their id, so the fit
    takes the same time on any corpus. Without examples of both labels the
    ensemble has no rules and scores every text with the share of label 1 (one
    half without any label).
    """
    statistics = text_statistics(F.col(f"`{text_col}`"))
    names = list(statistics)
    # Statistics first, so that no text travels to the task that picks the rows.
    sample = cut_lineage(
        labelled.where(F.col(f"`{label_col}`").isin(0, 1))
        .select(
            F.xxhash64(f"`{id_col}`").alias("place"),
            F.col(f"`{label_col}`").cast("double").alias("label"),
            *[c.alias(n) for n, c in statistics.items()],
        )
        .orderBy("place")
        .limit(max_rows)
        .drop("place")
    )
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble([], [], {1.0: 5.0, 0.0: -5.0}[next(iter(counts))] if counts else 0.0)

    table = VectorAssembler(inputCols=names, outputCol="features").transform(sample).select("label", "features")
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", subsamplingRate=0.5, seed=seed
    ).fit(table)
    rules = sorted({path for tree in forest.trees for path in _paths(tree._call_java("rootNode"), names)})
    if not rules:
        return RuleEnsemble([], [], 0.0)
    columns = {n: F.col(n) for n in names}
    met = sample.select("label", *[_holds(r, columns).alias(f"rule{i}") for i, r in enumerate(rules)])
    met = VectorAssembler(inputCols=met.columns[1:], outputCol="features").transform(met).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(met)
    kept = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble([r for r, _ in kept], [w for _, w in kept], float(lasso.intercept))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1; a column of that name gives way."""
    # Behind a generator each statistic is computed once per text: a filter on the
    # score would otherwise be moved down with a copy of them for every rule.
    statistics = F.struct(*[c.cast("double").alias(n) for n, c in text_statistics(F.col(f"`{text_col}`")).items()])
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.explode(F.array(statistics)).alias("of_text"))
    named = {n: F.col(f"of_text.{n}") for n in text_statistics(F.lit(""))}
    kept = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c.lower() != score_col.lower()]
    return packed.select(*kept, ensemble.score(named).alias(score_col))


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum is kept out of the learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learned_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> RuleEnsemble:
    """Rules learned from documents that have a quality label, without the held-out ones.

    The ``max_rows`` labels are picked before the documents are read, by a hash of the
    id. They are few enough to go to every task, so no text is shuffled.
    """
    picked = (
        labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return fit_rules(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), max_rows=max_rows)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; scores of 0.3 and more predict label 1."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_quality(docs, learned_quality_rules(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
