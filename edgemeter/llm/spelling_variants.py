"""Group rare spellings with the common word that they are one edit away from.

Words that differ by one inserted, deleted or replaced character are found by
walking all words down a trie at once, as joins. The trie is a table of edges
whose labels hold as many characters as the words below share. A state says how
much of a word is matched, at which node, and whether its one edit is spent. Each
level joins the states with the edges of their nodes; a state that ends on a word
with its edit spent is a neighbour.

An edit near a word's beginning would fan out over most of the trie. So there are
two tries, of the words and of the words backwards, and in each the edit lies in
the second half, where few edges leave a node.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.session import cut_lineage, fresh_dir

_LETTERS = r"[A-Za-zÀ-ÿ]"
#: More characters than any text has.
_ALL = 2**31 - 1


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def document_words(docs: DataFrame, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word`` for every run of Latin letters with at least ``min_chars`` characters, A-Z lower-cased.

    A null text has no words. Repeated rows give their words again.
    """
    runs = F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(f"{_LETTERS}{{{min_chars},}}"), F.lit(0))
    words = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.explode(runs).alias("word"))
    return words.select("doc_id", lower_ascii(F.col("word")).alias("word"))


def count_words(words: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough. Null words are left out."""
    return (
        words.where(F.length("word") >= min_chars)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )


def _common_start(a: str, b: str) -> Column:
    """The longest text that both begin with."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.when(F.col(a) == F.col(b), F.col(a)).otherwise(
        F.substring(F.col(a), F.lit(1), F.array_position(same, False).cast("int") - 1)
    )


def _stored(states: DataFrame) -> DataFrame:
    """``states`` written to the shared folder and read again; columnar files keep the many short texts small."""
    folder = fresh_dir(states.sparkSession, "spellings")
    states.write.parquet(folder)
    return states.sparkSession.read.parquet(folder)


def _edges(states: DataFrame) -> DataFrame:
    """The edges below the nodes that unedited words have reached: ``backwards, node, label``.

    All words that leave a node with the same character share an edge, labelled
    with all that they have in common.
    """
    leaving = states.where(~F.col("edited") & (_rest() != "")).select("backwards", _node().alias("node"), _rest().alias("rest"))
    bounds = leaving.groupBy("backwards", "node", F.left("rest", F.lit(1)).alias("first")).agg(
        F.min("rest").alias("low"), F.max("rest").alias("high")
    )
    return bounds.select("backwards", "node", _common_start("low", "high").alias("label"))


def _node() -> Column:
    return F.left("text", F.col("depth"))


def _rest() -> Column:
    return F.substring("text", F.col("depth") + 1, F.lit(_ALL))


def _may_edit() -> Column:
    """An unedited state in the half of its word where this trie looks for edits."""
    half = F.floor(F.length("word") / 2)
    return ~F.col("edited") & (F.col("depth") >= F.when(F.col("backwards"), F.length("word") - half).otherwise(half))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one edge further down.

    Each pair of words is found from one of them: from the longer one, by leaving
    out a character, or else from the one with the smaller character.
    """
    label, rest, size = F.col("label"), F.col("rest"), F.length("label")
    matched = rest.startswith(label)
    replaced = _may_edit() & (F.left("rest", F.lit(1)) < F.left("label", F.lit(1))) & (
        F.substring(rest, F.lit(2), size - 1) == F.substring(label, F.lit(2), F.lit(_ALL))
    )
    deleted = _may_edit() & (F.left("rest", F.lit(1)) != F.left("label", F.lit(1))) & (F.substring(rest, F.lit(2), size) == label)
    # No two of these hold at once but the last two, where both results matter.
    ways = F.array_compact(
        F.array(F.when(matched | replaced, F.lit(1)), F.when(deleted, F.lit(2)))
    )
    return (
        states.withColumns({"node": _node(), "rest": _rest()})
        .where(rest != "")
        .join(edges, ["backwards", "node"])
        .where(matched | replaced | deleted)
        .select("*", F.explode(ways).alias("way"))
        .select(
            "backwards",
            "word",
            F.concat("node", "label", F.substring(rest, size + F.col("way"), F.lit(_ALL))).alias("text"),
            (F.col("depth") + size).alias("depth"),
            (F.col("edited") | ~matched).alias("edited"),
        )
    )


def one_edit_neighbours(words: DataFrame, min_chars: int) -> DataFrame:
    """``word, near`` for all pairs of distinct ``words`` one edit apart, in both directions.

    Every word has ``min_chars`` characters at least, and that is 2 or more. The
    number of steps is the number of times that words branch off each other, not
    their length.
    """
    ways = F.array(
        F.struct(F.lit(False).alias("backwards"), F.col("word").alias("text")),
        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("text")),
    )
    # No edit touches the first characters, so the tries begin behind them.
    states = _stored(
        words.select("word", F.inline(ways)).select(
            "backwards", "word", "text", F.lit(min_chars // 2).alias("depth"), F.lit(False).alias("edited")
        )
    )
    found = []
    while not states.isEmpty():
        # With its edit spent and nothing left to match, a state has found the word that
        # its node spells, if that is one. A last character too many is an edit as well.
        at_end = F.col("edited") & (_rest() == "")
        one_left = _may_edit() & (F.length(_rest()) == 1)
        near = F.when(F.col("backwards"), F.reverse(_node())).otherwise(_node())
        found.append(states.where(at_end | one_left).select("word", near.alias("near")))
        states = _stored(_step(states, _edges(states)))
    pairs = words.select("word", F.lit(None).cast("string").alias("near")).limit(0)
    for more in found:
        pairs = pairs.union(more)
    once = pairs.distinct().join(words.select(F.col("word").alias("near")), "near", "left_semi").select("word", "near")
    return once.select(F.inline(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))))


def spelling_variants(counts: DataFrame, min_chars: int = 7, ratio: int = 10) -> DataFrame:
    """The usual form of each word: ``word, form, root, n, n_near, form_n``.

    ``counts`` has distinct words of at least ``min_chars`` characters and their
    numbers ``n``; other columns are left out. ``form`` is the most frequent word one
    edit away (of equals, the first in code-point order), if it is at least ``ratio``
    times as frequent; else it is null. ``root`` is reached by going from form to
    form, and is the word itself without one. ``n_near`` counts the words one edit
    away. An empty table gives an empty result.
    """
    counts = cut_lineage(counts.select("word", "n"))
    pairs = one_edit_neighbours(counts.select("word"), min_chars)
    near = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (
        pairs.join(near, "near")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    )
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = cut_lineage(
        counts.join(best, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        )
    )
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of the words with a form. Each round doubles the steps taken."""
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"))
        roots = longer.select("word", "root")
        if longer.where(F.col("beyond").isNotNull()).isEmpty():
            return roots
