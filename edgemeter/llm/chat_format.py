"""Chat conversations as training examples, one for every assistant turn.

An example holds all turns up to one reply, and only that reply is trainable.
A turn reads ``[INST] role [/INST]text</s>``; an example begins with ``<s>``.
Control strings inside roles and texts are escaped: a backslash goes behind
their first character, one more than are there already, so the text comes back
exactly and cannot end its turn or start another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"


def _escape(text: F.Column) -> F.Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1\\$2$3")


def _unescape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Examples ``conv_id, n_turns, formatted, loss_start, loss_chars`` from ``conv_id, turn, role, text``.

    The trainable part is ``loss_chars`` code points of ``formatted`` from the
    0-based ``loss_start``. Turns are ordered by number, then role and text, so
    repeated and unnumbered ones have a place too (unnumbered first); null roles
    and texts are empty; rows without a conversation id form one conversation.
    Turns after the last reply, and conversations without one, give an example
    with nothing to train on, so that no turn is lost. Other columns are left out.
    """
    header = F.concat(F.lit("[INST] "), _escape(F.col("role")), F.lit(" [/INST]"))
    whole = (
        turns.select(
            "conv_id",
            F.struct(
                "turn",
                header.alias("header"),
                _escape(F.col("text")).alias("body"),
                F.col("role").eqNullSafe("assistant").alias("reply"),
            ).alias("t"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )
    last = F.size("turns")
    ends = F.filter(
        F.sequence(F.lit(1), last), lambda i: F.element_at("turns", i).getField("reply") | (i == last)
    )
    text = F.transform("context", lambda t: F.concat(t["header"], t["body"], F.lit("</s>")))
    return (
        whole.select("conv_id", "turns", F.explode(ends).alias("n"))
        .select("conv_id", "n", F.slice("turns", F.lit(1), F.col("n")).alias("context"))
        .select(
            "conv_id",
            "n",
            F.concat(F.lit("<s>"), F.array_join(text, "")).alias("formatted"),
            F.element_at("context", -1).alias("target"),
        )
        .select(
            "conv_id",
            F.col("n").cast("long").alias("n_turns"),
            "formatted",
            (F.length("formatted") - F.length("target.body") - 4).cast("long").alias("loss_start"),
            F.when(F.col("target.reply"), F.length("target.body")).otherwise(0).cast("long").alias("loss_chars"),
        )
    )


def read_turns(formatted: F.Column) -> F.Column:
    """The turns of a formatted example, as an array of ``role`` and ``text``."""
    parts = F.split(F.substring(formatted, 4, 2**31 - 1), "</s>", -1)
    pieces = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.split(p, r" \[/INST\]", 2))
    return F.transform(
        pieces,
        lambda p: F.struct(
            _unescape(F.substring(F.get(p, F.lit(0)), 8, 2**31 - 1)).alias("role"),
            _unescape(F.get(p, F.lit(1))).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their formatted texts."""
    reply = _unescape(F.expr("substring(formatted, cast(loss_start as int) + 1, cast(loss_chars as int))"))
    trained = F.array_join(F.transform(F.sort_array("replies"), lambda r: r["reply"]), "")
    return (
        examples.withColumn("reply", reply)
        .groupBy("conv_id")
        .agg(
            F.max_by("formatted", "n_turns").alias("longest"),
            F.collect_list(F.struct("n_turns", "reply")).alias("replies"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
        .select("conv_id", read_turns(F.col("longest")).alias("turns"), trained.alias("trained"), "formatted_chars")
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(
                F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
                256,
            ).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
