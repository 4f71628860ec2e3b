"""Conversations as training text, with the parts that count towards the loss.

A run of turns by one role becomes one block::

    <|turn|>role<|text|>first text<|text|>next text<|end|>

Marks start with ``<|``. Where a text or role holds ``<``, any backslashes and ``|``, one more
backslash is put before the bar, so no text can imitate a mark and reading undoes it.
Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _block(turns: Column) -> Column:
    """The segments of a run of turns by one role."""
    role, never = turns[0]["role"], F.lit(False)
    texts = F.transform(
        turns, lambda t: F.array(_segment(F.lit(TEXT), never), _segment(escaped(t["text"]), role == "assistant"))
    )
    opening = F.array(_segment(F.concat(F.lit(TURN), escaped(role)), never))
    return F.concat(opening, F.flatten(texts), F.array(_segment(F.lit(END), never)))


def format_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: ``formatted``, and the ``segments`` that it consists of.

    ``turns`` has the columns ``turn``, ``role`` and ``text``. Each segment says whether its
    text counts towards the ``loss``: what an assistant says does, marks and other roles do
    not. Turns go by number; equal numbers by role, then text; a missing number comes
    first. Repeated rows all stay. A null role or text counts as empty, and turns without
    a conversation id form one conversation. Other columns are not used.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    every, at = F.col("turns"), F.sequence(F.lit(0), F.size("turns") - 1)
    opens = F.filter(at, lambda i: (i == 0) | (F.get(every, i)["role"] != F.get(every, i - 1)["role"]))
    runs = collected.withColumn("opens", F.concat(opens, F.array(F.size("turns"))))
    starts = F.slice("opens", F.lit(1), F.size("opens") - 1)
    merged = F.transform(
        starts, lambda start, k: F.slice(every, start + 1, F.get(F.col("opens"), k + 1) - start)
    )
    blocks = runs.select(conversation, merged.alias("blocks"))
    segments = blocks.select(conversation, F.flatten(F.transform("blocks", _block)).alias("segments"))
    return segments.select(conversation, F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from, in order."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(TURN) + 1)), r"<\|text\|>")
        role = unescaped(parts[0])
        texts = F.slice(parts, F.lit(2), F.size(parts) - 1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss(segments: Column) -> Column:
    """All text that counts towards the loss, as it was said."""
    counted = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(counted, lambda s: unescaped(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from the formatted text."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("segments")).alias("loss")
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
