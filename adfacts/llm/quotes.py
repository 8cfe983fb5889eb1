"""Conversations in reply order, rebuilt from the quotes in their messages.

Lines that start with ">" quote an earlier message, one more ">" for each level. Each
quoted line is normalised, hashed and linked to the latest earlier message of the
conversation that wrote it itself. A message answers the one that its outermost quotes come from.
Following the answers back gives the message that opened the thread; an answer always
comes later than what it quotes, so thread and turn put a conversation in reply order.

Everything is DataFrame expressions. Messages are never gathered by conversation: the
result is sorted by range, so a conversation of any length spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfacts.llm.tables import saved

MARKS = r"^[ \t]*(>[ \t]*)+"


def level(line: Column) -> Column:
    """How many quote marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def normalised(line: Column) -> Column:
    """A line without quote marks, in lower case, with single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))


def _lines(messages: DataFrame) -> DataFrame:
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("conv_id", "turn", level(F.col("line")).alias("level"), normalised(F.col("line")).alias("line"))
    return lines.where("line != ''").select("conv_id", "turn", "level", F.xxhash64("line").alias("passage"))


def answers(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, reply_to), one row for each message whose quotes lead to an earlier one."""
    before = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    lines = _lines(messages).where("conv_id is not null and turn is not null")
    found = lines.withColumn("source", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(before))
    found = found.where("level > 0 and source is not null")
    nearest = F.max(F.struct(-F.col("level"), F.col("source").alias("source")))
    return found.groupBy("conv_id", "turn").agg(nearest["source"].alias("reply_to"))


def threads(answered: DataFrame) -> DataFrame:
    """`answered` with thread, the turn that its chain of answers goes back to; each round halves the way."""
    jumps = saved(answered.withColumn("thread", F.col("reply_to")))
    while True:
        ahead = jumps.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"))
        moved = saved(jumps.join(ahead, ["conv_id", "thread"], "left"))
        jumps = moved.select("conv_id", "turn", "reply_to", F.coalesce("further", "thread").alias("thread"))
        if not moved.where("further is not null").limit(1).count():
            return jumps


def reply_ordered(messages: DataFrame) -> DataFrame:
    """(conv_id, thread, turn, reply_to, role, text) of every message, sorted in reply order, quotes taken out.

    `thread` is the opening message's turn, `reply_to` null for openings. A message
    whose quotes match nothing earlier opens a thread, and so does one without
    conv_id or turn. Rows that repeat conv_id and turn share their place. A null
    text stays null; one of quotes alone becomes empty. Other columns are ignored.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: level(line) == 0), "\n")
    placed = messages.join(threads(answers(messages)), ["conv_id", "turn"], "left")
    return placed.select(
        "conv_id",
        F.coalesce("thread", "turn").alias("thread"),
        "turn",
        "reply_to",
        "role",
        F.trim(own).alias("text"),
    ).orderBy("conv_id", "thread", "turn")
