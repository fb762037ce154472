"""Conversations from trees of replies, formatted for training.

Messages point at the message they answer. Every path from a first message to
one without answers is a branch; branches are ranked by score within their tree
and each chosen branch becomes one formatted conversation.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts
every ``<|`` gets another ``|``, so no text can pass for a control string and
the original is read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quoteflow.session import materialize
from quoteflow.sources.tables import read_table

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """A text that holds no control string; null counts as empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def branch_messages(messages: DataFrame) -> DataFrame:
    """``leaf``, ``id``, ``height``: each message without answers, and all messages above it and itself.

    ``messages`` has ``id`` (unique) and ``parent``; a null or unknown parent
    makes a first message. Self-joins double the number of steps that a link
    spans, so a branch of n messages takes about log2(n) rounds. Replies that
    form a loop raise an error.
    """
    links = messages.select("id", "parent").where("parent is not null")
    known = messages.select(F.col("id").alias("parent"))
    links = materialize(links.join(known, "parent", "left_semi").select("id", F.col("parent").alias("above")))
    answered = links.select(F.col("above").alias("id"))
    branches = messages.join(answered, "id", "left_anti").select(F.col("id").alias("leaf"), "id", F.lit(0).alias("height"))
    count, steps = messages.count(), 1
    if count and branches.isEmpty():
        raise ValueError("replies form a loop")
    while not links.isEmpty():
        if steps > count:
            raise ValueError("replies form a loop")
        higher = branches.join(links, "id").select("leaf", F.col("above").alias("id"), (F.col("height") + steps).alias("height"))
        branches = materialize(branches.unionByName(higher))
        farther = links.select(F.col("id").alias("start"), F.col("above").alias("id")).join(links, "id")
        links = materialize(farther.select(F.col("start").alias("id"), "above"))
        steps *= 2
    return branches


def format_branches(messages: DataFrame, branches_per_tree: int = 1) -> DataFrame:
    """One row per chosen branch: ``root``, ``leaf``, ``formatted`` and ``learned``.

    ``messages`` has ``id``, ``parent``, ``role``, ``text`` and ``score``. A
    branch scores the sum of its messages' scores (null: 0); ties go to the
    smaller leaf. ``learned`` lists where the assistant's texts stand in
    ``formatted``: ``start`` (from 1) and ``length`` in characters.
    """
    branches = branch_messages(messages).join(messages.select("id", "role", "text", "score"), "id")
    totals = branches.groupBy("leaf").agg(
        F.max_by("id", "height").alias("root"), F.sum(F.coalesce("score", F.lit(0.0))).alias("total")
    )
    best_first = Window.partitionBy("root").orderBy(F.col("total").desc(), "leaf")
    chosen = totals.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= branches_per_tree)

    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turn = F.struct(
        (-F.col("height")).alias("place"),
        head.alias("head"),
        escape(F.col("text")).alias("text"),
        (F.coalesce("role", F.lit("")) == LEARNED_ROLE).alias("learned"),
    )
    turns = branches.join(chosen.select("leaf", "root"), "leaf").groupBy("root", "leaf").agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add_turn(done: Column, t: Column) -> Column:
        text_at = done["next"] + F.length(t["head"])
        span = F.struct(text_at.alias("start"), F.length(t["text"]).alias("length"))
        spans = F.when(t["learned"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((text_at + F.length(t["text"]) + len(END)).alias("next"), spans.alias("spans"))

    return turns.select(
        "root", "leaf", formatted.alias("formatted"), F.aggregate("turns", start, add_turn)["spans"].alias("learned")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made from."""
    parts = F.split(formatted, r"<\|turn\|>")
    parts = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, TEXT, 1)
        start = F.length(role) + len(TEXT) + 1
        text = F.substring(part, start, F.length(part) - start + 1 - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def learned_text(formatted: Column, learned: Column) -> Column:
    """The texts under the loss mask, one after another."""
    return F.array_join(F.transform(learned, lambda span: unescape(F.substring(formatted, span["start"], span["length"]))), "")


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of conversations stored as numbered turns: each answers the one before it.

    Rows of one conversation with the same turn number follow each other,
    ordered by role and text. Rows without a conversation id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    place = F.row_number().over(order)
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    return conversations.withColumn("place", place).select(
        "conv_id",
        F.concat_ws(":", name, F.col("place")).alias("id"),
        F.when(F.col("place") > 1, F.concat_ws(":", name, F.col("place") - 1)).alias("parent"),
        "role",
        "text",
        F.when(F.col("role") == LEARNED_ROLE, F.length("text")).otherwise(0).cast("double").alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation formatted and read back: counts and digests of its turns and of what is learned from it."""
    messages = materialize(linear_messages(conversations))
    formatted = format_branches(messages).join(
        messages.where("parent is null").select(F.col("id").alias("root"), "conv_id"), "root"
    )
    turns = read_turns(F.col("formatted"))
    loss = learned_text(F.col("formatted"), F.col("learned"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
