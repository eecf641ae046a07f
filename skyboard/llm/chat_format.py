"""Turn reply trees into training conversations.

Messages answer one another and may branch. Self-joins that double their
reach each round find every message's depth and the score of its branch; the
best branches of each conversation are then walked back to their roots, and
each becomes one formatted text with the spans that a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyboard.llm.common import staged

#: Marks of the template: a turn, its text, its end.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that chat templates use as marks: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
#: The pattern finds the character after which a backslash breaks them.
CONTROL = r"(?:<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])|\|(?=>))"


def escape(text: Column) -> Column:
    """Break control strings with a backslash; a text's own backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def replies_of_turns(turns: DataFrame) -> DataFrame:
    """Messages of conversations given as rows by ``turn``: each answers the one before it.

    A null turn comes first; rows of one turn follow in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("bigint").alias("id"))
    return numbered.select("conv_id", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def _chosen_paths(messages: DataFrame, branches: int) -> DataFrame:
    """(conv_id, branch, id, depth) of the messages on each conversation's best branches."""
    ids = messages.select("conv_id", "id")
    known = ids.withColumnRenamed("id", "parent").withColumn("known", F.lit(True))
    jump = staged(
        messages.join(known, ["conv_id", "parent"], "left").select(
            "conv_id", "id", F.when(F.col("known"), F.col("parent")).alias("up"),
            F.lit(1).cast("bigint").alias("depth"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total"),
        ), "replies"
    )
    largest = messages.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    jumps = []
    while len(jumps) <= largest.bit_length() and jump.filter("up is not null").limit(1).count():
        climbing = jump.filter("up is not null")  # those that reached their root need no further join
        jumps.append(climbing.select("conv_id", "id", "up"))
        above = jump.select("conv_id", F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("d"), F.col("total").alias("t"))
        climbed = climbing.join(above, ["conv_id", "up"]).select(
            "conv_id", "id", F.col("next").alias("up"), (F.col("depth") + F.col("d")).alias("depth"), (F.col("total") + F.col("t")).alias("total")
        )
        jump = staged(jump.filter("up is null").select("conv_id", "id", "up", "depth", "total").union(climbed), "replies")
    rooted = jump.filter("up is null").drop("up")
    answered = messages.select("conv_id", F.col("parent").alias("id")).filter("id is not null").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.desc("total"), F.desc("depth"), "id")
    leaves = rooted.join(answered, ["conv_id", "id"], "left_anti").withColumn("branch", F.row_number().over(order))
    path = leaves.filter(F.col("branch") <= branches).select("conv_id", "branch", "id")
    for up in reversed(jumps):
        path = staged(path.union(path.join(up, ["conv_id", "id"]).select("conv_id", "branch", "up")).distinct(), "paths")
    return path.join(rooted.select("conv_id", "id", "depth"), ["conv_id", "id"])


def format_conversations(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """One formatted text for each of a conversation's ``branches`` best branches.

    ``messages`` has conv_id, id (unique in its conversation), parent (null
    at a root), role, text and score; a branch ranks by the sum of its
    scores, then by length and the smaller last id. Null roles and texts are
    empty; a parent that doesn't exist makes a root; messages that answer
    each other in a circle belong to no branch. Control strings inside roles
    and texts are escaped so that only the template's own marks remain.
    Returns conv_id, branch, ``formatted`` and ``loss``: start and length, in
    code points, of every text whose role is ``learn``. Other columns are
    ignored; an empty table gives an empty one.
    """
    messages = staged(messages.select("conv_id", "id", "parent", "role", "text", "score"), "messages")
    empty = F.lit("")
    turns = _chosen_paths(messages, branches).join(messages, ["conv_id", "id"]).select(
        "conv_id", "branch", "depth", (F.coalesce("role", empty) == learn).alias("learn"),
        F.concat(F.lit(TURN), escape(F.coalesce("role", empty)), F.lit(TEXT)).alias("head"),
        escape(F.coalesce("text", empty)).alias("body"),
    )
    before = Window.partitionBy("conv_id", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    size = F.char_length("head") + F.char_length("body") + len(END)
    placed = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.char_length("head"))
    part = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("text"), "learn", "start", F.char_length("body").cast("bigint").alias("length"))
    parts = placed.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return parts.select(
        "conv_id", "branch", F.array_join("parts.text", "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["learn"]), lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("loss"),
    )


def turns_of(formatted: Column) -> Column:
    """Roles and texts read back from a formatted conversation."""
    rows = F.filter(F.split(formatted, r"<\|end\|>"), lambda row: row != "")

    def part(row: Column, number: int) -> Column:
        return unescape(F.split(F.substring(row, F.lit(len(TURN) + 1), F.char_length(row)), r"<\|text\|>")[number])

    return F.transform(rows, lambda row: F.struct(part(row, 0).alias("role"), part(row, 1).alias("text")))


def learned_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss spans, read back from a formatted conversation."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
