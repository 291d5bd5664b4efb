"""Format reply trees of chat messages as training conversations.

Every message names the one it replies to.  Repeated self-joins double each
message's jump towards its root, adding up scores on the way, so a path of any
length takes a logarithmic number of joins.  Branches are ranked by score, and
each chosen root-to-leaf path becomes one text, in which turns are marked by
control strings and the mask lists what the model should learn to say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.storage import saved

START, MIDDLE, END = "<|turn|>", "<|says|>", "<|end|>"
TRAINED_ROLE = "assistant"
#: The beginnings of this template's control strings and of other common ones: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>.
CONTROL = r"(?=\||/?s>|/?INST\]|<SYS>|</SYS>)"


def escape(text: Column) -> Column:
    """Put a backslash into every control string of a text, and one more where there are some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*+){CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){CONTROL}", "$1$2")


def reply_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """The best root-to-leaf paths of each tree: conv_id, path, depth (from 1), message_id.

    ``messages``: conv_id, message_id (unique in its conversation), parent_id
    and score.  Paths are ranked by their mean score, then by the leaf's
    message_id; null scores count as 0.  A message whose parent is null or
    missing begins a tree, and all trees of a conversation compete.  A cycle
    of replies raises a ValueError.
    """
    nodes = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    parents = nodes.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    jumps = nodes.join(parents, ["conv_id", "parent_id"], "left").select(
        "conv_id", "message_id", F.expr("if(known, parent_id, null)").alias("up"), F.lit(1).alias("steps"), "score"
    )
    levels = [saved(jumps, "reply-jumps")]
    messages_left = None
    while not levels[-1].where("up is not null").isEmpty():
        here = levels[-1]
        there = here.toDF("conv_id", "up", "next_up", "next_steps", "next_score")
        doubled = here.where("up is not null").join(there, ["conv_id", "up"]).select(
            "conv_id",
            "message_id",
            F.col("next_up").alias("up"),
            (F.col("steps") + F.col("next_steps")).alias("steps"),
            (F.col("score") + F.col("next_score")).alias("score"),
        )
        at_root = here.where("up is null").select(doubled.columns)
        levels.append(saved(doubled.union(at_root), "reply-jumps"))
        messages_left = levels[0].count() if messages_left is None else messages_left
        if 1 << (len(levels) - 2) > messages_left:
            raise ValueError("replies form a cycle")
    replied = nodes.select("conv_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = levels[-1].join(replied, ["conv_id", "message_id"], "left_anti")
    order = Window.partitionBy("conv_id").orderBy(F.desc(F.col("score") / F.col("steps")), "message_id")
    chosen = leaves.withColumn("path", F.row_number().over(order)).where(F.col("path") <= paths)
    found = saved(chosen.select("conv_id", "path", "message_id"), "reply-paths")
    for jump in reversed(levels[:-1]):
        above = found.join(jump.where("up is not null"), ["conv_id", "message_id"]).select("conv_id", "path", F.col("up").alias("message_id"))
        found = saved(found.union(above), "reply-paths")  # else each step would plan all earlier ones twice
    depth = levels[-1].select("conv_id", "message_id", F.col("steps").alias("depth"))
    return found.join(depth, ["conv_id", "message_id"]).select("conv_id", "path", "depth", "message_id")


def format_conversations(messages: DataFrame, paths: int = 1) -> DataFrame:
    """One training text per chosen path.

    ``messages`` as for ``reply_paths``, with role and text; nulls count as
    empty.  Result: conv_id, path, formatted, loss_mask (a list of start and
    end, in characters of ``formatted``: every text said by the assistant).
    Control strings inside roles and texts are escaped; ``unescape`` restores
    them.
    """
    said = messages.select(
        "conv_id", "message_id", *(escape(F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text"))
    )
    turns = reply_paths(messages, paths).join(said, ["conv_id", "message_id"])
    whole = turns.groupBy("conv_id", "path").agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    marked = F.transform("turns", lambda t: F.concat(F.lit(START), t.role, F.lit(MIDDLE), t.text, F.lit(END)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(state: Column, turn: Column) -> Column:
        begins = state["at"] + len(START + MIDDLE) + F.length(turn.role)
        ends = begins + F.length(turn.text)
        span = F.array(F.struct(begins.alias("start"), ends.alias("end")))
        mask = F.when(turn.role == TRAINED_ROLE, F.concat(state["mask"], span)).otherwise(state["mask"])
        return F.struct((ends + len(END)).alias("at"), mask.alias("mask"))

    return whole.select(
        "conv_id", "path", F.array_join(marked, "").alias("formatted"), F.aggregate("turns", start, add, lambda s: s["mask"]).alias("loss_mask")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as a list of role and text."""
    parts = F.slice(F.split(formatted, r"<\|end\|>"), 1, F.size(F.split(formatted, r"<\|end\|>")) - 1)

    def turn(part: Column) -> Column:
        sides = F.split(F.substr(part, F.lit(len(START) + 1)), r"<\|says\|>")
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    return F.transform(parts, turn)
