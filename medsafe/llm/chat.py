"""Chat training texts from reply trees.

Each reply names its parent. Self-joins that double the reach of every message towards its
root give the length and score of all root-to-leaf paths in a logarithmic number of rounds;
the best leaves of each tree are chosen, and the same jumps, read backwards, list their paths.
Every path becomes one conversation in a template whose control strings are escaped in texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from medsafe.llm.storage import stored
from medsafe.llm.words import frame

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escaped(text: str) -> str:
    """A backslash more in every ``<|``, ``<\\|`` and so on, so that no text holds a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def chosen_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """(tree, leaf, place, node) for the best root-to-leaf paths of each tree; ``place`` counts from the root.

    ``messages`` has tree, node (unique in its tree), parent (null for a root) and score. Paths rank by
    their mean score, then by the smallest leaf. A parent that doesn't exist makes its reply a root. A
    circle of replies has no root and raises an error.
    """
    base = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = base.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    linked = base.join(known, ["tree", "parent"], "left").select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("to"), "score")
    now = stored(linked.withColumn("length", F.lit(1)), "replies")
    n, jumps = now.count(), [now]
    while not now.where("to is not null").isEmpty():
        if 1 << len(jumps) > 2 * n:
            raise ValueError("some replies form a circle")
        there = now.select("tree", F.col("node").alias("to"), F.col("to").alias("next"), F.col("score").alias("more"), F.col("length").alias("longer"))
        now = stored(now.join(there, ["tree", "to"], "left").select(
            "tree", "node", F.col("next").alias("to"),
            (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"), (F.col("length") + F.coalesce("longer", F.lit(0))).alias("length"),
        ), "replies")
        jumps.append(now)
    parents = jumps[0].where("to is not null").select("tree", F.col("to").alias("node")).distinct()
    leaves = now.join(parents, ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("length")), "node")
    chosen = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= paths_per_tree)
    paths = stored(chosen.select("tree", F.col("node").alias("leaf"), F.col("length").alias("place"), "node"), "paths")
    for k, jump in reversed(list(enumerate(jumps[:-1]))):
        above = paths.join(jump.where("to is not null").select("tree", "node", "to"), ["tree", "node"])
        paths = paths.union(above.select("tree", "leaf", (F.col("place") - (1 << k)).alias("place"), F.col("to").alias("node")))
        if k % 3 == 0:
            paths = stored(paths, "paths")
    return paths


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation in the template, and the spans of it that a model learns: the texts of the assistant."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escaped(role).replace(chr(10), chr(92) + 'n')}\n"
        body = escaped(text)
        if role == LEARNED_ROLE:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation; line feeds in roles stay escaped."""
    turns = (part.partition("\n") for part in formatted.removesuffix(f"{END}\n").split(f"{END}\n{START}")) if formatted else ()
    return [(unescaped(role.removeprefix(START)), unescaped(text)) for role, _, text in turns]


FORMATTED = StructType().add("formatted", "string").add("mask", ArrayType(StructType().add("start", "long").add("end", "long")))


@F.pandas_udf(FORMATTED)
def _formatted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for conversations in batches:
        yield frame([format_turns([(t["role"], t["text"]) for t in c]) for c in conversations], FORMATTED.names)


def format_conversations(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """(tree, leaf, formatted, mask) for the best paths of each tree of ``messages``.

    Besides the columns of :func:`chosen_paths`, messages have a role and a text; nulls are empty. The
    mask has the start and end of each part to learn, in code points.
    """
    texts = messages.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = chosen_paths(messages, paths_per_tree).join(texts, ["tree", "node"])
    whole = turns.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    return whole.select("tree", "leaf", _formatted("turns").alias("f")).select("tree", "leaf", "f.*")


def replies_in_order(turns: DataFrame, tree: str = "conv_id", order: str = "turn") -> DataFrame:
    """Plain conversations as trees of one path: every row replies to the row before it.

    Rows with the same place in a conversation follow each other by role and text. Rows without a
    conversation share one, with tree number -2^63.
    """
    place = Window.partitionBy("tree").orderBy(order, "role", "text")
    rows = turns.select(F.coalesce(F.col(tree).cast("long"), F.lit(-(2**63)).cast("long")).alias("tree"), order, "role", "text")
    node = rows.withColumn("node", F.row_number().over(place))
    return node.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.length("text").cast("double").alias("score"), "role", "text")
