"""Conversations as a trie of their turns: where they part, and what a prefix cache would save."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medsafe.llm.parentheses import Parentheses
from medsafe.llm.storage import stored

#: Stands for a null conversation id, which is the last in order.
_NO_ID = np.iinfo(np.int64).max
_NODES = (
    "a long, b long, parent_a long, parent_b long, depth long, conv_id long, parent_conv_id long,"
    " n_convs long, n_children long, n_leaves long, saved_chars long, shared boolean"
)


class Trie(NamedTuple):
    """``nodes``: one row per distinct beginning of a conversation; ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id, turn, role, text``).

    A node stands for the conversations that begin with the same turns. Its columns are
    ``node`` (a key), ``depth``, ``conv_id`` (its smallest conversation), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at or below it) and
    ``saved_chars`` (characters at or below it that need no second reading when each node's last
    text is read once). The root, at depth 0, holds all conversations.

    Turns are ordered by number, a null first; turns with the same number stand in an order that
    depends on their content only, and repeated rows are turns of their own. A null role or text counts
    as empty. Rows with a null id form one conversation, whose id comes after all others.
    ``ids`` may name (in ``conv_id``) conversations without turns, which end at the root. Without any
    conversation there are no nodes. Further columns are ignored.

    Conversations are sorted by their turns and dealt to shards, so that equal beginnings lie together
    and a much-used beginning is spread over many tasks. Each shard builds its part of the tree; only
    the nodes at its edges, which the neighbours may share, are merged afterwards. A task holds
    24 bytes for each turn of a batch of conversations, never their texts.
    """
    in_order = [F.desc("path"), F.asc("conv_id")]
    paths = _paths(turns, ids).repartitionByRange(*in_order).sortWithinPartitions(*in_order)
    paths = stored(paths.withColumn("shard", F.spark_partition_id()), "conversation_paths")
    last = paths.groupBy("shard").agg(F.min("path").alias("path"))
    before = last.select(F.lead("shard").over(Window.orderBy("shard")).alias("shard"), "path").where("shard is not null")
    rows = paths.select("shard", "path", "conv_id", F.lit(True).alias("member")).unionByName(
        before.select("shard", "path", F.lit(_NO_ID).alias("conv_id"), F.lit(False).alias("member"))
    )
    parts = rows.repartition("shard").sortWithinPartitions("shard", "member", *in_order).mapInArrow(_shard_nodes, _NODES)
    parts = stored(parts, "conversation_nodes")
    spine = parts.where("shared").groupBy("a", "b").agg(
        *(F.first(c).alias(c) for c in ("parent_a", "parent_b", "depth")),
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")),
    )
    above = spine.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("above"))
    nodes = parts.where("not shared").drop("shared").unionByName(spine).join(above, ["parent_a", "parent_b"], "left")
    return Trie(
        nodes.select(
            _key(F.col("a"), F.col("b")).alias("node"), "depth", _id("conv_id").alias("conv_id"),
            F.when(F.col("depth") > 0, _id(F.coalesce("parent_conv_id", "above"))).alias("parent_conv_id"),
            "n_convs", "n_children", "n_leaves", "saved_chars",
        ),
        paths.select(_key(F.element_at("path", -1)["a"], F.element_at("path", -1)["b"]).alias("node"), _id("conv_id").alias("conv_id")),
    )


def _key(a, b):
    return F.concat_ws(":", F.hex(a), F.hex(b))


def _id(column):
    column = F.col(column) if isinstance(column, str) else column
    return F.when(column != int(_NO_ID), column)


def _paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Per conversation the nodes from the root to its end: two hashes of all turns so far, and the length of the last text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    conv_id = F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv_id")
    hashed = turns.select(
        conv_id, "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, role, F.lit(1)).alias("y"), F.length(text).alias("size"),
    )
    so_far = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y").rowsBetween(Window.unboundedPreceding, 0)
    placed = hashed.withColumn("depth", F.row_number().over(so_far))
    step = F.struct(
        "depth", F.expr("bit_xor(xxhash64(depth, x))").over(so_far).alias("a"),
        F.expr("bit_xor(xxhash64(depth, y))").over(so_far).alias("b"), "size",
    )
    steps = placed.select("conv_id", step.alias("step"))
    if ids is not None:
        steps = steps.unionByName(ids.select(conv_id), allowMissingColumns=True)
    root = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).alias("size")))
    path = F.transform(F.array_sort(F.collect_list("step")), lambda s: F.struct(s["a"], s["b"], s["size"]))
    return steps.groupBy("conv_id").agg(F.concat(root, path).alias("path"))


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each batch of sorted conversations; the last one of a batch is known to the next."""
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = pa.table({c: batch[c] for c in ("path", "conv_id", "member")})
        if last is not None:
            rows = pa.concat_tables([last, rows])
        last = pa.table({"path": rows["path"].slice(rows.num_rows - 1), "conv_id": [_NO_ID], "member": [False]})
        yield _nodes(rows.combine_chunks())


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low:high]`` for each (non-empty) range."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    out, level = np.empty(len(low), values.dtype), np.frexp(high - low)[1] - 1
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(table[k][low[at]], table[k][high[at] - (1 << int(k))])
    return out


def _nodes(rows: pa.Table) -> pa.RecordBatch:
    """Nodes of conversations sorted by path, longer before shorter; rows that aren't members only say which nodes exist already."""
    path = rows["path"].chunk(0)
    bounds = path.offsets.to_numpy().astype(np.int64)
    steps = path.values
    bounds, steps = bounds - bounds[0], steps.slice(bounds[0], bounds[-1] - bounds[0])
    a, b, size = (steps.field(c).to_numpy() for c in ("a", "b", "size"))
    conv_id, member = rows["conv_id"].to_numpy(), rows["member"].to_numpy()
    length = np.diff(bounds)

    # How many nodes each path has in common with the one before it.
    both = np.minimum(length[1:], length[:-1])
    here, there = _ragged(bounds[1:-1], both), _ragged(bounds[:-2], both)
    equal = np.concatenate([[0], np.cumsum((a[here] == a[there]) & (b[here] == b[there]))])
    ends = np.concatenate([[0], np.cumsum(both)])
    common = np.concatenate([[0], equal[ends[1:]] - equal[ends[:-1]]])

    # Each path closes what it leaves and opens what it adds.
    moves = np.zeros(2 * len(length) + 1, np.int64)
    moves[1::2] = length - common
    moves[2:-1:2] = length[:-1] - common[1:]
    moves[-1] = length[-1]
    tree = Parentheses(np.repeat(np.arange(len(moves)) % 2 == 1, moves))
    row_at = np.cumsum(moves)[1::2] - 1
    opens = np.flatnonzero(tree.opening)
    closes = tree.closing(opens)
    node = _ragged(bounds[:-1] + common, moves[1::2])
    owner = np.repeat(np.arange(len(length)), moves[1::2])
    depth = node - bounds[owner]

    first, after = np.searchsorted(row_at, opens), np.searchsorted(row_at, closes)
    new = member[owner]
    n_convs = _between(member, first, after)
    edge = np.append(~member[1:], True)
    shared = ~new | (_between(edge, first, after) > 0)
    leaf = tree.leaves()[opens] & new
    below = np.searchsorted(opens, closes)
    own = np.arange(len(opens))
    saved = _between((n_convs - new) * size[node], own, below)

    # The parent is the latest node opened one level higher.
    rank = np.argsort(depth, kind="stable")
    keys = depth[rank] * len(opens) + rank
    parent = rank[np.maximum(np.searchsorted(keys, (depth - 1) * len(opens) + own) - 1, 0)]
    n_children = np.bincount(parent[new & (depth > 0)], minlength=len(opens))
    smallest = _range_minima(conv_id, first, after)

    kept = n_convs > 0
    root = depth == 0
    columns = {
        "a": a[node], "b": b[node],
        "parent_a": pa.array(a[node - ~root], mask=root), "parent_b": pa.array(b[node - ~root], mask=root),
        "depth": depth, "conv_id": smallest, "parent_conv_id": pa.array(smallest[parent], mask=root | shared[parent]),
        "n_convs": n_convs, "n_children": n_children, "n_leaves": _between(leaf, own, below), "saved_chars": saved, "shared": shared,
    }
    table = pa.table(columns).filter(pa.array(kept)).combine_chunks()
    return table.to_batches()[0] if table.num_rows else pa.RecordBatch.from_pylist([], schema=table.schema)


def _between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The sum of ``values[low:high]`` for each range."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[high] - sums[low]
