"""The tree of shared conversation openings, and what caching them would save.

Conversations that begin with the same turns share the nodes of a prefix tree.
They are sorted by their turns and cut into shards, so that each shard holds
one stretch of the tree, and every task builds its stretch as a ternary search
tree. Only the nodes along a shard's two edges can go on in a neighbour;
these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyboard.config import checkpoint_root
from skyboard.llm.common import staged

#: Characters that stand for one turn in a path: 18 bytes of a SHA-256 digest in base 64.
TOKEN = 24
#: Turns that a shard holds on average, at most.
SHARD_TURNS = 300_000
#: Conversation ids that travel together to be hashed.
PIECE = 1000
NODE = (
    "node string, parent string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends string, place bigint"
)
NAMES, ARROW = zip(*((n, {"string": pa.string(), "bigint": pa.int64()}[t]) for n, t in (c.split() for c in NODE.split(", "))), strict=True)


def conversation_paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation: its turns as a string of fixed-length tokens, and the words of each."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    words = F.size(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    turn = F.struct("turn", F.base64(F.substring(digest, 1, 18)).alias("token"), words.alias("words"))
    listed = turns.select("conv_id", turn.alias("t"))
    known = ids.select("conv_id", F.lit(None).cast(listed.schema["t"].dataType).alias("t"))
    paths = listed.unionByName(known).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return paths.select("conv_id", F.array_join("t.token", "").alias("path"), F.col("t.words").alias("words"))


class TernaryTree:
    """A prefix tree whose nodes keep their children in a binary search tree.

    ``key`` is the turn a node stands for; ``less`` and ``more`` lead to its
    siblings with smaller and greater keys, ``first`` to the root of its
    children and ``up`` to its parent. Node 0 is the root, which has no turn.
    A parent always has a smaller number than its children.
    """

    def __init__(self) -> None:
        self.key, self.less, self.more, self.first, self.up, self.depth = [-1], [0], [0], [0], [0], [0]

    def _add(self, key: int, parent: int) -> int:
        for column, value in zip(
            (self.key, self.less, self.more, self.first, self.up, self.depth),
            (key, 0, 0, 0, parent, self.depth[parent] + 1), strict=True,
        ):
            column.append(value)
        return len(self.key) - 1

    def insert(self, keys: list[int]) -> int:
        """Add a sequence of turns if it is new; returns the node of its last one."""
        at = 0
        for key in keys:
            child, link, owner = self.first[at], self.first, at
            while child and self.key[child] != key:
                link, owner = (self.less if key < self.key[child] else self.more), child
                child = link[child]
            if not child:
                child = link[owner] = self._add(key, at)
            at = child
        return at

    def way(self, keys: list[int]) -> list[int]:
        """The nodes from the root to the last turn of a sequence that was added."""
        found = [self.insert(keys)]
        while found[-1]:
            found.append(self.up[found[-1]])
        return found[::-1]


def _middle_first(count: int) -> Iterator[int]:
    """0 to count - 1 so that each number halves a stretch of those that are left: sorted keys then give balanced trees."""
    spans = [(0, count)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def shard_nodes(rows: list[tuple[int, str, list[int]]], shard: int, before: int, after: int) -> list[tuple]:
    """Nodes of one shard as rows of NODE; ``rows`` are (conv_id, path, words), sorted by path and id.

    ``before`` and ``after`` say how many turns the first row shares with the
    row before the shard, and the last one with the row after it; -1 if there
    is none. The nodes of these turns go on in other shards and get a name by
    which their parts are merged. Each node, child and leaf is counted in one
    shard only, so that the parts can be added up.
    """
    same = [list(group) for _, group in groupby(rows, key=lambda r: r[1])]
    turns = [[path[k : k + TOKEN] for k in range(0, len(path), TOKEN)] for (_, path, _), *_ in same]
    number = {token: n for n, token in enumerate(sorted(set().union(*turns)))}
    words_of = {}
    tree, ends = TernaryTree(), {}
    for n in _middle_first(len(same)):
        keys = [number[t] for t in turns[n]]
        words_of.update(zip(keys, same[n][0][2], strict=True))
        ends[tree.insert(keys)] = [r[0] for r in same[n]]
        if n == 0:
            begun = tree.way(keys)[: before + 1]  # nodes that an earlier shard has too
        if n == len(same) - 1:
            going_on = tree.way(keys)[: after + 1]
    names = {
        node: hashlib.sha256(turns_read.encode()).hexdigest()
        for edge, path in ((begun, same[0][0][1]), (going_on, same[-1][0][1]))
        for node, turns_read in ((node, path[: TOKEN * tree.depth[node]]) for node in edge)
    }
    old, open_ended = set(begun), set(going_on)
    count = len(tree.key)
    convs, children, leaves, saved = ([0] * count for _ in range(4))
    least = [ends[node][0] if node in ends else None for node in range(count)]
    for node in reversed(range(count)):  # children come before their parents
        new, up = node not in old, tree.up[node]
        convs[node] += len(ends.get(node, ()))
        leaves[node] += not tree.first[node] and node not in open_ended
        if node:
            saved[node] += (convs[node] - new) * words_of[tree.key[node]]
            for column in (convs, leaves, saved):
                column[up] += column[node]
            children[up] += new
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
    out = []
    for node in range(count):
        ids = ends.get(node, [])
        pieces = [",".join(map(str, ids[k : k + PIECE])) for k in range(0, len(ids), PIECE)]
        name, up = names.get(node), tree.up[node] if node else None
        digest = None if name else hashlib.sha256(",".join(pieces).encode()).hexdigest()
        over = None if up is None or up in names else least[up]
        counts = (convs[node], children[node], leaves[node], saved[node])
        out.append((name, names.get(up), least[node], tree.depth[node], over, *counts, digest, None, None))
        out += [(name, *[None] * 9, text, (shard << 32) + k) for k, text in enumerate(pieces) if name]
    return out


def _sorted_shards(paths: DataFrame, shards: int) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """``paths`` in shards, and how many turns each shard's edges share with its neighbours."""
    checkpoint_root(paths.sparkSession)
    ordered = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    ordered = ordered.withColumn("shard", F.spark_partition_id()).checkpoint()

    def shared(one: pd.Series, other: pd.Series) -> pd.Series:
        both = zip(one, other, strict=True)
        return pd.Series([-1 if a is None or b is None else len(commonprefix([a, b])) // TOKEN for a, b in both], dtype="int64")

    edges = ordered.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("shard")  # two rows of each shard, not its conversations
    pairs = edges.select("shard", "first", F.lag("last").over(order).alias("before"))
    found = pairs.select("shard", F.pandas_udf(shared, "bigint")("before", "first").alias("n")).orderBy("shard").collect()
    counts = [r.n for r in found]
    return ordered, {r.shard: (r.n, after) for r, after in zip(found, [*counts, -1][1:], strict=True)}


def _merged(parts: DataFrame) -> DataFrame:
    """One row for each node that several shards have."""
    sums = parts.filter("ends is null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            for name, text in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                if name != node:
                    if node:
                        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [running.hexdigest()]})
                    node, running = name, hashlib.sha256(text.encode())
                else:
                    running.update(b"," + text.encode())
        if node:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [running.hexdigest()]})

    # A digest needs all ids in order, so one task reads a node's ids, a thousand to a row, and keeps none.
    pieces = parts.filter("ends is not null").select("node", "place", "ends").repartition("node")
    digests = pieces.sortWithinPartitions("node", "place").mapInArrow(digest, "node string, ends_sha256 string")
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return sums.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))


def opening_nodes(turns: DataFrame, ids: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns``, with who shares it.

    ``turns`` has conv_id (an integer), turn, role and text. Turns are ordered
    by ``turn``, null first, then by their content; null roles and texts are
    empty; repeated rows are turns of their own. ``ids`` may name
    conversations without any turn. Rows with a null conv_id are left out,
    other columns ignored; without conversations there are no nodes.

    A node stands for the first ``depth`` turns; the root has depth 0. Returned
    are its smallest member ``conv_id``, ``parent_conv_id`` (that of its
    parent), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    nodes at or below it), ``saved_tokens`` (words that need not be read again
    if each opening at or below it is kept) and ``ends_sha256``: a digest of
    the ids of the conversations that end here.

    The turns' digests of one conversation must fit in a task, 24 bytes each.
    """
    spark = turns.sparkSession
    turns = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
    ids = turns.select("conv_id").limit(0) if ids is None else ids.select("conv_id").filter("conv_id is not null")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered, edges = _sorted_shards(conversation_paths(turns, ids), shards or max(least, turns.count() // SHARD_TURNS + 1))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, shard = [], None
        for batch in batches:
            if batch.num_rows:
                shard = batch["shard"][0].as_py()
                rows += zip(*(batch[c].to_pylist() for c in ("conv_id", "path", "words")), strict=True)
        nodes = shard_nodes(rows, shard, *edges[shard]) if rows else []
        for k in range(0, len(nodes), 10000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes[k : k + 10000], strict=True), ARROW, strict=True)], NAMES)

    nodes = staged(ordered.mapInArrow(build, NODE), "opening-nodes")
    merged = staged(_merged(nodes.filter("node is not null")), "shared-openings")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.filter("node is null").unionByName(merged, allowMissingColumns=True)
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = every.filter("parent is not null").drop("parent_conv_id").join(above, "parent")
    return every.filter("parent is null").select(columns).unionByName(below.select(columns))
