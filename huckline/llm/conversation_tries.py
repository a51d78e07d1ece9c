"""The tree of shared beginnings of conversations, with what sharing them would save.

Conversations that start with the same turns share a node for each of those turns.
Each conversation is a sequence of turn digests. Sorted by sequence and id, they are
dealt out in ranges, so even a large group of equal conversations is spread. A range
numbers its turns and puts the distinct sequences into a ternary search tree, the
median first, so that siblings form balanced trees.

Only the nodes on a range's first and last sequence can have members in other ranges.
Their figures are added up over the ranges. What two ranges next to each other share
is a beginning of the one's last and the other's first sequence; both have counted
its turns, leaves and children, so it is taken off once for each such border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huckline.llm.text import written
from huckline.session import share_package

#: Hex digits of a turn's digest.
DIGITS = 32
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = ("key string, parent_key string, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, words long, ends string, shard long, on_first boolean, on_last boolean, is_last boolean")


def medians(n: int) -> Iterator[int]:
    """0 to n - 1: the middle one, then the middles of both halves, and so on."""
    parts = [(0, n)]
    for low, high in parts:
        if low < high:
            yield (middle := (low + high) // 2)
            parts += [(low, middle), (middle + 1, high)]


class TernaryTree:
    """Sequences of turn numbers; entry 0 of every list is the root, the empty sequence.

    A node is one turn after one beginning. ``below`` and ``above`` lead to its
    siblings with smaller and larger turns, ``down`` to the first of its children.
    A node is made after its ``parent``, so going through the lists backwards
    visits every subtree before its top.
    """

    def __init__(self):
        self.turn, self.parent, self.depth, self.words = [-1], [-1], [0], [0]
        self.below, self.above, self.down = [0], [0], [0]
        self.n_convs, self.conv_id = [0], [None]
        self.ends: dict[int, list[int]] = {}

    def child(self, parent: int, turn: int, words: int) -> int:
        """The node of ``turn`` after ``parent``, made if it is missing."""
        at, links, n = parent, self.down, len(self.turn)
        while following := links[at]:
            if turn == (other := self.turn[following]):
                return following
            at, links = following, self.below if turn < other else self.above
        links[at] = n
        for values, value in ((self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.words, words),
                              (self.below, 0), (self.above, 0), (self.down, 0), (self.n_convs, 0), (self.conv_id, None)):
            values.append(value)
        return n

    def add(self, turns: list[int], words: list[int], members: list[int]) -> None:
        """Adds a sequence with the ids, in order, of the conversations that consist of it."""
        node = 0
        for depth in range(len(turns) + 1):
            if depth:
                node = self.child(node, turns[depth - 1], words[depth - 1])
            self.n_convs[node] += len(members)
            self.conv_id[node] = members[0] if self.conv_id[node] is None else min(members[0], self.conv_id[node])
        self.ends[node] = members

    def path(self, turns: list[int]) -> list[int]:
        """The nodes of a sequence that was added, from the root on."""
        nodes = [0]
        for turn in turns:
            nodes.append(self.child(nodes[-1], turn, 0))
        return nodes

    def totals(self) -> tuple[list[int], list[int], list[int]]:
        """Every node's children, leaves in its subtree and tokens saved there."""
        children, leaves = [0] * len(self.turn), [0] * len(self.turn)
        saved = [(n - 1) * words for n, words in zip(self.n_convs, self.words)]
        for node in range(len(self.turn) - 1, 0, -1):
            parent, leaves[node] = self.parent[node], leaves[node] or 1
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
        leaves[0] = leaves[0] or 1
        return children, leaves, saved


def id_list(members: list[int] | None) -> str:
    return ",".join(map(str, members or ()))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shard_nodes(table: pa.Table, shard: int) -> pa.RecordBatch:
    """The nodes of the conversations of one range.

    Nodes on the first and the last sequence get a key that is the same in every
    range, and ``ends`` is the list of ids there; elsewhere it is the list's digest.
    """
    table = table.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    groups: dict[str, tuple[list[int], list[int]]] = {}
    words = table.column("words").combine_chunks()
    for row, (path, conv) in enumerate(zip(table.column("path").to_pylist(), table.column("conv_id").to_pylist())):
        if path not in groups:
            groups[path] = (words[row].as_py(), [])
        groups[path][1].append(conv)
    cut = {path: [path[k: k + DIGITS] for k in range(0, len(path), DIGITS)] for path in groups}
    digests = sorted({x for turns in cut.values() for x in turns})
    number = {x: k for k, x in enumerate(digests)}
    rows = [([*map(number.__getitem__, cut[path])], *found) for path, found in groups.items()]
    tree = TernaryTree()
    for k in medians(len(rows)):
        tree.add(*rows[k])
    children, leaves, saved = tree.totals()
    first, last = tree.path(rows[0][0]), tree.path(rows[-1][0])
    keys = {0: ""}
    for node in (*first[1:], *last[1:]):
        keys[node] = hashlib.md5((keys[tree.parent[node]] + digests[tree.turn[node]]).encode()).hexdigest()
    n, on_first, on_last = len(tree.turn), {*first}, {*last}
    text = [id_list(tree.ends.get(k)) if k in keys else digest(id_list(tree.ends.get(k))) for k in range(n)]
    columns = [[*map(keys.get, range(n))], [keys.get(x) for x in tree.parent], [None if x < 0 or x in keys else tree.conv_id[x] for x in tree.parent],
               tree.conv_id, tree.depth, tree.n_convs, children, leaves, saved, tree.words, text, [shard] * n,
               [k in on_first for k in range(n)], [k in on_last for k in range(n)], [k == last[-1] for k in range(n)]]
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [pa.field(name, kinds[kind]) for name, kind in map(str.split, NODES.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, fields)], schema=pa.schema(fields))


def digests_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's joined pieces, which come key by key and in order; only one piece is held."""
    current, state = None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])
    for batch in batches:
        for key, piece in zip(batch.column("key"), batch.column("ends")):
            if (key := key.as_py()) != current:
                if state:
                    yield done()
                current, state = key, hashlib.sha256()
            else:
                state.update(b",")
            state.update(piece.as_py().encode())
    if state:
        yield done()


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (its turns' digests, one after the other) and each turn's number of words."""
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    # With the role's length in front, no other role and text give the same string.
    turn = F.struct(F.col("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    turns = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        everyone = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        turns = turns.unionByName(everyone, allowMissingColumns=True)
    # Nulls, which stand for no turn, are not collected.
    found = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return found.select("conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns.words").alias("words"))


def shared_by_neighbours(edges: DataFrame) -> DataFrame:
    """What was counted twice: for every border between two ranges, the nodes on both sides of it."""
    # One row for each range, so the window over all of them is small.
    order = edges.select("shard").distinct().withColumn("before", F.lag("shard").over(Window.orderBy("shard")))
    last = edges.where("on_last").select(F.col("shard").alias("before"), "key", F.col("is_last").alias("ended"))
    both = edges.where("on_first").select("shard", "key", "depth", "words").join(order, "shard").join(last, ["before", "key"])
    border = Window.partitionBy("shard")
    deeper = border.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    # If the last sequence before the border goes on behind it, its leaf was none or was counted again.
    return both.select(
        "key", F.lit(0).alias("n_convs"), F.when(F.col("depth") < F.max("depth").over(border), -1).otherwise(0).alias("n_children"),
        (-F.max(F.col("ended").cast("int")).over(border)).alias("n_leaves"), F.sum("words").over(deeper).alias("saved_tokens"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 200_000) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further
    conv_ids, which have no turns. Turns are in order of ``turn``, null first; those
    that tie are in order of their digests. A null role or text counts as empty, rows
    without a conv_id take no part, repeated rows are turns of their own and other
    columns are not read. Without any conversation the result is empty. A task holds
    whole sequences of digests, some 32 bytes for each turn of a conversation.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs (conversations
    that begin like this), n_children, n_leaves, saved_tokens (words that needn't be
    processed again if each shared turn of the subtree is processed once) and
    ends_sha256 (of the ids of the conversations that end here).
    """
    share_package(turns.sparkSession)
    found = written(sequences(turns, conversations), "sequences")
    total = found.agg(F.sum(F.size("words") + 1)).first()[0] or 0

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [x for x in batches if len(x)]:
            nodes = shard_nodes(pa.Table.from_batches(rows), TaskContext.get().partitionId())
            yield from (nodes.slice(k, 10_000) for k in range(0, len(nodes), 10_000))

    parts = written(found.repartitionByRange(1 + total // shard_turns, "path", "conv_id").mapInArrow(work, NODES), "parts")
    edges = parts.where(F.col("key").isNotNull())
    texts = edges.where("ends != ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    texts = texts.select("key", "ends").mapInArrow(digests_in_order, "key string, ends_sha256 string")
    sums = edges.select("key", "parent_key", "conv_id", "depth", *SUMS).unionByName(shared_by_neighbours(edges), allowMissingColumns=True)
    merged = sums.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), *[F.sum(x).alias(x) for x in SUMS])
    merged = written(merged.join(texts, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(digest("")))), "merged")
    inner = parts.where(F.col("key").isNull()).withColumnRenamed("ends", "ends_sha256")

    def result(df: DataFrame, parent: Column) -> DataFrame:
        return df.select("conv_id", "depth", parent.alias("parent_conv_id"), *SUMS, "ends_sha256")

    # There are few merged nodes: those on two sequences of each range.
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    below = inner.where(F.col("parent_key").isNotNull()).select("parent_key", "conv_id", "depth", *SUMS, "ends_sha256").unionByName(merged.where("depth > 0").drop("key"))
    return (result(inner.where(F.col("parent_key").isNull()), F.col("parent_conv_id"))
            .unionByName(result(below.join(parents, "parent_key"), F.col("parent")))
            .unionByName(result(merged.where("depth = 0"), F.lit(None).cast("long"))))
