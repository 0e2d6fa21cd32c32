"""Prefix trie of conversations: shared beginnings as nodes, with totals over everything that follows them.

A node is a distinct sequence of first turns. Its id is a digest carried from turn to turn, so no
conversation is held as a whole. Totals over subtrees come from centroid decomposition: a component is
split at its centroid, the node that halves it; the centroid's total is added along the path from there
to the component's top, and the parts are split in turn. So a forest takes as many rounds as the
logarithm of its size, however deep it is.

One task can't hold the trie of a large corpus, so it is cut into parts first. A node's weight is the
number of turns that conversations still have from it on, which a plain aggregation gives. A node goes
on with its parent's part while both weights lie in the same band. Bands are as wide as the square root
of the whole weight, so no part has more nodes than that, and but for the subtrees of the lowest band,
whose totals are sums, there are not many more parts either: they are one small forest of their own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.llm.chats import by_conversation
from forkline.llm.tables import stored

#: Bands are this wide at least, and a task works on so many nodes at once.
BAND, NODES = 1_024, 1 << 16
#: Nodes that hold more than one in so many of all turns are joined by broadcast; there can't be more of them than that.
FREQUENT = 1_000
#: Conversations whose ids one row of a digest's input holds.
CHUNK = 1 << 16
PATHS = "conv_id long, depth long, node binary, chars long"


def find_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, node, chars): a row for each turn of each conversation, and one of depth 0 before them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, node, depth = None, b"", 0
        for batch in batches:
            out: list[tuple] = []
            for conv, is_turn, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conv != current:
                    current, node, depth = conv, bytes(16), 0
                    out.append((conv, 0, node, 0))
                if is_turn:
                    depth += 1
                    node = hashlib.blake2b(f"{len(role)} {role}{text}".encode("utf-8", "surrogatepass"), key=node, digest_size=16).digest()
                    out.append((conv, depth, node, len(text)))
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.int64()))], ["conv_id", "depth", "node", "chars"])

    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(True).alias("is_turn"), F.col("turn").cast("long"), empty("role"), empty("text"))
    heads = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text")).distinct()
    rows = by_conversation(rows.unionByName(heads), F.asc_nulls_first("turn"), "role", "text")
    return rows.select("conv_id", "is_turn", "role", "text").mapInArrow(run, PATHS)


def _preorder(parents: np.ndarray) -> np.ndarray:
    """Nodes with each one directly before its subtree; parents are places of nodes, or -1 at a top."""
    by_parent = np.argsort(parents, kind="stable")
    ends = np.searchsorted(parents[by_parent], np.arange(-1, len(parents)), side="right")
    begins, ends, children = [0, *ends[:-1].tolist()], ends.tolist(), by_parent.tolist()
    order, open_ = [], children[: ends[0]][::-1]
    while open_:
        node = open_.pop()
        order.append(node)
        open_ += children[begins[node + 1] : ends[node + 1]][::-1]
    return np.array(order, np.int64)


def roll_up(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the values of each node and all below it, by centroid decomposition of a forest."""
    totals = np.zeros_like(values)
    nodes = _preorder(parents)
    step = np.append(np.where(parents < 0, len(parents), parents), len(parents))
    count = np.append((parents >= 0).astype(np.int64), 0)
    while (step != len(parents)).any():  # twice as many steps to the top each time
        count, step = count + count[step], step[step]
    depth = count[:-1][nodes]
    # A subtree ends where the depth is back at that of its top.
    size = np.ones(len(nodes), np.int64)
    open_: list[int] = []
    for at, d in enumerate(depth.tolist()):
        while open_ and len(open_) > d:
            top = open_.pop()
            size[top] = at - top
        open_.append(at)
    for top in open_:
        size[top] = len(nodes) - top
    starts = np.flatnonzero(depth == 0)
    while len(nodes):
        component = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(nodes))))
        here = np.arange(len(nodes))
        whole = np.diff(np.append(starts, len(nodes)))
        centroid = np.maximum.reduceat(np.where(2 * size >= whole[component], here, -1), starts)[component]
        below = (here >= centroid) & (here < centroid + size[centroid])
        path = (here <= centroid) & (centroid < here + size)
        total = np.add.reduceat(np.where(below[:, None], values[nodes], 0), starts)
        totals[nodes[path]] += total[component[path]]
        child = below & (depth == depth[centroid] + 1)
        size = np.where(path, size - size[centroid], size)
        left = np.flatnonzero(here != centroid)
        left = left[np.argsort(2 * component[left] + below[left], kind="stable")]
        group = 2 * component[left] + below[left]
        new = child[left] | (np.diff(group, prepend=-1) != 0)
        nodes, size, depth, starts = nodes[left], size[left], depth[left], np.flatnonzero(new)
    return totals


def _roll_up_parts(rows: DataFrame, part: str) -> DataFrame:
    """(node, leaves, saved) summed over subtrees, for rows of (part, node, parent, leaves, saved). Whole parts are worked on together; a parent outside the part counts as none."""

    def solve(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        # The same node has one part only, so its place can be looked up among the nodes of all of them.
        ids = table.column("node").combine_chunks()
        parents = pc.index_in(table.column("parent").combine_chunks(), value_set=ids).fill_null(-1).to_numpy().astype(np.int64)
        numbers = table.column("part").combine_chunks().dictionary_encode().indices.to_numpy()
        parents = np.where((parents >= 0) & (numbers[parents] == numbers), parents, -1)
        totals = roll_up(parents, np.column_stack([table.column(name).to_numpy() for name in ("leaves", "saved")]))
        return pa.RecordBatch.from_arrays([ids, pa.array(totals[:, 0]), pa.array(totals[:, 1])], ["node", "leaves", "saved"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) > NODES:
                column = batch.column("part")
                last = pc.index(column, column[-1]).as_py()  # the last part may go on in the next batch
                if last:
                    yield solve([*held[:-1], batch.slice(0, last)])
                    held = [batch.slice(last)]
        if held:
            yield solve(held)

    rows = rows.select(F.col(part).alias("part"), "node", "parent", "leaves", "saved")
    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(run, "node binary, leaves long, saved long")


def _with_nodes(paths: DataFrame, nodes: DataFrame, turns: int) -> DataFrame:
    """Paths with the owner and weight of their nodes."""
    frequent = F.broadcast(nodes.where(F.col("n_convs") > turns / FREQUENT).select("node", "owner", "weight"))
    rest = nodes.where(F.col("n_convs") <= turns / FREQUENT).select("node", "owner", "weight")
    return paths.join(frequent, "node").unionByName(paths.join(frequent, "node", "left_anti").join(rest, "node"))


def _digest_ends(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ids of the conversations that end at a node, in decimal, ascending and joined by commas.

    Ids are sorted over all tasks and joined in chunks, so one that takes in a node where very many end reads few rows.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                node = part.column(0).dictionary_encode()
                cuts = [0, *(np.flatnonzero(np.diff(node.indices.to_numpy())) + 1).tolist(), part.num_rows]
                ids = part.column(1).to_pylist()
                joined = [(part.column(0)[a].as_py(), ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in joined], kind) for i, kind in enumerate((pa.binary(), pa.int64(), pa.string()))], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node", "ends_sha256"]
        current, held = None, None
        for batch in batches:
            out = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if node == current:
                    held.update(b",")
                else:
                    if held:
                        out.append((current, held.hexdigest()))
                    current, held = node, hashlib.sha256()
                held.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate((pa.binary(), pa.string()))], names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([held.hexdigest()])], names)

    chunks = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, "node binary, first long, ids string")
    return chunks.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations, from rows of (conv_id, turn, role, text).

    conversations may name more of them in conv_id, which have no turns. Turns are ordered by number, those
    without one first; equal numbers go by role, then by text. Null roles and texts count as empty, rows
    that repeat are turns of their own, and turns without a conv_id belong to no conversation. Other
    columns are ignored. An empty table has no nodes, not even the root.

    conv_id is the smallest conversation that begins with the node, parent_conv_id that of its parent.
    saved_tokens counts the characters that caching shared beginnings saves at the node and below it.
    """
    paths = stored(find_paths(turns, turns.select("conv_id") if conversations is None else conversations.select("conv_id")), "trie-paths")
    paths = paths.withColumn("rest", F.max("depth").over(Window.partitionBy("conv_id")) - F.col("depth"))
    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("owner"), F.min("chars").alias("chars"), F.count("*").alias("n_convs"), F.sum(F.col("rest") + 1).alias("weight"))
    nodes = stored(nodes, "trie-nodes")
    turns_left = nodes.agg(F.max("weight")).first()[0] or 0
    band = max(BAND, math.isqrt(turns_left))

    along = Window.partitionBy("conv_id").orderBy("depth")
    located = _with_nodes(paths.select("conv_id", "depth", "node"), nodes, turns_left).withColumn("band", F.floor(F.col("weight") / band))
    begins = F.coalesce(F.col("band") != F.lag("band").over(along), F.lit(True))
    located = located.withColumn("parent", F.lag("node").over(along)).withColumn("parent_owner", F.lag("owner").over(along)).withColumn("_top", F.when(begins, F.struct("depth", "node")))
    located = located.withColumn("part", F.max("_top").over(along.rowsBetween(Window.unboundedPreceding, 0))["node"]).where("conv_id = owner")
    tree = located.join(nodes.select("node", "chars", "n_convs"), "node")
    children = located.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = tree.join(children, "node", "left").select(
        "node", "owner", "depth", "parent", "parent_owner", "part", "band", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    tree = stored(tree, "trie-tree")

    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    add = lambda rows, more: rows.join(more.withColumnsRenamed({"leaves": "_leaves", "saved": "_saved"}), "node", "left").withColumns({
        name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in ("leaves", "saved")}).drop("_leaves", "_saved")
    tops = tree.where("node = part").select("part", "parent", "band")
    # Subtrees of the lowest band hang on the node above them with their plain sums.
    light = tree.where("band = 0").groupBy("part").agg(*sums).join(tops, "part").where("parent is not null").groupBy(F.col("parent").alias("node")).agg(*sums)
    whole = add(tree, light)
    heavy = whole.where("band > 0").groupBy("part").agg(*sums).join(tops.select("part", "parent"), "part")
    heavy = heavy.join(tree.select(F.col("node").alias("parent"), F.col("part").alias("above")), "parent", "left")
    forest = _roll_up_parts(heavy.select(F.lit(0).alias("all"), F.col("part").alias("node"), F.col("above").alias("parent"), "leaves", "saved"), "all")
    hung = forest.join(tops.select(F.col("part").alias("node"), "parent"), "node").where("parent is not null").groupBy(F.col("parent").alias("node")).agg(*sums)
    totals = _roll_up_parts(add(whole, hung), "part").withColumnsRenamed({"leaves": "n_leaves", "saved": "saved_tokens"})

    ends = _digest_ends(paths.where("rest = 0"))
    return tree.drop("leaves", "saved").join(totals, "node").join(ends, "node", "left").select(
        F.col("owner").alias("conv_id"), "depth", F.col("parent_owner").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
