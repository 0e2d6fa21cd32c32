"""Exact groups of similar texts: verified links between texts that may be alike, and connected components.

Two texts are linked if their sets of word shingles have a Jaccard similarity of a given percentage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.llm.tables import stored
from forkline.llm.words import find_words, shingle_hashes, text_slices

#: Texts of a cluster, and bytes of them, that one task holds for comparison; and texts of a cluster that all its blocks hold.
BLOCK, BLOCK_BYTES, HUBS = 512, 16 << 20, 32
#: Edges that a task joins at once.
EDGES = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for each id in edges of (a, b); the component is its smallest id.

    Each round links every node to its neighbour's smallest neighbour, then joins the smaller neighbours
    of every node, until every node has one edge, to a node that has no smaller neighbour. A node that
    only one edge leads to, from a smaller neighbour, belongs where that neighbour does: such nodes are
    put aside after the first join, so rounds take only the few nodes between others. Edges are
    spread by their larger end, so the many edges to a component's smallest node lie in all tasks. They
    stay in tables; Spark's driver only learns whether another round is due.
    """
    by_node = lambda some: stored(_join_edges(some.repartition("a").sortWithinPartitions("a")), "components")
    edges = by_node(_join_edges(edges.where("a <> b")))
    nodes = stored(_nodes(edges).where("least is not null").select(F.col("node").alias("a"), F.col("least").alias("b"), F.expr("least <> most or above").alias("between")), "component-nodes")
    inner = stored(edges.join(nodes.where("between"), "a", "left_semi").select("a", "b"), "components")
    while _unsettled(inner):
        further = inner.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("further"))
        inner = by_node(inner.join(further, F.col("b") == F.col("node"), "left").select("a", F.coalesce("further", "b").alias("b")))
    ends = inner.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("further"))
    outer = nodes.where("not between").join(ends, F.col("b") == F.col("node"), "left").select("a", F.coalesce("further", "b").alias("b"))
    edges = stored(outer.unionByName(inner), "components")
    centres = edges.select(F.col("b").alias("id"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(centres).distinct()


def _join_edges(edges: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the same nodes: of each run of edges that a task holds, one from every node to the smallest it leads to."""

    def join(parts: list[np.ndarray]) -> pa.RecordBatch:
        nodes, ends = np.unique(np.concatenate(parts, axis=1), return_inverse=True)
        a, b = ends.reshape(2, -1)
        least = np.arange(len(nodes))
        while len(open_ := np.flatnonzero(least[a] != least[b])):
            a, b = a[open_], b[open_]
            np.minimum.at(least, np.maximum(least[a], least[b]), np.minimum(least[a], least[b]))
            while (further := least[least]).tobytes() != least.tobytes():
                least = further
        moved = np.flatnonzero(least != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[least[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                held.append(np.stack([batch.column(i).to_numpy() for i in range(2)]))
            if sum(part.shape[1] for part in held) >= EDGES:
                yield join(held)
                held = [held[-1][:, -1:]]  # joins the edges of a node that go on in the next run
        if held:
            yield join(held)

    return edges.select("a", "b").mapInArrow(run, "a long, b long")


def _nodes(edges: DataFrame) -> DataFrame:
    """(node, least, most, above): the smallest and the largest of each node's smaller neighbours, and whether it has a larger one."""
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("below"), F.lit(False).alias("above"))
    ends = ends.unionByName(edges.select(F.col("b").alias("node"), F.lit(None).cast("long").alias("below"), F.lit(True).alias("above")))
    return ends.groupBy("node").agg(F.min("below").alias("least"), F.max("below").alias("most"), F.max("above").alias("above"))


def _unsettled(edges: DataFrame) -> bool:
    """Whether some node has several smaller neighbours, or one that has a smaller neighbour itself."""
    return bool(_nodes(edges).agg(F.max(F.expr("least <> most or (least is not null and above)"))).first()[0])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several runs, one run after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class _Block:
    """Texts to compare with each other and with others, as sets of shingles.

    Shingles are numbered from rare to frequent. Similar sets differ in few shingles, so they share one
    among the first few of each: only texts that do are compared in full.
    """

    def __init__(self, ids: list[int], sets: list[np.ndarray], percent: int) -> None:
        self.ids, self.percent = ids, percent
        self.sizes = np.array([len(s) for s in sets])
        self.vocabulary, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.number = np.empty(len(counts), np.int64)
        self.number[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        text = np.repeat(np.arange(len(sets)), self.sizes)
        self.shingles = np.sort(text * len(counts) + self.number[where]) - text * len(counts)
        self.starts = np.cumsum(self.sizes) - self.sizes
        first = np.flatnonzero(np.arange(len(text)) - self.starts[text] < self._few(self.sizes)[text])
        by_shingle = first[np.argsort(self.shingles[first], kind="stable")]
        self.holders = text[by_shingle]
        self.holder_ends = np.cumsum(np.bincount(self.shingles[by_shingle], minlength=len(counts)))
        self.marked = np.zeros(len(counts), np.int64)
        self.groups = np.arange(len(sets))

    def _few(self, size):
        """How many of a set's first shingles must hold one of any similar set."""
        return size - -(-self.percent * size // 100) + 1

    def _similar(self, shingles: np.ndarray, few: int, size: int, end: int) -> list[int]:
        """One similar text of each group that has one, among the first texts up to end."""
        first = shingles[:few]
        begins = np.where(first > 0, self.holder_ends[first - 1], 0)
        near = np.zeros(len(self.ids), dtype=bool)
        near[self.holders[_spread(begins, self.holder_ends[first] - begins)]] = True
        left = np.flatnonzero(near[:end])
        left = left[100 * np.minimum(self.sizes[left], size) >= self.percent * np.maximum(self.sizes[left], size)]
        found: list[int] = []
        self.marked[shingles] = 1
        step = 1
        while len(left):
            some, left = left[:step], left[step:]
            sizes = self.sizes[some]
            shared = np.add.reduceat(self.marked[self.shingles[_spread(self.starts[some], sizes)]], np.cumsum(sizes) - sizes)
            linked = some[100 * shared >= self.percent * (size + sizes - shared)]
            if len(linked):
                groups, at = np.unique(self.groups[linked], return_index=True)
                found += linked[at].tolist()
                left = left[~np.isin(self.groups[left], groups)]
            step *= 2
        self.marked[shingles] = 0
        return found

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect the similar texts of the block."""
        for at, (start, size) in enumerate(zip(self.starts.tolist(), self.sizes.tolist(), strict=True)):
            found = self._similar(self.shingles[start : start + size], self._few(size), size, at)
            if found:
                self.groups[np.isin(self.groups, self.groups[found])] = at
                self.groups[at] = at
            yield from ((self.ids[at], self.ids[i]) for i in found)

    def probe(self, id_: int, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links from another text to one text of each group that it is similar to."""
        at = np.minimum(np.searchsorted(self.vocabulary, shingles), len(self.vocabulary) - 1)
        known = np.sort(self.number[at[self.vocabulary[at] == shingles]])
        few = self._few(len(shingles)) - (len(shingles) - len(known))
        if few > 0:
            yield from ((id_, self.ids[i]) for i in self._similar(known, few, len(shingles), len(self.ids)) if self.ids[i] != id_)


def _compare(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) within each (cluster, block). Texts to probe with come last and are compared with the held ones only.

    Of the links from a text to texts that are linked already, one is given.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets, block = None, [], [], None
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            found: list[tuple[int, int]] = []
            columns = (batch.column(name).to_pylist() for name in ("cluster", "block", "probe", "id"))
            for at, (cluster, number, probe, id_) in enumerate(zip(*columns, strict=True)):
                if (ids and probe) or (cluster, number) != current:
                    if ids:
                        block = _Block(ids, sets, percent)
                        found += block.links()
                        ids, sets = [], []
                    if (cluster, number) != current:
                        current, block = (cluster, number), None
                shingles = np.unique(shingle_hashes(words.hashes[words.bounds[at] : words.bounds[at + 1]], width))
                if not probe:
                    ids.append(id_)
                    sets.append(shingles)
                elif block:
                    found += block.probe(id_, shingles)
            yield _links(found)
        if ids:
            yield _links(list(_Block(ids, sets, percent).links()))

    rows = rows.select("cluster", "block", "probe", "id", "text")
    return rows.repartition("cluster", "block").sortWithinPartitions("cluster", "block", "probe", "id").mapInArrow(run, "a long, b long")


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[i] for link in found], pa.int64()) for i in range(2)], ["a", "b"])


def similar_components(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, component) of the texts that have a similar one, for rows of (id, cluster, text) with distinct ids.

    Only texts of a cluster are compared. A cluster of more than BLOCK texts or BLOCK_BYTES is cut into blocks, which
    share a few texts so that what belongs together is mostly found at once; every text outside the
    cluster's largest component is then compared with all blocks. So each pair is either compared or
    known to be in one component.
    """
    texts = stored(texts.select("id", "cluster", "text"), "similar-texts")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.octet_length("text")) / BLOCK_BYTES)).cast("int")
    sizes = stored(texts.groupBy("cluster").agg(blocks.alias("blocks")).where("blocks > 1"), "similar-sizes")
    rows = texts.join(sizes, "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("probe", F.lit(False))
    everywhere = lambda some: some.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("probe", F.lit(True))
    hubs = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks") * BLOCK) < HUBS
    links = stored(_compare(rows.unionByName(everywhere(rows.where((F.col("blocks") > 1) & hubs))), width, percent), "similar-links")
    if sizes.isEmpty():
        return connected_components(links)
    found = connected_components(links)
    large = rows.where("blocks > 1").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = large.groupBy("cluster", "component").agg(F.count("*").alias("n")).groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    rest = large.join(largest, "cluster").where("component <> largest").select(*rows.columns)
    more = _compare(rows.where("blocks > 1").unionByName(everywhere(rest)), width, percent)
    return connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))
