"""Exact top-k search by inner product: a Voronoi join of queries and data.

Inner products become distances by one more component: with M the largest length of a data vector,
(x, sqrt(M² - |x|²)) lies nearest to (q, 0) where q·x is largest. Queries and data belong to the cell
of their nearest pivot. Summaries of the cells (how far their queries reach, and the distances of the
k nearest data vectors to each pivot) bound how far the k-th neighbour of any query in a cell can be.
A data vector is copied to those query cells only in which it may lie within that bound, and each cell
is solved by itself, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.llm.tables import read_table, stored

PIVOTS = 64
#: Most queries and data vectors, on average, that one task compares.
QUERY_BLOCK, DATA_BLOCK = 4_096, 65_536
#: Bounds are widened by this share against rounding, so ties are never lost.
SLACK = 1e-6


def quantise(vectors: DataFrame, levels: int = 256) -> DataFrame:
    """(vec_id, vector) with components floor(levels * x), packed as 64-bit floats. Inner products are exact up to 2**53.

    Null vectors and vectors with a null, infinite or undefined component are left out; a vector
    without components has inner product 0 with all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values = np.floor(levels * lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)).astype("<f8").tobytes()
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(int) * 8
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())], ["vec_id", "vector"])

    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(usable).select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, "vec_id long, vector binary")


def unpack(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones count as ending in zeros."""
    packed = column.to_pylist()
    if all(len(v) == 8 * width for v in packed):
        return np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), width)
    return np.stack([np.frombuffer(v.ljust(8 * width, b"\0"), "<f8") for v in packed])


def _distances(points: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """From points with an extra component to the pivots, which have theirs as the last one."""
    full = np.column_stack((points, extra))
    return np.sqrt(np.maximum((full**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * full @ pivots.T, 0))


def search(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k vectors with the largest inner product to each query, itself left out.

    vectors: rows of (vec_id, vector) from quantise. Ties go to the smaller vec_id. A query has fewer
    rows where there are fewer vectors. The driver holds the pivots and the summaries of their cells,
    whose number is fixed.
    """
    vectors = stored(vectors, "search-vectors")
    schema = "query_id long, rank int, vec_id long, score long"
    chosen = [bytes(r.vector) for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    if not chosen:
        return vectors.sparkSession.createDataFrame([], schema)
    width = vectors.agg(F.max(F.octet_length("vector"))).first()[0] // 8

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"length": (unpack(batch.column(0), width) ** 2).sum(1).max(keepdims=True)})

    longest = vectors.select("vector").mapInArrow(lengths, "length double").agg(F.max("length")).first()[0]
    raised = lambda points: np.sqrt(np.maximum(longest - (points**2).sum(1), 0))
    centre = unpack(pa.array(chosen), width)
    centre = np.column_stack((centre, raised(centre)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unpack(batch.column(1), width)
            near, query = _distances(points, raised(points), centre), _distances(points, np.zeros(len(points)), centre)
            cell, query_cell = near.argmin(1), query.argmin(1)
            rows = np.arange(len(points))
            columns = [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(near[rows, cell]), pa.array(query_cell.astype(np.int32)), pa.array(query[rows, query_cell])]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "is_query", "cell", "distance", "query_cell", "query_distance"])

    placed = stored(vectors.select("vec_id", "vector", is_query.alias("is_query")).mapInArrow(place, "vec_id long, vector binary, is_query boolean, cell int, distance double, query_cell int, query_distance double"), "search-cells")
    reach = {r.query_cell: (r.reach, r.n) for r in placed.where("is_query").groupBy("query_cell").agg(F.max("query_distance").alias("reach"), F.count("*").alias("n")).collect()}
    nearest = placed.select("cell", "distance", F.row_number().over(Window.partitionBy("cell").orderBy("distance")).alias("n")).where(F.col("n") <= k + 1).collect()
    size = placed.count()

    between = np.sqrt(np.maximum(((centre[:, None] - centre[None]) ** 2).sum(2), 0))
    slices = max(1, -(-size // DATA_BLOCK))
    least = []
    for cell, (radius, n) in sorted(reach.items()):
        bounds = sorted(radius + between[cell, r.cell] + r.distance for r in nearest)
        bound = bounds[k] if len(bounds) > k else np.inf
        blocks = -(-n // QUERY_BLOCK)
        least += [(int(cell), other, float(between[cell, other] - radius - bound - SLACK * (1 + between.max())), int(blocks)) for other in range(len(centre))]
    reached = placed.sparkSession.createDataFrame(least, "query_cell int, cell int, least double, blocks int") if least else None
    if reached is None:
        return vectors.sparkSession.createDataFrame([], schema)

    slice_of = F.pmod(F.xxhash64("vec_id"), F.lit(slices))
    data = placed.select("vec_id", "vector", "cell", "distance").join(F.broadcast(reached), "cell").where(F.col("distance") >= F.col("least"))
    data = data.select("query_cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), slice_of.alias("slice"), "vec_id", "vector")
    blocks = F.broadcast(reached.select("query_cell", "blocks").distinct())
    queries = placed.where("is_query").select("query_cell", "vec_id", "vector").join(blocks, "query_cell")
    queries = queries.select("query_cell", F.pmod(F.xxhash64("vec_id", F.lit(1)), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))

    def solve(asked: pa.Table, among: pa.Table) -> pa.Table:
        ids, query_ids = among.column("vec_id").to_numpy(), asked.column("query_id").to_numpy()
        out: list[np.ndarray] = []
        if len(ids) and len(query_ids):
            order = np.argsort(ids, kind="stable")
            ids, points = ids[order], unpack(among.column("vector").combine_chunks(), width)[order]
            for at in range(0, len(query_ids), 256):
                part = query_ids[at : at + 256]
                scores = unpack(asked.column("query").slice(at, 256).combine_chunks(), width) @ points.T
                scores[part[:, None] == ids] = -np.inf
                for query, row in zip(part, scores, strict=True):
                    floor = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    best = np.flatnonzero((row >= floor) & (row > -np.inf))
                    best = best[np.argsort(-row[best], kind="stable")][:k]
                    out.append(np.column_stack((np.full(len(best), query), ids[best], row[best].astype(np.int64))))
        rows = np.concatenate(out).astype(np.int64) if out else np.zeros((0, 3), np.int64)
        return pa.table({"query_id": rows[:, 0], "vec_id": rows[:, 1], "score": rows[:, 2]})

    keys = ["query_cell", "block", "slice"]
    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    return search(quantise(read_table(spark, folder, "embeddings")), F.col("vec_id") % 50 == 0)
