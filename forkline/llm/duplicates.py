"""Near-duplicate documents by MinHash and an LSH forest.

Documents with equal shingle sets are one class from the start. The signatures of the classes are put
in several sorted orders, each by other hash values. Neighbours that share a prefix of at least DEPTH
values are a region; a region of too many classes is cut at longer prefixes, and its parts stay tied
to each other. Within a region, classes whose signatures agree enough are put in one cluster. Clusters
only say what to compare: links between documents come from their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.similar import connected_components, similar_components
from forkline.llm.tables import read_table, stored
from forkline.llm.words import find_words, mix, shingle_hashes, text_slices

#: Two documents of similarity 0.8 share DEPTH values in one of ORDERS orders with probability 1 - (1 - 0.8**4)**24 = 0.999997.
ORDERS, DEPTH = 24, 4
HASHES = ORDERS * DEPTH
#: Regions with more classes are cut at longer prefixes.
REGION = 1_024
#: Clusters take in classes whose signatures agree in a share that lies five standard deviations below the similarity asked for.
MARGIN = 5
_FACTORS = np.random.default_rng(20).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' hashes for each hash function."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 1_024):
        part = (shingles[at : at + 1_024, None] * _FACTORS) >> np.uint64(32)
        np.minimum(least, part.min(0).astype(np.uint32), out=least)
    return least


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, digest, signature) for every row. The signature has the low bytes of all values first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            sizes, digests, signatures = [], [], []
            for at in range(batch.num_rows):
                shingles = np.unique(shingle_hashes(words.hashes[words.bounds[at] : words.bounds[at + 1]], width))
                sizes.append(len(shingles))
                digests.append(shingles.sum(dtype=np.uint64).tobytes() + mix(shingles).sum(dtype=np.uint64).tobytes())
                signatures.append(signature(shingles).view(np.uint8).reshape(-1, 4).T.tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "digest", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, signature binary")


def _forest(classes: DataFrame) -> DataFrame:
    """(place, deeper, id) for each order: hashes of the first DEPTH values and of the next ones, whose first bytes come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(n, 4, HASHES).transpose(0, 2, 1)
            values = np.ascontiguousarray(values).view("<u4").reshape(n, ORDERS, DEPTH).astype(np.uint64)
            place = np.broadcast_to(np.arange(ORDERS, dtype=np.uint64), (n, ORDERS))
            for level in range(DEPTH):
                place = mix(place + values[:, :, level])
            further = np.roll(values, -1, axis=1) & np.uint64(0x7FFF)
            deeper = sum(further[:, :, level] << np.uint64(15 * (DEPTH - 1 - level)) for level in range(DEPTH))
            ids = np.repeat(batch.column(0).to_numpy(), ORDERS)
            yield pa.RecordBatch.from_arrays([pa.array(place.ravel().view(np.int64)), pa.array(deeper.ravel().astype(np.int64)), pa.array(ids)], ["place", "deeper", "id"])

    return classes.select("id", "signature").mapInArrow(run, "place long, deeper long, id long")


def _regions(ids: np.ndarray, deeper: np.ndarray, level: int = 0) -> Iterator[np.ndarray]:
    """Cut a sorted run of classes at longer prefixes until each part is small or no prefix is left."""
    if len(ids) <= REGION:
        yield ids
    elif level == DEPTH:
        yield from (ids[at : at + REGION] for at in range(0, len(ids), REGION))
    else:
        prefix = deeper >> (15 * (DEPTH - 1 - level))
        cuts = [0, *(np.flatnonzero(np.diff(prefix)) + 1), len(ids)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield from _regions(ids[start:end], deeper[start:end], level + 1)


def neighbours(forest: DataFrame) -> DataFrame:
    """Rows (region, id, tied): the members of regions, and for parts of a large region the class before, to which they are tied.

    A region is named by its members, so one that comes up in several orders has the same rows each time.
    A region with very many classes is read piece by piece, each piece tied to the one before.
    """
    longest = 64 * REGION

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        before = None

        def flush(rest: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, before
            place, deeper, ids = (np.concatenate(c) for c in zip(*held, strict=True))
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1, [len(ids)]))
            last = len(cuts) - 1 if rest or len(ids) - cuts[-2] > longest else len(cuts) - 2
            out: list[tuple[int, np.ndarray, int | None]] = []
            sizes = np.diff(cuts)
            for i in np.flatnonzero((sizes[:last] > 1) | (before is not None and np.arange(last) == 0)):
                start, end = cuts[i], cuts[i + 1]
                tied = before[1] if before and before[0] == place[start] else None
                for part in _regions(ids[start:end], deeper[start:end]):
                    if len(part) > 1 or tied is not None or end - start > REGION:
                        members = np.sort(part).astype(np.uint64)
                        out.append((int(mix(mix(members) + np.arange(len(part), dtype=np.uint64)).sum(dtype=np.uint64).astype(np.int64)), part, tied))
                    tied = int(part[0]) if end - start > REGION or tied is not None else None
            end = cuts[last]
            before = (place[-1], int(ids[-1])) if end == len(ids) and not rest else None
            held = [(place[end:], deeper[end:], ids[end:])] if end < len(ids) else []
            regions = np.repeat([r for r, _, _ in out], [len(p) for _, p, _ in out]).astype(np.int64)
            members = np.concatenate([p for _, p, _ in out]) if out else np.zeros(0, np.int64)
            ties = [t for _, p, tied in out for t in [tied, *[None] * (len(p) - 1)]]
            yield pa.RecordBatch.from_arrays([pa.array(regions), pa.array(members), pa.array(ties, pa.int64())], ["region", "id", "tied"])

        size = 0
        for batch in batches:
            if batch.num_rows:
                held.append(tuple(batch.column(i).to_numpy() for i in range(3)))
                size += batch.num_rows
            if size > longest:
                yield from flush(False)
                size = sum(len(h[0]) for h in held)
        if held:
            yield from flush(True)

    return forest.repartition("place").sortWithinPartitions("place", "deeper", "id").mapInArrow(run, "region long, id long, tied long")


def _agreeing(members: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join the classes of each region whose signatures agree in at least this share of values."""

    def solve(ids: list[int], values: list[bytes]) -> Iterator[tuple[int, int]]:
        left = np.frombuffer(b"".join(values), np.uint8).reshape(len(ids), HASHES)
        ids_left = np.array(ids)
        while len(ids_left) > 1:
            group, left, ids_left, first = [left[0]], left[1:], ids_left[1:], ids_left[0]
            while group and len(ids_left):
                near = (left == group.pop()).mean(1) >= least
                yield from ((int(i), int(first)) for i in ids_left[near])
                group += list(left[near])
                left, ids_left = left[~near], ids_left[~near]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, values = None, [], []
        for batch in batches:
            out: list[tuple[int, int]] = []
            for region, id_, value in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if region != current:
                    out += solve(ids, values)
                    current, ids, values = region, [], []
                ids.append(id_)
                values.append(value)
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in out], pa.int64()) for i in range(2)], ["a", "b"])
        out = list(solve(ids, values))
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in out], pa.int64()) for i in range(2)], ["a", "b"])

    return members.select("region", "id", "values").repartition("region").sortWithinPartitions("region", "id").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs.

    Linked are documents with 100 * shared shingles >= percent * all shingles of both; the component is
    the smallest doc_id that links lead to. Null texts and texts without words are linked with nothing.
    Rows that repeat a doc_id go with the first one's text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(sketch(docs, width), "duplicate-sketches")
    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "signature")).alias("first"), F.count("*").alias("copies"))
    classes = stored(classes.select("digest", "first.*", "copies").withColumnRenamed("doc_id", "id"), "duplicate-classes")
    found = stored(neighbours(_forest(classes)), "duplicate-regions")
    share = percent / 100
    least = share - MARGIN * (share * (1 - share) / HASHES) ** 0.5
    members = found.select("region", "id").distinct().join(classes.select("id", F.substring("signature", 1, HASHES).alias("values")), "id")
    ties = found.where("tied is not null").select(F.col("id").alias("a"), F.col("tied").alias("b"))
    clusters = connected_components(_agreeing(members, least).unionByName(ties)).withColumnRenamed("component", "cluster")
    texts = docs.join(clusters, F.col("doc_id") == F.col("id")).select("id", "cluster", "text").dropDuplicates(["id"])
    linked = similar_components(texts, width, percent)
    moved = classes.join(linked, "id", "left").where("copies > 1 or component <> id").select("digest", F.coalesce("component", "id").alias("component"))
    rows = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    return rows.join(stored(moved, "duplicate-groups"), "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, on four-word shingles; its first document is kept."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that follow a near-duplicate."""
    gone = near_duplicates(docs, width, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stored(gone, "duplicate-gone"), "doc_id", "left_anti").select(*docs.columns)
