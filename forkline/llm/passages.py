"""Repeated passages: what occurs in several documents is kept once.

Two searches find it, and their finds are joined. The first takes runs of RUN equal words, wherever they
begin and end, so a copy is found to its very edges in any surroundings. All runs of all texts would be
too many to shuffle: some are chosen by their hashes, so that a copy of SURE words holds a chosen one at
least, and all runs are compared only around the chosen ones that several documents hold.

The second takes paragraphs, for copies with changed words. A paragraph is one or more sentences: it ends
with a sentence of SENTENCE words or more, so where it ends depends on its own words only, and a passage
that was put into other surroundings has the same paragraphs, apart from its edges. Long sentences, as in
tables and lists, are cut at words chosen by their hash. Equal paragraphs are found by their digests. For
near copies, paragraphs that share a MinHash band are compared by the Jaccard similarity of their word
shingles, and linked ones form components; they are taken whole. What repeats is removed where it makes
up a run of RUN words or more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.llm.similar import BLOCK, connected_components, similar_components
from forkline.llm.tables import let, read_table, stored, stored_by
from forkline.llm.words import Words, find_words, mix, shingle_hashes, text_bytes, text_slices

#: A shorter sentence is part of the paragraph that follows it.
SENTENCE = 8
#: Shorter runs repeat by chance and are left in place.
RUN = 30
#: Copies of so many words are always found to their edges.
SURE = 51
#: After so many words, a sentence also ends at one in CUT word pairs.
LONG, CUT = 25, 12
#: Of so many runs that begin one word apart, one at least is chosen.
REACH = SURE - RUN + 1
WIDTH, PERCENT, ROWS, RECALL = 5, 80, 2, 0.995
_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def choose_bands(similarity: float = PERCENT / 100, rows: int = ROWS, recall: float = RECALL) -> int:
    """How many bands of so many hashes find a pair of this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each paragraph, and the word after its last. Texts end with a paragraph."""
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.isin(words.data[words.ends - 1], np.frombuffer(b".!?", np.uint8))
    ends |= words.data[np.minimum(words.ends, len(words.data) - 1)] == ord("\n")
    final = np.zeros(len(ends), dtype=bool)
    final[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
    place = np.arange(len(ends))
    since = place - np.append(-1, np.maximum.accumulate(np.where(ends | final, place, -1))[:-1])
    ends |= (since > LONG) & (mix(words.hashes + mix(np.roll(words.hashes, 1))) % np.uint64(CUT) == 0)
    sentence = np.flatnonzero(ends | final)
    long = np.diff(sentence, prepend=-1) >= SENTENCE
    after = sentence[long | final[sentence]] + 1
    return np.concatenate(([0], after[:-1])), after


def _digests(words: Words, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    if not len(first):
        return np.zeros(0, np.int64)
    place = np.arange(len(words.hashes)) - np.repeat(first, after - first)
    return mix(np.add.reduceat(mix(words.hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first)).view(np.int64)


def find_paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, word, n_words, start, end, paragraph) for all paragraphs: their place in words and in bytes of UTF-8, and a 64-bit digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            first, after = _paragraphs(words)
            digests = _digests(words, first, after)
            text = np.searchsorted(words.bounds, first, side="right") - 1
            sizes = batch.column("text").fill_null("").cast(pa.binary())
            begins = np.concatenate(([0], np.cumsum(pc.binary_length(sizes).to_numpy(zero_copy_only=False))))[text].astype(np.int64)
            columns = [batch.column("doc_id").take(pa.array(text)), *(pa.array(c.astype(np.int64)) for c in (first - words.bounds[text], after - first, words.starts[first] - begins, words.ends[after - 1] - begins)), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "word", "n_words", "start", "end", "paragraph"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, word long, n_words long, start long, end long, paragraph long")


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the RUN words from each word on, and whether the text goes on for so long."""
    if len(words.hashes) < RUN:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    hashes = shingle_hashes(words.hashes, RUN)
    place = np.arange(len(hashes))
    return hashes, place + RUN <= words.bounds[np.searchsorted(words.bounds, place, side="right")]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each width values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def choose_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word, run): of all runs of RUN words that begin within REACH words in a row, the one with the least hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            hashes, whole = _runs(words)
            most = np.full(REACH - 1, np.iinfo(np.uint64).max)
            least = _least(np.concatenate((most, np.where(whole, hashes, most[0]), most)), REACH)
            # A run is chosen if it is the least of some REACH runs that it is one of.
            chosen = np.flatnonzero(whole & (~_least(~least, REACH) == hashes)) if len(hashes) else np.zeros(0, np.int64)
            text = np.searchsorted(words.bounds, chosen, side="right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), pa.array(chosen - words.bounds[text]), pa.array(hashes[chosen].view(np.int64))], ["doc_id", "word", "run"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, word long, run long")


def _held_earlier(runs: DataFrame) -> DataFrame:
    """(doc_id, word, start, end, kept_doc_id) of the runs that an earlier document holds, in one pass over runs sorted by hash and document.

    The first row of a hash names the document that keeps it, so runs are shuffled once and need no join.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, keeper = None, None
        for batch in batches:
            hashes, doc = (batch.column(i).to_numpy() for i in range(2))
            if not len(hashes):
                continue
            begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            kept = doc[begins]
            if hashes[0] == last:
                kept[0] = keeper
            last, keeper = hashes[-1], kept[-1]
            kept = np.repeat(kept, np.diff(np.append(begins, len(hashes))))
            later = pa.array(np.flatnonzero(doc != kept))
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(later) for i in range(1, 5)), pa.array(kept).take(later)], ["doc_id", "word", "start", "end", "kept_doc_id"])

    rows = runs.select("run", "doc_id", "word", "start", "end").repartition("run").sortWithinPartitions("run", "doc_id")
    return rows.mapInArrow(run, "doc_id long, word long, start long, end long, kept_doc_id long")


def _repeated(runs: DataFrame) -> DataFrame:
    """(doc_id, word) of the runs that several documents hold, in one pass over runs sorted by hash and document.

    Rows are held back only while they are all of one document, so no run is held as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shared = [np.zeros(0, np.int64)] * 3, None
        for batch in batches:
            hashes, doc, word = (np.concatenate((before, column.to_numpy())) for before, column in zip(held, batch.columns, strict=True))
            if not len(hashes):
                continue
            begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            sizes = np.diff(np.append(begins, len(hashes)))
            several = doc[begins] != doc[begins + sizes - 1]
            several[0] |= hashes[0] == shared
            shared = hashes[-1] if several[-1] else None
            found = np.repeat(several, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array(word[found])], ["doc_id", "word"])
            rest = len(hashes) if several[-1] else begins[-1]
            held = [column[rest:] for column in (hashes, doc, word)]

    rows = runs.select("run", "doc_id", "word").repartition("run").sortWithinPartitions("run", "doc_id")
    return rows.mapInArrow(run, "doc_id long, word long")


def copied_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word, n_words, start, end, kept_doc_id) for runs of RUN words that an earlier document holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            hashes, whole = _runs(words)
            near = np.zeros(len(hashes) + 1, np.int64)
            places = batch.column("places")
            at = places.flatten().to_numpy() + np.repeat(words.bounds[:-1], pc.list_value_length(places).to_numpy())
            np.add.at(near, np.maximum(at - REACH + 1, 0), 1)
            np.add.at(near, np.minimum(at + REACH, len(hashes)), -1)
            first = np.flatnonzero(whole & (np.cumsum(near)[:-1] > 0))
            text = np.searchsorted(words.bounds, first, side="right") - 1
            begins = text_bytes(batch.column("text"))[1][text]
            columns = [first - words.bounds[text], words.starts[first] - begins, words.ends[first + RUN - 1] - begins, hashes[first].view(np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), *map(pa.array, columns)], ["doc_id", "word", "start", "end", "run"])

    places = _repeated(choose_runs(docs)).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("word").alias("places"))
    some = docs.join(stored(places, "passage-places"), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "places")
    runs = some.mapInArrow(run, "doc_id long, word long, start long, end long, run long")
    return stored(_held_earlier(runs), "passage-runs").select("doc_id", "word", F.lit(RUN).cast("long").alias("n_words"), "start", "end", "kept_doc_id")


def share_bands(docs: DataFrame, bands: int | None = None) -> DataFrame:
    """Links (a, b) between different paragraphs that share a MinHash band.

    The last paragraph of a text can be shorter than a shingle; it has no bands, only its digest.
    Paragraphs are sorted by band, and each is linked to the one before it in the band, so a band has
    one row per paragraph and not one per pair.
    """
    bands = bands or choose_bands()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            first, after = _paragraphs(words)
            digests, fit = _digests(words, first, after), after - first >= WIDTH
            first, after, digests = first[fit], after[fit], digests[fit]
            if not len(first):
                continue
            shingles = np.append(shingle_hashes(words.hashes, WIDTH), np.uint64(0))
            spans = np.column_stack((first, after - WIDTH + 1)).ravel()
            digests, order = np.unique(digests, return_index=True)
            for band in range(bands):
                key = np.full(len(digests), band, np.uint64)
                for row in range(ROWS):
                    least = np.minimum.reduceat(mix(shingles * _FACTORS[band * ROWS + row]), spans)[::2]
                    key = mix(key + least[order])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(digests)], ["band", "paragraph"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            band, paragraph = (np.concatenate((held, batch.column(i).to_numpy())) for i, held in enumerate(last))
            same = (band[1:] == band[:-1]) & (paragraph[1:] != paragraph[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(paragraph[1:][same]), pa.array(paragraph[:-1][same])], ["a", "b"])
            last = (band[-1:], paragraph[-1:])

    rows = docs.select("text").mapInArrow(keys, "band long, paragraph long")
    return rows.repartition("band").sortWithinPartitions("band", "paragraph").mapInArrow(link, "a long, b long")


def split_clusters(texts: DataFrame, largest: int = BLOCK) -> DataFrame:
    """Rows (id, cluster, text) with clusters of more texts than that cut into smaller ones, which may share texts.

    Paragraphs that only share a band now and then form long chains. Two similar texts have one of their
    rarest shingles in common: of n shingles, that is one of the first n less those that a similar text
    must share, plus one. So each of these shingles is a cluster, and texts that are unlike seldom meet.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            sets = [np.unique(shingle_hashes(words.hashes[a:b], WIDTH)) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
            sizes = np.array([len(s) for s in sets])
            few = sizes - -(-PERCENT * sizes // 100) + 1
            ids = batch.column("id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, sizes)), pa.array(np.repeat(few, sizes)), pa.array(np.concatenate(sets).view(np.int64))], ["id", "few", "shingle"])

    texts = stored(texts, "passage-texts")
    large = texts.groupBy("cluster").count().where(F.col("count") > largest).select("cluster")
    held = texts.join(large, "cluster", "left_semi").select("id", "text").mapInArrow(shingles, "id long, few long, shingle long")
    held = held.withColumn("n", F.count("*").over(Window.partitionBy("shingle")))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("n", "shingle"))
    rare = held.withColumn("rank", rank).where("rank <= few and n > 1").select("id", F.col("shingle").alias("cluster"))
    return texts.join(large, "cluster", "left_anti").select("id", "cluster", "text").unionByName(texts.drop("cluster").join(rare, "id").select("id", "cluster", "text"))


def _slice(text: Column, start: Column, end: Column) -> Column:
    """Bytes start to end of a text."""
    return F.substring(text.cast("binary"), (start + 1).cast("int"), (end - start).cast("int")).cast("string")


def _by_document(docs: DataFrame) -> DataFrame:
    """The documents in parts by doc_id. Texts are shuffled for it once; later joins by doc_id leave them in place, however many rows they are joined with."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored_by(docs.repartition(parts, "doc_id"), "doc_id", parts, "passage-documents")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage to remove: (doc_id, start, end, n_words, kept_doc_id).

    start and end are bytes of the text in UTF-8. A paragraph and its near copies are kept where they
    come first, by doc_id and place, if they occur in two documents at least, and so are runs of equal
    words, by doc_id; kept_doc_id is that document for the passage's beginning. Null and empty texts hold no passages. Rows that repeat
    a doc_id with its text keep what they hold.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    clusters = _cluster_paragraphs(docs)
    return _find_passages(_by_document(docs), clusters)


def _cluster_paragraphs(docs: DataFrame) -> DataFrame:
    """(id, cluster) of paragraphs that may be alike."""
    return connected_components(share_bands(docs)).withColumnRenamed("component", "cluster")


def _find_passages(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """What repeated_passages returns, for documents in parts by doc_id."""
    found = stored(find_paragraphs(docs), "passage-paragraphs")
    some = found.join(clusters, F.col("paragraph") == F.col("id")).groupBy("id", "cluster").agg(F.min(F.struct("doc_id", "start", "end")).alias("at"))
    some = some.select("id", "cluster", F.col("at.doc_id").alias("in_doc"), "at.start", "at.end")
    texts = docs.join(some, F.col("doc_id") == F.col("in_doc")).select("id", "cluster", _slice(F.col("text"), F.col("start"), F.col("end")).alias("text")).dropDuplicates(["id"])
    similar = similar_components(split_clusters(texts), WIDTH, PERCENT)

    place = F.struct("doc_id", "start")
    groups = found.groupBy("paragraph").agg(F.min(place).alias("first"), F.max("doc_id").alias("last_doc"))
    groups = groups.join(similar, F.col("paragraph") == F.col("id"), "left").withColumn("group", F.coalesce("component", "paragraph"))
    groups = stored(groups.where("component is not null or first.doc_id <> last_doc").select("paragraph", "group", "first", "last_doc"), "passage-groups")
    firsts = groups.groupBy("group").agg(F.min("first").alias("kept"), F.max("last_doc").alias("last_doc")).where("kept.doc_id <> last_doc").select("group", "kept")
    again = found.join(groups.select("paragraph", "group").join(firsts, "group"), "paragraph").where(place != F.col("kept"))

    again = again.select("doc_id", "word", "n_words", "start", "end", F.col("kept.doc_id").alias("kept_doc_id")).unionByName(copied_runs(docs))
    order = Window.partitionBy("doc_id").orderBy("word", "n_words")
    after = F.max(F.col("word") + F.col("n_words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = again.withColumn("begins", F.coalesce(F.col("word") > after, F.lit(True)).cast("int")).withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    n_words = F.max(F.col("word") + F.col("n_words")) - F.min("word")
    passages = runs.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), n_words.alias("n_words"), F.min_by("kept_doc_id", F.struct("word", "kept_doc_id")).alias("kept_doc_id"))
    return passages.where(F.col("n_words") >= RUN).drop("run")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that repeats an earlier document's."""
    return repeated_passages(read_table(spark, folder, "documents"))


def remove_passages(docs: DataFrame) -> DataFrame:
    """The documents without their repeated passages, with the columns they came with. n_chars, if there, is counted anew."""
    clusters = _cluster_paragraphs(docs)
    docs = _by_document(docs)
    spans = _find_passages(docs.select(F.col("doc_id").cast("long"), "text"), clusters).groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    rows = docs.join(stored(spans, "passage-spans"), F.col("doc_id") == F.col("_id"), "left")

    def rest(data: Column) -> Column:
        """What lies between the passages."""
        spans, n = F.col("_spans"), F.size("_spans")
        start = lambda i: F.when(i == 0, F.lit(0).cast("long")).otherwise(F.get(spans, i - 1)["end"])
        end = lambda i: F.when(i == n, F.octet_length(data).cast("long")).otherwise(F.get(spans, i)["start"])
        return F.array_join(F.transform(F.sequence(F.lit(0), n), lambda i: _slice(data, start(i), end(i))), "")

    rows = rows.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(let(F.col("text").cast("binary"), rest)))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return rows.select(*docs.columns)
