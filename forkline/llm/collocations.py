"""Collocations: phrases whose words occur together more often than each part would by chance, by SETM.

SETM grows frequent phrases as relations of occurrences. The occurrences of single words, sorted by piece
and position, are written once. For each length, occurrences that lie one word apart are joined into
longer ones, these are counted in groups over the whole corpus, and only those of frequent groups go on to
the next length.

The relation is kept in blocks of one language: a block is the sequence of its words as numbers, with 0
between pieces and for words that are in no frequent phrase any more, so joining neighbours is a step
along an array. Of each distinct phrase a block sends its 64-bit key and count once; hash buckets add them
up and tell every block which of its phrases are frequent. A phrase in half of all texts is one entry a
block there, so no task gets more than its share. One block for each phrase reports it. Blocks are stored
in parts by their number and stay where they are: only keys and counts are shuffled.

Distinct pairs of words are the most by far. Their counts would take more room than the blocks, so they
are taken from the stored blocks when they are shuffled, and not stored themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.llm.tables import Steps, read_table, stored
from forkline.llm.words import hash_spans, mix, text_bytes, text_slices

#: A block ends with the slice of texts that brings it to so many words.
BLOCK = 1 << 21
#: Bytes of text for each hash bucket, so that a bucket's distinct phrases fit in a task.
BUCKET_BYTES = 32 << 20
#: Spark allows so many parts of a stored table.
PARTS = 100_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE, _BREAK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SPACE[[0x20, 0x09]] = True
_SPACE |= _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

SCHEMA = pa.schema([
    ("kind", pa.string()), ("block", pa.int64()), ("lang", pa.string()), ("bucket", pa.int64()), ("n", pa.int64()), ("packed", pa.binary()),
    ("phrase", pa.string()), ("a", pa.int64()), ("cuts", pa.list_(pa.struct([("l", pa.int64()), ("r", pa.int64())])))])
ROWS = "kind string, block long, lang string, bucket long, n long, packed binary, phrase string, a long, cuts array<struct<l: long, r: long>>"


def pack(*arrays: np.ndarray) -> bytes:
    """One-dimensional arrays, compressed byte by byte: the upper bytes of small numbers are all zeros. Keys are kept as differences, which are small where keys are sorted."""
    arrays = [np.diff(a, prepend=np.uint64(0)) if a.dtype == np.uint64 else a for a in arrays]
    head = " ".join(f"{a.dtype.str} {len(a)}" for a in arrays).encode()
    planes = (np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in arrays)
    return zstandard.compress(len(head).to_bytes(4, "little") + head + b"".join(planes), 3)


def unpack(packed: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(packed)
    at = 4 + int.from_bytes(data[:4], "little")
    found, head = [], data[4:at].decode().split()
    for kind, size in zip(head[::2], map(int, head[1::2]), strict=True):
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(data, np.uint8, size * width, at).reshape(width, size)
        array = np.ascontiguousarray(planes.T).view(kind).reshape(size)
        found.append(np.cumsum(array, dtype=np.uint64) if array.dtype == np.uint64 else array)
        at += size * width
    return found


class Block(NamedTuple):
    """Occurrences in one block.

    sequence: number of each word, or 0; ends, letters: the words by number, in a row, number 0 being
    empty; keys, counts: of the words, by number. waiting: phrases to report once longer ones are known,
    as places, counts and cuts, l and r in turn. Keys are not stored, as they follow from the words.
    """

    sequence: np.ndarray
    ends: np.ndarray
    letters: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    waiting: np.ndarray

    def phrase(self, at: int, width: int) -> str:
        ends, held = self.ends, self.letters
        return b" ".join(held[ends[i - 1] : ends[i]].tobytes() for i in self.sequence[at : at + width].tolist()).decode("utf-8", "replace")

    def places(self, width: int) -> np.ndarray:
        """Where so many words follow each other."""
        solid = np.append(self.sequence > 0, np.zeros(width, dtype=bool))
        whole = solid[: len(self.sequence)].copy()
        for i in range(1, width):
            whole &= solid[i : len(self.sequence) + i]
        return np.flatnonzero(whole)

    def pack(self, *tables: np.ndarray) -> bytes:
        return pack(self.sequence, np.diff(self.ends, prepend=0), self.letters, self.counts, self.waiting, *tables)


def _word_keys(ends: np.ndarray, letters: np.ndarray, lang: str) -> np.ndarray:
    """Keys of a block's words, by number; equal words of different languages have different ones."""
    hashes = hash_spans(np.append(letters, np.zeros(8, np.uint8)), np.append(0, ends[:-1]), ends)
    keys = mix(hashes ^ np.uint64(xxhash.xxh3_64_intdigest(lang)))
    keys[0] = 0
    return keys


def _read_block(rows: pa.Table | pa.RecordBatch) -> tuple[int, str, Block, list[np.ndarray]]:
    """Number, language, occurrences, and tables of frequent phrases."""
    number, lang, packed = (rows[name][0].as_py() for name in ("block", "lang", "packed"))
    sequence, sizes, letters, counts, waiting, *tables = unpack(packed)
    ends = np.cumsum(sizes)
    return number, lang, Block(sequence, ends, letters, _word_keys(ends, letters, lang), counts, waiting), tables


def _row(**values) -> dict:
    return {name: values.get(name) for name in SCHEMA.names}


def _send(keys: np.ndarray, counts: np.ndarray, block: int, buckets: int) -> Iterator[dict]:
    """A block's distinct keys, one row for each bucket, which is a range of keys."""
    order = np.argsort(keys, kind="stable")
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    for some in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
        yield _row(kind="counts", block=block, bucket=int(bucket[some[0]]), packed=pack(keys[some], counts[some].astype(np.uint32)))


def _find_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, and for each word its start, end, hash, and whether a piece begins with it."""
    data, offsets = text_bytes(texts)
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = _LOWER[data]
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    breaks = np.cumsum(np.append(False, _BREAK[data]) | edge)[starts]
    return padded, starts, ends, hash_spans(padded, starts, ends), np.diff(breaks, prepend=-1) != 0


def number_words(docs: DataFrame, buckets: int) -> DataFrame:
    """Blocks of documents by language, and the counts of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[str, list[tuple]] = {}
        size = 0

        def close(lang: str) -> Iterator[pa.RecordBatch]:
            nonlocal number
            number += 1
            hashes, begins = (np.concatenate([part[i] for part in held[lang]]) for i in (0, 1))
            keys, _, which, counts = _distinct(hashes)
            order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
            place = np.empty(len(keys), np.int64)
            place[order] = np.arange(1, len(keys) + 1)
            sequence = np.insert(place[which], np.flatnonzero(begins), 0).astype(np.uint32)
            letters: dict[int, bytes] = {}
            for part in held[lang]:
                letters.update(zip(part[2].tolist(), part[3], strict=True))
            words = [letters[key] for key in keys[order].tolist()]
            ends, joined = np.cumsum([0, *map(len, words)]), np.frombuffer(b"".join(words), np.uint8)
            block = Block(sequence, ends, joined, _word_keys(ends, joined, lang), np.append(0, counts[order]), np.zeros(0, np.int64))
            rows = [_row(kind="block", block=number, lang=lang, n=len(hashes), packed=block.pack()), *_send(block.keys[1:], block.counts[1:], number, buckets)]
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

        for batch in text_slices(batches):
            names = batch.column("lang").dictionary_encode()
            for i, lang in enumerate(names.dictionary.to_pylist()):
                data, starts, ends, hashes, begins = _find_words(batch.column("text").filter(pc.equal(names.indices, i)))
                distinct, first = np.unique(hashes, return_index=True)
                text = data.tobytes()
                words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                held.setdefault(lang, []).append((hashes, begins, distinct, words))
                size += len(hashes)
            while size >= BLOCK:
                lang = max(held, key=lambda name: sum(len(part[0]) for part in held[name]))
                size -= sum(len(part[0]) for part in held[lang])
                yield from close(lang)
                del held[lang]
        for lang in held:
            yield from close(lang)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(run, ROWS)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, a place of each, which one lies at each place, and their counts."""
    order = np.argsort(keys)
    begins = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(order)])
    counts = np.diff(np.append(begins, len(order)))
    which = np.empty(len(order), np.int64)
    which[order] = np.repeat(np.arange(len(begins)), counts)
    return keys[order[begins]], order[begins], which, counts


def count_phrases(counts: DataFrame, least: int) -> DataFrame:
    """For each block, those of its phrases that occur so often in all blocks together. One block of each phrase is to report it."""

    def add(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        parts = [unpack(packed) for _, packed in rows]
        keys, held = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
        _, first, which, _ = _distinct(keys)
        total = np.bincount(which, held).astype(np.int64)
        reports = np.zeros(len(keys), dtype=bool)
        reports[first] = True
        frequent, at, out = total[which] >= least, 0, []
        for (block, _), part in zip(rows, parts, strict=True):
            some = at + np.flatnonzero(frequent[at : at + len(part[0])])
            at += len(part[0])
            if len(some):
                out.append(_row(kind="frequent", block=block, packed=pack(keys[some], total[which[some]], reports[some].astype(np.uint8))))
        return pa.RecordBatch.from_pylist(out, SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for bucket, block, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if bucket != current and held:
                    yield add(held)
                    held = []
                current = bucket
                held.append((block, packed))
        if held:
            yield add(held)

    return counts.select("bucket", "block", "packed").repartition("bucket").sortWithinPartitions("bucket", "block").mapInArrow(run, ROWS)


def send_pairs(blocks: DataFrame, buckets: int) -> DataFrame:
    """Counts of each block's pairs of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                number, _, block, _ = _read_block(batch.slice(at, 1))
                keys = _phrase_keys(block.keys[block.sequence], block.places(2), 2)
                yield pa.RecordBatch.from_pylist(list(_send(*np.unique(keys, return_counts=True), number, buckets)), SCHEMA)

    return blocks.select("block", "lang", "packed").mapInArrow(run, ROWS)


def _phrase_keys(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Keys of the phrases of so many words that begin at these places."""
    key = words[at]
    for i in range(1, width):
        key = mix(key * _ODD + words[at + i])
    return key


def _find(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key lies among sorted ones, and whether it does."""
    if not len(among):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return at, among[at] == keys


def _extend(block: Block, tables: list[np.ndarray], frequent: list[np.ndarray], width: int, longest: int) -> tuple[Block, list[tuple[str, int, np.ndarray]], np.ndarray]:
    """Take in which phrases of this width are frequent: the block without the others, phrases to report, and keys of longer ones.

    tables: keys and counts of the frequent phrases of each width from two words on, this one's last.
    """
    keys, totals, reports = frequent
    sequence = block.sequence
    if width == 1:
        at, known = _find(block.keys, keys)
        counts = np.where(known, totals[at] if len(totals) else 0, 0)
        counts[0] = 0
        kept = np.flatnonzero(counts)
        place = np.zeros(len(counts), np.uint32)
        place[kept] = np.arange(1, len(kept) + 1)
        sequence = place[sequence]
        sequence = sequence[(sequence > 0) | (np.append(np.uint32(0), sequence[:-1]) > 0)]  # one 0 between pieces is enough
        sizes = np.diff(block.ends, prepend=0)
        letters = block.letters[np.repeat(np.isin(np.arange(len(sizes)), kept), sizes)]
        block = Block(sequence, np.append(0, np.cumsum(sizes[kept])), letters, np.append(np.uint64(0), block.keys[kept]), np.append(0, counts[kept]), block.waiting)
    words = block.keys[sequence]
    places = block.places(width)
    count = np.zeros(len(sequence) + 1, np.int64)
    if width == 1:
        count[places] = block.counts[sequence[places]]
    else:
        found, known = _find(_phrase_keys(words, places, width), keys)
        places, found = places[known], found[known]
        count[places] = totals[found]

    report: list[tuple[str, int, np.ndarray]] = []
    waiting = block.waiting.reshape(-1, 1 + 1 + 2 * (width - 2)) if width > 2 else np.zeros((0, 2), np.int64)
    # A phrase that always goes on, or always follows, in the same way is part of a longer one of equal count. count ends with a 0 for what comes before the first place.
    part = (count[waiting[:, 0]] == waiting[:, 1]) | (count[waiting[:, 0] - 1] == waiting[:, 1])
    report += [(block.phrase(int(row[0]), width - 1), int(row[1]), row[2:].reshape(-1, 2)) for row in waiting[~part]]

    new = np.zeros((0, 2 * width), np.int64)
    if width > 1 and reports.any():
        _, first = np.unique(found, return_index=True)
        first = first[reports[found[first]] > 0]
        at = places[first]
        columns = [at, count[at]]
        held = lambda start, size: block.counts[sequence[start]] if size == 1 else tables[2 * size - 3][_find(_phrase_keys(words, start, size), tables[2 * size - 4])[0]]
        for cut in range(1, width):
            columns += [held(at, cut), held(at + cut, width - cut)]
        new = np.column_stack(columns)
    if width == longest:
        report += [(block.phrase(int(row[0]), width), int(row[1]), row[2:].reshape(-1, 2)) for row in new]
        return block, report, np.zeros(0, np.uint64)
    longer = places[count[places + 1] > 0]
    covered = np.zeros(len(sequence), dtype=bool)
    for i in range(width):
        covered[places + i] = True
    block = block._replace(sequence=np.where(covered, sequence, 0).astype(np.uint32), waiting=new.ravel())
    return block, report, _phrase_keys(words, longer, width + 1)


def extend_phrases(blocks: DataFrame, frequent: DataFrame, width: int, longest: int, buckets: int) -> DataFrame:
    """Blocks with what is frequent of this width, phrases to report, and counts of phrases one word longer, except those of pairs."""

    def solve(held: pa.Table, lists: pa.Table) -> pa.Table:
        """A block, with the lists of its frequent phrases."""
        block, lang, held, tables = _read_block(held)
        parts = [unpack(some.as_py()) for some in lists["packed"]]
        merged = [np.concatenate([part[i] for part in parts]) for i in range(3)] if parts else [np.zeros(0, kind) for kind in (np.uint64, np.int64, np.uint8)]
        order = np.argsort(merged[0])
        merged = [column[order] for column in merged]
        if width > 1:
            tables += merged[:2]
        held, report, keys = _extend(held, tables, merged, width, longest)
        rows = [_row(kind="phrase", block=block, lang=lang, phrase=phrase, a=a, cuts=[{"l": int(l), "r": int(r)} for l, r in cuts]) for phrase, a, cuts in report]
        if width < longest:
            rows.append(_row(kind="block", block=block, lang=lang, packed=held.pack(*tables)))
            rows += _send(*np.unique(keys, return_counts=True), block, buckets) if width > 1 else []
        return pa.Table.from_pylist(rows, SCHEMA)

    blocks, lists = blocks.select("block", "lang", "packed"), frequent.select("block", "packed")
    return blocks.groupBy("block").cogroup(lists.groupBy("block")).applyInArrow(solve, ROWS)


def find_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases (lang, phrase, a, cuts) that are not part of a longer one of equal count, and words (lang, n) of each language.

    A phrase has 2 to longest words and occurs at least so often within pieces. cuts has the counts of its
    two parts for each place where it can be cut.
    """
    text = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.agg(text).first()[0] // BUCKET_BYTES)
    steps = Steps(docs.sparkSession, "block", min(buckets, PARTS))
    rows = steps.store(number_words(docs, buckets), "phrase-words")
    totals = stored(rows.where("kind = 'block'").groupBy("lang").agg(F.sum("n").alias("n")), "phrase-totals")
    found = None
    for width in range(1, longest + 1):
        blocks = rows.where("kind = 'block'")
        frequent = count_phrases(send_pairs(blocks, buckets) if width == 2 else rows.where("kind = 'counts'"), least)
        rows = steps.store(extend_phrases(blocks, frequent, width, longest, buckets), f"phrases-{width}")
        some = rows.where("kind = 'phrase'").select("lang", "phrase", "a", "cuts")
        some = stored(some, "phrases-found") if width < longest else some
        found = some if found is None else found.unionByName(some)
    return found, totals


def find_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2_000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language that hold together most.

    a is the count of the phrase, l and r those of its parts at its weakest cut, n that of all words; the
    score is the whole part of 1000 * a * n / (l * r). Equal scores go by a, then by phrase. Null texts
    have no words, rows without a language are `und`, rows that repeat count again, other columns are
    ignored, and an empty table has no phrases.
    """
    found, totals = find_phrases(docs, longest, least)
    exact = lambda column, digits: column.cast(f"decimal({digits},0)")
    cuts = F.transform("cuts", lambda cut, k: F.struct(
        F.call_function("div", exact(F.col("a") * 1_000, 19) * exact(F.col("n"), 18), exact(cut["l"], 18) * exact(cut["r"], 18)).alias("score"), k.alias("k"), cut["l"].alias("l"), cut["r"].alias("r")))
    scored = found.join(totals, "lang").withColumn("cut", F.array_min(cuts))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 collocations of every language."""
    return find_collocations(read_table(spark, folder, "documents"))
