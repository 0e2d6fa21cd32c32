"""Byte-level BPE: every distinct word is encoded once, and texts are put together from the ids by position.

A word here is a run of white space with the characters up to the next white space. The tokenizer's
split pattern never matches across the start of such a word, so words can be encoded by themselves.
Blocks of documents number their distinct words: a text becomes a compact list of word numbers in text
order, and each word leaves a block once however often it occurs there. The words of all blocks are
made distinct by a shuffle, encoded, joined back to the blocks, and put in the places that the numbers
give. Texts are written once, bucketed by block, and stay where they are: only words and ids are shuffled.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.tables import read_table, stored_by

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern has it; Python's own \\s holds four control characters more.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
WORD_END = re.compile(r"[\S\x1c-\x1f](?=[^\S\x1c-\x1f])")
#: A block ends with the document that brings it to so many distinct words or characters.
BLOCK_WORDS, BLOCK_CHARS = 400_000, 1 << 26
#: Words are shuffled by the hash of the whole word, so words that begin alike are spread too. Each task holds the distinct
#: words of one bucket at a time. There is a bucket for every so many bytes of text, within these bounds.
BUCKET_BYTES, BUCKETS = 1 << 24, (512, 1 << 16)
#: Bytes of text for each part of the stored texts, of which Spark allows so many.
PART_BYTES, PARTS = 1 << 25, 100_000
#: Longer texts are cut into words in parts of about so many characters.
PART_CHARS = 1 << 20
#: Ids leave a task in batches of about so many; a longer text comes alone.
BATCH_IDS = 1 << 20
RANKS = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """The token-byte table: one token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(ranks: frozenset, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=dict(ranks), special_tokens={})


def split_words(text: str) -> Iterator[list[str]]:
    """Words of the text, part by part."""
    at = 0
    while len(text) - at > PART_CHARS and (end := WORD_END.search(text, at + PART_CHARS)):
        yield WORD.findall(text, at, end.end())
        at = end.end()
    yield WORD.findall(text, at)


def pack(numbers: np.ndarray, data: bytes = b"") -> bytes:
    """Numbers as four planes of bytes, whose upper ones are mostly zeros, with data behind them, compressed."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return zstandard.compress(len(numbers).to_bytes(8, "little") + planes + data, 6)


def unpack(packed: bytes) -> tuple[np.ndarray, bytes]:
    held = zstandard.decompress(packed)
    end = 8 + 4 * int.from_bytes(held[:8], "little")
    return np.ascontiguousarray(np.frombuffer(held, np.uint8, end - 8, 8).reshape(4, -1).T).view("<u4").ravel(), held[end:]


def pack_text(places: np.ndarray, known: int) -> bytes:
    """A text as word numbers, with 0 for each word that is new to a block of so many known words: new words are numbered as they come."""
    places = places.astype(np.int64)
    new = places > np.maximum.accumulate(np.append(known - 1, places))[:-1]
    return pack(np.where(new, 0, places + 1), known.to_bytes(8, "little"))


def unpack_text(packed: bytes) -> np.ndarray:
    held, known = unpack(packed)
    places, new = held.astype(np.int64) - 1, held == 0
    places[new] = int.from_bytes(known, "little") + np.arange(np.count_nonzero(new))
    return places


#: Instead of a bucket, in the row that gives the numbers of a block's words in the order of their rows.
ORDER = -1
PACKED = "block long, bucket int, doc_id long, packed binary"
PACKED_SCHEMA = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("doc_id", pa.int64()), ("packed", pa.binary())])


def _rows(block: list, bucket: list, doc_id: list, packed: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((block, bucket, doc_id, packed), PACKED_SCHEMA, strict=True)], schema=PACKED_SCHEMA)


def number_words(docs: DataFrame, buckets: int = BUCKETS[0]) -> DataFrame:
    """Rows of three kinds: a block's distinct words, one row for each hash bucket; their numbers, with ORDER as bucket; and texts as word numbers, with no bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        n_chars = 0

        def words() -> Iterator[pa.RecordBatch]:
            held = [word.encode() for word in numbers]
            numbers.clear()  # before the words are sorted and packed, which takes as much memory again
            order = np.array(sorted(range(len(held)), key=held.__getitem__), np.int64)
            places = np.fromiter((zlib.crc32(word) % buckets for word in held), np.int64, len(held))
            order = order[np.argsort(places[order], kind="stable")]
            parts = np.split(order, np.flatnonzero(np.diff(places[order])) + 1) if held else []
            packed = [pack(np.array([len(held[i]) for i in part]), b"".join([held[i] for i in part])) for part in parts]
            n = len(parts) + 1
            yield _rows([block] * n, [ORDER, *(int(places[part[0]]) for part in parts)], [None] * n, [pack(order), *packed])

        for batch in batches:
            ids, packed, blocks = [], [], []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                known, text = len(numbers), text.as_py() or ""
                found = [np.fromiter(map(numbers.__getitem__, part), np.uint32, len(part)) for part in split_words(text)]
                n_chars += len(text)
                ids.append(doc_id.as_py())
                packed.append(pack_text(np.concatenate(found), known))
                blocks.append(block)
                if len(numbers) >= BLOCK_WORDS or n_chars >= BLOCK_CHARS:
                    yield from words()
                    n_chars = 0
                    block += 1
            yield _rows(blocks, [None] * len(ids), ids, packed)
        yield from words()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PACKED)


def encode_words(words: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """The word rows with ids in place of words. All blocks' words of a bucket meet in one task, which encodes each distinct one once."""
    table = frozenset(ranks.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known, current = _encoder(table, pattern).encode_ordinary, {}, None
        for batch in batches:
            out = []
            for bucket, packed in zip(batch.column(1).to_pylist(), batch.column(3), strict=True):
                if bucket != current:
                    current, known = bucket, {}
                sizes, data = unpack(packed.as_py())
                ends, ids = np.cumsum(sizes, dtype=np.int64).tolist(), []
                for start, end in zip([0, *ends], ends, strict=False):
                    word = data[start:end]
                    if (found := known.get(word)) is None:
                        found = known[word] = np.array(encode(word.decode()), "<u4").tobytes()
                    ids.append(found)
                lengths = np.array([len(item) // 4 for item in ids], np.int64)
                planes = np.frombuffer(b"".join(ids), np.uint8).reshape(-1, 4)[:, :3].T.tobytes()
                out.append(pack(lengths, planes))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(out, pa.binary())], schema=PACKED_SCHEMA)

    return words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, PACKED)


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids) for every row of docs. Null and empty texts have no ids; rows that repeat stay apart.

    docs is read twice, first for its size, from which the numbers of buckets and parts follow.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least, most = BUCKETS
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    numbered = stored_by(number_words(docs, min(most, max(least, size // BUCKET_BYTES))), "block", min(PARTS, parts), "bpe-words")
    encoded = encode_words(numbered.where(F.col("bucket") > ORDER), ranks, pattern).select("block", "bucket", "packed")
    texts = numbered.where(F.coalesce("bucket", F.lit(ORDER)) == ORDER).select("block", "bucket", "doc_id", "packed")

    def place(texts: pa.Table, words: pa.Table) -> pa.Table:
        """The ids of a block's texts, in batches."""
        order = texts.filter(pc.is_valid(texts["bucket"]))["packed"][0].as_py()
        texts = texts.filter(pc.is_null(texts["bucket"]))
        table, starts, sizes = _lookup(order, words.sort_by("bucket")["packed"].to_pylist())
        batches, doc_ids, values, ends = [], [], [], [0]
        for doc_id, packed in zip(texts["doc_id"].to_pylist(), texts["packed"], strict=True):
            found = unpack_text(packed.as_py())
            n = sizes[found]
            first = np.repeat(starts[found] - (np.cumsum(n) - n), n)
            values.append(table[first + np.arange(len(first))])
            doc_ids.append(doc_id)
            ends.append(ends[-1] + len(first))
            if ends[-1] > BATCH_IDS:
                batches.append(_ids(doc_ids, values, ends))
                doc_ids, values, ends = [], [], [0]
        return pa.Table.from_batches([*batches, _ids(doc_ids, values, ends)])

    return texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(place, "doc_id long, ids array<int>")


def _lookup(order: bytes, held: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of a block's words, and where those of each word number start and how many they are."""
    lengths, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for packed in held:
        sizes, data = unpack(packed)
        planes = np.frombuffer(data, np.uint8).reshape(3, -1).astype(np.int32)
        lengths.append(sizes.astype(np.int64))
        ids.append(planes[0] | planes[1] << 8 | planes[2] << 16)
    places, counts = unpack(order)[0], np.concatenate(lengths)
    starts, sizes = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
    starts[places], sizes[places] = np.cumsum(counts) - counts, counts
    return np.concatenate(ids), starts, sizes


def _ids(doc_ids: list, values: list[np.ndarray], ends: list[int]) -> pa.RecordBatch:
    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values) if values else np.zeros(0, np.int32)))
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), ids], ["doc_id", "ids"])


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `decoded`, the bytes that the ids stand for, to rows of (doc_id, ids). The token-byte table goes to all tasks."""
    table = {rank: token for token, rank in ranks.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(ends // BATCH_IDS)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
                some = batch.slice(start, end - start)
                decoded = [b"".join(map(table.__getitem__, ids.values.to_numpy().tolist())) for ids in some.column(1)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def digest(tokens: DataFrame) -> DataFrame:
    """Digests of the ids, in decimal and joined by commas, and of the decoded bytes."""
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Ids and decoded bytes of all documents. The folder of rank files defaults to the one that TOKENIZER_DIR names."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    return decode(encode(docs, ranks), ranks)


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return digest(encode_documents(read_table(spark, folder, "documents")))
