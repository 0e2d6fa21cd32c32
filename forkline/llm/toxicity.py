"""Toxicity by compression distance: a word that a dictionary of toxic text compresses better gives its text away.

Two zstandard dictionaries are trained, one on ordinary text and one on what sets toxic text apart from
it. Every word of a text is a window, compressed with both. What the two lengths say depends on the
length of the window, so windows fall into cells of (length, ordinary length, toxic length), and each
cell's threshold is calibrated: how much more often texts with such a window are toxic. A text's score
is the probability that a logistic curve gives to the sum over its cells and its number of words.

The model is learned from at most EXAMPLES labelled texts of each class, none longer than LONGEST
characters, so it fits on Spark's driver whatever the corpus holds; all other work runs in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.tables import read_table
from forkline.llm.words import hash_spans, text_bytes, text_slices

#: Labelled texts of each class to learn from, and the longest among them in characters.
EXAMPLES, LONGEST = 4_000, 16_384
#: A word sets toxic text apart if so many toxic texts hold it, and it is so many times as frequent there.
TEXTS, TIMES = 3, 8
#: Cells count from this log-odds ratio on.
TELLING = 1.5
DICTIONARY_BYTES = 112 << 10
#: This run of bytes follows every word, in the windows as in both dictionaries. So a word that a dictionary holds is one match with its
#: window's end, any other word takes two at least, and no window is too short for zstandard to compress it.
TAIL = bytes(range(1, 9)) + bytes(range(14, 22))
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), ord("_"), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Lengths of windows and of their compressed forms are told apart up to this one.
SPAN = 64


class Windows(NamedTuple):
    """Distinct words of some texts with a blank on each side, and for each (text, distinct word) the places of both."""

    words: list[bytes]
    text: np.ndarray
    word: np.ndarray
    n_words: np.ndarray


class Model(NamedTuple):
    ordinary: bytes
    toxic: bytes
    cells: np.ndarray
    curve: np.ndarray


def find_windows(texts: pa.Array) -> Windows:
    """Words are runs of letters, digits and underscores, with A-Z lower-cased; all characters beyond ASCII count as letters."""
    data, offsets = text_bytes(texts)
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = _LOWER[data]
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    hashes = hash_spans(padded, starts, ends)
    order = np.argsort(hashes)
    new = np.append(True, np.diff(hashes[order]) != 0)[: len(order)]
    first, which = order[new], np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    held = padded.tobytes()
    words = [b" %b " % held[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    bounds = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = np.sort(text * max(1, len(words)) + which)
    pairs = pairs[np.append(True, np.diff(pairs) != 0)[: len(pairs)]]
    return Windows(words, pairs // max(1, len(words)), pairs % max(1, len(words)), np.diff(bounds))


def train_dictionary(words: list[bytes], counts: np.ndarray) -> bytes:
    """The words that most texts hold, as many as fit, with the most frequent ones last, where matches cost least."""
    order = np.argsort(-counts, kind="stable")
    sizes = np.cumsum([len(words[i]) + len(TAIL) for i in order])
    kept = order[: np.searchsorted(sizes, DICTIONARY_BYTES, side="right")]
    return b"".join(words[i] + TAIL for i in kept[::-1]) or TAIL


def train_dictionaries(texts: pa.Array, toxic: np.ndarray) -> tuple[bytes, bytes]:
    """One of what sets the toxic texts apart, and one of the other words of ordinary texts, which comes first."""
    windows = find_windows(texts)
    held = [np.bincount(windows.word[toxic[windows.text] == kind], minlength=len(windows.words)) for kind in (False, True)]
    apart = (held[1] >= TEXTS) & (held[1] / toxic.sum() >= TIMES * (held[0] + 1) / (~toxic).sum())
    kept = [np.flatnonzero(~apart & (held[0] > 0)), np.flatnonzero(apart)]
    ordinary, telling = (train_dictionary([windows.words[i] for i in some], counts[some]) for some, counts in zip(kept, held, strict=True))
    return ordinary, telling


def compressed_lengths(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    """Length of each window compressed with the dictionary."""
    held = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=held, write_content_size=False, write_dict_id=False)
    packed = packer.multi_compress_to_buffer([window + TAIL for window in windows], threads=1) if windows else []
    return np.fromiter((len(packed[i]) for i in range(len(windows))), np.int64, len(windows))


def find_cells(words: list[bytes], ordinary: bytes, toxic: bytes) -> np.ndarray:
    sizes = [np.fromiter(map(len, words), np.int64, len(words)), compressed_lengths(words, ordinary), compressed_lengths(words, toxic)]
    return np.ravel_multi_index([np.minimum(s, SPAN - 1) for s in sizes], (SPAN, SPAN, SPAN))


def _features(windows: Windows, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """(1, sum of the weights of its distinct cells, log of its number of words) for each text."""
    telling = weights[cells[windows.word]] > 0
    pairs = np.unique(windows.text[telling] * SPAN**3 + cells[windows.word[telling]])
    total = np.bincount(pairs // SPAN**3, weights[pairs % SPAN**3], len(windows.n_words))
    return np.column_stack((np.ones(len(total)), total, np.log1p(windows.n_words)))


def _probability(features: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ curve, -30, 30)))


def fit_curve(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, with a slight pull towards zero."""
    curve = np.zeros(features.shape[1])
    for _ in range(30):
        p = _probability(features, curve)
        slope = features.T @ (weights * (labels - p)) - 0.01 * curve
        bend = (features * (weights * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def learn(texts: list[str], labels: list[int], toxic_share: float) -> Model:
    """Learn from labelled texts; toxic_share is the share of toxic texts where they come from.

    Two texts in three train the dictionaries, the others calibrate. Without examples of both classes for
    both, all texts get the share as their score.
    """
    toxic = np.array(labels, dtype=bool)
    training = np.arange(len(texts)) % 3 > 0
    part = lambda chosen: pa.array([texts[i] for i in np.flatnonzero(chosen)], pa.large_string())
    if not all((toxic[side] == kind).any() for side in (training, ~training) for kind in (False, True)):
        odds = np.log(max(toxic_share, 1e-6) / max(1 - toxic_share, 1e-6))
        return Model(TAIL, TAIL, np.zeros(SPAN**3), np.array([odds, 0.0, 0.0]))

    dictionaries = train_dictionaries(part(training), toxic[training])
    windows = find_windows(part(~training))
    cells, labels_ = find_cells(windows.words, *dictionaries), toxic[~training]
    pairs = np.unique(windows.text * SPAN**3 + cells[windows.word])
    rates = []
    for kind in (True, False):
        n_kind = (labels_ == kind).sum()
        seen = np.bincount(pairs[labels_[pairs // SPAN**3] == kind] % SPAN**3, minlength=SPAN**3)
        rates.append((seen + n_kind / len(labels_)) / (n_kind + 1))
    ratio = np.log(rates[0] / rates[1])
    weights = np.where(ratio >= TELLING, ratio, 0)
    share = np.where(labels_, toxic_share / labels_.mean(), (1 - toxic_share) / (1 - labels_.mean()))
    return Model(*dictionaries, weights, fit_curve(_features(windows, cells, weights), labels_, share))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of docs, over whole texts. Null and empty texts have no windows and get the score of that."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            windows = find_windows(batch.column("text"))
            features = _features(windows, find_cells(windows.words, model.ordinary, model.toxic), model.cells)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_probability(features, model.curve))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def learn_from(docs: DataFrame, labels: DataFrame, usable: Column) -> Model:
    """Learn from labelled documents that are usable, a condition on doc_id.

    Of the labels of each class, the EXAMPLES with the least hashes of doc_id are taken, so at most twice
    as many ids are broadcast. Null labels, and documents without text or with one longer than LONGEST, are
    not learned from.
    """
    marked = labels.where(usable & F.col("toxic").isNotNull()).select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    share = marked.agg(F.avg("_toxic")).first()[0] or 0.0
    chosen = [marked.where(F.col("_toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(EXAMPLES) for kind in (0, 1)]
    some = docs.select("doc_id", "text").where(F.length("text").between(1, LONGEST)).join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col("doc_id") == F.col("_id"))
    rows = sorted(some.select("doc_id", "text", "_toxic").collect())
    return learn([row.text for row in rows], [row._toxic for row in rows], share)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document. A quarter of them, chosen by a checksum of doc_id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents")
    scores = score(docs, learn_from(docs, read_table(spark, folder, "labels"), ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
