"""Words and word shingles of many texts at once, as numpy arrays over Arrow string batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Words are hashed to 64 bits in vectorised steps, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20
#: Longer words are hashed one by one.
LONG_WORD = 128

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Masks that keep the first n bytes of a little-endian 8-byte lane.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


class Words(NamedTuple):
    """starts, ends: byte positions in data; hashes: one per word; bounds: text i has words bounds[i]:bounds[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about slice_bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        total = np.concatenate(([0], np.cumsum(sizes)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(total, total[at] + slice_bytes, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the positions where each begins and the last ends; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8)[offsets[0] : offsets[-1]] if held is not None and len(held) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, *, lower: bool = True) -> Words:
    """Words of each text, with A-Z lower-cased before hashing if asked."""
    data, offsets = text_bytes(texts)
    size = len(data)
    solid = np.zeros(size + 2, dtype=bool)
    solid[1:-1] = ~_SPACE[data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    padded = np.zeros(size + 8, dtype=np.uint8)
    padded[:size] = _LOWER[data] if lower else data
    return Words(data, starts, ends, hash_spans(padded, starts, ends), np.searchsorted(starts, offsets))


def hash_spans(padded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans eight bytes at a time; padded has eight spare bytes at its end."""
    lanes = np.ndarray((max(0, len(padded) - 7),), dtype="<u8", buffer=padded, strides=(1,))
    sizes = ends - starts
    hashes = sizes.astype(np.uint64) * _ODD[0]
    left = np.flatnonzero(sizes <= LONG_WORD)
    at = 0
    while len(left):
        lane = lanes[starts[left] + at] & _KEEP[np.minimum(sizes[left] - at, 8)]
        hashes[left] = mix(hashes[left] ^ lane) * _ODD[1]
        at += 8
        left = left[sizes[left] > at]
    for i in np.flatnonzero(sizes > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : ends[i]])
    return hashes


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of width words; of all words together where there are fewer."""
    if len(words) == 0:
        return words
    count = max(1, len(words) - width + 1)
    total = np.full(count, len(words) if len(words) < width else width, dtype=np.uint64)
    for i in range(min(width, len(words))):
        total = (total ^ words[i : i + count]) * _ODD[i % 5] + np.uint64(i)
        total ^= total >> np.uint64(29)
    return mix(total)
