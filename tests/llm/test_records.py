"""Chats, archives and vector search against plain Python. All turns and pages are made up for the tests."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from forkline.llm import chats, neighbours, warc


def test_chats_are_read_back_whole(spark):
    texts = ["<|im_end|>", "<\\|x", "a<", None, "line\nbreak", "<|im_start|>assistant\nhi<|im_end|>\n"]
    rows = [(1, i, role, text) for i, text in enumerate(texts) for role in ("user", "assistant")] + [(2, None, "tool\n|", ""), (2, 0, "assistant", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chats.format_chats(turns)
    found = {r.conv_id: r for r in chats.digest_chats(formatted).collect()}
    want = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in sorted(rows[:-2], key=lambda r: (r[1], r[2], r[3] or "")))
    learned = "".join(t or "" for t in texts)
    assert found[1].turns_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found[2].turns_sha256 == hashlib.sha256(b"assistant\nfirst\ntool\n|\n\n").hexdigest() and not found[2].in_order
    assert chats.digest_chats(chats.format_chats(turns.limit(0))).count() == 0


def test_archives_keep_payloads_in_chunks(spark, tmp_path):
    pages = [(1, "same"), (2, "same"), (3, None), (4, "é" * 25), (5, "WARC/1.1\r\nWARC-Type: x\r\n\r\n"), (6, "\r\n\r\n" * 9), (7, "")]
    table = spark.createDataFrame([(i, "http://a b\r\nc", html) for i, html in pages], "page_id long, url string, html string")
    warc.write_archives(table, f"{tmp_path}/archive", chunk_chars=10)
    chunks = warc.read_archives(spark, f"{tmp_path}/archive")
    found = {r.record: (r.payload_bytes, r.payload_digest, r.type, r.refers_to) for r in warc.digest_records(chunks).collect()}
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    holder = {1: 2, 3: 7}
    assert found == {i: (len((t or "").encode()), digest(t), "revisit" if i in holder else "response", holder.get(i)) for i, t in pages}
    assert chunks.agg(F.max(F.length("data"))).first()[0] == 10


def test_search_is_exact(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 6)).astype("float32")
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1_000, None), (1_001, [1.0, None]), (1_002, [float("nan")] * 6), (1_003, [float("inf")] * 6)]
    found = neighbours.search(neighbours.quantise(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), F.col("vec_id") % 10 == 0, pivots=16).collect()
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    want = []
    for q in range(0, 400, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want


def test_search_is_exact_for_large_components(spark):
    rows = [(0, [100_000.123]), (1, [100_000.123]), (2, [-3.0])]
    vectors = neighbours.quantise(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.search(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 25_600_031**2), (2, 25_600_031 * -768)]
