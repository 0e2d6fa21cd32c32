"""Collocations against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from forkline.llm import collocations
from forkline.llm.tables import stored_by
from forkline.session import checkpoint_root


def plain_collocations(rows, least, top, longest=5):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, held in counts.items():
        frequent = {p: a for p, a in held.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and b >= frequent[q[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1_000 * a * n[lang] // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, n[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [1 << 21, 300])
def test_collocations_match_plain_counting(spark, monkeypatch, block):
    """Also with blocks so small that every phrase is spread over many of them."""
    monkeypatch.setattr(collocations, "BLOCK", block)
    pick = random.Random(6)
    words = ["New", "york", "the", "É", "a", "a", "of", "state"]
    rows = [(pick.choice(["en", "de", None]), "".join(pick.choice(words) + pick.choice([" ", " ", "\t", ", ", "\n"]) for _ in range(40))) for _ in range(120)]
    rows += [("en", "new york state of the art a a a a"), ("en", "new york state of the art")] * 30 + [("en", None), ("fr", ""), ("de", " .,")]
    docs = spark.createDataFrame([(lang, text, i) for i, (lang, text) in enumerate(rows)], "lang string, text string, n long")
    found = sorted(map(tuple, collocations.find_collocations(docs, least=8, top=40).collect()))
    assert found == plain_collocations(rows, 8, 40) and len(found) > 60


def test_empty_table_has_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_blocks_are_removed_once_longer_phrases_are_written(spark):
    """Of all blocks, only the last step's files stay, and the phrases can still be read."""
    root = Path(checkpoint_root(spark), "forkline")
    root.mkdir(parents=True, exist_ok=True)
    before = set(root.iterdir())
    found = collocations.find_collocations(spark.createDataFrame([("en", "new york state")] * 9, "lang string, text string"), least=8)
    new = {re.sub("-[0-9a-f]{12}$", "", f.name) for f in set(root.iterdir()) - before}
    assert new == {"phrase-totals", "phrases-found", "phrases-5"}
    assert [r.phrase for r in found.collect()] == ["new york state"]


def test_blocks_stay_in_place(spark):
    """For each length, keys and counts are shuffled, blocks are not."""
    docs = spark.createDataFrame([("en", "new york state")] * 9, "lang string, text string")
    rows = stored_by(collocations.number_words(docs, 8), "block", 8, "test-blocks")
    frequent = collocations.count_phrases(rows.where("kind = 'counts'"), 8)
    plan = collocations.extend_phrases(rows.where("kind = 'block'"), frequent, 1, 5, 8)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["block", "bucket"]


def test_sorted_keys_are_packed_smaller():
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 100_000, dtype=np.uint64))
    for some in (keys, keys[::-1], keys[:0]):
        assert np.array_equal(collocations.unpack(collocations.pack(some))[0], some)
    assert len(collocations.pack(keys)) < 7 * len(keys)


def test_counts_of_pairs_are_not_stored(spark):
    """They would take more room than the blocks that they are taken from."""
    docs = spark.createDataFrame([("en", "new york state")] * 9, "lang string, text string")
    rows = stored_by(collocations.number_words(docs, 8), "block", 8, "test-blocks")
    blocks = collocations.extend_phrases(rows.where("kind = 'block'"), collocations.count_phrases(rows.where("kind = 'counts'"), 8), 1, 5, 8)
    assert {r.kind for r in blocks.collect()} == {"block"}
    pairs = [collocations.unpack(r.packed) for r in collocations.send_pairs(blocks, 8).collect()]
    assert len({key for keys, _ in pairs for key in keys.tolist()}) == 2 and sum(int(counts.sum()) for _, counts in pairs) == 18
