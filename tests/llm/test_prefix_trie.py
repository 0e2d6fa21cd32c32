"""The prefix trie against plain Python. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from forkline.llm import prefix_trie

NAMES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(turns, ids):
    held = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in turns:
        held[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv in sorted(held):
        path = tuple(t[2:] for t in sorted(held[conv]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        found.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below[node]), leaves[node], saved[node], digest))
    return sorted(found, key=str)


@pytest.mark.parametrize("band", [1_024, 4])
def test_trie_matches_plain_counting(spark, monkeypatch, band):
    """Also with bands so narrow that the trie is cut into many parts; one conversation is long, and many are alike."""
    monkeypatch.setattr(prefix_trie, "BAND", band)
    pick = random.Random(2)
    turns = [(c, t, pick.choice(["user", None]), pick.choice(["a", "é", "", None])) for c in range(60) for t in range(pick.randrange(6))]
    turns += [(c, t, "user", f"turn {t}") for c in range(100, 130) for t in range(4)] + [(200, t, "user", "x") for t in range(150)]
    turns += [(201, None, "user", "none"), (201, 1, "user", "x"), (201, 1, "user", "x")]
    rows = spark.createDataFrame([(*row, "extra") for row in turns], "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(i,) for i in (5, 300, 1_000)], "conv_id long")
    found = prefix_trie.build_trie(rows, ids)
    assert found.columns == NAMES and sorted(map(tuple, found.collect()), key=str) == plain_trie(turns, [5, 300, 1_000])


def test_empty_table_has_no_nodes(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_roll_up_of_chains_stars_and_random_forests():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 700):
        for parent in (lambda i: i - 1, lambda i: 0 if i else -1, lambda i: int(rng.integers(-1, i)) if i else -1):
            parents = np.array([parent(i) for i in range(n)], np.int64)
            values = rng.integers(0, 9, (n, 2))
            want = values.copy()
            for i in range(n - 1, 0, -1):
                if parents[i] >= 0:
                    want[parents[i]] += want[i]
            assert (prefix_trie.roll_up(parents, values) == want).all()
