"""Toxicity scores on held-out texts. All words and insults are made up for the tests."""

import random

from pyspark.sql import functions as F

from forkline.llm import toxicity

PLAIN = [f"word{i}" for i in range(300)]
RUDE = ["zorkface", "blarg", "snivelwit", "grub"]


def made_up(n, seed):
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = [pick.choice(PLAIN) for _ in range(pick.randrange(5, 120))]
        toxic = i % 4 == 0
        if toxic:
            words[pick.randrange(len(words))] = pick.choice(RUDE).upper() + pick.choice([",", "!", ""])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up(800, 1)
    docs = spark.createDataFrame([(i, t, 5.0) for i, t, _ in rows] + [(800, None, 1.0), (801, "", 1.0), (802, " ,.", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(800, 1), (801, None)], "doc_id long, toxic long")
    model = toxicity.learn_from(docs, labels, F.col("doc_id") < 600)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(found) == 803 and all(0 <= s <= 1 for s in found.values())
    right = [(found[i] >= 0.3) == bool(y) for i, _, y in rows[600:]]
    assert sum(right) / len(right) > 0.97
    assert found[800] == found[801] == found[802] < 0.3
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_without_examples_all_texts_get_the_same_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic long")
    assert len({r.score for r in toxicity.score(docs, toxicity.learn_from(docs, labels, F.lit(True))).collect()}) == 1
