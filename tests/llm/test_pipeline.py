"""The whole corpus pipeline on small documents, all made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    """Sentences of made-up words among the short words that running text holds."""
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    return " ".join(f"The {word()} of {word()} was in the {word()} {word()} and it {word()} for {word()}." for _ in range(n))


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    passage, copied = prose(rng, 6), prose(rng, 20)
    texts = [prose(rng, 9) for _ in range(12)] + [copied, copied + " End.", f"{prose(rng, 9)} {passage}", f"{prose(rng, 9)} {passage} {prose(rng, 3)}", None, "", "too short"]
    # One source without a name takes its whole share, so the mix keeps every document.
    rows = [(i, text, None if i == 3 else "en", None, None if i == 4 else len(text or "")) for i, text in enumerate(texts)]
    found = corpus_pipeline.run(spark, write(spark, tmp_path, [*rows, rows[0]])).collect()
    decoded = {r.doc_id: bytes(r.decoded).decode() for r in found}
    assert {*range(12), 14, 15} <= set(decoded) and len({12, 13} & set(decoded)) == 1 and not {16, 17, 18} & set(decoded)
    assert sum(passage in text for text in decoded.values()) == 1
    assert all(decoded[i] == texts[i] for i in range(12))


def test_no_documents_give_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [])).count() == 0
