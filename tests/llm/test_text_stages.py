"""Text operators against plain Python on small rows. All texts are made up for the tests."""

import random
import re
import time
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forkline.llm import bpe, duplicates, licences, mixing, passages, quality, shards, similar
from forkline.llm.similar import connected_components
from forkline.llm.tables import settings_held, stored

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"The {a} {b} went to the {c} and it was {a}{c} for {b}." for a, b, c in zip("abcdefghij", "klmnopqrst", "uvwxyzabcd", strict=True))
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long"


def documents(spark, texts, sources=("s",)):
    """Documents with an extra column whose name the operators also use."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t ", "one", PROSE, PROSE, PROSE.upper(), "x" * 3_000, "a b c d e f g " * 2_000, "é ü ß\x1cz  ²½ 一 😀 it's\r\n"]


def test_quality_counts_match_plain_counting(spark):
    def count(text):
        words = WORDS.findall(text or "")
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)

    texts = [*ODD, "a b\n\na b\n \na b \n \na b", "\n\n"]
    rows = quality.judge(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {i: count(t) for i, t in enumerate(texts)}
    # Running text in capitals throughout is not kept: its stop words do not count.
    assert {r.doc_id for r in rows if r.kept} == {4, 5}
    kept = quality.keep_good(documents(spark, ODD))
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")] and kept.count() == 2


def test_rules_hold_for_the_languages_that_they_name(spark):
    text = "Вчера вечером мы долго гуляли вдоль реки, говорили о новых книгах и совсем забыли про ужин."
    rows = [(i, text, lang) for i, lang in enumerate(["ru", None, "", "en", "en-GB", "FR"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {0, 1, 2}
    assert quality.keep_good(docs.drop("lang")).count() == 6 and quality.keep_good(docs.limit(0)).count() == 0


def test_licences_match_despite_case_punctuation_and_copyright_lines(spark):
    mit = licences.KNOWN["MIT"][0]
    texts = [mit.upper().replace(",", " ,"), "Copyright (c) 2020 A. Person\n" + mit, "Some text.\nReleased under the MIT licence!\nMore.", "MIT is a school.", None, ""]
    found = {r.doc_id: (r.text_licence, r.notices) for r in licences.scan(documents(spark, texts), licences.known_digests(spark)).collect()}
    assert found == {0: ("MIT", []), 1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_full_licence_texts_are_known(spark):
    """As they come, and as people keep them: with a copyright line of their own, without the appendix, with stars for numbers."""
    folder = Path(licences.__file__).parent / "licence_texts"
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]
    texts = [(folder / f"{name}.txt").read_text() for name in names]
    texts += [texts[0].replace("[yyyy] [name of copyright owner]", "2020 A. Person"), texts[0].split("APPENDIX:")[0]]
    texts += ["Copyright (c) 2020, A. Person\nAll rights reserved.\n\n" + re.sub(r"(?m)^[0-9]\.", "*", texts[2].split("\n", 1)[1]), texts[3][:9_000]]
    found = {r.doc_id: r.text_licence for r in licences.scan(documents(spark, texts), licences.known_digests(spark)).collect()}
    assert found == dict(enumerate([*names, "Apache-2.0", "Apache-2.0", "BSD-3-Clause", None]))


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(-5, 100), (100, 101), (101, -5), (7, 7), (200, 200)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys((-5, 100, 101), -5)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rounds_leave_finished_components_out(spark, monkeypatch):
    """A long chain takes several rounds; the many pairs beside it are written by the first one and with the result only."""
    written = []

    def kept(rows, label):
        table = stored(rows, label)
        written.append(table.count())
        return table

    monkeypatch.setattr(similar, "stored", kept)
    with settings_held(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        edges = [(i, i + 1) for i in range(300)] + [(i, i + 1) for i in range(1_000, 9_000, 2)]
        found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(8)).collect()}
    assert found == {**dict.fromkeys(range(301), 0), **{i: i - i % 2 for i in range(1_000, 9_000)}}
    assert len(written) > 4 and sum(n >= 4_000 for n in written) == 3


@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    """Also with blocks so small that a group is spread over many of them."""
    monkeypatch.setattr("forkline.llm.similar.BLOCK", block)
    monkeypatch.setattr("forkline.llm.similar.HUBS", 2)
    base = [f"w{i}" for i in range(60)]
    copies = [" ".join(f"z{k}" if i in (3 * k % 60, 7 * k % 60) else w for i, w in enumerate(base)) for k in range(24)]
    texts = [*copies, " ".join(base), *ODD, *copies[:3]]

    def shingles(text):
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORDS.findall(text or "")]
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in duplicates.near_duplicates(documents(spark, texts), width=4).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_passage_is_kept_once_and_clean_texts_stay(spark):
    passage = " ".join(f"Sentence {i} holds some nine other words of kind {i * i}." for i in range(8))
    clean = " ".join(f"Nothing in clean line {i} is like the rest {i * 7 + 1} here." for i in range(9))
    texts = [f"First text begins {passage} and it ends.", clean, f"Quite another start of {passage} Then more words follow.", None, ""]
    docs = documents(spark, texts)
    found = passages.repeated_passages(docs).collect()
    assert [(r.doc_id, r.kept_doc_id) for r in found] == [(2, 0)] and found[0].n_words >= 50
    left = {r.doc_id: r for r in passages.remove_passages(docs).collect()}
    assert [left[i].text for i in (0, 1, 3, 4)] == [texts[i] for i in (0, 1, 3, 4)]
    assert "Sentence 5" not in left[2].text and left[2].text.startswith("Quite another start of") and left[2].n_chars == len(left[2].text)


def test_texts_stay_in_place_when_passages_are_removed(spark):
    """However many passages there are, only these are shuffled by document. The texts are made up for the test."""
    passage = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [f"first {passage} end", f"second {passage} end"])
    with settings_held(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = passages.remove_passages(docs)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["_id"]
        assert sorted(len(r.text.split()) for r in rows.collect()) == [0, 62]  # the second text is a near copy as a whole


def test_passages_of_short_sentences_are_found(spark):
    """Sentences of 8 and 9 words, each a paragraph by itself."""
    passage = " ".join(f"Short line {i} has {i * i} words to say{' here' * (i % 2)}." for i in range(7))
    docs = documents(spark, [f"This opening belongs to the first text alone, always. {passage}", f"Another opening stands in front of the second text. {passage}"])
    assert [(r.doc_id, r.n_words, r.kept_doc_id) for r in passages.repeated_passages(docs).collect()] == [(1, len(passage.split()), 0)]


def test_chained_clusters_are_split_without_losing_similar_pairs(spark):
    """Made-up paragraphs in which each shares a few words with the next, and some are near copies."""
    pick = random.Random(8)
    texts = [" ".join(f"w{i * 6 + k}" for k in range(14)) for i in range(400)]
    texts += [t.replace(f"w{i * 6 + pick.choice((0, 13))} ", "other ") for i, t in enumerate(texts[:150])]
    rows = spark.createDataFrame([(i, 7, t) for i, t in enumerate(texts)], "id long, cluster long, text string")
    split = passages.split_clusters(rows, 50)
    assert max(r["count"] for r in split.groupBy("cluster").count().collect()) <= 8
    together = {(a, b) for r in split.groupBy("cluster").agg(F.sort_array(F.collect_list("id")).alias("ids")).collect() for a in r.ids for b in r.ids}
    sets = [{tuple(t.split()[i : i + 5]) for i in range(10)} for t in texts]
    similar = [(i, 400 + i) for i in range(150) if 100 * len(sets[i] & sets[400 + i]) >= 80 * len(sets[i] | sets[400 + i])]
    assert len(similar) > 50 and together.issuperset(similar)


def test_shingles_are_counted_without_a_join(spark, capsys):
    rows = spark.createDataFrame([(i, 7, f"{PROSE} {i}") for i in range(6)], "id long, cluster long, text string")
    passages.split_clusters(rows, 5).explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Join [shingle" in line]


@pytest.mark.parametrize("ends", [".", '."', ""])
def test_passages_are_found_to_their_edges_in_any_surroundings(spark, ends):
    """Passages of 51 to 60 words in sentences of 3 to 25, which begin and end in mid-sentence; also with quotes at their ends, or none."""
    pick = random.Random(5)

    def prose(n):
        words = [f"w{pick.randrange(10**6)}" for _ in range(n)]
        at = pick.randrange(3, 26)
        while at < n:
            words[at - 1] += ends
            at += pick.randrange(3, 26)
        return " ".join(words)

    copies = [prose(51 + i % 10) for i in range(40)]
    texts = [f"{prose(90)} {copy} {prose(70)}" for copy in copies * 2]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.kept_doc_id) for r in found) == [(40 + i, i) for i in range(40)]
    for r in found:
        text, copy = texts[r.doc_id][r.start : r.end], copies[r.kept_doc_id]
        # A paragraph that lies in the copy but for an eighth of its words is a near copy, and taken whole.
        assert copy in text and r.n_words == len(text.split()) <= len(copy.split()) * 9 / 8


def test_copied_runs_name_their_first_document_without_a_join(spark, capsys):
    """Made-up texts that share one passage, also when the rows of a run come in several batches."""
    passage = " ".join(f"p{i}" for i in range(60))
    docs = documents(spark, [f"a{i} {passage} b{i}" for i in range(9)]).select("doc_id", "text")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "4")
    try:
        rows = passages.copied_runs(docs).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted((r.doc_id, r.word, r.kept_doc_id) for r in rows) == [(i, 1 + k, 0) for i in range(1, 9) for k in range(31)]
    passages.repeated_passages(docs).explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Join [run" in line]


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))
    before = shuffles()
    rows = stored(spark.range(1_000).repartition(4, "id"), "free-shuffles")
    end = time.monotonic() + 5  # Spark removes them in the background
    while shuffles() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffles() - before
    assert rows.count() == 1_000


def test_texts_go_to_python_in_small_batches(spark):
    """So that long texts do not fill an executor's memory, however many rows a batch may have."""
    def sizes(batches):
        yield from (pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"]) for batch in batches)

    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    found = [r.size for r in stored(texts.mapInArrow(sizes, "size long"), "batch-sizes").collect()]
    assert sum(found) >= 60 << 20 and max(found) <= 10 << 20


def test_mix_meets_its_targets(spark):
    texts = [" ".join(["w"] * (1 + i % 50)) for i in range(900)] + [None]
    docs = documents(spark, texts, (None, "a", "b", "b", "b", "b", "b", "b", "b"))
    _, plan = mixing.plan_documents(docs)
    targets = {r.source: (r.source_size, r.target) for r in plan.collect()}
    total = sum(size for size, _ in targets.values())
    # By weights 1, 2, 3 the source "a" and the one without a name reach their caps of three times their size.
    assert targets["a"][1] <= 3 * targets["a"][0] and sum(t for _, t in targets.values()) == pytest.approx(total)
    mixed = mixing.mix_documents(docs)
    taken = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("words")).collect()}
    assert mixed.columns == docs.columns
    assert all(taken[s] == pytest.approx(t, abs=60 + 0.02 * t) for s, (_, t) in targets.items())
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_shards_fit_their_limit(spark):
    rows = [(i, 1 + i % 90) for i in range(3_000)] + [(7, 50)] * 200 + [(None, None), (1, 5_000)]
    found = shards.assign_shards(spark.createDataFrame(rows, "key long, bytes long"), "key", "bytes", 1_000).collect()
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r.bytes or 0
    assert len(found) == len(rows) and sorted(sizes.values())[-2:] == [max(s for s in sizes.values() if s <= 1_000), 5_000]
    assert all(r.shard_bytes == sizes[r.shard] for r in found)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes if "-" not in a + b)


def test_shards_keep_rows_that_share_all_bits_and_columns_of_any_name(spark, monkeypatch):
    """Few hash bits stand for a key that repeats so often that rows share all of them."""
    monkeypatch.setattr(shards, "_cell", lambda bits: F.lit(0).cast("long"))
    rows = [(i, 60, i, i * 2, str(i), -i) for i in range(50)]
    found = shards.assign_shards(spark.createDataFrame(rows, "key long, bytes long, bits long, cell long, shard string, prefix long"), "key", "bytes", 100).collect()
    assert sorted((r.key, r.bytes, r.bits, r.cell, r.prefix) for r in found) == [(a, b, c, d, f) for a, b, c, d, _, f in rows]
    assert len({r.shard for r in found}) == 50


def test_shards_are_written_whole(spark):
    for limit in (4_000, 1 << 20):
        docs = documents(spark, [*ODD, *(f"text {i} " * 40 for i in range(60))]).withColumn("bytes", F.octet_length("text"))
        found = shards.write_shards(docs, "doc_id", "bytes", limit)
        assert sorted(found.select(*docs.columns).collect(), key=lambda r: r.doc_id) == docs.orderBy("doc_id").collect()
        files = found.withColumn("file", F.input_file_name()).groupBy("shard", "shard_bytes").agg(F.sum("bytes").alias("bytes"), F.count_distinct("file").alias("files")).collect()
        assert all(r.shard_bytes == (r.bytes or 0) and r.files == 1 for r in files) and (len(files) > 5) == (limit == 4_000)


def test_words_that_begin_alike_are_spread(spark):
    docs = documents(spark, [" ".join(f"https://example.org/{i}" for i in range(5_000))])
    sizes = [len(bpe.unpack(bytes(r.packed))[0]) for r in bpe.number_words(docs).where(F.col("bucket") > bpe.ORDER).collect()]
    assert sum(sizes) == 5_000 and max(sizes) < 50


def test_bpe_round_trip_equals_the_library(spark):
    import os

    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS))
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decode(bpe.encode(documents(spark, ODD), ranks), ranks).collect():
        assert row.ids == whole.encode_ordinary(ODD[row.doc_id] or "") and bytes(row.decoded).decode() == (ODD[row.doc_id] or "")


def test_bpe_joins_long_texts_and_several_blocks(spark, monkeypatch):
    import os

    import tiktoken

    monkeypatch.setattr(bpe, "BLOCK_WORDS", 40)
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 500)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS))
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["it's", "ten ", "\n\nno", "é", str(rng.randrange(999))]) for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += ["again and again " * (bpe.PART_CHARS // 12), *texts[:9], None]
    docs = documents(spark, texts).coalesce(2)
    assert bpe.number_words(docs).select("block").distinct().count() > 9
    found = {r.doc_id: r.ids for r in bpe.encode(docs, ranks).collect()}
    assert found == {i: whole.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_encoding_leaves_texts_in_place(spark):
    """Words and their ids are shuffled, texts are not, and no table name stays behind."""
    plan = bpe.encode(documents(spark, ODD), {bytes([i]): i for i in range(256)})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and not spark.catalog.listTables()
