"""Quality rules: a threshold table compiled into one Spark projection, without user functions.

Words are runs of characters other than ASCII white space. A base rule drops texts of under ten words
and texts in which more than a fifth of the words lie in five-word runs that occur again. The rest of
the verdict is the table RULES: each measure must lie within its bounds. A rule that rests on words of
certain languages names them, and says nothing about texts in others or without a known language.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.tables import WORD, let, read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Frequent short words of English, German, French and Spanish, of which running text always holds some. They count in lower case or capitalised.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not he his are this at from or have an they which "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec "
    "el y los del las por con no su para al lo como más pero sus"
).split()


class Rule(NamedTuple):
    measure: str
    least: float | None
    most: float | None
    langs: tuple[str, ...] = ()  # codes of the languages that the rule holds for; all, if none is named


RULES = (
    Rule("mean_word_chars", 2.0, 14.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.02, None, ("en", "de", "fr", "es")),
    Rule("dup_line_share", None, 0.4),
    Rule("digit_share", None, 0.5),
    Rule("ellipsis_line_share", None, 0.3),
    Rule("bullet_line_share", None, 0.9),
)


def repeated_words(hashes: Column) -> Column:
    """How many words lie in runs of WINDOW words that occur twice or more in the text, first ones included."""
    run = lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW))))
    same = lambda a, b: F.coalesce(a["run"] == b["run"], F.lit(False))

    def covered(runs: Column) -> Column:
        """Runs sorted by hash stand beside their equals; their places, sorted again, give the words they cover."""
        by_run = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        again = let(by_run, lambda s: F.filter(s, lambda x, i: same(F.get(s, i + 1), x) | same(F.get(s, i - 1), x)))
        places = F.sort_array(F.transform(again, lambda x: x["at"]))
        gaps = let(places, lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    counted = let(run(hashes), lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(runs)))
    return F.when(F.size(hashes) > WINDOW, counted).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """Add the base counts and the measures of RULES to documents; a null text has no words.

    Each word is hashed once, and what is counted over words is counted over their hashes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumns({
        "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "_lines": F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "_digits": F.regexp_count(text, F.lit("[0-9]")),
    })
    docs = docs.withColumns({"_hashes": F.transform("_words", lambda w: F.xxhash64(w)), "word_chars": F.length(F.array_join("_words", "")).cast("long")})
    docs = docs.withColumns({
        "n_words": F.size("_hashes").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_hashes")).cast("long"),
    })
    n_words, n_lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.size("_lines"), F.lit(1))
    known = [F.xxhash64(F.lit(w)) for word in sorted(set(STOP_WORDS)) for w in (word, word.capitalize())]
    share = lambda column, test: F.size(F.filter(column, test))
    return docs.withColumns({
        "mean_word_chars": F.col("word_chars") / n_words,
        "symbols_per_word": F.col("n_symbols") / n_words,
        "digit_share": F.col("_digits") / F.greatest(F.col("word_chars"), F.lit(1)),
        "stop_word_share": share("_hashes", lambda h: h.isin(*known)) / n_words,
        "dup_line_share": F.col("n_dup_lines") / n_lines,
        "ellipsis_line_share": share("_lines", lambda line: line.endswith("...") | line.endswith("…")) / n_lines,
        "bullet_line_share": share("_lines", lambda line: F.substring(F.ltrim(line), 1, 1).isin("-", "*", "•")) / n_lines,
    }).drop("_words", "_hashes", "_lines", "_digits")


def verdict(rules: tuple[Rule, ...] = RULES, lang: Column | None = None) -> Column:
    """True where every measure lies within its bounds. lang is a code such as `en` or `en-GB`; null is no known language."""
    language = F.lower(F.substring_index(F.lit(None).cast("string") if lang is None else lang, "-", 1))
    passed = F.lit(True)
    for rule in rules:
        within = F.lit(True if rule.least is None else F.col(rule.measure) >= rule.least)
        within = within & F.lit(True if rule.most is None else F.col(rule.measure) <= rule.most)
        passed = passed & (within | ~F.coalesce(language.isin(*rule.langs), F.lit(False)) if rule.langs else within)
    return passed


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measures of each document with `base_failed` and `kept`. The language is that of the column `lang`, if there is one."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measure(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules, F.col("lang") if "lang" in docs.columns else None))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, verdict and measures for every document."""
    judged = judge(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *(rule.measure for rule in RULES))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with the columns they came with.

    The row number keeps Spark from moving the filter below the projection, where it would work out
    the measures again for every word.
    """
    lang = [name for name in docs.columns if name == "lang"]
    judged = judge(docs.select(F.struct(*docs.columns).alias("_row"), "text", *lang), rules).withColumn("_at", F.monotonically_increasing_id())
    return judged.where("kept and _at >= 0").select("_row.*")
