"""Mix sources to target weights by capped water-filling, then sample whole and fractional repetitions.

Each source gets a share of a budget in proportion to its weight. A source may repeat its documents
at most `max_repeats` times; what a source cannot use is shared out again by weight among the others
until no target lies above its cap. A document is then taken floor(rate) times, and once more if its
seeded hash lies below its source's cut, which is set so that the sizes taken add up to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.llm.tables import count_words, join_on, read_table, stored

#: Hashes are 63 bits wide; their first BIN_BITS bits name a bin of a source's documents.
HASH_BITS = 63
BIN_BITS = 12


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn. One row per source goes through one task."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"))


def water_fill(sources: DataFrame, budget: float | None = None, max_repeats: float = 3.0) -> DataFrame:
    """Add `target` to rows of (source, source_size, weight).

    The driver only holds the water level. It rises each time that sources reach their caps, and
    stands once no further source does. A budget above all caps together leaves every source at its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    everything = sources.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    budget = float(everything["size"] or 0) if budget is None else float(budget)
    level, capped = budget / everything["weight"] if everything["weight"] else 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        now = sources.agg(
            F.count(F.when(full, 1)).alias("capped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("used"),
            F.sum(F.when(~full, F.col("weight"))).alias("open_weight"),
        ).first()
        if now["capped"] == capped or not now["open_weight"]:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap).cast("double"))
        level, capped = (budget - now["used"]) / now["open_weight"], now["capped"]


def _place(doc_id: Column, seed: int) -> Column:
    """A document's fixed place in its source's random order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - HASH_BITS)


def plan_mix(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add `whole` (repetitions of every document) and `cut` (places below it are taken once more) to the targets.

    sized: rows of (doc_id, source, size). A histogram over bins of places finds the bin in which the
    wanted size is reached; only that bin's documents, about one in 4,096, are put in order.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate)).withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
    placed = sized.select("source", "size", _place(F.col("doc_id"), seed).alias("place")).withColumn("bin", F.shiftright("place", HASH_BITS - BIN_BITS))
    order = Window.partitionBy("source").orderBy("bin")
    bins = placed.groupBy("source", "bin").agg(F.sum("size").alias("size")).withColumn("before", F.sum("size").over(order) - F.col("size"))
    last = (
        join_on(bins, targets.select("source", "wanted"), ["source"])
        .where((F.col("before") <= F.col("wanted")) & (F.col("wanted") < F.col("before") + F.col("size")))
        .select("source", "bin", (F.col("wanted") - F.col("before")).alias("missing"))
    )
    inside = join_on(placed, last, ["source", "bin"])
    reached = F.sum("size").over(Window.partitionBy("source").orderBy("place")) - F.col("size") / 2
    cuts = (
        inside.withColumn("reached", reached)
        .groupBy("source")
        .agg(F.coalesce(F.max(F.when(F.col("reached") <= F.col("missing"), F.col("place") + 1)), F.shiftleft(F.first("bin").cast("long"), HASH_BITS - BIN_BITS)).alias("cut"))
    )
    return join_on(targets, cuts, ["source"], "left").withColumn("cut", F.coalesce("cut", F.lit(0)))


def with_repeats(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add the plan's columns for the document's source and `repeats`, how often the mix takes it."""
    again = (_place(F.col("doc_id"), seed) < F.col("cut")).cast("long")
    return join_on(docs, plan, ["source"]).withColumn("repeats", F.col("whole") + again)


def plan_documents(docs: DataFrame, max_repeats: float = 3.0, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Sizes in words and the plan for all documents, with the repeating weights.

    Null texts have size 0; documents without a source form a source of their own. Rows that repeat a
    doc_id share its fate.
    """
    sized = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(join_on(sources, repeating_weights(sources), ["source"]), "mix-sources")
    return sized, stored(plan_mix(sized, water_fill(sources, max_repeats=max_repeats), seed), "mix-plan")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    sized, plan = plan_documents(read_table(spark, folder, "documents"))
    return with_repeats(sized, plan).select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "source", "repeats")


def mix_documents(docs: DataFrame, max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns it came with."""
    _, plan = plan_documents(docs, max_repeats, seed)
    plan = plan.select("source", F.struct("whole", "cut").alias("_plan"))
    again = (_place(F.col("doc_id"), seed) < F.col("_plan.cut")).cast("long")
    taken = join_on(docs, plan, ["source"]).withColumn("_repeats", F.col("_plan.whole") + again)
    return taken.where("_repeats > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_repeats"))).select(*docs.columns)
