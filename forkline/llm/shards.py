"""Cut a table into shards under a byte limit by extendible hashing.

A shard is named by a prefix of its rows' hash bits. All rows start in one bucket; a bucket over the
limit splits on its next bit, and only such buckets split. The bucket sizes come from a histogram of
hash cells, so the splits are worked out on sums, not on rows. The first 32 hash bits come from the
key, the next 32 from the row's number in the stored table, so rows that repeat a key can be parted
too. A row that is larger than the limit has a shard to itself, and so have rows that share all their bits
with more than fit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.tables import read_table, stored
from forkline.session import new_workspace

HASH_BITS = 64
SPARE_BITS = 4


def _cell(bits: int):
    """The first bits of a row's hash."""
    return F.shiftrightunsigned("bits", HASH_BITS - bits) if bits else F.lit(0).cast("long")


def _name(prefix, depth):
    return F.substring(F.lpad(F.bin(prefix), HASH_BITS, "0"), HASH_BITS + 1 - depth, depth)


def split_buckets(cells: DataFrame, from_bits: int, to_bits: int, limit: int) -> DataFrame:
    """For each hash cell of to_bits bits, the shallowest prefix whose rows fit the limit; null depth if none fits."""
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(from_bits), F.lit(to_bits)))).withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {to_bits} - depth)"))
    fits = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") <= limit)
    found = levels.drop("bytes").join(fits, ["depth", "prefix"]).groupBy("cell").agg(F.min_by(F.struct("depth", "prefix", "bytes"), "depth").alias("leaf"))
    return cells.select("cell").join(found, "cell", "left").select("cell", "leaf.depth", "leaf.prefix", F.col("leaf.bytes").alias("shard_bytes"))


def assign_shards(rows: DataFrame, key: str, size: str, limit: int) -> DataFrame:
    """Add `shard`, `depth` and `shard_bytes` to every row. Columns of these names that rows already has are replaced, all others kept.

    key may be null or repeated; a null size counts as 0. An empty table gives an empty result.
    """
    held = F.struct(*[c for c in rows.columns if c not in ("shard", "depth", "shard_bytes")]).alias("_held")
    numbered = rows.select(held, F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_bytes"), F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"))
    numbered = stored(numbered, "shard-rows").withColumn(
        "bits", F.xxhash64("_key").bitwiseAND(F.lit(-1 << 32)).bitwiseOR(F.shiftrightunsigned(F.xxhash64("_row"), 32))
    )
    by_itself = lambda some: some.select("_held.*", F.concat(_name(F.col("bits"), F.lit(HASH_BITS)), F.lit("-"), "_row").alias("shard"), F.lit(HASH_BITS).alias("depth"), F.col("_bytes").alias("shard_bytes"))
    left = numbered.where(F.col("_bytes") <= limit)
    total = left.agg(F.sum("_bytes")).first()[0] or 0
    done, start, bits = [by_itself(numbered.where(F.col("_bytes") > limit))], 0, min(HASH_BITS, max(1, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    while True:
        cells = left.groupBy(_cell(bits).alias("cell")).agg(F.sum("_bytes").alias("bytes"))
        buckets = stored(split_buckets(cells, start, bits, limit), "shard-buckets")
        placed = left.withColumn("cell", _cell(bits)).join(buckets, "cell")
        done.append(placed.where("depth is not null").select("_held.*", _name(F.col("prefix"), F.col("depth")).alias("shard"), "depth", "shard_bytes"))
        left = placed.where("depth is null").select("_held", "_bytes", "_row", "bits")
        if bits == HASH_BITS:
            # Rows that share all their bits, and are too many for one shard, can't be parted by another one.
            done.append(by_itself(left))
            break
        if buckets.where("depth is null").isEmpty():
            break
        start, bits = bits, min(HASH_BITS, bits + 8)
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def write_shards(rows: DataFrame, key: str, size: str, limit: int) -> DataFrame:
    """Write the rows to the shared folder, one folder with one file for each shard, and read them back."""
    sharded = assign_shards(rows, key, size, limit)
    path = new_workspace(rows.sparkSession, "shards")
    # The first shard of a small table has an empty name, which no folder can have.
    named = sharded.withColumn("_folder", F.concat(F.lit("shard-"), "shard"))
    named.repartition("_folder").write.partitionBy("_folder").option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(named.schema).parquet(path).drop("_folder")


def shard_documents(spark: SparkSession, folder: str, limit: int = 64 << 20) -> DataFrame:
    """Write the documents in shards of at most 64 MB of text, and list what each shard holds."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    shards = write_shards(read_table(spark, folder, "documents").withColumn("_text_bytes", size), "doc_id", "_text_bytes", limit)
    return shards.select("doc_id", size.alias("bytes"), "shard", "depth", "shard_bytes")
