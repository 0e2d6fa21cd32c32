"""Running aggregates over a global order without funnelling the table through one task.

A window with an ORDER BY and no PARTITION BY runs in a single task. Instead the ordering column is
cut into buckets of about equal size at approximate quantiles; each bucket computes its own running
value in parallel, and a small table of per-bucket totals (one row per bucket, a bounded size)
carries the prefix across buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantile_buckets(df: DataFrame, order_col: str, buckets: int, relative_error: float = 0.001) -> Column:
    """Bucket number of each row: how many cut points lie below its `order_col` value."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, relative_error))) if buckets > 1 else []
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(c).cast(df.schema[order_col].dataType) for c in cuts])
    return F.size(F.filter(arr, lambda c: c < F.col(order_col)))


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str, buckets: int) -> DataFrame:
    """Add `out_col`: the greatest `value_col` over rows with a smaller `order_col` (NULL for the first)."""
    b = df.withColumn("_bucket", quantile_buckets(df, order_col, buckets))
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in_bucket", F.max(value_col).over(within))
    totals = b.groupBy("_bucket").agg(F.max(value_col).alias("_bucket_max"))
    across = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: `buckets` bounds the size of this side, so broadcasting it is safe.
    carried = totals.withColumn("_before", F.max("_bucket_max").over(across)).select("_bucket", "_before")
    b = b.join(F.broadcast(carried), "_bucket", "left")
    return b.withColumn(out_col, F.greatest(F.col("_in_bucket"), F.col("_before"))).drop(
        "_bucket", "_in_bucket", "_before")


def sampled_buckets(df: DataFrame, order_col: str, buckets: int, per_bucket: int = 32) -> Column:
    """Bucket number of each row for an ordering column of any type, cut at evenly spaced values of a sample taken by hash."""
    sample = df.select(order_col).orderBy(F.xxhash64(order_col)).limit(buckets * per_bucket)
    values = sorted({r[0] for r in sample.collect() if r[0] is not None})
    cuts = values[len(values) // buckets :: max(1, len(values) // buckets)] if buckets > 1 else []
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(c).cast(df.schema[order_col].dataType) for c in cuts])
    return F.size(F.filter(arr, lambda c: c < F.col(order_col)))


def next_value(df: DataFrame, order_col: str, value_col: str, out_col: str, buckets: int) -> DataFrame:
    """Add `out_col`: `value_col` of the row with the next greater `order_col` (NULL for the last). `order_col` is distinct and not NULL."""
    b = df.withColumn("_bucket", sampled_buckets(df, order_col, buckets))
    row = F.struct(F.col(order_col).alias("at"), F.col(value_col).alias("value"))
    b = b.withColumn("_next", F.lead(row).over(Window.partitionBy("_bucket").orderBy(order_col)))
    firsts = b.groupBy("_bucket").agg(F.min_by(row, order_col).alias("_first"))
    # One row per bucket: `buckets` bounds the size of this side, so broadcasting it is safe.
    carried = firsts.select("_bucket", F.lead("_first").over(Window.orderBy("_bucket")).alias("_after"))
    b = b.join(F.broadcast(carried), "_bucket", "left")
    return b.withColumn(out_col, F.coalesce("_next", "_after")["value"]).drop("_bucket", "_next", "_after")
