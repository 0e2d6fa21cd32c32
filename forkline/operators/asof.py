"""As-of join: each row with the latest value that another table held for its key at that time.

Both sides are merged in order of time, and the last value is carried forward, so the cost doesn't grow
with the number of values per key as it does when every pair of a key is compared. Keys are cut into days:
a window runs within a day of a key, and what a day starts with comes from a table with one row per key
and day. So a key that holds a large part of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, ts: str, carry: Sequence[str], tiebreak: str) -> DataFrame:
    """Add `carry` of the right row with the same key and the greatest (ts, tiebreak) whose ts is not after the left row's.

    Every left row appears once, also without a match or with a null key or time; `carry` is null then.
    Right rows without a key or time match nothing.
    """
    day = F.to_date(F.col(ts))
    value = F.struct(F.col(ts).alias("ts"), F.col(tiebreak).alias("tie"), *carry)
    values = right.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key).alias("_key"), day.alias("_day"), F.col(ts).alias("_ts"), value.alias("_value"))
    rows = left.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), day.alias("_day"), F.col(ts).alias("_ts"))
    both = rows.unionByName(values, allowMissingColumns=True)

    # Null values sort first, so a value at the same time as a row has to be put before it.
    order = [F.col("_ts"), F.col("_row").isNotNull(), F.col("_value")]
    held = F.last("_value", ignorenulls=True).over(
        Window.partitionBy("_key", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    days = both.groupBy("_key", "_day").agg(F.max("_value").alias("_last"))
    before = F.last("_last", ignorenulls=True).over(
        Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    starts = days.withColumn("_before", before).where(F.col("_before").isNotNull()).select("_key", "_day", "_before")
    found = both.withColumn("_held", held).where(F.col("_row").isNotNull()).join(starts, ["_key", "_day"], "left")
    found = found.withColumn("_found", F.coalesce("_held", "_before"))
    return found.select("_row.*", *[F.col(f"_found.{c}").alias(c) for c in carry])
