"""Versioned (type 2) dimensions and point-in-time joins.

A version holds over the half-open interval [active_from, active_to). The end of a version is the
start of the next version of the same key, found with lead() over a window partitioned by the key,
so the work splits by key and every key's versions are ordered on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline import schemas


def open_end() -> Column:
    return F.lit(schemas.OPEN_END).cast("timestamp_ntz")


def close_versions(df: DataFrame, key: str, start: str, end: str = "active_to") -> DataFrame:
    """Add `end` = next greater `start` of the same key, or the open end for the newest version."""
    w = Window.partitionBy(key).orderBy(F.col(start))
    return df.withColumn(end, F.coalesce(F.lead(F.col(start)).over(w), open_end()))


def cut_versions(versions: DataFrame, ends: DataFrame, key: str, end_key: str, end_ts: str) -> DataFrame:
    """End each version at the earliest of its key's `ends` that lies in [active_from, active_to)."""
    e = ends.groupBy(F.col(end_key).alias("_end_key")).agg(F.sort_array(F.collect_set(end_ts)).alias("_ends"))
    first = F.get(F.filter("_ends", lambda t: t >= F.col("active_from")), F.lit(0))
    return versions.join(e, F.col(key) == F.col("_end_key"), "left").withColumn(
        "active_to", F.least("active_to", first)).select(*versions.columns)


def valid_at(ts: Column, start: Column, end: Column) -> Column:
    """start <= ts < end."""
    return (start <= ts) & (ts < end)


def point_in_time_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, ts: str,
                       start: str = "active_from", end: str = "active_to", how: str = "inner",
                       select: Sequence[str] | None = None) -> DataFrame:
    """Join each left row to the right version of its key valid at `ts`.

    Planned as an equi-join on the key with the interval as a residual condition; the cost per key
    grows with the number of versions of that key, which is small for dimensions. Skewed keys are
    split by adaptive execution (spark.sql.adaptive.skewJoin.enabled).
    """
    r = right.select(F.col(right_key).alias("_pit_key"), F.col(start).alias("_pit_start"),
                     F.col(end).alias("_pit_end"), *[F.col(c) for c in (select or [])])
    cond = (F.col(left_key) == F.col("_pit_key")) & valid_at(F.col(ts), F.col("_pit_start"), F.col("_pit_end"))
    return left.join(r, cond, how)
