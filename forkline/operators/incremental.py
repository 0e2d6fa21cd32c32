"""Load cursors: select rows after a stored position and find the position a batch reaches.

Document positions are (update_ts, _id) pairs, compared first by time and then by id as binary text,
so documents that tie on time are neither skipped nor read twice across batch edges. The filter is
written so that the time bound reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline import schemas
from forkline.session import new_workspace
from forkline.sources.store import Cursor

CURSOR_START = dt.datetime(1980, 1, 1)


def after_position(ts: Column, key: Column, last_ts: dt.datetime | None, last_key: str | None) -> Column:
    c_ts = F.lit((last_ts or CURSOR_START).isoformat(sep=" ")).cast("timestamp_ntz")
    c_key = F.lit(last_key if last_key is not None else "")
    return (ts >= c_ts) & ((ts > c_ts) | (key > c_key))


def changes_after(df: DataFrame, cursor: Cursor | None, ts: str = "update_ts", key: str = "_id",
                  limit: int | None = None) -> DataFrame:
    """Rows after the cursor; with `limit`, only the oldest distinct (ts, key) rows, oldest first."""
    c = cursor or Cursor()
    rows = df.where(after_position(F.col(ts), F.col(key), c.last_ts, c.last_key))
    if limit is not None:
        from forkline.operators.latest import distinct_versions

        rows = distinct_versions(rows, [key, ts]).orderBy(F.col(ts), F.col(key)).limit(limit)
    return rows


def number_runs(df: DataFrame, limit: int, ts: str = "update_ts", key: str = "_id") -> DataFrame:
    """Add `run`: 1 for the `limit` oldest rows by (ts, key), 2 for the next ones, and so on.

    The rows are sorted over all tasks and written once with their place in the task that sorted them;
    the counts of the tasks before it, one row per task, turn that into their place in the whole.
    """
    path = new_workspace(df.sparkSession, "runs")
    df.orderBy(ts, key).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema.add("_place", "long")).parquet(path)
    # monotonically_increasing_id has the task's number above bit 33 and the row's place in the task below.
    rows = rows.withColumn("_task", F.shiftright("_place", 33)).withColumn("_place", F.col("_place").bitwiseAND((1 << 33) - 1))
    before = F.sum("n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = rows.groupBy("_task").agg(F.count("*").alias("n")).select("_task", F.coalesce(before, F.lit(0)).alias("_before"))
    run = F.floor((F.col("_before") + F.col("_place")) / limit) + 1
    return rows.join(F.broadcast(tasks), "_task").withColumn("run", run).select(*df.columns, "run")


def last_position(df: DataFrame, ts: str = "update_ts", key: str = "_id") -> tuple[dt.datetime, str] | None:
    """The greatest (ts, key) of a batch, or None when it is empty (one row reaches the driver)."""
    r = df.agg(F.max(F.struct(F.col(ts).alias("t"), F.col(key).alias("k"))).alias("m")).collect()[0]["m"]
    return None if r is None else (r["t"], r["k"])


def open_end() -> dt.datetime:
    return dt.datetime.fromisoformat(schemas.OPEN_END)
