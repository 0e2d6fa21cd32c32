"""Replays that check the incremental laws: daily batches through the warehouse, and late matches.

`daily_batch_replay` feeds the sources to `refresh` one calendar day at a time, carrying cursors
between days, and returns the final report, which must equal the report of a single full load.
`retry_unmatched_orders` replays orders and restaurants by day with the restaurant export lagging a
day, and reports orders that were unmatched at the end of one day and matched on a later day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.operators.latest import distinct_versions, latest_per_key
from forkline.plans import refresh as rf
from forkline.session import new_workspace
from forkline.sources import Sources


DAY_COLUMNS = {"order_docs": "update_ts", "user_docs": "update_ts", "restaurant_docs": "update_ts",
               "outbox": "event_ts"}


def batch_days(batch: rf.Batch) -> list[tuple[dt.date, frozenset]]:
    """Calendar days with any document change or event, and which feeds have rows that day.

    One aggregation; a row per day (bounded by the calendar span) reaches the driver.
    """
    parts = [getattr(batch, t).select(F.to_date(c).alias("d"), F.lit(t).alias("t")) for t, c in DAY_COLUMNS.items()]
    days = parts[0]
    for p in parts[1:]:
        days = days.unionByName(p)
    rows = days.groupBy("d").agg(F.collect_set("t").alias("ts")).collect()
    return sorted((r["d"], frozenset(r["ts"])) for r in rows)


def day_batch(batch: rf.Batch, day: dt.date) -> rf.Batch:
    d = F.lit(day)
    return batch.where(
        order_docs=F.to_date("update_ts") == d, user_docs=F.to_date("update_ts") == d,
        restaurant_docs=F.to_date("update_ts") == d, outbox=F.to_date("event_ts") == d)


def daily_batch_replay(wh, batch: rf.Batch) -> DataFrame:
    for i, (day, feeds) in enumerate(batch_days(batch)):
        # The relational snapshots have no change time; they arrive whole with the first day.
        present = set(feeds) | ({"loyalty_ranks", "bonus_users"} if i == 0 else set())
        rf.refresh(wh, day_batch(batch, day).known_present(present))
    return rf.report(wh)


def daily_batch_replay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = rf.open_warehouse(spark, new_workspace(spark, "daily-replay"))
    return daily_batch_replay(wh, rf.Batch.of(Sources(spark, source_dir)))


def retry_unmatched_orders(order_docs: DataFrame, restaurant_docs: DataFrame, restaurant_lag_days: int = 1) -> DataFrame:
    """Orders unmatched at the end of one load day and matched at the end of a later one.

    Orders load on the day of their change; restaurant rows `restaurant_lag_days` later. Instead of
    running one refresh per day, each order's history is cut into segments between the days its
    latest loaded version changes. In a segment naming restaurant R with order time t, the order
    is matched from the first day a row of R with update_ts <= t has arrived (then some version of
    R holds at t). That day comes from a join on R with the time condition; everything else is
    aggregation by order, so no day-by-day loop is needed.
    """
    v = distinct_versions(order_docs.select("_id", "update_ts", "date", "restaurant"), ["_id", "update_ts"])
    v = v.withColumn("day", F.to_date("update_ts"))
    per_day = latest_per_key(v.select("_id", "day", "update_ts", "date", F.col("restaurant.id").alias("rid")),
                             ["_id", "day"], "update_ts")
    w = Window.partitionBy("_id").orderBy("day")
    seg = per_day.withColumn("next_day", F.lead("day").over(w))
    r = restaurant_docs.select(F.col("_id").alias("r_id"), F.col("update_ts").alias("r_ts"),
                               F.date_add(F.to_date("update_ts"), restaurant_lag_days).alias("arrival"))
    cover = seg.join(r, (seg["rid"] == r["r_id"]) & (r["r_ts"] <= seg["date"]), "left").groupBy(
        "_id", "day").agg(F.min("arrival").alias("covered"))
    seg = seg.join(cover, ["_id", "day"], "left")
    matched_from = F.greatest(F.col("day"), F.col("covered"))
    has_matched = F.col("covered").isNotNull() & (F.col("next_day").isNull() | (matched_from < F.col("next_day")))
    has_unmatched = F.col("covered").isNull() | (F.col("covered") > F.col("day"))
    seg = seg.withColumn("m_from", F.when(has_matched, matched_from)).withColumn(
        "u_from", F.when(has_unmatched, F.col("day")))
    first_u = seg.groupBy("_id").agg(F.min("u_from").alias("first_unmatched_day"))
    seg = seg.join(first_u.where(F.col("first_unmatched_day").isNotNull()), "_id")
    cand = F.greatest(F.col("m_from"), F.date_add(F.col("first_unmatched_day"), 1))
    ok = F.col("m_from").isNotNull() & (F.col("next_day").isNull() | (cand < F.col("next_day")))
    out = seg.groupBy("_id", "first_unmatched_day").agg(F.min(F.when(ok, cand)).alias("matched_day"))
    return out.where(F.col("matched_day").isNotNull()).select(F.col("_id").alias("order_key"), "first_unmatched_day",
                                                              "matched_day")


def retry_unmatched_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return retry_unmatched_orders(s.order_docs, s.restaurant_docs)
