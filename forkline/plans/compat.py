"""Settlement as one run of the original task chain would write it to an empty warehouse.

Kept to compare against the corrected loads and to explain report differences. It reproduces the
original statements' effects, quirks included:

- staging holds only the latest document per key, so each restaurant has one version;
- that version ends at the change time of the *next restaurant* in id order (an unpartitioned
  lead over restaurants), or at 2099-12-31;
- product versions start at the restaurant change time rounded to the second and end at midnight
  of the restaurant end date; every menu element is a product row, repeats included;
- the time dimension has one row per staged order: ts is the order time, while year, month, day
  and date come from the change time, and seconds are rounded;
- validity tests are strict at both ends, so rows exactly on a bound match nothing;
- orders join time rows on equal ts and facts join orders on the order key, so repeats fan out.

Events with malformed JSON are skipped (the original statement would fail instead).
The lead over all restaurants is computed in ranges of their ids, so no task orders them all.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline import schemas
from forkline.functions import calendar, money
from forkline.operators.keys import surrogate_key
from forkline.operators.latest import latest_per_key
from forkline.operators.prefix import next_value
from forkline.operators.versions import open_end
from forkline.plans import star
from forkline.sources import Sources


def compat_restaurants(restaurant_docs: DataFrame) -> DataFrame:
    staged = latest_per_key(restaurant_docs, ["_id"], "update_ts")
    n = int(restaurant_docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = next_value(staged.select("_id", "update_ts"), "_id", "update_ts", "next_ts", n).select("_id", "next_ts")
    return staged.join(ends, "_id").select(
        F.col("_id").alias("restaurant_id"), F.col("name").alias("restaurant_name"),
        F.col("update_ts").alias("active_from"), F.coalesce("next_ts", open_end()).alias("active_to"),
        "menu", surrogate_key(F.col("_id")).alias("dr_id"))


def compat_products(restaurants: DataFrame) -> DataFrame:
    items = restaurants.select("restaurant_id", "active_from", "active_to", F.explode("menu").alias("item"))
    return items.select(
        F.col("item._id").alias("product_id"), calendar.round_to_second(F.col("active_from")).alias("active_from"),
        F.to_date("active_to").cast("timestamp_ntz").alias("active_to"))


def compat_times(staged_orders: DataFrame) -> DataFrame:
    changed = F.col("update_ts")
    return staged_orders.select(
        surrogate_key(F.col("_id")).alias("dt_id"), F.col("date").alias("ts"),
        calendar.time_of_day(calendar.round_to_second(changed)).alias("time"), F.to_date(changed).alias("date"))


def compat_orders(staged_orders: DataFrame, restaurants: DataFrame, times: DataFrame) -> DataFrame:
    o = staged_orders.select(F.col("_id").alias("order_key"), F.col("final_status").alias("order_status"),
                             F.col("date").alias("order_ts"), F.col("restaurant.id").alias("rid"))
    r = restaurants.select("restaurant_id", "active_from", "active_to", "dr_id")
    j = o.join(r, (o["rid"] == r["restaurant_id"]) & (o["order_ts"] > r["active_from"])
               & (o["order_ts"] < r["active_to"]))
    j = j.join(times.select("dt_id", F.col("ts").alias("_ts")), F.col("order_ts") == F.col("_ts"), "left")
    return j.select(surrogate_key(F.col("order_key"), F.col("dt_id")).alias("do_id"), "order_key", "order_status",
                    "dr_id", "dt_id")


def compat_facts(outbox: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    lines = star.fact_lines(outbox)
    p = products.select(F.col("product_id").alias("_pid"), F.col("active_from").alias("_pf"),
                        F.col("active_to").alias("_pt"))
    j = lines.join(p, (lines["product_id"] == p["_pid"]) & (p["_pt"] > lines["event_ts"])
                   & (p["_pf"] < lines["event_ts"]), "left")
    return j.join(orders.select("order_key", "do_id"), "order_key", "left")


def settlement_report_compat(outbox: DataFrame, order_docs: DataFrame, restaurant_docs: DataFrame,
                             rate: Decimal = money.DEFAULT_FEE_RATE) -> DataFrame:
    restaurants = compat_restaurants(restaurant_docs)
    staged_orders = latest_per_key(order_docs, ["_id"], "update_ts")
    times = compat_times(staged_orders)
    orders = compat_orders(staged_orders, restaurants, times)
    facts = compat_facts(outbox, compat_products(restaurants), orders)
    closed = orders.where(F.col("order_status") == star.CLOSED).select("do_id", "dr_id", "dt_id")
    lines = facts.join(closed, "do_id").join(
        restaurants.select("dr_id", "restaurant_id", F.col("active_from").alias("restaurant_active_from"),
                           "restaurant_name"), "dr_id").join(
        times.select("dt_id", F.col("date").alias("settlement_date")), "dt_id")
    l = star.with_line_fees(lines, rate)
    return l.groupBy("restaurant_id", "restaurant_active_from", "restaurant_name", "settlement_date").agg(
        money.exact_sum(F.col("count")).alias("orders_count"),
        money.exact_sum(F.col("total_sum")).alias("orders_total_sum"),
        money.exact_sum(F.col("bonus_payment")).alias("orders_bonus_payment_sum"),
        money.exact_sum(F.col("bonus_grant")).alias("orders_bonus_granted_sum"),
        money.exact_sum(F.col("fee")).alias("order_processing_fee"),
        money.exact_sum(F.col("reward")).alias("restaurant_reward_sum")).select(
        *[c for c in schemas.REPORT.fieldNames() if c != "restaurant_active_from"])


def settlement_report_compat_job(spark, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return settlement_report_compat(s.outbox, s.order_docs, s.restaurant_docs)


def settlement_compat_differences(outbox: DataFrame, order_docs: DataFrame, restaurant_docs: DataFrame,
                                  rate: Decimal = money.DEFAULT_FEE_RATE) -> DataFrame:
    """Per restaurant and day, the corrected settlement next to the one the original chain writes.

    Both reports are summed over restaurant versions first (their version bounds differ by design),
    then joined on (restaurant_id, settlement_date); a side without a row counts as zero. Rows where
    both totals agree are left out, so the output lists exactly the days that move money.
    """
    def per_day(report: DataFrame, prefix: str) -> DataFrame:
        return report.groupBy("restaurant_id", "settlement_date").agg(
            money.exact_sum(F.col("orders_total_sum")).alias(f"{prefix}_total"),
            money.exact_sum(F.col("order_processing_fee")).alias(f"{prefix}_fee"),
            money.exact_sum(F.col("restaurant_reward_sum")).alias(f"{prefix}_reward"))

    new = per_day(star.settlement_report(outbox, order_docs, restaurant_docs, rate), "corrected")
    old = per_day(settlement_report_compat(outbox, order_docs, restaurant_docs, rate), "original")
    j = new.join(old, ["restaurant_id", "settlement_date"], "full_outer")
    zero = F.lit(0).cast("decimal(38,5)")
    cols = [F.coalesce(F.col(c), zero).alias(c) for c in
            ("corrected_total", "original_total", "corrected_fee", "original_fee", "corrected_reward", "original_reward")]
    out = j.select("restaurant_id", "settlement_date", *cols)
    out = out.withColumn("total_difference", (F.col("corrected_total") - F.col("original_total")).cast("decimal(38,5)"))
    return out.where((F.col("total_difference") != 0) | (F.col("corrected_fee") != F.col("original_fee")))


def settlement_compat_differences_job(spark, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return settlement_compat_differences(s.outbox, s.order_docs, s.restaurant_docs)
