"""Reports over the order change feed, each counting an order once under its latest version.

The latest version comes from one hash aggregation keyed by order id (max_by), so each report is a
scan, a partially aggregated shuffle on the order id and a second partially aggregated shuffle on
its own grouping key. No report sorts the whole feed or funnels it through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions import calendar
from forkline.operators.latest import distinct_versions
from forkline.plans.star import latest_orders
from forkline.sources import Sources

CLOSED, CANCELLED, OPEN = "CLOSED", "CANCELLED", "OPEN"


def _latest(order_docs: DataFrame, *cols: str) -> DataFrame:
    """Latest version per order, reading only the columns a report needs."""
    needed = ["_id", "update_ts", *[c for c in cols if c not in ("_id", "update_ts")]]
    return latest_orders(order_docs.select(*needed))


def latest_order_versions(order_docs: DataFrame) -> DataFrame:
    o = _latest(order_docs, "date", "final_status", "restaurant", "user", "order_items", "cost")
    items = F.when(F.col("order_items").isNull(), F.lit(0)).otherwise(F.size("order_items")).cast("int")
    return o.select("_id", "update_ts", "date", "final_status", F.col("restaurant.id").alias("restaurant_id"),
                    F.col("user.id").alias("user_id"), items.alias("item_count"), "cost")


def daily_active_users(order_docs: DataFrame) -> DataFrame:
    o = _latest(order_docs, "date", "user").where(F.col("user.id").isNotNull())
    return o.groupBy(F.to_date("date").alias("order_date")).agg(F.count_distinct("user.id").alias("active_users"))


def approx_daily_distinct_users(order_docs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate per day, merged from per-task sketches.

    rsd 0.005 gives 2^16 registers (about 48 KB per day group): small daily counts are then
    practically exact, and large ones carry about 0.5% standard error, far inside a 5% bound.
    """
    o = _latest(order_docs, "date", "user").where(F.col("user.id").isNotNull())
    return o.groupBy(F.to_date("date").alias("order_date")).agg(
        F.approx_count_distinct("user.id", rsd).cast("double").alias("approx_users"))


def order_status_funnel(order_docs: DataFrame) -> DataFrame:
    o = _latest(order_docs, "date", "final_status")
    s = F.col("final_status")
    return o.groupBy(F.to_date("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(s == CLOSED, 1)).alias("closed"),
        F.count(F.when(s == CANCELLED, 1)).alias("cancelled"),
        F.count(F.when(s == OPEN, 1)).alias("open"))


def cancellation_rate_by_restaurant(order_docs: DataFrame) -> DataFrame:
    o = _latest(order_docs, "restaurant", "final_status").where(
        F.col("restaurant.id").isNotNull() & F.col("final_status").isin(CLOSED, CANCELLED))
    agg = o.groupBy(F.col("restaurant.id").alias("restaurant_id")).agg(
        F.count(F.lit(1)).alias("finished"), F.count(F.when(F.col("final_status") == CANCELLED, 1)).alias("cancelled"))
    return agg.withColumn("rate", F.col("cancelled").cast("double") / F.col("finished").cast("double"))


def hourly_order_profile(order_docs: DataFrame) -> DataFrame:
    o = _latest(order_docs, "date", "restaurant", "final_status").where(F.col("restaurant.id").isNotNull())
    return o.groupBy(F.col("restaurant.id").alias("restaurant_id"), F.hour("date").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("final_status") == CANCELLED, 1)).alias("cancelled"))


def order_close_durations(order_docs: DataFrame) -> DataFrame:
    """Latest status and first close time come out of the same aggregation."""
    o = order_docs.select("_id", "update_ts", "date", "final_status")
    agg = o.groupBy("_id").agg(
        F.max_by(F.struct("final_status", "date"), F.col("update_ts")).alias("latest"),
        F.min(F.when(F.col("final_status") == CLOSED, F.col("update_ts"))).alias("closed_at"))
    agg = agg.where(F.col("latest.final_status") == CLOSED)
    return agg.select(F.col("_id").alias("order_key"), F.col("latest.date").alias("order_ts"), "closed_at",
                      calendar.whole_seconds_between(F.col("closed_at"), F.col("latest.date")).alias("duration_seconds"))


def late_order_changes(order_docs: DataFrame) -> DataFrame:
    v = distinct_versions(order_docs.select("_id", "update_ts", "date", "final_status"), ["_id", "update_ts"])
    secs = calendar.whole_seconds_between(F.col("update_ts"), F.col("date"))
    late = v.where(F.col("update_ts") > F.col("date") + F.expr("INTERVAL 24 HOURS"))
    return late.select("_id", "update_ts", "final_status", (secs / F.lit(3600)).cast("long").alias("hours_late"))


def stale_open_orders(order_docs: DataFrame) -> DataFrame:
    """Open orders dated more than a day before the feed's last change (a one-row scalar subquery)."""
    feed_end = order_docs.agg(F.max("update_ts")).scalar()
    o = _latest(order_docs, "date", "final_status", "restaurant").where(F.col("final_status") == OPEN)
    o = o.where(F.col("date") < feed_end - F.expr("INTERVAL 24 HOURS"))
    return o.select(F.col("_id").alias("order_key"), F.col("date").alias("order_ts"),
                    F.col("restaurant.id").alias("restaurant_id"))


def settlement_date_shift(order_docs: DataFrame) -> DataFrame:
    o = _latest(order_docs, "date", "final_status").where(F.col("final_status") == CLOSED)
    o = o.select(F.col("_id").alias("order_key"), F.to_date("date").alias("order_date"),
                 F.to_date("update_ts").alias("change_date"))
    return o.where(F.col("order_date") != F.col("change_date")).withColumn(
        "days_late", F.datediff("change_date", "order_date").cast("int"))


def _closed_with_user(order_docs: DataFrame, *cols: str) -> DataFrame:
    o = _latest(order_docs, "final_status", "user", *cols)
    return o.where((F.col("final_status") == CLOSED) & F.col("user.id").isNotNull())


def user_spending_summary(order_docs: DataFrame) -> DataFrame:
    o = _closed_with_user(order_docs, "date", "cost")
    return o.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.min("date").alias("first_order_ts"), F.max("date").alias("last_order_ts"),
        F.sum("cost").cast("decimal(38,5)").alias("total_cost"))


def monthly_user_cohorts(order_docs: DataFrame) -> DataFrame:
    """Retention by first-order month: user activity collapses to (user, month) before any join."""
    o = _closed_with_user(order_docs, "date")
    active = o.select(F.col("user.id").alias("user_id"), calendar.month_start(F.col("date")).alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohorts, "user_id").withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int"))
    counts = joined.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "month_offset", "active_users", "cohort_size")


def repeat_customers_per_restaurant(order_docs: DataFrame) -> DataFrame:
    o = _closed_with_user(order_docs, "restaurant").where(F.col("restaurant.id").isNotNull())
    per_user = o.groupBy(F.col("restaurant.id").alias("restaurant_id"), F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers"))


def product_pairs_in_orders(order_docs: DataFrame) -> DataFrame:
    """Co-purchase counts of product pairs in closed orders.

    Each order's distinct product ids are sorted and paired inside the row (no self-join), so pairs
    are generated where the order lives and pre-counted per task before the shuffle on the pair.
    """
    o = _latest(order_docs, "final_status", "order_items").where(F.col("final_status") == CLOSED)
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("order_items", lambda i: i["id"]),
                                                  lambda x: x.isNotNull())))
    o = o.select(ids.alias("p")).where(F.size("p") >= 2)
    pairs = F.flatten(F.transform(
        F.col("p"), lambda x, i: F.transform(F.slice(F.col("p"), i + 2, F.size("p")),
                                              lambda y: F.struct(x.alias("a"), y.alias("b")))))
    e = o.select(F.explode(pairs).alias("pair"))
    return e.groupBy(F.col("pair.a").alias("product_a"), F.col("pair.b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders"))


# ---------------------------------------------------------------- jobs over a source folder

def _docs(spark, source_dir):
    return Sources(spark, source_dir).order_docs


def latest_order_versions_job(spark, source_dir):
    return latest_order_versions(_docs(spark, source_dir))


def daily_active_users_job(spark, source_dir):
    return daily_active_users(_docs(spark, source_dir))


def approx_daily_distinct_users_job(spark, source_dir):
    return approx_daily_distinct_users(_docs(spark, source_dir))


def order_status_funnel_job(spark, source_dir):
    return order_status_funnel(_docs(spark, source_dir))


def cancellation_rate_by_restaurant_job(spark, source_dir):
    return cancellation_rate_by_restaurant(_docs(spark, source_dir))


def hourly_order_profile_job(spark, source_dir):
    return hourly_order_profile(_docs(spark, source_dir))


def order_close_durations_job(spark, source_dir):
    return order_close_durations(_docs(spark, source_dir))


def late_order_changes_job(spark, source_dir):
    return late_order_changes(_docs(spark, source_dir))


def stale_open_orders_job(spark, source_dir):
    return stale_open_orders(_docs(spark, source_dir))


def settlement_date_shift_job(spark, source_dir):
    return settlement_date_shift(_docs(spark, source_dir))


def user_spending_summary_job(spark, source_dir):
    return user_spending_summary(_docs(spark, source_dir))


def monthly_user_cohorts_job(spark, source_dir):
    return monthly_user_cohorts(_docs(spark, source_dir))


def repeat_customers_per_restaurant_job(spark, source_dir):
    return repeat_customers_per_restaurant(_docs(spark, source_dir))


def product_pairs_in_orders_job(spark, source_dir):
    return product_pairs_in_orders(_docs(spark, source_dir))
