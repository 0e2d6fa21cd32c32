"""Loyalty-bonus reports over the outbox: balances, ranks, baskets, duplicates and late commits.

Payloads are parsed once per event with declared schemas; amounts stay exact decimals. Per-event
arithmetic over payment lines (sums, counts) runs inside the row with higher-order functions, so
only one row per event or per key enters a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions import calendar, payloads
from forkline.operators.latest import latest_per_key
from forkline.operators.prefix import prior_max
from forkline.plans import star
from forkline.sources import Sources

SUM = "decimal(38,5)"


def _zero():
    return F.lit(0).cast(SUM)


def basket_size_distribution(outbox: DataFrame) -> DataFrame:
    tx = payloads.bonus_transactions(outbox)
    lines = F.when(F.col("lines").isNull(), F.lit(0)).otherwise(F.size("lines")).cast("int")
    return tx.groupBy(lines.alias("lines")).agg(F.count(F.lit(1)).alias("events"))


def balance_adjustments_by_reason(outbox: DataFrame) -> DataFrame:
    b = payloads.balance_changes(outbox)
    return b.groupBy(calendar.month_start(F.col("event_ts")).alias("month"), "reason").agg(
        F.count(F.lit(1)).alias("events"), F.sum("delta").cast(SUM).alias("total_delta"),
        F.count_distinct("user_id").alias("accounts"))


def balance_events(outbox: DataFrame) -> DataFrame:
    """(user_id, event_ts, granted, spent, adjustments) of every valid event that moves an account's balance."""
    tx = payloads.bonus_transactions(outbox).where(F.col("user_id").isNotNull())
    granted = F.aggregate("lines", _zero(), lambda acc, l: acc + F.coalesce(l["bonus_grant"], _zero()))
    spent = F.aggregate("lines", _zero(), lambda acc, l: acc + F.coalesce(l["bonus_payment"], _zero()))
    t = tx.select("user_id", "event_ts", F.coalesce(granted, _zero()).alias("granted"), F.coalesce(spent, _zero()).alias("spent"),
                  _zero().alias("adjustments"))
    b = payloads.balance_changes(outbox).where(F.col("user_id").isNotNull()).select(
        "user_id", "event_ts", _zero().alias("granted"), _zero().alias("spent"),
        F.coalesce(F.col("delta").cast(SUM), _zero()).alias("adjustments"))
    return t.unionByName(b)


def user_bonus_balance(outbox: DataFrame) -> DataFrame:
    """granted - spent + adjustments per bonus account, over every valid event of either kind."""
    agg = balance_events(outbox).groupBy("user_id").agg(
        *[F.sum(c).cast(SUM).alias(c) for c in ("granted", "spent", "adjustments")])
    return agg.withColumn("balance", (F.col("granted") - F.col("spent") + F.col("adjustments")).cast(SUM))


def current_user_ranks(outbox: DataFrame, ranks: DataFrame) -> DataFrame:
    ev = payloads.rank_events(outbox).where(F.col("user_id").isNotNull() & F.col("rank_id").isNotNull())
    cur = latest_per_key(ev.select("user_id", "event_ts", "id", "rank_id"), ["user_id"], "event_ts", tiebreak="id")
    names = ranks.select(F.col("id").alias("rank_id"), F.col("name").alias("rank_name"))
    return cur.join(names, "rank_id", "left").select("user_id", "rank_id", "rank_name",
                                                     F.col("event_ts").alias("reached_at"))


def rank_distribution(outbox: DataFrame, ranks: DataFrame) -> DataFrame:
    cur = current_user_ranks(outbox, ranks).groupBy("rank_id").agg(F.count(F.lit(1)).alias("accounts"))
    r = ranks.select(F.col("id").alias("rank_id"), F.col("name").alias("rank_name"))
    return r.join(cur, "rank_id", "left").select("rank_id", "rank_name",
                                                 F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts"))


def duplicate_outbox_deliveries(outbox: DataFrame) -> DataFrame:
    """Bonus payloads delivered under several ids, grouped by their exact text.

    A first aggregation on a 64-bit hash of the text (eight bytes per row through the shuffle)
    finds the candidate repeats; only those payloads are shuffled by their full text, and the
    exact grouping on the text removes any hash collision. The payload is parsed after grouping,
    once per repeated text.
    """
    ev = outbox.where(F.col("event_type") == payloads.BONUS_TRANSACTION).select(
        "id", "event_value", F.xxhash64("event_value").alias("_h"))
    repeated = ev.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    ev = ev.join(repeated, "_h", "left_semi")
    g = ev.groupBy("event_value").agg(F.count(F.lit(1)).alias("deliveries"), F.min("id").alias("first_id"),
                                      F.array_sort(F.collect_list("id")).alias("ids")).where(F.col("deliveries") >= 2)
    payload = payloads.typed(F.col("event_value"), "struct<order_id: string>")
    return g.select("first_id", payload["order_id"].alias("order_id"),
                    "deliveries", "ids")


def late_outbox_events(outbox: DataFrame, threshold_seconds: int = 3600, buckets: int | None = None) -> DataFrame:
    """Events whose time lies more than the threshold before an event with a smaller id."""
    spark = outbox.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = prior_max(outbox.select("id", "event_ts"), "id", "event_ts", "prior_max", n)
    lag = calendar.micros_between(F.col("prior_max"), F.col("event_ts"))
    e = e.withColumn("_lag_us", lag).where(F.col("_lag_us") > F.lit(threshold_seconds * 1_000_000))
    return e.select("id", "event_ts", "prior_max", (F.col("_lag_us") / F.lit(1_000_000)).cast("long").alias("lag_seconds"))


def bonus_events_for_unknown_orders(outbox: DataFrame, order_docs: DataFrame) -> DataFrame:
    tx = payloads.bonus_transactions(outbox).select("id", "event_ts", "order_id")
    known = order_docs.select(F.col("_id").alias("_known")).distinct()
    j = tx.join(known, tx["order_id"] == known["_known"], "left")
    return j.where(F.col("_known").isNull()).select("id", "event_ts", "order_id")


def _closed_latest(order_docs: DataFrame) -> DataFrame:
    o = star.latest_orders(order_docs.select("_id", "update_ts", "date", "final_status", "user", "cost"))
    return o.where(F.col("final_status") == star.CLOSED)


def orders_missing_bonus_event(outbox: DataFrame, order_docs: DataFrame) -> DataFrame:
    named = payloads.bonus_transactions(outbox).select(F.col("order_id").alias("_id")).where(
        F.col("_id").isNotNull()).distinct()
    o = _closed_latest(order_docs).join(named, "_id", "left_anti")
    return o.select(F.col("_id").alias("order_key"), F.col("date").alias("order_ts"), F.col("user.id").alias("user_id"))


def order_event_amount_reconciliation(outbox: DataFrame, order_docs: DataFrame) -> DataFrame:
    tx = payloads.bonus_transactions(outbox).where(F.col("order_id").isNotNull())
    cost = F.coalesce(F.aggregate("lines", _zero(), lambda acc, l: acc + F.coalesce(l["product_cost"], _zero())), _zero())
    first = tx.groupBy("order_id").agg(F.min_by(cost, F.col("id")).alias("event_cost"))
    o = _closed_latest(order_docs).select(F.col("_id").alias("order_id"), F.col("cost").alias("doc_cost"))
    j = o.join(first, "order_id")
    return j.select(F.col("order_id").alias("order_key"), "doc_cost", F.col("event_cost").cast(SUM).alias("event_cost"),
                    (F.col("event_cost") - F.col("doc_cost")).cast(SUM).alias("difference"))


def bonus_account_links(bonus_users: DataFrame, user_docs: DataFrame) -> DataFrame:
    g = bonus_users.groupBy("order_user_id").agg(F.count(F.lit(1)).alias("accounts"), F.min("id").alias("min_account_id"))
    known = user_docs.select(F.col("_id").alias("_known")).distinct()
    j = g.join(known, g["order_user_id"] == known["_known"], "left")
    return j.select("order_user_id", "accounts", "min_account_id", F.col("_known").isNotNull().alias("known_user"))


# ---------------------------------------------------------------- jobs over a source folder

def basket_size_distribution_job(spark, source_dir):
    return basket_size_distribution(Sources(spark, source_dir).outbox)


def balance_adjustments_by_reason_job(spark, source_dir):
    return balance_adjustments_by_reason(Sources(spark, source_dir).outbox)


def user_bonus_balance_job(spark, source_dir):
    return user_bonus_balance(Sources(spark, source_dir).outbox)


def current_user_ranks_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return current_user_ranks(s.outbox, s.loyalty_ranks)


def rank_distribution_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return rank_distribution(s.outbox, s.loyalty_ranks)


def duplicate_outbox_deliveries_job(spark, source_dir):
    return duplicate_outbox_deliveries(Sources(spark, source_dir).outbox)


def late_outbox_events_job(spark, source_dir):
    return late_outbox_events(Sources(spark, source_dir).outbox)


def bonus_events_for_unknown_orders_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return bonus_events_for_unknown_orders(s.outbox, s.order_docs)


def orders_missing_bonus_event_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return orders_missing_bonus_event(s.outbox, s.order_docs)


def order_event_amount_reconciliation_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return order_event_amount_reconciliation(s.outbox, s.order_docs)


def bonus_account_links_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return bonus_account_links(s.bonus_users, s.user_docs)
