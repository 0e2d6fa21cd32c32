"""Loyalty ranks and bonus debts over time: what was due at an event, at a month end, and by payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions import calendar, payloads
from forkline.operators.asof import asof_join
from forkline.plans import bonus, star
from forkline.sources import Sources

SUM = "decimal(38,5)"


def bonus_grant_vs_rank(outbox: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each payment line's granted bonus next to what the account's rank at event time entitles it to."""
    lines = payloads.bonus_lines(outbox).select("event_id", "line_no", "event_ts", "user_id", "product_cost", "bonus_payment", "bonus_grant")
    events = payloads.rank_events(outbox).where(F.col("rank_id").isNotNull())
    held = asof_join(lines, events, "user_id", "event_ts", ["rank_id"], "id")
    percents = ranks.select(F.col("id").alias("rank_id"), "bonus_percent")
    amount = ((F.col("product_cost") - F.col("bonus_payment")).cast("decimal(20,5)") * F.col("bonus_percent").cast("decimal(12,5)")).cast("decimal(33,10)")
    expected = F.round(amount * F.lit("0.01").cast("decimal(2,2)"), 2).cast("decimal(38,2)")
    return held.join(percents, "rank_id", "left").withColumn("expected_grant", expected).select(
        "event_id", "line_no", "user_id", "rank_id", "bonus_percent", "bonus_grant", "expected_grant",
        (F.col("bonus_grant") - F.col("expected_grant")).cast(SUM).alias("difference"))


def monthly_bonus_liability(outbox: DataFrame) -> DataFrame:
    """Bonuses owed at each month end, with what was granted, spent and adjusted in the month.

    An account adds to a month only what its events change: the growth of its positive and of its negative
    balance, and whether it comes to be owed something. These changes are summed along the calendar, so an
    account without events in a month needs no row there.
    """
    changes = bonus.balance_events(outbox).withColumn("month", calendar.month_start(F.col("event_ts")))
    sums = [F.sum(c).cast(SUM).alias(c) for c in ("granted", "spent", "adjustments")]
    per_account = changes.groupBy("user_id", "month").agg(*sums)
    so_far = Window.partitionBy("user_id").orderBy("month")
    change = F.col("granted") - F.col("spent") + F.col("adjustments")
    zero = F.lit(0).cast(SUM)
    balance = per_account.withColumn("balance", F.sum(change).over(so_far).cast(SUM)).withColumn(
        "before", F.coalesce(F.lag("balance").over(so_far), zero))
    grown = lambda part: (part(F.col("balance"), zero) - part(F.col("before"), zero)).cast(SUM)
    owed = (F.col("balance") > 0).cast("long") - (F.col("before") > 0).cast("long")
    months = balance.withColumn("liability", grown(F.greatest)).withColumn("overdrawn", grown(F.least)).withColumn("accounts_owed", owed)
    months = months.groupBy("month").agg(*sums, *[F.sum(c).alias(c) for c in ("liability", "overdrawn", "accounts_owed")])

    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull())
    calendar_months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # One row per calendar month from here on.
    along = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    full = calendar_months.join(months, "month", "left")
    in_month = [F.coalesce(c, zero).cast(SUM).alias(c) for c in ("granted", "spent", "adjustments")]
    running = lambda c, kind: F.coalesce(F.sum(c).over(along), F.lit(0)).cast(kind).alias(c)
    return full.select("month", *in_month, running("liability", SUM), running("overdrawn", SUM), running("accounts_owed", "long"))


def loyalty_rank_review(bonus_users: DataFrame, ranks: DataFrame, order_docs: DataFrame, outbox: DataFrame) -> DataFrame:
    """The rank each account has earned by its payments, next to the one it holds.

    The rank list is one row with a sorted array; an account's rank is the last entry not above its total.
    """
    latest = star.latest_orders(order_docs.select("_id", "update_ts", "final_status", "user", "payment"))
    paid = latest.where(F.col("final_status") == star.CLOSED).groupBy(F.col("user.id").alias("order_user_id")).agg(
        F.sum("payment").cast(SUM).alias("paid"))
    held = bonus.current_user_ranks(outbox, ranks).select(F.col("user_id").alias("id"), F.col("rank_id").alias("current_rank_id"))
    steps = ranks.where(F.col("min_payment_threshold").isNotNull()).agg(
        F.sort_array(F.collect_list(F.struct("min_payment_threshold", "id"))).alias("steps")).scalar()
    accounts = bonus_users.join(paid, "order_user_id", "left").join(held, "id", "left").withColumn(
        "total_payment", F.coalesce("paid", F.lit(0)).cast(SUM)).withColumn("steps", steps)
    earned = F.try_element_at(F.filter("steps", lambda s: s["min_payment_threshold"] <= F.col("total_payment")), F.lit(-1))
    current = F.get(F.filter("steps", lambda s: s["id"] == F.col("current_rank_id")), F.lit(0))
    both = accounts.withColumn("earned", earned).withColumn("current", current)
    a, b = F.col("earned.min_payment_threshold"), F.col("current.min_payment_threshold")
    change = F.when(a > b, "promote").when(a < b, "demote").when(a == b, "keep")
    return both.select(F.col("id").alias("account_id"), "total_payment", F.col("earned.id").alias("earned_rank_id"), "current_rank_id", change.alias("change"))


# ---------------------------------------------------------------- jobs over a source folder

def bonus_grant_vs_rank_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return bonus_grant_vs_rank(s.outbox, s.loyalty_ranks)


def monthly_bonus_liability_job(spark, source_dir):
    return monthly_bonus_liability(Sources(spark, source_dir).outbox)


def loyalty_rank_review_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return loyalty_rank_review(s.bonus_users, s.loyalty_ranks, s.order_docs, s.outbox)
