"""Change feed of the settlement report: per month, the rows that appeared, changed or were withdrawn.

The report as of a month's end counts only what had arrived by then. Instead of one report per month, each
order's history is cut into spells in which it counts for the same report row, and its payment lines add to
that row from the month in which both are known and are taken off again when the spell ends. Summing these
signed changes along the months gives every row's value at every month end in one pass, in which a row has
an entry only for the months that touch it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline import schemas
from forkline.functions import calendar
from forkline.operators.latest import latest_per_key
from forkline.operators.versions import open_end, point_in_time_join
from forkline.plans import star
from forkline.session import new_workspace
from forkline.sources import Sources

LINE_SUMS = {"orders_count": "count", "orders_total_sum": "total_sum", "orders_bonus_payment_sum": "bonus_payment",
             "orders_bonus_granted_sum": "bonus_grant", "order_processing_fee": "fee", "restaurant_reward_sum": "reward"}


def order_spells(order_docs: DataFrame, restaurants: DataFrame) -> DataFrame:
    """(order_key, restaurant_id, restaurant_active_from, settlement_date, from_month, to_month) for the months in which an order counts.

    to_month is the first month in which it no longer does, or null. A month knows an order by its latest
    version up to then. It knows the restaurant's versions up to then too, which matters for orders that
    are dated after their own change: these are looked up anew each month until their date.
    """
    heads = order_docs.select("_id", "update_ts", "date", "final_status", F.col("restaurant.id").alias("rid"),
                              calendar.month_start(F.col("update_ts")).alias("month"))
    known = latest_per_key(heads, ["_id", "month"], "update_ts")
    known = known.withColumn("next_month", F.lead("month").over(Window.partitionBy("_id").orderBy("month")))
    known = known.where((F.col("final_status") == star.CLOSED) & (F.col("date") < open_end()))

    dated = calendar.month_start(F.col("date"))
    settled = F.least(dated, F.add_months("next_month", -1))
    ahead = known.where(dated > F.col("month")).withColumn("looked_up", F.explode(F.sequence("month", settled, F.expr("INTERVAL 1 MONTH"))))
    ahead = ahead.withColumn("next_month", F.when(F.col("looked_up") < settled, F.add_months("looked_up", 1)).otherwise(F.col("next_month")))
    spells = known.where(dated <= F.col("month")).withColumn("looked_up", F.col("month")).unionByName(ahead)
    month_end = F.add_months("looked_up", 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")
    spells = spells.withColumn("seen_ts", F.least(F.col("date"), month_end))
    matched = point_in_time_join(spells, restaurants, "rid", "restaurant_id", "seen_ts")
    return matched.select(F.col("_id").alias("order_key"), F.col("_pit_key").alias("restaurant_id"), F.col("_pit_start").alias("restaurant_active_from"),
                          F.to_date("date").alias("settlement_date"), F.col("looked_up").alias("from_month"), F.col("next_month").alias("to_month"))


def settlement_change_feed(outbox: DataFrame, order_docs: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    """One row per month and report row that differs from the month before."""
    restaurants = star.dim_restaurants(restaurant_docs)
    lines = star.with_line_fees(star.fact_lines(outbox)).withColumn("event_month", calendar.month_start(F.col("event_ts")))
    # A sum of nothing but nulls is null, so the values that are not null are counted along.
    values = [F.sum(c).cast("decimal(38,5)").alias(m) for m, c in LINE_SUMS.items()] + [F.count(c).alias(f"n_{m}") for m, c in LINE_SUMS.items()]
    counted = list(LINE_SUMS) + [f"n_{m}" for m in LINE_SUMS] + ["n_lines"]
    per_order = lines.where(F.col("order_key").isNotNull()).groupBy("order_key", "event_month").agg(*values, F.count(F.lit(1)).alias("n_lines"))

    both = per_order.join(order_spells(order_docs, restaurants), "order_key").withColumn("begins", F.greatest("event_month", "from_month"))
    both = both.where(F.col("to_month").isNull() | (F.col("begins") < F.col("to_month")))
    signed = F.explode(F.filter(F.array(F.struct(F.col("begins").alias("month"), F.lit(1).alias("sign")),
                                        F.struct(F.col("to_month").alias("month"), F.lit(-1).alias("sign"))), lambda s: s["month"].isNotNull()))
    keys = schemas.REPORT_KEYS
    moves = both.withColumn("s", signed).groupBy(*keys, F.col("s.month").alias("month")).agg(
        *[F.sum(F.when(F.col("s.sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in counted])

    so_far = Window.partitionBy(*keys).orderBy("month")
    after = moves.select(*keys, "month", *[F.sum(c).over(so_far).alias(c) for c in counted])
    row = F.when(F.col("n_lines") > 0, F.struct(*[F.when(F.col(f"n_{m}") > 0, F.col(m).cast("decimal(38,5)")).alias(m) for m in LINE_SUMS]))
    after = after.select(*keys, "month", row.alias("now")).withColumn("before", F.lag("now").over(so_far))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    changed = after.where(~F.col("now").eqNullSafe(F.col("before"))).withColumn("change", change)
    names = restaurants.select("restaurant_id", F.col("active_from").alias("restaurant_active_from"), "restaurant_name")
    named = changed.join(names, ["restaurant_id", "restaurant_active_from"], "left")
    return named.select("month", "change", "restaurant_id", "restaurant_active_from", F.when(F.col("change") != "delete", F.col("restaurant_name")).alias("restaurant_name"),
                        "settlement_date", *[F.col(f"now.{m}").alias(m) for m in LINE_SUMS])


def publish_changes(feed: DataFrame, path: str) -> DataFrame:
    """Write one folder of changes per month, for consumers to take over in order, and read them back."""
    feed.repartition("month").write.partitionBy("month").parquet(path)
    return feed.sparkSession.read.schema(feed.schema).parquet(path).select(*feed.columns)


def settlement_change_feed_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return publish_changes(settlement_change_feed(s.outbox, s.order_docs, s.restaurant_docs), new_workspace(spark, "settlement-changes"))
