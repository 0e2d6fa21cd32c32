"""Reports derived from the settlement lines: rollups, rankings, product and category sales.

All of them start from one star schema (`StarSchema`) built from the sources, so they share the
same definitions of facts, orders and versions as the settlement report itself. Rankings use
rank() with a filter on the rank, which Spark plans as a per-task group limit before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline import schemas
from forkline.functions import calendar, money
from forkline.operators.merge import upsert_columns
from forkline.plans import star
from forkline.sources import Sources


@dataclass
class StarSchema:
    """Dimensions and facts derived from one set of sources."""

    sources: Sources

    @cached_property
    def versions(self) -> DataFrame:
        return star.restaurant_versions(self.sources.restaurant_docs)

    @cached_property
    def restaurants(self) -> DataFrame:
        return star.dim_restaurants_of(self.versions)

    @cached_property
    def products(self) -> DataFrame:
        return star.products_of_versions(self.versions, with_category=True)

    @cached_property
    def facts(self) -> DataFrame:
        return star.resolve_products(star.fact_lines(self.sources.outbox), self.products)

    @cached_property
    def orders(self) -> DataFrame:
        base = star.latest_order_heads(self.sources.order_docs)
        return star.resolve_orders(base, self.restaurants)

    @cached_property
    def lines(self) -> DataFrame:
        """Settlement lines with their product version resolved."""
        return star.settlement_lines(self.facts, self.orders)

    @cached_property
    def plain_lines(self) -> DataFrame:
        """Settlement lines without the product-version lookup, for reports that do not need it."""
        return star.settlement_lines(star.fact_lines(self.sources.outbox), self.orders)

    @cached_property
    def report(self) -> DataFrame:
        return star.name_report(star.aggregate_settlement(self.plain_lines), self.restaurants)


def _star(spark, source_dir) -> StarSchema:
    return StarSchema(Sources(spark, source_dir))


MEASURES = schemas.REPORT_MEASURES


def monthly_settlement(report: DataFrame) -> DataFrame:
    r = report.withColumn("month", calendar.month_start(F.col("settlement_date")))
    return r.groupBy("restaurant_id", "month").agg(
        F.max_by("restaurant_name", "restaurant_active_from").alias("restaurant_name"),
        *[F.sum(m).cast("decimal(38,5)").alias(m) for m in MEASURES])


def restaurant_ranking_by_reward(report: DataFrame, top: int = 10) -> DataFrame:
    m = monthly_settlement(report).where(F.col("restaurant_reward_sum").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("restaurant_reward_sum").desc())
    return (m.select("month", "restaurant_id", "restaurant_reward_sum", F.rank().over(w).alias("rank"))
            .where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("int")))


def bonus_share_by_day(report: DataFrame) -> DataFrame:
    d = report.groupBy("settlement_date").agg(
        F.sum("orders_total_sum").cast("decimal(38,5)").alias("total"),
        F.sum("orders_bonus_payment_sum").cast("decimal(38,5)").alias("bonus_paid"))
    share = F.when(F.col("total").isNull() | (F.col("total") == 0), F.lit(None)).otherwise(
        F.col("bonus_paid").cast("double") / F.col("total").cast("double"))
    return d.withColumn("share", share.cast("double"))


def daily_order_counts(orders: DataFrame, facts: DataFrame) -> DataFrame:
    closed = orders.where(F.col("order_status") == star.CLOSED).select(
        "order_key", "restaurant_id", F.to_date("order_ts").alias("order_date"))
    with_lines = facts.select("order_key").where(F.col("order_key").isNotNull()).distinct().withColumn("_has", F.lit(1))
    c = closed.join(with_lines, "order_key", "left")
    # order_key is unique in the order dimension, so plain counts are distinct counts.
    return c.groupBy("restaurant_id", "order_date").agg(
        F.count(F.lit(1)).alias("closed_orders"), F.count(F.col("_has")).alias("orders_with_lines"))


def top_products_per_restaurant(lines: DataFrame, top: int = 5) -> DataFrame:
    p = lines.where(F.col("product_id").isNotNull()).groupBy("restaurant_id", "product_id").agg(
        money.exact_sum(F.col("total_sum")).alias("revenue"), money.exact_sum(F.col("count")).alias("units"))
    w = Window.partitionBy("restaurant_id").orderBy(F.col("revenue").desc_nulls_last())
    return (p.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
            .withColumn("rank", F.col("rank").cast("int")))


def sales_by_menu_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    cat = products.select("product_id", F.col("active_from").alias("product_active_from"), "category")
    l = lines.join(cat, ["product_id", "product_active_from"], "left")
    return l.groupBy(calendar.month_start(F.col("order_ts")).alias("month"), "category").agg(
        money.exact_sum(F.col("total_sum")).alias("revenue"), money.exact_sum(F.col("count")).alias("units"))


def approx_line_price_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-restaurant p50 and p90 of paid prices from mergeable quantile sketches (rank error 1/accuracy)."""
    l = lines.where(F.col("price").isNotNull())
    q = l.groupBy("restaurant_id").agg(
        F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], accuracy).alias("q"))
    return q.select("restaurant_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_products(lines: DataFrame, support: float = 0.01) -> DataFrame:
    """Products selling at least `support` of all units.

    Per-product sums are pre-aggregated in every task before the shuffle, so the work is one pass
    and the number of distinct products bounds the shuffle; the reported units are exact.
    """
    l = lines.where(F.col("product_id").isNotNull())
    per = l.groupBy("product_id").agg(F.sum("count").alias("units"))
    total = l.agg(F.sum("count")).scalar()
    out = per.where(F.col("units") >= total * F.lit(support))
    return out.select("product_id", F.col("units").cast("double").alias("approx_units"),
                      (F.col("units").cast("double") / total.cast("double")).alias("share"))


def menu_price_mismatches(facts: DataFrame, products: DataFrame) -> DataFrame:
    p = products.select("product_id", F.col("active_from").alias("product_active_from"),
                        F.col("product_price").alias("menu_price"))
    f = facts.where(F.col("product_active_from").isNotNull()).join(p, ["product_id", "product_active_from"])
    return f.where(F.col("price").isNotNull() & F.col("menu_price").isNotNull() & (F.col("price") != F.col("menu_price"))
                   ).select("event_id", "line_no", "product_id", F.col("price").alias("paid_price"), "menu_price")


def unresolved_fact_lines(facts: DataFrame, order_docs: DataFrame) -> DataFrame:
    known = order_docs.select(F.col("_id").alias("_known")).distinct()
    f = facts.join(known, facts["order_key"] == known["_known"], "left")
    f = f.withColumn("missing_order", F.col("_known").isNull()).withColumn(
        "missing_product", F.col("product_active_from").isNull())
    return f.where(F.col("missing_order") | F.col("missing_product")).select(
        "event_id", "line_no", "order_key", "product_id", "missing_order", "missing_product")


# ---------------------------------------------------------------- jobs over a source folder

def monthly_settlement_job(spark, source_dir):
    return monthly_settlement(_star(spark, source_dir).report)


def restaurant_ranking_by_reward_job(spark, source_dir):
    return restaurant_ranking_by_reward(_star(spark, source_dir).report)


def bonus_share_by_day_job(spark, source_dir):
    return bonus_share_by_day(_star(spark, source_dir).report)


def daily_order_counts_job(spark, source_dir):
    s = _star(spark, source_dir)
    return daily_order_counts(s.orders, star.fact_lines(s.sources.outbox))


def top_products_per_restaurant_job(spark, source_dir):
    return top_products_per_restaurant(_star(spark, source_dir).plain_lines)


def sales_by_menu_category_job(spark, source_dir):
    s = _star(spark, source_dir)
    return sales_by_menu_category(s.lines, s.products)


def approx_line_price_quantiles_job(spark, source_dir):
    return approx_line_price_quantiles(_star(spark, source_dir).plain_lines)


def approx_top_products_job(spark, source_dir):
    return approx_top_products(_star(spark, source_dir).plain_lines)


def menu_price_mismatches_job(spark, source_dir):
    s = _star(spark, source_dir)
    return menu_price_mismatches(s.facts, s.products)


def unresolved_fact_lines_job(spark, source_dir):
    s = _star(spark, source_dir)
    return unresolved_fact_lines(s.facts, s.sources.order_docs)


def merge_settlement(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge a recomputed settlement into a stored report.

    New keys are inserted; known keys take all six measures from the recomputation and keep their
    stored name; keys the recomputation no longer has (a cancelled order or a re-closed version
    can empty a group) are removed. Keys compare null-safely.
    """
    return upsert_columns(existing, fresh.select(*existing.columns), schemas.REPORT_KEYS, MEASURES,
                          delete_missing=True)
