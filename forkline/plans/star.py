"""The star schema and the settlement report, defined as pure DataFrame functions.

Each function states what a table holds in terms of its sources; the incremental loads in
`forkline.plans.refresh` apply the same functions to the rows a batch touches. Joins that grow with
the data (orders, facts) are left to the planner: adaptive execution turns a join into a broadcast
only when the runtime size of a side is measured below the threshold, and splits skewed partitions
(a restaurant or product that takes a large share of orders) otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline import schemas
from forkline.functions import calendar, money, payloads
from forkline.operators.latest import distinct_versions, latest_per_key
from forkline.operators.versions import close_versions, point_in_time_join

CLOSED = "CLOSED"


# ---------------------------------------------------------------- restaurants and products

def restaurant_versions(restaurant_docs: DataFrame) -> DataFrame:
    """Every distinct (_id, update_ts) as a version with its menu and [active_from, active_to)."""
    v = distinct_versions(restaurant_docs, ["_id", "update_ts"]).select(
        F.col("_id").alias("restaurant_id"), F.col("name").alias("restaurant_name"),
        F.col("update_ts").alias("active_from"), "menu")
    return close_versions(v, "restaurant_id", "active_from")


def dim_restaurants_of(versions: DataFrame) -> DataFrame:
    return versions.select("restaurant_id", "restaurant_name", "active_from", "active_to")


def dim_restaurants(restaurant_docs: DataFrame) -> DataFrame:
    """The versioned restaurant dimension."""
    return dim_restaurants_of(restaurant_versions(restaurant_docs))


def products_of_versions(versions: DataFrame, with_category: bool = False) -> DataFrame:
    """One row per distinct menu element id of each version; the first listed element wins.

    A single posexplode yields the element and its position together; a version with a NULL or
    empty menu yields nothing. Products inherit the restaurant version's exact bounds.
    """
    items = (versions.select("restaurant_id", "active_from", "active_to", F.posexplode("menu").alias("pos", "item"))
             .where(F.col("item._id").isNotNull()))
    first = items.groupBy("restaurant_id", "active_from", F.col("item._id").alias("product_id")).agg(
        F.min_by(F.struct(F.col("item.name").alias("name"), F.col("item.price").alias("price"),
                          F.col("item.category").alias("category"), F.col("active_to")), F.col("pos")).alias("f"))
    cols = [F.col("restaurant_id"), F.col("product_id"), F.col("f.name").alias("product_name"),
            F.col("f.price").alias("product_price"), F.col("active_from"), F.col("f.active_to").alias("active_to")]
    if with_category:
        cols.append(F.col("f.category").alias("category"))
    return first.select(*cols)


def dim_products(restaurant_docs: DataFrame) -> DataFrame:
    """The versioned product dimension."""
    return products_of_versions(restaurant_versions(restaurant_docs))


# ---------------------------------------------------------------- users and times

def dim_users(user_docs: DataFrame) -> DataFrame:
    """Current name and login per user, from the version with the greatest update_ts."""
    latest = latest_per_key(user_docs.select("_id", "update_ts", "name", "login"), ["_id"], "update_ts")
    return latest.select(F.col("_id").alias("user_id"), F.col("name").alias("user_name"),
                         F.col("login").alias("user_login"))


def time_rows(times: DataFrame, ts: str = "ts") -> DataFrame:
    """Calendar parts of each timestamp; all parts come from the same value."""
    t = F.col(ts)
    return times.select(
        t.alias("ts"), F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day"),
        calendar.time_of_day(t).alias("time"), F.to_date(t).alias("date"))


def dim_timestamps(order_docs: DataFrame) -> DataFrame:
    """One row per distinct order time (date) with calendar parts."""
    return time_rows(order_docs.select(F.col("date").alias("ts")).where(F.col("ts").isNotNull()).distinct())


# ---------------------------------------------------------------- orders

def latest_orders(order_docs: DataFrame) -> DataFrame:
    """The newest version of every order (all columns given; select the needed ones first)."""
    return latest_per_key(order_docs, ["_id"], "update_ts")


ORDER_HEAD = ["_id", "update_ts", "date", "final_status", "restaurant", "user"]


def latest_order_heads(order_docs: DataFrame) -> DataFrame:
    """Newest version of every order, reading only the fields the order dimension uses.

    The latest row is the maximum of a struct, which hides unused fields from column pruning, so
    the projection comes before the aggregation.
    """
    return order_base(latest_orders(order_docs.select(*ORDER_HEAD)))


def order_base(latest: DataFrame) -> DataFrame:
    return latest.select(
        F.col("_id").alias("order_key"), F.col("final_status").alias("order_status"),
        F.col("date").alias("order_ts"), F.col("restaurant.id").alias("order_restaurant"),
        F.col("user.id").alias("order_user"), F.col("update_ts"))


def resolve_orders(base: DataFrame, restaurants: DataFrame, user_docs: DataFrame | None = None) -> DataFrame:
    """Orders with the restaurant version valid at order time (inner) and, given users, known users.

    Without `user_docs` the user lookup is skipped (user_id is NULL), which the report does not need.
    """
    matched = point_in_time_join(base, restaurants, "order_restaurant", "restaurant_id", "order_ts")
    if user_docs is not None:
        users = user_docs.select(F.col("_id").alias("_known_user")).distinct()
        matched = matched.join(users, matched["order_user"] == users["_known_user"], "left")
        user_id = F.when(F.col("_known_user").isNotNull(), F.col("order_user"))
    else:
        user_id = F.lit(None).cast("string")
    return matched.select(
        "order_key", "order_status", "order_ts",
        F.col("_pit_key").alias("restaurant_id"), F.col("_pit_start").alias("restaurant_active_from"),
        user_id.alias("user_id"), "update_ts")


DIM_ORDER_COLUMNS = ["order_key", "order_status", "order_ts", "restaurant_id", "restaurant_active_from", "user_id"]


def dim_orders(order_docs: DataFrame, restaurant_docs: DataFrame, user_docs: DataFrame) -> DataFrame:
    """Latest status per order with its restaurant version at order time and its user."""
    base = latest_order_heads(order_docs)
    return resolve_orders(base, dim_restaurants(restaurant_docs), user_docs).select(*DIM_ORDER_COLUMNS)


def unmatched_of(base: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders no restaurant version holds at their order time, with the reason."""
    matched = point_in_time_join(base.select("order_key", "order_restaurant", "order_ts"), restaurants,
                                 "order_restaurant", "restaurant_id", "order_ts").select("order_key")
    missing = base.join(matched, "order_key", "left_anti")
    known = restaurants.select(F.col("restaurant_id").alias("_known")).distinct()
    missing = missing.join(known, missing["order_restaurant"] == known["_known"], "left")
    reason = (F.when(F.col("order_restaurant").isNull(), F.lit("no_restaurant"))
              .when(F.col("_known").isNull(), F.lit("unknown_restaurant"))
              .otherwise(F.lit("no_version_at_date")))
    return missing.select("order_key", "order_ts", F.col("order_restaurant").alias("restaurant_id"),
                          reason.alias("reason"))


def unmatched_orders(order_docs: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    return unmatched_of(latest_order_heads(order_docs), dim_restaurants(restaurant_docs))


# ---------------------------------------------------------------- facts

FACT_COLUMNS = ["event_id", "line_no", "order_key", "product_id", "product_active_from", "count", "price",
                "total_sum", "bonus_payment", "bonus_grant", "event_ts"]


def fact_lines(outbox: DataFrame) -> DataFrame:
    """Payment lines in fact shape, before the product version is resolved."""
    return payloads.bonus_lines(outbox).select(
        "event_id", "line_no", F.col("order_id").alias("order_key"), "product_id",
        F.col("quantity").alias("count"), "price", F.col("product_cost").alias("total_sum"),
        "bonus_payment", "bonus_grant", "event_ts")


def resolve_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the active_from of the product version valid at event time; a miss gives NULL."""
    joined = point_in_time_join(lines, products, "product_id", "product_id", "event_ts", how="left")
    return joined.withColumn("product_active_from", F.col("_pit_start")).select(*FACT_COLUMNS)


def fact_product_sales(outbox: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    return resolve_products(fact_lines(outbox), dim_products(restaurant_docs))


def with_line_fees(facts: DataFrame, rate: Decimal = money.DEFAULT_FEE_RATE) -> DataFrame:
    fee = money.processing_fee(F.col("total_sum"), rate)
    return (facts.withColumn("fee", fee)
            .withColumn("reward", money.restaurant_reward(F.col("total_sum"), F.col("fee"), F.col("bonus_payment"))))


def line_fees(facts: DataFrame, rate: Decimal = money.DEFAULT_FEE_RATE) -> DataFrame:
    return with_line_fees(facts, rate).select("event_id", "line_no", "total_sum", "fee", "reward")


# ---------------------------------------------------------------- settlement

def settlement_lines(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Fact lines of orders whose latest status is exactly CLOSED, with their restaurant version and day."""
    closed = orders.where(F.col("order_status") == F.lit(CLOSED)).select(
        "order_key", "restaurant_id", "restaurant_active_from", F.to_date("order_ts").alias("settlement_date"),
        "order_ts")
    return facts.join(closed, "order_key")


def aggregate_settlement(lines: DataFrame, rate: Decimal = money.DEFAULT_FEE_RATE) -> DataFrame:
    """Group settlement lines by restaurant version and day; partial sums run before the shuffle."""
    l = with_line_fees(lines, rate)
    return l.groupBy(*schemas.REPORT_KEYS).agg(
        money.exact_sum(F.col("count")).alias("orders_count"),
        money.exact_sum(F.col("total_sum")).alias("orders_total_sum"),
        money.exact_sum(F.col("bonus_payment")).alias("orders_bonus_payment_sum"),
        money.exact_sum(F.col("bonus_grant")).alias("orders_bonus_granted_sum"),
        money.exact_sum(F.col("fee")).alias("order_processing_fee"),
        money.exact_sum(F.col("reward")).alias("restaurant_reward_sum"))


def name_report(agg: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Attach version names after aggregation, when the report is already small."""
    names = restaurants.select("restaurant_id", F.col("active_from").alias("restaurant_active_from"),
                               "restaurant_name")
    return agg.join(names, ["restaurant_id", "restaurant_active_from"], "left").select(*schemas.REPORT.fieldNames())


def settlement_of(facts: DataFrame, orders: DataFrame, restaurants: DataFrame,
                  rate: Decimal = money.DEFAULT_FEE_RATE) -> DataFrame:
    return name_report(aggregate_settlement(settlement_lines(facts, orders), rate), restaurants)


def settlement_report(outbox: DataFrame, order_docs: DataFrame, restaurant_docs: DataFrame,
                      rate: Decimal = money.DEFAULT_FEE_RATE) -> DataFrame:
    """Daily settlement per restaurant version over the whole feeds.

    The report needs no product version, so its lines skip that lookup.
    """
    restaurants = dim_restaurants(restaurant_docs)
    facts = fact_lines(outbox)
    base = latest_order_heads(order_docs)
    orders = resolve_orders(base, restaurants)
    return settlement_of(facts, orders, restaurants, rate)


# ---------------------------------------------------------------- jobs over a source folder

def _src(spark, source_dir):
    from forkline.sources import Sources
    return Sources(spark, source_dir)


def dim_users_job(spark, source_dir: str) -> DataFrame:
    return dim_users(_src(spark, source_dir).user_docs)


def dim_restaurants_job(spark, source_dir: str) -> DataFrame:
    return dim_restaurants(_src(spark, source_dir).restaurant_docs)


def dim_products_job(spark, source_dir: str) -> DataFrame:
    return dim_products(_src(spark, source_dir).restaurant_docs)


def dim_timestamps_job(spark, source_dir: str) -> DataFrame:
    return dim_timestamps(_src(spark, source_dir).order_docs)


def dim_orders_job(spark, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return dim_orders(s.order_docs, s.restaurant_docs, s.user_docs)


def unmatched_orders_job(spark, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return unmatched_orders(s.order_docs, s.restaurant_docs)


def bonus_payment_lines_job(spark, source_dir: str) -> DataFrame:
    return payloads.bonus_lines(_src(spark, source_dir).outbox)


def fact_product_sales_job(spark, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return fact_product_sales(s.outbox, s.restaurant_docs)


def line_fees_job(spark, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return line_fees(fact_lines(s.outbox))


def settlement_report_job(spark, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return settlement_report(s.outbox, s.order_docs, s.restaurant_docs)
