"""Histories of restaurants, menus and user profiles, from the versioned dimensions.

Comparisons between consecutive versions use lag/lead over windows partitioned by the entity, so
the work splits by restaurant, product or user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.operators.latest import distinct_versions
from forkline.plans import star
from forkline.sources import Sources


def menu_price_history(products: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("active_from")
    p = products.select("product_id", "restaurant_id", "active_from", "product_price").withColumn(
        "old_price", F.lag("product_price").over(w)).withColumn("n", F.row_number().over(w))
    changed = (F.col("n") > 1) & ~F.col("old_price").eqNullSafe(F.col("product_price"))
    return p.where(changed).select("product_id", "restaurant_id", "active_from", "old_price",
                                   F.col("product_price").alias("new_price"))


def restaurant_menu_changes(versions: DataFrame) -> DataFrame:
    """Added, removed and repriced items of each version against the previous one of its restaurant."""
    w = Window.partitionBy("restaurant_id").orderBy("active_from")
    v = versions.select("restaurant_id", "active_from").withColumn("prev_from", F.lag("active_from").over(w))
    later = v.where(F.col("prev_from").isNotNull())
    items = star.products_of_versions(versions).select("restaurant_id", "active_from", "product_id", "product_price")
    new = items.join(later.select("restaurant_id", "active_from"), ["restaurant_id", "active_from"]).select(
        "restaurant_id", "active_from", "product_id", F.col("product_price").alias("new_price"), F.lit(True).alias("in_new"))
    old = items.withColumnRenamed("active_from", "prev_from").join(later, ["restaurant_id", "prev_from"]).select(
        "restaurant_id", "active_from", "product_id", F.col("product_price").alias("old_price"), F.lit(True).alias("in_old"))
    both = new.join(old, ["restaurant_id", "active_from", "product_id"], "full_outer")
    counts = both.groupBy("restaurant_id", "active_from").agg(
        F.count(F.when(F.col("in_new").isNotNull() & F.col("in_old").isNull(), 1)).alias("items_added"),
        F.count(F.when(F.col("in_old").isNotNull() & F.col("in_new").isNull(), 1)).alias("items_removed"),
        F.count(F.when(F.col("in_new").isNotNull() & F.col("in_old").isNotNull()
                       & ~F.col("new_price").eqNullSafe(F.col("old_price")), 1)).alias("items_repriced"))
    out = later.select("restaurant_id", "active_from").join(counts, ["restaurant_id", "active_from"], "left")
    return out.select("restaurant_id", "active_from",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("items_added", "items_removed", "items_repriced")])


def restaurant_name_history(restaurants: DataFrame) -> DataFrame:
    return restaurants.groupBy("restaurant_id", "restaurant_name").agg(
        F.min("active_from").alias("first_from"), F.max("active_to").alias("last_to"),
        F.count(F.lit(1)).alias("versions"))


def user_profile_history(user_docs: DataFrame) -> DataFrame:
    v = distinct_versions(user_docs, ["_id", "update_ts"])
    w = Window.partitionBy("_id").orderBy("update_ts")
    return v.select(F.col("_id").alias("user_id"), "name", "login", F.col("update_ts").alias("valid_from"),
                    F.lead("update_ts").over(w).alias("valid_to"))


# ---------------------------------------------------------------- jobs over a source folder

def menu_price_history_job(spark, source_dir):
    return menu_price_history(star.dim_products(Sources(spark, source_dir).restaurant_docs))


def restaurant_menu_changes_job(spark, source_dir):
    return restaurant_menu_changes(star.restaurant_versions(Sources(spark, source_dir).restaurant_docs))


def restaurant_name_history_job(spark, source_dir):
    return restaurant_name_history(star.dim_restaurants(Sources(spark, source_dir).restaurant_docs))


def user_profile_history_job(spark, source_dir):
    return user_profile_history(Sources(spark, source_dir).user_docs)
