"""Predictive jobs: cancellation risk of finished orders, and a daily revenue forecast.

Both train on Spark: features are built with joins and aggregations (partial sums before every
shuffle), the classifier is MLlib logistic regression, and the forecast is a weekday profile
aggregated per restaurant. Nothing is collected to the driver except model coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions import calendar
from forkline.plans import star
from forkline.plans.settlement import StarSchema
from forkline.session import new_workspace
from forkline.sources import Sources

TRAIN_BEFORE = dt.datetime(2023, 1, 1)
# What is assumed of a restaurant or user without earlier orders, and how many orders it counts for.
PRIOR_RATE, PRIOR_WEIGHT = 0.1, 20.0


def finished_orders(order_docs: DataFrame) -> DataFrame:
    """Latest version of orders that ended CLOSED (label 0) or CANCELLED (label 1)."""
    o = star.latest_orders(order_docs.select("_id", "update_ts", "date", "final_status", "restaurant", "user",
                                             "order_items", "cost", "payment", "bonus_payment"))
    o = o.where(F.col("final_status").isin(star.CLOSED, "CANCELLED"))
    return o.select(F.col("_id").alias("order_key"), "date", F.col("restaurant.id").alias("restaurant_id"),
                    F.col("user.id").alias("user_id"), "order_items", "cost", "payment", "bonus_payment",
                    (F.col("final_status") == "CANCELLED").cast("double").alias("label"))


def _rate_feature(orders: DataFrame, key: str, name: str) -> DataFrame:
    """Smoothed cancellation rate of `key` over the training orders of earlier days.

    Orders are summed per key and day first, so the running totals go over days, not orders.
    """
    train = F.col("date") < calendar.ntz_literal(TRAIN_BEFORE)
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = orders.where(F.col(key).isNotNull()).groupBy(key, "day").agg(
        F.sum(F.when(train, F.col("label")).otherwise(0.0)).alias("c"), F.count(F.when(train, 1)).alias("n"))
    past = days.select(key, "day", F.sum("c").over(before).alias("_c"), F.sum("n").over(before).alias("_n"))
    n = F.coalesce("_n", F.lit(0))
    rate = (F.coalesce("_c", F.lit(0.0)) + F.lit(PRIOR_WEIGHT * PRIOR_RATE)) / (n + F.lit(PRIOR_WEIGHT))
    return orders.join(past, [key, "day"], "left").withColumn(name, rate).withColumn(
        f"{name}_n", F.log1p(n.cast("double"))).drop("_c", "_n")


FEATURES = ["night", "hour_sin", "hour_cos", "weekday", "items", "log_cost", "bonus_share", "restaurant_rate",
            "restaurant_rate_n", "user_rate", "user_rate_n"]


def cancellation_features(order_docs: DataFrame) -> DataFrame:
    """Inputs of the model; only order contents and what earlier orders tell about restaurant and user."""
    o = finished_orders(order_docs).withColumn("day", F.to_date("date"))
    o = _rate_feature(o, "restaurant_id", "restaurant_rate")
    o = _rate_feature(o, "user_id", "user_rate")
    hour = F.hour("date").cast("double") + F.minute("date").cast("double") / 60.0
    items = F.when(F.col("order_items").isNull(), 0).otherwise(F.size("order_items")).cast("double")
    return o.select(
        "order_key", "date", "label",
        (F.hour("date") < 6).cast("double").alias("night"),
        F.sin(hour * F.lit(6.283185307179586 / 24)).alias("hour_sin"),
        F.cos(hour * F.lit(6.283185307179586 / 24)).alias("hour_cos"),
        F.dayofweek("date").cast("double").alias("weekday"), items.alias("items"),
        F.log1p(F.coalesce(F.col("cost").cast("double"), F.lit(0.0))).alias("log_cost"),
        F.coalesce(F.col("bonus_payment").cast("double") / F.col("cost").cast("double"), F.lit(0.0)).alias("bonus_share"),
        "restaurant_rate", "restaurant_rate_n", "user_rate", "user_rate_n")


def fit_cancellation_model(train: DataFrame) -> PipelineModel:
    """Logistic regression on standardised features, fitted until its tolerance is met."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=1000),
    ]).fit(train)


def cancellation_risk_model(order_docs: DataFrame) -> DataFrame:
    """Fit on orders dated before 2023-01-01 and score the finished orders dated after.

    The features are written once, since scaling and every step of the fit read them.
    """
    spark = order_docs.sparkSession
    path = new_workspace(spark, "cancellation-features")
    cancellation_features(order_docs).fillna(0.0, subset=FEATURES).write.parquet(path)
    data = spark.read.parquet(path)
    model = fit_cancellation_model(data.where(F.col("date") < calendar.ntz_literal(TRAIN_BEFORE)))
    scored = model.transform(data.where(F.col("date") >= calendar.ntz_literal(TRAIN_BEFORE)))
    return scored.select("order_key", vector_to_array("probability")[1].alias("p_cancel"))


def daily_revenue_forecast(report: DataFrame, horizon: int = 14, half_life_weeks: int = 8) -> DataFrame:
    """Each restaurant's settlement total for the `horizon` days after the data ends.

    The forecast for a day is the weighted mean total of the same weekday over all weeks since the
    restaurant's first settlement, days without settlement counting as zero. A week's weight halves
    every `half_life_weeks` weeks.
    """
    daily = report.groupBy("restaurant_id", "settlement_date").agg(F.sum("orders_total_sum").alias("total"))
    end = daily.agg(F.max("settlement_date")).scalar()
    restaurants = daily.groupBy("restaurant_id").agg(F.min("settlement_date").alias("first"))
    days = restaurants.select("restaurant_id", F.explode(F.sequence("first", end)).alias("settlement_date"))
    history = days.join(daily, ["restaurant_id", "settlement_date"], "left").fillna(0, subset=["total"])
    weight = F.pow(F.lit(0.5), F.date_diff(end, F.col("settlement_date")) / F.lit(7.0 * half_life_weeks))
    profile = history.groupBy("restaurant_id", F.dayofweek("settlement_date").alias("dow")).agg(
        (F.sum(F.col("total").cast("double") * weight) / F.sum(weight)).alias("mean"))
    future = restaurants.select("restaurant_id", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias(
        "forecast_date")).withColumn("dow", F.dayofweek("forecast_date"))
    f = future.join(profile, ["restaurant_id", "dow"], "left")
    return f.select("restaurant_id", "forecast_date",
                    F.round(F.coalesce(F.col("mean"), F.lit(0)), 2).cast("decimal(38,2)").alias("forecast_total"))


# ---------------------------------------------------------------- jobs over a source folder

def cancellation_risk_model_job(spark, source_dir):
    return cancellation_risk_model(Sources(spark, source_dir).order_docs)


def daily_revenue_forecast_job(spark, source_dir):
    return daily_revenue_forecast(StarSchema(Sources(spark, source_dir)).report)
