"""Queries whose answer is an estimate or a model, checked against brute force or held-out labels."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from forkline.plans import models, orders, settlement
from forkline.sources import Sources


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Sources(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def star_schema(sample):
    return settlement.StarSchema(sample)


def test_distinct_user_estimates_within_five_percent(sample):
    exact = {r.order_date: r.active_users for r in orders.daily_active_users(sample.order_docs).collect()}
    approx = {r.order_date: r.approx_users for r in orders.approx_daily_distinct_users(sample.order_docs).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_price_quantiles_within_rank_bounds(star_schema):
    lines = star_schema.lines.where("price IS NOT NULL").select("restaurant_id", "price").collect()
    by_restaurant = {}
    for r in lines:
        by_restaurant.setdefault(r.restaurant_id, []).append(float(r.price))
    est = {r.restaurant_id: (r.p50, r.p90) for r in settlement.approx_line_price_quantiles(star_schema.lines).collect()}
    assert set(est) == set(by_restaurant)
    for rid, prices in by_restaurant.items():
        prices.sort()
        n = len(prices)
        for q, value in zip((0.5, 0.9), est[rid]):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert value in prices[lo - 1:hi], (rid, q, value)


def test_heavy_hitters_found_with_bounded_error(star_schema):
    lines = star_schema.lines.where("product_id IS NOT NULL")
    exact = {r.product_id: float(r.u) for r in lines.groupBy("product_id").agg(F.sum("count").alias("u")).collect()}
    total = sum(exact.values())
    got = {r.product_id: r.approx_units for r in settlement.approx_top_products(star_schema.lines).collect()}
    assert {p for p, u in exact.items() if u >= 0.01 * total} <= set(got)
    assert not {p for p in got if exact[p] < 0.009 * total}
    assert all(abs(got[p] - exact[p]) <= 0.001 * total for p in got)


def test_cancellation_scores_rank_held_out_orders(sample):
    scored = models.cancellation_risk_model(sample.order_docs)
    labels = models.finished_orders(sample.order_docs)
    assert labels.where(F.col("date") >= F.lit(models.TRAIN_BEFORE)).count() == scored.count()
    j = scored.join(labels.select("order_key", "label"), "order_key")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="label").evaluate(j)
    assert auc >= 0.60
    assert scored.where("p_cancel < 0 OR p_cancel > 1").count() == 0
    again = models.cancellation_risk_model(sample.order_docs)
    diff = scored.join(again.withColumnRenamed("p_cancel", "p_again"), "order_key").where(
        F.abs(F.col("p_cancel") - F.col("p_again")) > 1e-12)
    assert diff.count() == 0


def test_forecast_is_the_weekday_mean_with_old_weeks_weighing_less(star_schema):
    report = star_schema.report
    fc = models.daily_revenue_forecast(report, horizon=14, half_life_weeks=8)
    end = report.agg(F.max("settlement_date")).first()[0]
    restaurants = report.select("restaurant_id").distinct().count()
    assert fc.count() == 14 * restaurants
    assert fc.where(F.col("forecast_date") <= F.lit(end)).count() == 0
    assert fc.where("forecast_total < 0").count() == 0
    rid = report.groupBy("restaurant_id").count().orderBy(F.desc("count"), "restaurant_id").first()[0]
    daily = {r.settlement_date: float(r.t) for r in report.where(F.col("restaurant_id") == rid).groupBy(
        "settlement_date").agg(F.sum("orders_total_sum").alias("t")).collect()}
    import datetime as dt
    for r in fc.where(F.col("restaurant_id") == rid).collect():
        ages = range((end - min(daily)).days + 1)
        weights = {end - dt.timedelta(days=k): 0.5 ** (k / 56) for k in ages}
        weights = {d: w for d, w in weights.items() if d.weekday() == r.forecast_date.weekday()}
        want = sum(w * daily.get(d, 0.0) for d, w in weights.items()) / sum(weights.values())
        assert abs(float(r.forecast_total) - want) <= 0.005 + 1e-9
