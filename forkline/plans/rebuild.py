"""Rebuild the star schema from staging: users, orders, facts and the report from staged JSON and events.

Staging holds each document's latest version only, so restaurant and product versions are kept as they
were loaded. Everything else can be built anew when the sources have moved on. Of each staged document,
only the fields that the target needs are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions.documents import read_staged
from forkline.plans import refresh as rf
from forkline.plans import star
from forkline.plans.staging import stage_all
from forkline.operators.keys import surrogate_key
from forkline.session import new_workspace
from forkline.sources import Sources
from forkline.sources.store import Cursor, Warehouse


def rebuild_from_staging(wh: Warehouse) -> None:
    """Write dim_users, order_state, dim_orders, unmatched_orders, fact_product_sales and settlement_report anew, visible all at once.

    Each workflow's cursor is set to what staging holds, so later refreshes go on from the rebuilt tables.
    """
    stamp = wh.stamp()
    gen = lambda rows: rows.withColumn("load_gen", F.lit(stamp))
    tables = {}

    def write(name: str, rows: DataFrame) -> DataFrame:
        tables[name] = wh.write(name, rows)
        return wh.read_generation(name, tables[name])

    restaurants, products = wh.read("dim_restaurants"), wh.read("dim_products")
    users = read_staged(wh.read("stg_users"), "users", ["name", "login"])
    users = write("dim_users", gen(users.select(surrogate_key(F.col("_id")).alias("id"), F.col("_id").alias("user_id"), F.col("name").alias("user_name"),
                                                F.col("login").alias("user_login"), "update_ts")))
    orders = read_staged(wh.read("stg_orders"), "orders", ["date", "restaurant", "user", "final_status"])
    state = write("order_state", gen(star.order_base(orders)))
    resolved = write("dim_orders", gen(star.resolve_orders(state, restaurants, users.select(F.col("user_id").alias("_id")))))
    write("unmatched_orders", gen(star.unmatched_of(state, restaurants)))
    facts = write("fact_product_sales", gen(star.resolve_products(star.fact_lines(wh.read("stg_events")), products)))
    write("settlement_report", star.settlement_of(facts, resolved, restaurants))

    def commit(layer: str, workflow: str, names: list[str], source: str | None = None, **deps: int) -> None:
        at = (source and wh.cursor("stg", source)) or Cursor()
        wh.commit(layer, workflow, Cursor(at.last_ts, at.last_key, at.last_id, {**rf.deps_now(wh), **deps}), {name: tables[name] for name in names})

    with wh.grouped_commits():
        commit("dds", "users", ["dim_users"], "users")
        commit("dds", "orders", ["order_state", "dim_orders", "unmatched_orders"], "orders")
        commit("dds", "fct_product_sales", ["fact_product_sales"], "outbox", stg_events=wh.gen("stg_events"))
        commit("cdm", "settlement_report", ["settlement_report"], touched_dates=wh.gen("touched_dates"))


def stage_for_rebuild(wh: Warehouse, batch: rf.Batch) -> None:
    """All that a rebuild needs: staging, and the versions of restaurants and products."""
    with wh.grouped_commits():
        stage_all(wh, batch)
        rf.load_restaurants(wh, batch)
        rf.load_products(wh, batch)


def rebuild_from_staging_job(spark, source_dir):
    wh = rf.open_warehouse(spark, new_workspace(spark, "rebuild"))
    stage_for_rebuild(wh, rf.Batch.of(Sources(spark, source_dir)))
    rebuild_from_staging(wh)
    return rf.report(wh)
