"""Incremental warehouse refresh: staging, star schema and report, each resuming from its cursor.

A run takes a batch of source rows (whole tables, one day, or one streaming micro-batch) and
recomputes only what the batch touches:

- restaurants: versions of touched restaurants are re-closed (a new version ends its predecessor);
- products: product versions of touched restaurants inherit the new bounds;
- deletes: a deleted order or user leaves its tables until a later change restores it, and a restaurant's
  version ends when the restaurant is deleted;
- orders: the latest version per order is upserted; orders whose row changed, orders of touched
  restaurants, orders of newly known users and previously unmatched orders are resolved again;
- facts: lines of new events are resolved to product versions; lines of products whose versions
  changed are resolved again;
- report: only settlement dates touched by changed orders or new facts are recomputed, then merged
  (measures updated, new groups inserted, emptied groups removed).

Rows carry `load_gen`, the commit sequence that last changed them, and each workflow records in its
cursor the sequence it has seen, so "what changed since" is a pushed-down filter, not a diff.
Every function is idempotent on replay: rerunning after a stop at any point gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline import schemas
from forkline.functions import money
from forkline.operators.incremental import changes_after, last_position
from forkline.operators.keys import surrogate_key, version_key
from forkline.operators.latest import distinct_versions, latest_per_key
from forkline.operators.merge import upsert, upsert_columns
from forkline.operators.versions import close_versions, cut_versions
from forkline.plans import quality, star
from forkline.plans.staging import STAGING_TABLES, stage_all, without_deleted
from forkline.session import new_workspace
from forkline.sources import Sources
from forkline.sources.store import Cursor, Warehouse

TS, STR, LONG = T.TimestampNTZType(), T.StringType(), T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


GEN = ("load_gen", LONG)

WAREHOUSE_TABLES = {
    **STAGING_TABLES,
    "dim_users": ("snapshot", _schema(("id", STR), ("user_id", STR), ("user_name", STR), ("user_login", STR),
                                      ("update_ts", TS), GEN)),
    "dim_restaurants": ("snapshot", _schema(("id", STR), ("restaurant_id", STR), ("restaurant_name", STR),
                                            ("active_from", TS), ("active_to", TS), GEN)),
    "dim_products": ("snapshot", _schema(("id", STR), ("restaurant_id", STR), ("product_id", STR), ("product_name", STR),
                                         ("product_price", schemas.MONEY), ("category", STR), ("active_from", TS),
                                         ("active_to", TS), GEN)),
    "dim_timestamps": ("append", _schema(("ts", TS), ("year", T.IntegerType()), ("month", T.IntegerType()),
                                         ("day", T.IntegerType()), ("time", STR), ("date", T.DateType()))),
    "order_state": ("snapshot", _schema(("order_key", STR), ("order_status", STR), ("order_ts", TS),
                                        ("order_restaurant", STR), ("order_user", STR), ("update_ts", TS), GEN)),
    "dim_orders": ("snapshot", _schema(("order_key", STR), ("order_status", STR), ("order_ts", TS),
                                       ("restaurant_id", STR), ("restaurant_active_from", TS), ("user_id", STR), GEN)),
    "unmatched_orders": ("snapshot", _schema(("order_key", STR), ("order_ts", TS), ("restaurant_id", STR),
                                             ("reason", STR), GEN)),
    "touched_dates": ("append", _schema(("settlement_date", T.DateType()))),
    "fact_product_sales": ("snapshot", _schema(("event_id", LONG), ("line_no", T.IntegerType()), ("order_key", STR),
                                               ("product_id", STR), ("product_active_from", TS),
                                               ("count", schemas.MONEY), ("price", schemas.MONEY),
                                               ("total_sum", schemas.MONEY), ("bonus_payment", schemas.MONEY),
                                               ("bonus_grant", schemas.MONEY), ("event_ts", TS), GEN)),
    "quarantine": ("append", schemas.OUTBOX),
    "settlement_report": ("snapshot", schemas.REPORT),
}


@dataclass
class Batch:
    """New source rows for one run; the whole tables form a batch too."""

    loyalty_ranks: DataFrame
    bonus_users: DataFrame
    outbox: DataFrame
    restaurant_docs: DataFrame
    user_docs: DataFrame
    order_docs: DataFrame
    # Names of the tables known to hold rows; None when unknown. Lets a run skip empty loads
    # without a job to find out.
    present: frozenset | None = None
    # The log of deleted documents; without it nothing is deleted.
    document_deletes: DataFrame | None = None
    # False when rows may arrive out of change-time order (streams): loads then merge every row of
    # the batch instead of selecting rows after their cursor; the merges are order-independent.
    ordered: bool = True

    def cursor(self, wh: Warehouse, layer: str, key: str) -> Cursor | None:
        return wh.cursor(layer, key) if self.ordered else None

    def has(self, name: str) -> bool:
        return self.present is None or name in self.present

    @classmethod
    def of(cls, sources: Sources, with_deletes: bool = False) -> "Batch":
        return cls(sources.loyalty_ranks, sources.bonus_users, sources.outbox, sources.restaurant_docs,
                   sources.user_docs, sources.order_docs,
                   document_deletes=sources.document_deletes if with_deletes else None)

    def where(self, **conds) -> "Batch":
        """A copy with per-table filters applied, e.g. where(outbox=col("event_ts") < t)."""
        out = dict(self.__dict__)
        for name, cond in conds.items():
            out[name] = out[name].where(cond)
        return Batch(**out)

    def known_present(self, names) -> "Batch":
        out = dict(self.__dict__)
        out["present"] = frozenset(names)
        return Batch(**out)


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, WAREHOUSE_TABLES)


def _advance(cur: Cursor | None, pos):
    """The later of the stored position and the batch's last position."""
    if cur is None or cur.last_ts is None:
        return pos
    return max((cur.last_ts, cur.last_key or ""), pos)


def _seen(cur: Cursor | None) -> int:
    return (cur.deps or {}).get("seen", 0) if cur else 0


def _new_deletes(wh: Warehouse, cur: Cursor | None, collection: str) -> DataFrame | None:
    """Ids of the collection's documents with deletes that a workflow has not seen, or None if there are no new deletes."""
    seen = (cur.deps or {}).get("stg_deletes", 0) if cur else 0
    if wh.gen("stg_deletes") <= seen:
        return None
    return wh.read_since("stg_deletes", seen).where(F.col("collection") == collection).select("document_id").distinct()


def deps_now(wh: Warehouse) -> dict:
    """What a workflow has seen when it commits now."""
    return {"seen": wh.seq, "stg_deletes": wh.gen("stg_deletes")}


def _position(pos, cur: Cursor | None) -> tuple:
    """What a workflow logs as its position: the batch's, or the stored one where the batch had no rows for it."""
    if pos is not None:
        return _advance(cur, pos)
    return (cur.last_ts, cur.last_key) if cur else (None, None)


def _keep_gen_if_same(new: DataFrame, old: DataFrame, keys, cols, stamp: int) -> DataFrame:
    """Stamp rows that differ from the stored row; unchanged rows keep their old load_gen."""
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in cols], F.col("load_gen").alias("_o_gen"))
    j = new.join(o, list(keys), "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    gen = F.when(F.col("_o_gen").isNotNull() & same, F.col("_o_gen")).otherwise(F.lit(stamp))
    out = [c for c in new.columns if c != "load_gen"] + ["load_gen"]
    return j.withColumn("load_gen", gen).select(*out)


# ---------------------------------------------------------------- dimensions

def load_users(wh: Warehouse, batch: Batch) -> bool:
    cur = wh.cursor("dds", "users")
    deleted = _new_deletes(wh, cur, "users")
    if not batch.has("user_docs") and deleted is None:
        return False
    rows = changes_after(batch.user_docs, batch.cursor(wh, "dds", "users"))
    pos = last_position(rows) if batch.has("user_docs") else None
    if pos is None and deleted is None:
        return False
    pos = _position(pos, cur)
    latest = latest_per_key(rows.select("_id", "update_ts", "name", "login"), ["_id"], "update_ts")
    new = latest.select(surrogate_key(F.col("_id")).alias("id"), F.col("_id").alias("user_id"),
                        F.col("name").alias("user_name"), F.col("login").alias("user_login"), "update_ts",
                        F.lit(wh.stamp()).alias("load_gen"))
    merged = upsert(wh.read("dim_users"), new, ["user_id"], order_by="update_ts")
    if wh.gen("stg_deletes"):
        merged = without_deleted(merged, wh.read("stg_deletes"), "users", "user_id")
    g = wh.write("dim_users", merged)
    wh.commit("dds", "users", Cursor(pos[0], pos[1], deps=deps_now(wh)), {"dim_users": g})
    return True


def load_restaurants(wh: Warehouse, batch: Batch) -> bool:
    """New versions close their predecessors; only touched restaurants are re-windowed."""
    cur = wh.cursor("dds", "restaurants")
    deleted = _new_deletes(wh, cur, "restaurants")
    if not batch.has("restaurant_docs") and deleted is None:
        return False
    rows = changes_after(batch.restaurant_docs, batch.cursor(wh, "dds", "restaurants"))
    pos = last_position(rows) if batch.has("restaurant_docs") else None
    if pos is None and deleted is None:
        return False
    pos = _position(pos, cur)
    new = distinct_versions(rows.select("_id", "update_ts", "name"), ["_id", "update_ts"]).select(
        F.col("_id").alias("restaurant_id"), F.col("name").alias("restaurant_name"), F.col("update_ts").alias("active_from"))
    touched = new.select("restaurant_id")
    if deleted is not None:
        touched = touched.unionByName(deleted.select(F.col("document_id").alias("restaurant_id")))
    touched = touched.distinct()
    current = wh.read("dim_restaurants")
    untouched = current.join(touched, "restaurant_id", "left_anti")
    old = current.join(touched, "restaurant_id", "left_semi").select("restaurant_id", "restaurant_name",
                                                                      "active_from")
    versions = distinct_versions(old.unionByName(new), ["restaurant_id", "active_from"])
    closed = close_versions(versions, "restaurant_id", "active_from")
    if wh.gen("stg_deletes"):
        deletes = wh.read("stg_deletes").where(F.col("collection") == "restaurants")
        closed = cut_versions(closed, deletes, "restaurant_id", "document_id", "deleted_ts")
    closed = (closed.withColumn("id", version_key(F.col("restaurant_id"), F.col("active_from")))
              .withColumn("load_gen", F.lit(wh.stamp())))
    g = wh.write("dim_restaurants", untouched.unionByName(closed.select(*untouched.columns)))
    wh.commit("dds", "restaurants", Cursor(pos[0], pos[1], deps=deps_now(wh)), {"dim_restaurants": g})
    return True


def load_products(wh: Warehouse, batch: Batch) -> bool:
    """Menu items of new versions; product versions of touched restaurants take the new bounds."""
    cur = wh.cursor("dds", "products")
    deleted = _new_deletes(wh, cur, "restaurants")
    if not batch.has("restaurant_docs") and deleted is None:
        return False
    rows = changes_after(batch.restaurant_docs, batch.cursor(wh, "dds", "products"))
    pos = last_position(rows) if batch.has("restaurant_docs") else None
    if pos is None and deleted is None:
        return False
    pos = _position(pos, cur)
    versions = distinct_versions(rows.select("_id", "update_ts", "menu"), ["_id", "update_ts"]).select(
        F.col("_id").alias("restaurant_id"), F.col("update_ts").alias("active_from"),
        F.lit(None).cast(TS).alias("active_to"), "menu")
    new = star.products_of_versions(versions, with_category=True).drop("active_to")
    touched = versions.select("restaurant_id")
    if deleted is not None:
        touched = touched.unionByName(deleted.select(F.col("document_id").alias("restaurant_id")))
    touched = touched.distinct()
    current = wh.read("dim_products")
    untouched = current.join(touched, "restaurant_id", "left_anti")
    old = current.join(touched, "restaurant_id", "left_semi").drop("id", "active_to", "load_gen")
    items = distinct_versions(old.unionByName(new), ["restaurant_id", "product_id", "active_from"])
    bounds = wh.read("dim_restaurants").select("restaurant_id", "active_from", "active_to")
    reclosed = (items.join(bounds, ["restaurant_id", "active_from"])
                .withColumn("id", surrogate_key(F.col("product_id"), version_key(F.col("restaurant_id"),
                                                                                  F.col("active_from"))))
                .withColumn("load_gen", F.lit(wh.stamp())))
    g = wh.write("dim_products", untouched.unionByName(reclosed.select(*untouched.columns)))
    wh.commit("dds", "products", Cursor(pos[0], pos[1], deps=deps_now(wh)), {"dim_products": g})
    return True


def load_timestamps(wh: Warehouse, batch: Batch) -> bool:
    """Append order times not seen before; the cursor follows change time."""
    if not batch.has("order_docs"):
        return False
    cur = wh.cursor("dds", "timestamps")
    rows = changes_after(batch.order_docs, batch.cursor(wh, "dds", "timestamps"))
    pos = last_position(rows)
    if pos is None:
        return False
    pos = _advance(cur, pos)
    times = rows.select(F.col("date").alias("ts")).where(F.col("ts").isNotNull()).distinct()
    new = times.join(wh.read("dim_timestamps").select("ts"), "ts", "left_anti")
    g = wh.write("dim_timestamps", star.time_rows(new))
    wh.commit("dds", "timestamps", Cursor(pos[0], pos[1], deps={"seen": wh.seq}), {"dim_timestamps": g})
    return True


ORDER_COLS = ["order_status", "order_ts", "restaurant_id", "restaurant_active_from", "user_id"]


def load_orders(wh: Warehouse, batch: Batch) -> bool:
    """Upsert latest order versions and resolve every order whose resolution may have changed."""
    cur = wh.cursor("dds", "orders")
    seen = _seen(cur)
    rows = changes_after(batch.order_docs, batch.cursor(wh, "dds", "orders"))
    pos = last_position(rows) if batch.has("order_docs") else None
    dims_changed = wh.changed_since("dim_restaurants", seen) or wh.changed_since("dim_users", seen)
    dims_changed = dims_changed or _new_deletes(wh, cur, "orders") is not None
    if pos is None and (not dims_changed or wh.gen("order_state") == 0):
        return False  # nothing new, or no order loaded yet that a dimension change could move
    if pos is not None:
        pos = _advance(cur, pos)
    stamp = wh.stamp()
    state = wh.read("order_state")
    tables = {}
    deleted = _new_deletes(wh, cur, "orders")
    deleted_keys = []
    if deleted is not None:
        users = _new_deletes(wh, cur, "users").select(F.col("document_id").alias("order_user"))
        deleted_keys = [deleted.select(F.col("document_id").alias("order_key")), state.join(users, "order_user", "left_semi").select("order_key")]
    if pos is not None or deleted is not None:
        latest = star.order_base(star.latest_orders(rows.select("_id", "update_ts", "date", "final_status",
                                                                "restaurant", "user")))
        state = upsert(state, latest.withColumn("load_gen", F.lit(stamp)), ["order_key"], order_by="update_ts")
        if wh.gen("stg_deletes"):
            state = without_deleted(state, wh.read("stg_deletes"), "orders", "order_key")
        tables["order_state"] = wh.write("order_state", state)
        state = wh.read_generation("order_state", tables["order_state"])
    restaurants = wh.read("dim_restaurants")
    users = wh.read("dim_users")
    touched_r = restaurants.where(F.col("load_gen") > seen).select(F.col("restaurant_id").alias("order_restaurant")).distinct()
    new_u = users.where(F.col("load_gen") > seen).select(F.col("user_id").alias("order_user")).distinct()
    old_dim = wh.read("dim_orders")
    old_unmatched = wh.read("unmatched_orders")
    affected_keys = (state.where(F.col("load_gen") == stamp).select("order_key")
                     .unionByName(state.join(touched_r, "order_restaurant", "left_semi").select("order_key"))
                     .unionByName(state.join(new_u, "order_user", "left_semi").select("order_key"))
                     .unionByName(old_unmatched.select("order_key")))
    for keys in deleted_keys:
        affected_keys = affected_keys.unionByName(keys)
    affected_keys = affected_keys.distinct().persist()
    affected = state.join(affected_keys, "order_key", "left_semi").persist()
    resolved = star.resolve_orders(affected, restaurants, users.select(F.col("user_id").alias("_id")))
    resolved = _keep_gen_if_same(resolved.select("order_key", *ORDER_COLS), old_dim, ["order_key"], ORDER_COLS,
                                 stamp).persist()
    dim = old_dim.join(affected_keys, "order_key", "left_anti").unionByName(resolved)
    unmatched = (old_unmatched.join(affected_keys, "order_key", "left_anti")
                 .unionByName(star.unmatched_of(affected, restaurants).withColumn("load_gen", F.lit(stamp))))
    changed_dates = (resolved.where(F.col("load_gen") == stamp).select("order_ts")
                     .unionByName(old_dim.join(affected_keys, "order_key", "left_semi").select("order_ts"))
                     .select(F.to_date("order_ts").alias("settlement_date")).distinct())
    tables["dim_orders"] = wh.write("dim_orders", dim)
    tables["unmatched_orders"] = wh.write("unmatched_orders", unmatched)
    tables["touched_dates"] = wh.write("touched_dates", changed_dates)
    for df in (resolved, affected, affected_keys):
        df.unpersist()
    position = Cursor(pos[0], pos[1]) if pos is not None else (cur or Cursor())
    wh.commit("dds", "orders", Cursor(position.last_ts, position.last_key, deps=deps_now(wh)), tables)
    return True


# ---------------------------------------------------------------- facts and report

def load_facts(wh: Warehouse, batch: Batch | None = None) -> bool:
    """Lines of newly staged events, plus re-resolution of lines whose product versions changed."""
    cur = wh.cursor("dds", "fct_product_sales")
    seen = _seen(cur)
    seen_events = (cur.deps or {}).get("stg_events", 0) if cur else 0
    new_events = wh.gen("stg_events") > seen_events
    if not new_events and not wh.changed_since("dim_products", seen):
        return False
    stamp = wh.stamp()
    events = wh.read_since("stg_events", seen_events).persist()
    products = wh.read("dim_products")
    fresh = star.resolve_products(star.fact_lines(events), products).withColumn("load_gen", F.lit(stamp))
    touched_p = products.where(F.col("load_gen") > seen).select("product_id").distinct()
    current = wh.read("fact_product_sales")
    retouched = current.join(touched_p, "product_id", "left_semi")
    again = star.resolve_products(retouched.drop("product_active_from", "load_gen"), products)
    again = _keep_gen_if_same(again, current, ["event_id", "line_no"], ["product_active_from"], stamp)
    facts = current.join(touched_p, "product_id", "left_anti").unionByName(again).unionByName(fresh)
    tables = {"fact_product_sales": wh.write("fact_product_sales", facts)}
    last_id = cur.last_id if cur else None
    if new_events:
        tables["quarantine"] = wh.write("quarantine", quality.quarantine(events))
        hi = events.agg(F.max("id")).first()[0]
        last_id = max(x for x in (last_id, hi) if x is not None) if (last_id is not None or hi is not None) else None
    events.unpersist()
    deps = {"seen": wh.seq, "stg_events": wh.gen("stg_events")}
    wh.commit("dds", "fct_product_sales", Cursor(last_id=last_id, deps=deps), tables)
    return True


def load_report(wh: Warehouse, rate: Decimal = money.DEFAULT_FEE_RATE) -> bool:
    """Recompute the report for settlement dates that changed and merge it into the stored report."""
    cur = wh.cursor("cdm", "settlement_report")
    seen = _seen(cur)
    seen_dates = (cur.deps or {}).get("touched_dates", 0) if cur else 0
    if not (wh.changed_since("dim_orders", seen) or wh.changed_since("fact_product_sales", seen)):
        return False
    facts = wh.read("fact_product_sales")
    orders = wh.read("dim_orders")
    restaurants = wh.read("dim_restaurants")
    fact_orders = facts.where(F.col("load_gen") > seen).select("order_key").distinct()
    dates = (wh.read_since("touched_dates", seen_dates)
             .unionByName(orders.join(fact_orders, "order_key", "left_semi")
                          .select(F.to_date("order_ts").alias("settlement_date")))).distinct()
    in_dates = orders.withColumn("settlement_date", F.to_date("order_ts")).join(dates, "settlement_date", "left_semi")
    fresh = star.settlement_of(facts, in_dates.drop("settlement_date"), restaurants, rate)
    current = wh.read("settlement_report")
    kept = current.join(dates, "settlement_date", "left_anti")
    merged = upsert_columns(current.join(dates, "settlement_date", "left_semi"), fresh, schemas.REPORT_KEYS,
                            schemas.REPORT_MEASURES, delete_missing=True)
    g = wh.write("settlement_report", kept.unionByName(merged))
    deps = {"seen": wh.seq, "touched_dates": wh.gen("touched_dates")}
    wh.commit("cdm", "settlement_report", Cursor(deps=deps), {"settlement_report": g})
    return True


def refresh(wh: Warehouse, batch: Batch, rate: Decimal = money.DEFAULT_FEE_RATE) -> None:
    """One incremental run through every layer, in dependency order.

    Each workflow writes its tables before its cursor; the cursors of one run are appended to the
    log together at the end, so a stop anywhere leaves the previous state visible and a rerun
    repeats the run exactly.
    """
    with wh.grouped_commits():
        stage_all(wh, batch)
        load_users(wh, batch)
        load_restaurants(wh, batch)
        load_products(wh, batch)
        load_timestamps(wh, batch)
        load_orders(wh, batch)
        load_facts(wh, batch)
        load_report(wh, rate)


def report(wh: Warehouse) -> DataFrame:
    return wh.read("settlement_report")


def table(wh: Warehouse, name: str) -> DataFrame:
    """A stored table in its published shape: without surrogate ids and bookkeeping columns."""
    df = wh.read(name)
    return df.drop(*[c for c in ("id", "load_gen", "update_ts") if c in df.columns and name != "order_state"])


# ---------------------------------------------------------------- jobs over a source folder

def propagate_document_deletes_job(spark, source_dir):
    """The report of a warehouse that also takes in which documents were deleted."""
    wh = open_warehouse(spark, new_workspace(spark, "warehouse-deletes"))
    refresh(wh, Batch.of(Sources(spark, source_dir), with_deletes=True))
    return report(wh)


def warehouse_refresh_job(spark, source_dir):
    wh = open_warehouse(spark, new_workspace(spark, "warehouse"))
    refresh(wh, Batch.of(Sources(spark, source_dir)))
    return report(wh)
