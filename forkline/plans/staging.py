"""Staging loads: copy the source systems into staging tables, each resuming from its cursor.

- Relational snapshots (ranks, bonus users) are upserted on id; ids never disappear.
- Outbox events are appended with their id. Rows above the id cursor are new; rows at or below it
  (late commits) are appended only when their id is not staged yet, so nothing is skipped.
- Document feeds are read after the (update_ts, _id) cursor, oldest first, optionally capped per
  run; each version becomes an envelope (object_id, JSON text, update_ts) and the newest version
  per object wins, so an older version arriving late never replaces a newer one.

Each load writes its table generation first and its cursor second (see `forkline.sources.store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline import schemas
from forkline.functions.documents import to_envelope
from forkline.operators.incremental import changes_after, last_position, number_runs
from forkline.operators.latest import distinct_versions
from forkline.operators.merge import upsert
from forkline.session import new_workspace
from forkline.sources import Sources
from forkline.sources.store import Cursor, Warehouse

LOAD_GEN = T.StructField("load_gen", T.LongType())


def _with_gen(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [LOAD_GEN])


STAGING_TABLES = {
    "stg_ranks": ("snapshot", _with_gen(schemas.LOYALTY_RANKS)),
    "stg_bonus_users": ("snapshot", _with_gen(schemas.BONUS_USERS)),
    "stg_events": ("append", schemas.OUTBOX),
    "stg_deletes": ("append", schemas.DOCUMENT_DELETES),
    "stg_restaurants": ("snapshot", _with_gen(schemas.ENVELOPE)),
    "stg_users": ("snapshot", _with_gen(schemas.ENVELOPE)),
    "stg_orders": ("snapshot", _with_gen(schemas.ENVELOPE)),
}

DOCUMENT_FEEDS = {"restaurants": "restaurant_docs", "users": "user_docs", "orders": "order_docs"}
STAGING_CURSORS = ["outbox", "restaurants", "users", "orders"]


def stage_snapshot(wh: Warehouse, table: str, rows: DataFrame, key: str = "id") -> bool:
    """Upsert a full snapshot on `key`; a snapshot equal to what is staged writes nothing."""
    _, schema = wh.tables[table]
    cols = [c for c in schema.fieldNames() if c != "load_gen"]
    if rows.isEmpty():
        return False
    current = wh.read(table)
    changed = rows.select(*cols).subtract(current.select(*cols))
    if changed.isEmpty():
        return False
    merged = upsert(current, changed.withColumn("load_gen", F.lit(wh.stamp())), [key])
    g = wh.write(table, merged)
    wh.commit("stg", table.removeprefix("stg_"), Cursor(), {table: g})
    return True


def stage_outbox(wh: Warehouse, outbox: DataFrame) -> bool:
    """Append outbox rows not staged yet, keeping their id; log the largest id as the cursor."""
    return _stage_by_id(wh, "outbox", "stg_events", outbox)


def stage_deletes(wh: Warehouse, deletes: DataFrame) -> bool:
    """Append log entries of deleted documents and take those documents out of staging.

    The entries stay, so a version from before its document's delete is not staged again when it arrives late.
    """
    before = wh.gen("stg_deletes")
    if not _stage_by_id(wh, "deletes", "stg_deletes", deletes):
        return False
    new = wh.read_since("stg_deletes", before)
    for collection in ("users", "orders"):
        table = f"stg_{collection}"
        staged = wh.read(table)
        kept = without_deleted(staged, new, collection, "object_id")
        if wh.gen(table) and not staged.join(kept, "object_id", "left_anti").isEmpty():
            wh.commit("stg", f"deleted_{collection}", Cursor(), {table: wh.write(table, kept)})
    return True


def without_deleted(versions: DataFrame, deletes: DataFrame, collection: str, key: str) -> DataFrame:
    """Document versions newer than every delete of their document."""
    last = deletes.where(F.col("collection") == collection).groupBy(F.col("document_id").alias("_deleted")).agg(
        F.max("deleted_ts").alias("_deleted_ts"))
    return versions.join(last, (F.col(key) == F.col("_deleted")) & (F.col("update_ts") <= F.col("_deleted_ts")), "left_anti")


def _stage_by_id(wh: Warehouse, workflow: str, table: str, rows: DataFrame) -> bool:
    cur = wh.cursor("stg", workflow)
    last = cur.last_id if cur and cur.last_id is not None else 0
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if stats["n"] == 0:
        return False
    new = rows.where(F.col("id") > F.lit(last))
    if stats["lo"] <= last:
        staged = wh.read(table).where(F.col("id") >= F.lit(stats["lo"])).select("id")
        late = rows.where(F.col("id") <= F.lit(last)).join(staged, "id", "left_anti")
        new = new.unionByName(late)
        if new.isEmpty():
            return False
    elif stats["hi"] <= last:
        return False
    g = wh.write(table, new)
    wh.commit("stg", workflow, Cursor(last_id=max(last, stats["hi"])), {table: g})
    return True


def stage_documents(wh: Warehouse, collection: str, docs: DataFrame, limit: int | None = None,
                    ordered: bool = True) -> bool:
    """Stage the next documents after the cursor as envelopes; False when nothing was new.

    With `ordered=False` (rows may arrive out of change-time order, as in streams) every row of
    the batch is merged; the newest version still wins, so arrival order does not matter.
    """
    table = f"stg_{collection}"
    cur = wh.cursor("stg", collection)
    batch = changes_after(docs, cur if ordered else None, limit=limit)
    pos = last_position(batch)
    if pos is None:
        return False
    if cur is not None and cur.last_ts is not None:
        pos = max((cur.last_ts, cur.last_key or ""), pos)
    g = _merge_envelopes(wh, collection, to_envelope(batch, collection).withColumn("load_gen", F.lit(wh.stamp())))
    wh.commit("stg", collection, Cursor(last_ts=pos[0], last_key=pos[1]), {table: g})
    return True


def _merge_envelopes(wh: Warehouse, collection: str, env: DataFrame) -> int:
    table = f"stg_{collection}"
    if wh.gen("stg_deletes") and collection != "restaurants":
        env = without_deleted(env, wh.read("stg_deletes"), collection, "object_id")
    return wh.write(table, upsert(wh.read(table), env, ["object_id"], order_by="update_ts"))


def stage_document_runs(wh: Warehouse, collection: str, docs: DataFrame, limit: int) -> int:
    """Stage all documents after the cursor in runs of `limit` versions, oldest first; how many runs loaded rows.

    Table and cursors end as after that many calls of `stage_documents` with this limit, and each run
    has its own entry in the cursor log. But the feed is sorted once and the table written once for all
    runs, so the work grows with the feed and not with feed times runs.
    """
    versions = distinct_versions(changes_after(docs, wh.cursor("stg", collection)), ["_id", "update_ts"])
    env = number_runs(to_envelope(versions, collection), limit, key="object_id")
    # One row per run reaches the driver, as many as the cursor log gains.
    ends = env.groupBy("run").agg(F.max(F.struct("update_ts", "object_id")).alias("end")).orderBy("run").collect()
    if not ends:
        return 0
    g = _merge_envelopes(wh, collection, env.withColumn("load_gen", F.lit(wh.seq) + F.col("run")))
    with wh.grouped_commits():
        for run in ends:
            wh.commit("stg", collection, Cursor(last_ts=run.end.update_ts, last_key=run.end.object_id), {f"stg_{collection}": g})
    return len(ends)


def stage_all(wh: Warehouse, sources) -> None:
    """Every staging load, in the order the star schema needs them."""
    has = getattr(sources, "has", lambda name: True)
    if has("loyalty_ranks"):
        stage_snapshot(wh, "stg_ranks", sources.loyalty_ranks)
    if has("bonus_users"):
        stage_snapshot(wh, "stg_bonus_users", sources.bonus_users)
    if has("outbox"):
        stage_outbox(wh, sources.outbox)
    ordered = getattr(sources, "ordered", True)
    for collection, feed in DOCUMENT_FEEDS.items():
        if has(feed):
            stage_documents(wh, collection, getattr(sources, feed), ordered=ordered)
    if getattr(sources, "document_deletes", None) is not None:
        stage_deletes(wh, sources.document_deletes)


def cursor_table(wh: Warehouse, layer: str = "stg", keys: list[str] | None = None) -> DataFrame:
    """Current cursor per workflow: the values in its most recent log entry."""
    log = wh.log().where(F.col("layer") == layer)
    if keys:
        log = log.where(F.col("workflow_key").isin(*keys))
    latest = log.groupBy("workflow_key").agg(F.max_by(F.struct("last_ts", "last_key", "last_id"), "seq").alias("c"))
    return latest.select("workflow_key", "c.last_ts", "c.last_key", "c.last_id")


def envelopes(wh: Warehouse, collection: str) -> DataFrame:
    return wh.read(f"stg_{collection}").select(*schemas.ENVELOPE.fieldNames())


def oldest_changed_documents(order_docs: DataFrame, cursor: Cursor | None = None, limit: int = 1000) -> DataFrame:
    """The next `limit` distinct order versions after a (time, key) cursor, numbered oldest first.

    The limit is planned as a top-k (TakeOrderedAndProject): each task keeps its `limit` oldest rows,
    so numbering runs over at most `limit` rows.
    """
    rows = changes_after(order_docs.select("_id", "update_ts", "final_status"), cursor, limit=limit)
    w = Window.orderBy("update_ts", "_id")
    return rows.withColumn("position", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- jobs over a source folder

def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_workspace(spark, label), STAGING_TABLES)


def stage_loyalty_ranks_job(spark, source_dir):
    wh = _warehouse(spark, "stage-ranks")
    stage_snapshot(wh, "stg_ranks", Sources(spark, source_dir).loyalty_ranks)
    return wh.read("stg_ranks").drop("load_gen")


def stage_bonus_users_job(spark, source_dir):
    wh = _warehouse(spark, "stage-bonus-users")
    stage_snapshot(wh, "stg_bonus_users", Sources(spark, source_dir).bonus_users)
    return wh.read("stg_bonus_users").drop("load_gen")


def stage_outbox_events_job(spark, source_dir):
    wh = _warehouse(spark, "stage-outbox")
    stage_outbox(wh, Sources(spark, source_dir).outbox)
    return wh.read("stg_events")


def _stage_collection_job(spark, source_dir, collection):
    wh = _warehouse(spark, f"stage-{collection}")
    stage_documents(wh, collection, Sources(spark, source_dir).table(DOCUMENT_FEEDS[collection]))
    return envelopes(wh, collection)


def stage_restaurant_documents_job(spark, source_dir):
    return _stage_collection_job(spark, source_dir, "restaurants")


def stage_user_documents_job(spark, source_dir):
    return _stage_collection_job(spark, source_dir, "users")


def stage_order_documents_job(spark, source_dir):
    return _stage_collection_job(spark, source_dir, "orders")


def oldest_changed_documents_job(spark, source_dir):
    return oldest_changed_documents(Sources(spark, source_dir).order_docs)


def cursor_positions_job(spark, source_dir):
    s = Sources(spark, source_dir)
    wh = _warehouse(spark, "cursors")
    stage_outbox(wh, s.outbox)
    for collection, feed in DOCUMENT_FEEDS.items():
        stage_documents(wh, collection, s.table(feed))
    return cursor_table(wh, "stg", STAGING_CURSORS)


def catch_up_document_batches(wh: Warehouse, order_docs: DataFrame, limit: int = 1000) -> DataFrame:
    """Repeat capped order staging runs until one loads nothing; tag rows with the run that wrote them."""
    first_seq = wh.seq
    while stage_document_runs(wh, "orders", order_docs, limit):
        pass
    t = wh.read("stg_orders")
    return t.select("object_id", "update_ts", (F.col("load_gen") - F.lit(first_seq)).cast("int").alias("loaded_in_run"))


def catch_up_document_batches_job(spark, source_dir):
    wh = _warehouse(spark, "catch-up")
    return catch_up_document_batches(wh, Sources(spark, source_dir).order_docs)
