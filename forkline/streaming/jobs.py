"""Streaming versions of the loads.

Sources are file streams over exported Parquet (one folder per feed, or one named file inside a
source folder). Progress lives in each query's checkpoint; state lives in the warehouse tables,
written by idempotent merges from `foreachBatch`, so a micro-batch delivered twice after a restart
changes nothing. No watermark is set: late rows must still correct the tables, and nothing is
dropped for lateness.

Each `start_*` function returns a running query (processing-time trigger by default); the `*_job`
functions run the same query with an available-now trigger over a source folder and return the
resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forkline import schemas
from forkline.operators.latest import latest_per_key
from forkline.plans import refresh as rf
from forkline.plans import staging
from forkline.session import new_workspace
from forkline.sources.store import Cursor, Warehouse


def stream_source(spark: SparkSession, location: str, name: str, max_files: int | None = None,
                  single_file: bool = True) -> DataFrame:
    """A file stream of one feed: `<location>/<name>.parquet` in a source folder, or a whole folder."""
    reader = spark.readStream.schema(schemas.SOURCES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if single_file:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    return reader.parquet(location)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# ---------------------------------------------------------------- outbox to staging

def start_outbox_events(outbox: DataFrame, sink_path: str, checkpoint: str, available_now: bool = False,
                        interval: str = "1 minute") -> StreamingQuery:
    """Append outbox rows to a Parquet staging table through the exactly-once file sink."""
    writer = (outbox.select(*schemas.OUTBOX.fieldNames()).writeStream.format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now, interval).start()


def stream_outbox_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_workspace(spark, "stream-outbox")
    q = start_outbox_events(stream_source(spark, source_dir, "outbox"), f"{root}/stg_events", f"{root}/_checkpoint",
                            available_now=True)
    q.awaitTermination()
    return spark.read.schema(schemas.OUTBOX).parquet(f"{root}/stg_events")


# ---------------------------------------------------------------- documents to staging

def start_documents(wh: Warehouse, collection: str, docs: DataFrame, checkpoint: str, available_now: bool = False,
                    interval: str = "1 minute") -> StreamingQuery:
    """Keep one collection's staging envelopes at the newest version per document."""

    def merge(batch: DataFrame, epoch: int) -> None:
        with wh.lock:
            staging.stage_documents(wh, collection, batch, ordered=False)

    writer = docs.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def stream_documents(wh: Warehouse) -> DataFrame:
    parts = [staging.envelopes(wh, c).select(F.lit(c).alias("collection"), "object_id", "object_value", "update_ts")
             for c in staging.DOCUMENT_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_workspace(spark, "stream-documents")
    wh = Warehouse(spark, root, staging.STAGING_TABLES)
    queries = [start_documents(wh, c, stream_source(spark, source_dir, feed), f"{root}/_checkpoint/{c}",
                               available_now=True) for c, feed in staging.DOCUMENT_FEEDS.items()]
    for q in queries:
        q.awaitTermination()
    return stream_documents(wh)


# ---------------------------------------------------------------- running order status counts

STATUS_TABLES = {
    "order_status_state": ("snapshot", rf._schema(("order_key", rf.STR), ("update_ts", rf.TS),
                                                  ("order_date", rf.T.DateType()), ("status", rf.STR))),
    "order_status_counts": ("snapshot", rf._schema(("order_date", rf.T.DateType()), ("status", rf.STR),
                                                   ("orders", rf.LONG))),
}


def apply_status_changes(state: DataFrame, counts: DataFrame, changes: DataFrame):
    """Fold a batch of order changes into per-order state and per-(day, status) counts.

    Only orders whose newest version is in the batch move: -1 where they were counted, +1 where
    they now belong. An older change arriving late loses against the stored state and moves nothing.
    """
    latest = latest_per_key(changes.select(F.col("_id").alias("order_key"), "update_ts",
                                           F.to_date("date").alias("order_date"),
                                           F.col("final_status").alias("status")), ["order_key"], "update_ts")
    old = state.alias("o")
    j = latest.alias("n").join(old, "order_key", "left")
    newer = F.col("o.update_ts").isNull() | (F.col("n.update_ts") > F.col("o.update_ts"))
    moved = j.where(newer).select("order_key", F.col("n.update_ts").alias("update_ts"),
                                  F.col("n.order_date").alias("order_date"), F.col("n.status").alias("status"),
                                  F.col("o.order_date").alias("old_date"), F.col("o.status").alias("old_status"),
                                  F.col("o.update_ts").alias("old_ts"))
    moved = moved.persist()
    plus = moved.select("order_date", "status", F.lit(1).alias("d"))
    minus = moved.where(F.col("old_ts").isNotNull()).select(F.col("old_date").alias("order_date"),
                                                             F.col("old_status").alias("status"), F.lit(-1).alias("d"))
    delta = plus.unionByName(minus).groupBy("order_date", "status").agg(F.sum("d").alias("d"))
    c = counts.join(delta, ["order_date", "status"], "full_outer").select(
        "order_date", "status", (F.coalesce("orders", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("long").alias("orders"))
    new_counts = c.where(F.col("orders") != 0)
    new_state = state.join(moved.select("order_key"), "order_key", "left_anti").unionByName(
        moved.select("order_key", "update_ts", "order_date", "status"))
    return new_state, new_counts, moved


def start_order_status_counts(wh: Warehouse, order_docs: DataFrame, checkpoint: str, available_now: bool = False,
                              interval: str = "1 minute") -> StreamingQuery:
    def fold(batch: DataFrame, epoch: int) -> None:
        with wh.lock:
            state, counts, moved = apply_status_changes(wh.read("order_status_state"), wh.read("order_status_counts"),
                                                        batch)
            if moved.isEmpty():
                moved.unpersist()
                return
            tables = {"order_status_state": wh.write("order_status_state", state),
                      "order_status_counts": wh.write("order_status_counts", counts)}
            moved.unpersist()
            wh.commit("stream", "order_status_counts", Cursor(last_id=epoch), tables)

    writer = order_docs.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def stream_order_status_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_workspace(spark, "stream-status")
    wh = Warehouse(spark, root, STATUS_TABLES)
    q = start_order_status_counts(wh, stream_source(spark, source_dir, "order_docs"), f"{root}/_checkpoint",
                                  available_now=True)
    q.awaitTermination()
    return wh.read("order_status_counts")


# ---------------------------------------------------------------- star schema and report

def _empty_batch(spark: SparkSession) -> dict:
    return {name: spark.createDataFrame([], schemas.SOURCES[name]) for name in schemas.SOURCES if name != "document_deletes"}


def start_settlement(wh: Warehouse, feed: str, stream: DataFrame, checkpoint: str, available_now: bool = False,
                     interval: str = "1 minute") -> StreamingQuery:
    """Run the incremental refresh on every micro-batch of one feed."""
    spark = stream.sparkSession

    def load(batch: DataFrame, epoch: int) -> None:
        with wh.lock:
            parts = _empty_batch(spark)
            parts[feed] = batch
            rf.refresh(wh, rf.Batch(**parts, present=frozenset([feed]), ordered=False))

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def stream_settlement_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the four feeds as streams, dimensions first; any other order gives the same report."""
    root = new_workspace(spark, "stream-settlement")
    wh = rf.open_warehouse(spark, root)
    for feed in ("restaurant_docs", "user_docs", "order_docs", "outbox"):
        q = start_settlement(wh, feed, stream_source(spark, source_dir, feed), f"{root}/_checkpoint/{feed}",
                             available_now=True)
        q.awaitTermination()
    return rf.report(wh)
