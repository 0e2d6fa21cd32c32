"""Streams over a landing folder that receives the feed in several files, with stops and restarts.

The landing files are cut from the sample tables inside the test.
"""

import tempfile

from pyspark.sql import functions as F

from forkline import schemas
from forkline.plans import star
from forkline.plans import refresh as rf
from forkline.session import new_workspace
from forkline.sources import Sources
from forkline.sources.store import Warehouse
from forkline.streaming import jobs as streams


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _land(df, folder, column, cuts):
    """Write the feed as one file per range of `column`, in order of the ranges."""
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        part = df.where((F.col(column) >= lo) & (F.col(column) < hi))
        part.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _source(spark, folder, name):
    return spark.readStream.schema(schemas.SOURCES[name]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_outbox_stream_survives_a_restart_without_duplicates(spark, data_root):
    outbox = Sources(spark, f"{data_root}/sf0.001").outbox
    landing = tempfile.mkdtemp(prefix="landing-")
    # Late commits: a later file holds smaller ids than an earlier one.
    _land(outbox, landing, "event_ts", ["1900-01-01", "2022-06-01", "2022-09-01", "2100-01-01"])
    root = new_workspace(spark, "stream-outbox-test")
    q = streams.start_outbox_events(_source(spark, landing, "outbox"), f"{root}/stg", f"{root}/_cp")
    q.processAllAvailable()
    q.stop()
    q = streams.start_outbox_events(_source(spark, landing, "outbox"), f"{root}/stg", f"{root}/_cp",
                                    available_now=True)
    q.awaitTermination()
    staged = spark.read.schema(schemas.OUTBOX).parquet(f"{root}/stg")
    assert rows(staged) == rows(outbox)


def test_status_counts_ignore_older_changes_arriving_late(spark, data_root):
    docs = Sources(spark, f"{data_root}/sf0.001").order_docs
    landing = tempfile.mkdtemp(prefix="landing-")
    # Newer changes land first, older ones after them.
    _land(docs, landing, "update_ts", ["2022-09-01", "2100-01-01"])
    docs.where(F.col("update_ts") < "2022-09-01").coalesce(1).write.parquet(f"{landing}/part-900")
    root = new_workspace(spark, "stream-status-test")
    wh = Warehouse(spark, root, streams.STATUS_TABLES)
    q = streams.start_order_status_counts(wh, _source(spark, landing, "order_docs"), f"{root}/_cp", available_now=True)
    q.awaitTermination()
    latest = star.latest_orders(docs)
    want = latest.groupBy(F.to_date("date").alias("order_date"), F.col("final_status").alias("status")).agg(
        F.count(F.lit(1)).alias("orders"))
    assert rows(wh.read("order_status_counts")) == rows(want)


def test_settlement_stream_in_any_arrival_order(spark, data_root):
    s = Sources(spark, f"{data_root}/sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-")
    for name in ("outbox", "order_docs", "restaurant_docs", "user_docs"):
        s.table(name).coalesce(1).write.parquet(f"{landing}/{name}")
    root = new_workspace(spark, "stream-settlement-test")
    wh = rf.open_warehouse(spark, root)
    for feed in ("restaurant_docs", "outbox", "order_docs", "user_docs"):
        src = spark.readStream.schema(schemas.SOURCES[feed]).parquet(f"{landing}/{feed}")
        q = streams.start_settlement(wh, feed, src, f"{root}/_cp/{feed}", available_now=True)
        q.awaitTermination()
    assert rows(rf.report(wh)) == rows(star.settlement_report(s.outbox, s.order_docs, s.restaurant_docs))
