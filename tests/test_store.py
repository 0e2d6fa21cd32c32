"""The warehouse folder: uncommitted generations stay invisible and are never overwritten."""

import os

from pyspark.sql import types as T

from forkline.session import new_workspace
from forkline.sources.store import Cursor, Warehouse

TABLES = {"t": ("snapshot", T.StructType([T.StructField("k", T.LongType())])),
          "a": ("append", T.StructType([T.StructField("k", T.LongType())]))}


def test_stopped_generation_is_invisible_and_kept(spark):
    root = new_workspace(spark, "store")
    wh = Warehouse(spark, root, TABLES)
    g1 = wh.write("t", spark.createDataFrame([(1,)], "k long"))
    wh.commit("x", "w", Cursor(last_id=1), {"t": g1})
    orphan = wh.write("t", spark.createDataFrame([(2,)], "k long"))  # a stop before the commit
    again = Warehouse(spark, root, TABLES)
    assert [r.k for r in again.read("t").collect()] == [1]
    g3 = again.write("t", spark.createDataFrame([(3,)], "k long"))
    assert g3 == orphan + 1 and os.path.isdir(again.path("t", orphan))
    again.commit("x", "w", Cursor(last_id=3), {"t": g3})
    assert [r.k for r in Warehouse(spark, root, TABLES).read("t").collect()] == [3]
    assert Warehouse(spark, root, TABLES).cursor("x", "w").last_id == 3


def test_append_table_reads_only_committed_generations(spark):
    root = new_workspace(spark, "store-append")
    wh = Warehouse(spark, root, TABLES)
    wh.commit("x", "a", Cursor(), {"a": wh.write("a", spark.createDataFrame([(1,)], "k long"))})
    wh.write("a", spark.createDataFrame([(2,)], "k long"))  # never committed
    wh2 = Warehouse(spark, root, TABLES)
    wh2.commit("x", "a", Cursor(), {"a": wh2.write("a", spark.createDataFrame([(3,)], "k long"))})
    assert sorted(r.k for r in Warehouse(spark, root, TABLES).read("a").collect()) == [1, 3]
    assert [r.k for r in wh2.read_since("a", 1).collect()] == [3]
