"""Staged envelopes read back to the documents they came from, and JSON document exports."""

import pytest
from pyspark.sql import functions as F

from forkline import schemas
from forkline.functions.documents import from_envelope, to_envelope
from forkline.operators.latest import latest_per_key
from forkline.sources import Sources, read_documents_json

FEEDS = {"restaurants": "restaurant_docs", "users": "user_docs", "orders": "order_docs"}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("collection", sorted(FEEDS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_envelope_round_trip_is_exact(spark, data_root, collection, scale):
    docs = Sources(spark, f"{data_root}/{scale}").table(FEEDS[collection])
    back = from_envelope(to_envelope(docs, collection), collection)
    assert back.schema.simpleString() == docs.schema.simpleString()
    assert rows(back) == rows(docs)


def test_staged_versions_are_the_newest(spark, data_root):
    from forkline.plans import staging
    env = staging.stage_order_documents_job(spark, f"{data_root}/odd")
    docs = Sources(spark, f"{data_root}/odd").order_docs
    assert rows(from_envelope(env, "orders")) == rows(latest_per_key(docs, ["_id"], "update_ts"))


def test_json_document_exports_read_with_declared_schema(spark, data_root, tmp_path):
    docs = Sources(spark, f"{data_root}/sf0.001").user_docs
    path = str(tmp_path / "users-json")
    docs.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(path)
    back = read_documents_json(spark, path, schemas.USER_DOCS)
    assert rows(back) == rows(docs)
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part.json").write_text('{"_id": "x", "update_ts": "2022-01-01 00:00:00"\n')  # truncated on purpose
    with pytest.raises(Exception):
        read_documents_json(spark, str(broken), schemas.USER_DOCS).collect()


def test_surrogate_keys_are_stable_and_separate_nulls(spark):
    from forkline.operators.keys import surrogate_key
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "b")], "x string, y string")
    keys = [r.k for r in df.select(surrogate_key(F.col("x"), F.col("y")).alias("k")).collect()]
    assert len(set(keys)) == 3
    again = [r.k for r in df.select(surrogate_key(F.col("x"), F.col("y")).alias("k")).collect()]
    assert keys == again
