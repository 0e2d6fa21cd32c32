"""Malformed payloads, session time zones and features over time. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from forkline import schemas
from forkline.functions import documents
from forkline.operators.keys import version_key
from forkline.plans import models, quality, star
from tests.rows import bonus_event, line, oid, order, restaurant, sources, ts

A, U = oid("b2", 1), oid("a1", 1)


def test_only_one_whole_json_object_is_a_payload(spark):
    good = bonus_event(1, "2022-05-02 10:00:00", "x", [line("p", 1, 1, 1, 0, 0)])[3]
    texts = [good, good + " trailing", good + "}", good + '{"x": 1}', good + f",{len(good) + 4}", "[1]", "7", good[:-5], good.replace('{"user_id": 1', '{"user_id": 9, "user_id": 1'), f"  {good}\n"]
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    outbox = sources(spark, outbox=[(i, ts("2022-05-02 10:00:00"), "bonus_transaction", t) for i, t in enumerate(texts)]).outbox
    sound = {0, 8, 9}
    assert {r.event_id: r.user_id for r in star.fact_lines(outbox).join(star.payloads.bonus_transactions(outbox).select(F.col("id").alias("event_id"), "user_id"), "event_id").collect()} == dict.fromkeys(sound, 1)
    assert {r.id for r in quality.quarantine(outbox).collect()} == set(range(len(texts))) - sound
    assert {r.id for r in quality.outbox_problems(outbox).collect() if r.problem == "invalid_json"} == set(range(len(texts))) - sound


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_shift_with_the_session_zone(spark, zone):
    """02:30 on this day does not exist in New York."""
    at = "2022-03-13 02:30:00"
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        s = sources(spark, orders=[order(oid("d4", 1), at, at, A, U, "CLOSED")], restaurants=[restaurant(A, at, "A", [])])
        times = spark.createDataFrame([(ts(at),), (ts("2022-03-13 03:30:00"),)], "t timestamp_ntz")
        assert [r.time for r in star.dim_timestamps(s.order_docs).collect()] == ["02:30:00"]
        assert times.select(version_key(F.lit("k"), F.col("t"))).distinct().count() == 2
        assert '{"$date":"2022-03-13 02:30:00.000000"}' in documents.to_envelope(s.order_docs, "orders").first().object_value
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_later_order_does_not_change_earlier_features(spark):
    def features(last_status):
        rows = [order(oid("d4", i), f"2022-05-{i:02d} 12:00:00", f"2022-05-{i:02d} 11:00:00", A, U, "CANCELLED" if i % 3 == 0 else "CLOSED") for i in range(1, 10)]
        rows.append(order(oid("d4", 10), "2022-05-10 12:00:00", "2022-05-10 11:00:00", A, U, last_status))
        found = models.cancellation_features(spark.createDataFrame(rows, schemas.ORDER_DOCS)).drop("label").collect()
        return sorted(tuple(r) for r in found)

    assert features("CLOSED") == features("CANCELLED")


def test_the_fit_ends_by_its_tolerance(spark, data_root):
    data = models.cancellation_features(spark.read.parquet(f"{data_root}/sf0.001/order_docs.parquet")).fillna(0.0, subset=models.FEATURES)
    fit = models.fit_cancellation_model(data).stages[-1]
    assert fit.summary.totalIterations < fit.getMaxIter()
