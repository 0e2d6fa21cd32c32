"""Laws of the incremental loads: batches, replays, stops and late arrivals end in the same tables.

Small inputs are made up for the tests; the batch law also runs over the sample tables.
"""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from forkline.plans import changes, rebuild, replay, staging, star
from forkline.plans import refresh as rf
from forkline.session import new_workspace
from forkline.sources import Sources
from forkline.sources.store import Interrupted
from tests.rows import bonus_event, line, oid, order, restaurant, sources, ts

A = oid("b2", 1)
SOUP = oid("c3", 1)
U = oid("a1", 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def full_report(s):
    return rows(star.settlement_report(s.outbox, s.order_docs, s.restaurant_docs))


def window(batch, lo, hi):
    def rng(c):
        return (F.col(c) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(c) < F.lit(hi).cast("timestamp_ntz"))
    return batch.where(order_docs=rng("update_ts"), user_docs=rng("update_ts"), restaurant_docs=rng("update_ts"),
                       outbox=rng("event_ts"))


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Sources(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batches_in_change_order_equal_one_load(spark, data_root, scale):
    sample = Sources(spark, f"{data_root}/{scale}")
    wh = rf.open_warehouse(spark, new_workspace(spark, "batches"))
    batch = rf.Batch.of(sample)
    cuts = ["1900-01-01", "2022-07-01", "2022-11-15", "2100-01-01"]
    for lo, hi in zip(cuts, cuts[1:]):
        rf.refresh(wh, window(batch, lo, hi))
    assert rows(rf.report(wh)) == full_report(sample)
    assert rows(rf.table(wh, "dim_orders")) == rows(star.dim_orders(sample.order_docs, sample.restaurant_docs,
                                                                     sample.user_docs))
    assert rows(rf.table(wh, "fact_product_sales")) == rows(star.fact_product_sales(sample.outbox,
                                                                                     sample.restaurant_docs))
    assert rows(rf.table(wh, "dim_products").drop("category")) == rows(star.dim_products(sample.restaurant_docs))

    before = {k: list(v) for k, v in wh.committed.items()}
    rf.refresh(wh, window(batch, cuts[-2], cuts[-1]))
    rf.refresh(wh, batch)
    assert {k: list(v) for k, v in wh.committed.items()} == before, "a replay must not change any table"


@pytest.mark.parametrize("stop", [("stg", "orders"), ("dds", "orders"), ("dds", "fct_product_sales"),
                                  ("cdm", "settlement_report")])
def test_stop_before_a_cursor_write_then_rerun(spark, sample, stop):
    root = new_workspace(spark, "stop")
    wh = rf.open_warehouse(spark, root)
    wh.stop_before.add(stop)
    with pytest.raises(Interrupted):
        rf.refresh(wh, rf.Batch.of(sample))
    rf.refresh(rf.open_warehouse(spark, root), rf.Batch.of(sample))
    assert rows(rf.report(rf.open_warehouse(spark, root))) == full_report(sample)


def _scenario(spark):
    return dict(
        restaurants=[restaurant(A, "2022-05-01 00:00:00", "A", [(SOUP, "Soup", "10.00", "soups")])],
        users=[(U, ts("2022-01-01 00:00:00"), "u", "u")],
        orders=[order(oid("d4", 1), "2022-05-02 10:30:00", "2022-05-02 10:00:00", A, U, "CLOSED"),
                order(oid("d4", 2), "2022-05-02 11:30:00", "2022-05-02 11:00:00", A, U, "CLOSED")],
        outbox=[bonus_event(1, "2022-05-02 10:40:00", oid("d4", 1), [line(SOUP, 2, "10.00", "20.00", "1.00", "0.50")]),
                bonus_event(2, "2022-05-02 11:40:00", oid("d4", 2), [line(SOUP, 1, "10.00", "10.00", "0", "0.20")])],
    )


def _run_in_steps(spark, steps):
    wh = rf.open_warehouse(spark, new_workspace(spark, "steps"))
    for parts in steps:
        rf.refresh(wh, rf.Batch.of(sources(spark, **parts)))
    return rows(rf.report(wh)), wh


def test_restaurant_arriving_after_its_orders_is_matched_later(spark):
    sc = _scenario(spark)
    got, wh = _run_in_steps(spark, [dict(orders=sc["orders"], outbox=sc["outbox"], users=sc["users"]),
                                    dict(restaurants=sc["restaurants"])])
    assert got == full_report(sources(spark, **sc))
    assert rf.table(wh, "unmatched_orders").count() == 0


def test_order_closed_after_its_events_enters_the_report(spark):
    sc = _scenario(spark)
    got, _ = _run_in_steps(spark, [dict(restaurants=sc["restaurants"], outbox=sc["outbox"]),
                                   dict(orders=sc["orders"], users=sc["users"])])
    assert got == full_report(sources(spark, **sc))


def test_later_cancel_removes_an_emptied_report_row(spark):
    sc = _scenario(spark)
    cancel = [order(oid("d4", 1), "2022-05-03 09:00:00", "2022-05-02 10:00:00", A, U, "CANCELLED"),
              order(oid("d4", 2), "2022-05-03 09:00:00", "2022-05-02 11:00:00", A, U, "CANCELLED")]
    got, wh = _run_in_steps(spark, [sc, dict(orders=cancel)])
    assert got == []
    assert rf.table(wh, "dim_orders").where("order_status = 'CANCELLED'").count() == 2


def test_empty_run_changes_nothing(spark):
    sc = _scenario(spark)
    _, wh = _run_in_steps(spark, [sc])
    before = (wh.seq, {k: list(v) for k, v in wh.committed.items()})
    rf.refresh(wh, rf.Batch.of(sources(spark)))
    assert (wh.seq, {k: list(v) for k, v in wh.committed.items()}) == before


def test_catching_up_writes_once_and_logs_every_run(spark):
    docs = sources(spark, orders=[order(oid("d4", n % 4), f"2022-05-0{1 + n // 3}", "2022-05-01", None, None, "OPEN")
                                  for n in [*range(9), 0, 5]]).order_docs.repartition(3)
    single, wh = (staging._warehouse(spark, "runs") for _ in range(2))
    while staging.stage_documents(single, "orders", docs, limit=2):
        pass
    got = staging.catch_up_document_batches(wh, docs, limit=2)
    assert rows(wh.read("stg_orders")) == rows(single.read("stg_orders"))
    assert rows(got.select("loaded_in_run")) == rows(single.read("stg_orders").select("load_gen"))
    position = ["seq", "workflow_key", "last_ts", "last_key"]
    assert rows(wh.log().select(position)) == rows(single.log().select(position)) and wh.seq == 5
    assert wh.gen("stg_orders") == 1, "the table is written once, not once per run"


def test_daily_replay_keeps_late_committed_events(spark):
    sc = _scenario(spark)
    # Event 9 belongs to day one but was committed after the day-two events (larger id).
    sc["orders"].append(order(oid("d4", 3), "2022-05-03 10:30:00", "2022-05-03 10:00:00", A, U, "CLOSED"))
    sc["outbox"] = [bonus_event(9, "2022-05-02 10:40:00", oid("d4", 1), [line(SOUP, 2, "10.00", "20.00", "1.00", "0.50")]),
                    bonus_event(3, "2022-05-03 10:40:00", oid("d4", 3), [line(SOUP, 1, "10.00", "10.00", "0", "0")]),
                    bonus_event(4, "2022-05-04 08:00:00", oid("d4", 2), [line(SOUP, 1, "10.00", "10.00", "0", "0.20")])]
    s = sources(spark, **sc)
    wh = rf.open_warehouse(spark, new_workspace(spark, "daily"))
    got = rows(replay.daily_batch_replay(wh, rf.Batch.of(s)))
    assert got == full_report(s)
    days = [d for d, _ in replay.batch_days(rf.Batch.of(s))]
    assert days == [dt.date(2022, 1, 1), dt.date(2022, 5, 1), dt.date(2022, 5, 2), dt.date(2022, 5, 3),
                    dt.date(2022, 5, 4)]


def _refresh_with_deletes(spark, steps):
    wh = rf.open_warehouse(spark, new_workspace(spark, "deletes"))
    for parts in steps:
        rf.refresh(wh, rf.Batch.of(sources(spark, **parts), with_deletes=True))
    return wh


def test_deleted_documents_leave_the_warehouse_until_they_change_again(spark):
    sc = _scenario(spark)
    first, second = (o[0] for o in sc["orders"])
    gone = [(1, ts("2022-05-02 12:00:00"), "orders", first), (2, ts("2022-05-02 12:00:00"), "users", U), (3, ts("2022-05-02 12:00:00"), "orders", "unknown")]
    wh = _refresh_with_deletes(spark, [sc, dict(deletes=gone)])
    assert [r.order_key for r in wh.read("stg_orders").join(wh.read("order_state"), F.col("object_id") == F.col("order_key")).collect()] == [second]
    assert [(r.order_key, r.user_id) for r in rf.table(wh, "dim_orders").collect()] == [(second, None)]
    assert wh.read("dim_users").count() == wh.read("stg_users").count() == 0 and [r.orders_count for r in rf.report(wh).collect()] == [1]

    before = {k: list(v) for k, v in wh.committed.items()}
    rf.refresh(wh, rf.Batch.of(sources(spark, deletes=gone), with_deletes=True))
    assert {k: list(v) for k, v in wh.committed.items()} == before, "repeated deletes change nothing"
    # An older version that arrives late restores nothing; a later change does.
    late = order(first, "2022-05-02 10:10:00", "2022-05-02 10:00:00", A, U, "CLOSED")
    rf.refresh(wh, replace(rf.Batch.of(sources(spark, orders=[late]), with_deletes=True), ordered=False))
    assert [r.orders_count for r in rf.report(wh).collect()] == [1]
    back = dict(orders=[order(first, "2022-05-03 10:00:00", "2022-05-02 10:00:00", A, U, "CLOSED")], users=[(U, ts("2022-05-03 00:00:00"), "u", "u")])
    rf.refresh(wh, rf.Batch.of(sources(spark, **back), with_deletes=True))
    assert [r.orders_count for r in rf.report(wh).collect()] == [3]
    assert {r.user_id for r in rf.table(wh, "dim_orders").collect()} == {U}


def test_deleted_restaurant_keeps_its_earlier_orders(spark):
    sc = _scenario(spark)
    cut = [(1, ts("2022-05-02 10:30:00"), "restaurants", A), (2, ts("2022-05-09 00:00:00"), "restaurants", A)]
    for steps in ([{**sc, "deletes": cut}], [{**sc, "deletes": cut[1:]}, dict(deletes=cut[:1])]):
        wh = _refresh_with_deletes(spark, steps)
        assert [r.orders_count for r in rf.report(wh).collect()] == [2]
        assert {r.active_to for name in ("dim_restaurants", "dim_products") for r in wh.read(name).collect()} == {ts("2022-05-02 10:30:00")}


def test_changes_applied_in_order_give_the_report(spark, sample):
    report = {}
    feed = changes.settlement_change_feed(sample.outbox, sample.order_docs, sample.restaurant_docs)
    for r in sorted(feed.collect(), key=lambda r: r.month):
        key, row = (r.restaurant_id, r.restaurant_active_from, r.settlement_date), (r.restaurant_id, r.restaurant_active_from, r.restaurant_name, *r[5:])
        assert (key in report) == (r.change != "insert")
        if r.change == "delete":
            del report[key]
        else:
            assert report.get(key) != row
            report[key] = row
    assert sorted(report.values(), key=lambda t: tuple((x is None, str(x)) for x in t)) == full_report(sample)


def test_order_dated_after_its_change_follows_restaurant_versions_as_they_arrive(spark):
    sc = _scenario(spark)
    sc["restaurants"].append(restaurant(A, "2022-07-10 00:00:00", "A2", [(SOUP, "Soup", "10.00", "soups")]))
    sc["orders"] = [order(oid("d4", 1), "2022-05-02 10:30:00", "2022-07-20 10:00:00", A, U, "CLOSED")]
    s = sources(spark, **sc)
    found = sorted((str(r.month), r.change, r.restaurant_name) for r in changes.settlement_change_feed(s.outbox, s.order_docs, s.restaurant_docs).collect())
    assert found == [("2022-05-01", "insert", "A"), ("2022-07-01", "delete", None), ("2022-07-01", "insert", "A2")]


def test_rebuilt_tables_equal_loaded_ones_and_refreshes_go_on(spark, sample):
    wh = rf.open_warehouse(spark, new_workspace(spark, "rebuild"))
    batch = rf.Batch.of(sample)
    rebuild.stage_for_rebuild(wh, batch)
    for _ in range(2):
        rebuild.rebuild_from_staging(wh)
        assert rows(rf.report(wh)) == full_report(sample)
    assert rows(rf.table(wh, "dim_orders")) == rows(star.dim_orders(sample.order_docs, sample.restaurant_docs, sample.user_docs))
    assert rows(rf.table(wh, "dim_users")) == rows(star.dim_users(sample.user_docs))
    assert rows(rf.table(wh, "fact_product_sales")) == rows(star.fact_product_sales(sample.outbox, sample.restaurant_docs))
    rf.refresh(wh, batch)
    assert rows(rf.report(wh)) == full_report(sample)
