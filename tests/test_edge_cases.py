"""Edge cases of the warehouse rules, each on a few rows built here. All data is made up for the tests."""

import datetime as dt
from decimal import Decimal


from forkline import schemas
from forkline.functions import payloads
from forkline.operators import prefix
from forkline.plans import compat, settlement, staging, star
from forkline.session import new_workspace
from forkline.sources.store import Warehouse
from tests.rows import bonus_event, line, oid, order, restaurant, sources, ts

A, B = oid("b2", 1), oid("b2", 2)
SOUP, TEA = oid("c3", 1), oid("c3", 2)
U = oid("a1", 1)


def _menu():
    return [(SOUP, "Soup", "10.00", "soups"), (TEA, "Tea", "1.00", "drinks")]


def test_versions_of_a_restaurant_close_each_other_not_other_restaurants(spark):
    s = sources(spark, restaurants=[restaurant(A, "2022-05-03 00:00:00", "A", _menu()),
                                    restaurant(B, "2022-05-01 00:00:00", "B", _menu())])
    ends = {r.restaurant_id: r.active_to for r in star.dim_restaurants(s.restaurant_docs).collect()}
    assert ends == {A: ts("2099-12-31 00:00:00"), B: ts("2099-12-31 00:00:00")}
    compat_ends = {r.restaurant_id: r.active_to for r in compat.compat_restaurants(s.restaurant_docs).collect()}
    assert compat_ends[A] == ts("2022-05-01 00:00:00")


def test_midday_change_splits_report_rows_and_product_bounds(spark):
    s = sources(
        spark,
        restaurants=[restaurant(A, "2022-05-01 00:00:00", "A", _menu()),
                     restaurant(A, "2022-05-02 12:00:00", "A", [(SOUP, "Soup", "11.00", "soups")])],
        orders=[order(oid("d4", 1), "2022-05-02 10:00:00", "2022-05-02 10:00:00", A, U, "CLOSED"),
                order(oid("d4", 2), "2022-05-02 14:00:00", "2022-05-02 14:00:00", A, U, "CLOSED")],
        outbox=[bonus_event(1, "2022-05-02 10:00:00", oid("d4", 1), [line(SOUP, 1, "10.00", "10.00", "0", "0")]),
                bonus_event(2, "2022-05-02 14:00:00", oid("d4", 2), [line(SOUP, 1, "11.00", "11.00", "0", "0")])])
    products = star.dim_products(s.restaurant_docs).collect()
    first = [p for p in products if p.active_from == ts("2022-05-01 00:00:00")]
    assert {p.active_to for p in first} == {ts("2022-05-02 12:00:00")}
    rep = star.settlement_report(s.outbox, s.order_docs, s.restaurant_docs).collect()
    assert sorted(r.restaurant_active_from for r in rep) == [ts("2022-05-01 00:00:00"), ts("2022-05-02 12:00:00")]


def test_order_exactly_at_version_start_matches_that_version(spark):
    s = sources(spark, restaurants=[restaurant(A, "2022-05-01 10:00:00", "A", _menu())],
                users=[(U, ts("2022-01-01 00:00:00"), "u", "u")],
                orders=[order(oid("d4", 1), "2022-05-01 10:00:00", "2022-05-01 10:00:00", A, U, "CLOSED")])
    rows = star.dim_orders(s.order_docs, s.restaurant_docs, s.user_docs).collect()
    assert [(r.restaurant_active_from, r.user_id) for r in rows] == [(ts("2022-05-01 10:00:00"), U)]


def test_late_change_settles_on_order_day_and_compat_on_change_day(spark):
    s = sources(
        spark, restaurants=[restaurant(A, "2022-05-01 00:00:00", "A", _menu())],
        orders=[order(oid("d4", 1), "2022-05-03 00:30:00", "2022-05-02 23:30:00", A, U, "CLOSED")],
        outbox=[bonus_event(1, "2022-05-02 23:35:00", oid("d4", 1), [line(SOUP, 1, "10.00", "10.00", "0", "0")])])
    rep = star.settlement_report(s.outbox, s.order_docs, s.restaurant_docs).collect()
    assert [r.settlement_date for r in rep] == [dt.date(2022, 5, 2)]
    old = compat.settlement_report_compat(s.outbox, s.order_docs, s.restaurant_docs).collect()
    assert [r.settlement_date for r in old] == [dt.date(2022, 5, 3)]


def test_shared_order_time_is_one_time_row_and_counted_once(spark):
    t = "2022-05-02 10:00:00"
    s = sources(
        spark, restaurants=[restaurant(A, "2022-05-01 00:00:00", "A", _menu())],
        orders=[order(oid("d4", 1), t, t, A, U, "CLOSED"), order(oid("d4", 2), t, t, A, U, "CLOSED")],
        outbox=[bonus_event(1, t, oid("d4", 1), [line(SOUP, 1, "10.00", "10.00", "0", "0")]),
                bonus_event(2, t, oid("d4", 2), [line(SOUP, 1, "10.00", "10.00", "0", "0")])])
    assert star.dim_timestamps(s.order_docs).count() == 1
    rep = star.settlement_report(s.outbox, s.order_docs, s.restaurant_docs).collect()
    assert [r.orders_count for r in rep] == [Decimal("2")]
    old = compat.settlement_report_compat(s.outbox, s.order_docs, s.restaurant_docs).collect()
    assert [r.orders_count for r in old] == [Decimal("4")]


def test_time_of_day_truncates_seconds(spark):
    s = sources(spark, orders=[order(oid("d4", 1), "2022-05-02 10:00:59.500000", "2022-05-02 10:00:59.500000",
                                     A, U, "OPEN")])
    assert [r.time for r in star.dim_timestamps(s.order_docs).collect()] == ["10:00:59"]
    assert [r.time for r in compat.compat_times(s.order_docs).collect()] == ["10:01:00"]


def test_reward_may_be_negative_and_unknown_products_still_count(spark):
    s = sources(
        spark, restaurants=[restaurant(A, "2022-05-01 00:00:00", "A", _menu())],
        orders=[order(oid("d4", 1), "2022-05-02 10:00:00", "2022-05-02 10:00:00", A, U, "CLOSED")],
        outbox=[bonus_event(1, "2022-05-02 10:00:00", oid("d4", 1),
                            [line(oid("c3", 99), 1, "10.00", "10.00", "10.00", "0")])])
    facts = star.fact_product_sales(s.outbox, s.restaurant_docs).collect()
    assert [f.product_active_from for f in facts] == [None]
    rep = star.settlement_report(s.outbox, s.order_docs, s.restaurant_docs).collect()
    assert [(r.order_processing_fee, r.restaurant_reward_sum) for r in rep] == [(Decimal("2.50"), Decimal("-2.50"))]


def test_json_edge_cases(spark):
    events = [
        (1, ts("2022-05-02 10:00:00"), "bonus_transaction", '{"user_id": 1, "order_id": "x", "product_payments": [{"pr'),
        (2, ts("2022-05-02 10:00:00"), "bonus_transaction",
         '{"user_id": 1, "order_id": "x", "product_payments": [{"product_id": "p", "product_name": "Caf\\u00e9", '
         '"price": 30.40000, "quantity": 1, "product_cost": 12345678901234.56789, "bonus_payment": 0}]}'),
        (3, ts("2022-05-02 10:00:00"), "bonus_transaction",
         '{"user_id": 1, "order_id": "y", "product_payments": [' + ", ".join([line("p", 1, 1, 1, 0, 0)] * 3) + "]}"),
        (4, ts("2022-05-02 10:00:00"), "bonus_transaction", '{"user_id": 1, "order_id": "z", "product_payments": []}'),
        (5, ts("2022-05-02 10:00:00"), "bonus_transaction", '{"user_id": 1, "order_id": ""}'),
    ]
    outbox = spark.createDataFrame(events, schemas.OUTBOX)
    lines = payloads.bonus_lines(outbox).collect()
    by_event = {}
    for ln in lines:
        by_event.setdefault(ln.event_id, []).append(ln)
    assert sorted((k, len(v)) for k, v in by_event.items()) == [(2, 1), (3, 3)]
    two = by_event[2][0]
    assert two.product_name == "Café" and two.bonus_grant is None
    assert two.price == Decimal("30.4") and two.product_cost == Decimal("12345678901234.56789")
    from forkline.plans import quality
    problems = sorted((r.id, r.problem) for r in quality.outbox_problems(outbox).collect())
    assert problems == [(1, "invalid_json"), (2, "missing_amount"), (4, "no_payment_lines"),
                        (5, "missing_order_id"), (5, "no_payment_lines")]


def test_merge_updates_measures_keeps_names_and_drops_emptied_groups(spark):
    day = dt.date(2022, 5, 2)
    cols = schemas.REPORT.fieldNames()

    def rep(rows):
        return spark.createDataFrame(rows, schemas.REPORT)

    amounts = [Decimal("1")] * 6
    old = rep([(A, ts("2022-05-01 00:00:00"), "Old name", day, *amounts),
               (B, ts("2022-05-01 00:00:00"), "B", day, *amounts)])
    new = rep([(A, ts("2022-05-01 00:00:00"), "New name", day, *[Decimal("2")] * 6),
               (A, ts("2022-05-01 00:00:00"), "New name", dt.date(2022, 5, 3), *amounts)])
    out = sorted(settlement.merge_settlement(old, new).select(*cols).collect(), key=lambda r: r.settlement_date)
    assert [(r.restaurant_id, r.restaurant_name, r.settlement_date, r.orders_count) for r in out] == [
        (A, "Old name", day, Decimal("2")), (A, "New name", dt.date(2022, 5, 3), Decimal("1"))]


def test_capped_document_batches_do_not_lose_ties(spark):
    t = "2022-05-02 10:00:00"
    docs = sources(spark, orders=[order(oid("d4", i), t, t, A, U, "OPEN") for i in (3, 1, 2)]).order_docs
    wh = Warehouse(spark, new_workspace(spark, "ties"), staging.STAGING_TABLES)
    assert staging.stage_documents(wh, "orders", docs, limit=2)
    assert staging.stage_documents(wh, "orders", docs, limit=2)
    assert not staging.stage_documents(wh, "orders", docs, limit=2)
    assert wh.read("stg_orders").count() == 3


def test_outbox_cursor_is_numeric_and_empty_batches_write_nothing(spark):
    wh = Warehouse(spark, new_workspace(spark, "ids"), staging.STAGING_TABLES)
    def ev(i):
        return (i, ts("2022-05-02 10:00:00"), "user_rank", "{}")
    assert staging.stage_outbox(wh, spark.createDataFrame([ev(9)], schemas.OUTBOX))
    assert staging.stage_outbox(wh, spark.createDataFrame([ev(9), ev(10)], schemas.OUTBOX))
    assert wh.cursor("stg", "outbox").last_id == 10
    seq = wh.seq
    assert not staging.stage_outbox(wh, spark.createDataFrame([ev(9), ev(10)], schemas.OUTBOX))
    assert not staging.stage_outbox(wh, spark.createDataFrame([], schemas.OUTBOX))
    assert wh.seq == seq
    assert staging.stage_outbox(wh, spark.createDataFrame([ev(5)], schemas.OUTBOX))
    assert sorted(r.id for r in wh.read("stg_events").collect()) == [5, 9, 10]
    assert wh.cursor("stg", "outbox").last_id == 10


def test_durations_ignore_the_session_time_zone(spark):
    from forkline.plans import orders
    # 02:00-03:00 does not exist in New York on 2022-03-13; wall-clock differences must not care.
    s = sources(spark, orders=[order(oid("d4", 1), "2022-03-13 01:30:00", "2022-03-13 01:30:00", A, U, "OPEN"),
                               order(oid("d4", 1), "2022-03-13 03:30:00", "2022-03-13 01:30:00", A, U, "CLOSED")])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = orders.order_close_durations(s.order_docs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.duration_seconds for r in rows] == [7200]


def test_next_value_crosses_ranges_and_no_task_orders_all_rows(spark):
    rows = [(f"{i:04d}", None if i % 7 == 0 else i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v long")
    for buckets in (1, 8, 900):
        found = prefix.next_value(df, "k", "v", "n", buckets).orderBy("k").collect()
        assert [(r.k, r.v, r.n) for r in found] == [(*row, after[1]) for row, after in zip(rows, [*rows[1:], (None, None)], strict=True)]
    sizes = [r["count"] for r in df.groupBy(prefix.sampled_buckets(df, "k", 8)).count().collect()]
    assert len(sizes) >= 8 and max(sizes) < 150
