"""The hand-computed settlement example: one restaurant, two products, three orders on one day.

All rows are made up for the test.
"""

from decimal import Decimal

import pytest

from forkline.plans import compat, star
from tests.rows import bonus_event, line, oid, order, restaurant, sources, ts

R, U = oid("b2", 1), oid("a1", 1)
SOUP, TEA = oid("c3", 1), oid("c3", 2)


@pytest.fixture(scope="module")
def golden(spark):
    return sources(
        spark,
        restaurants=[restaurant(R, "2022-05-01 00:00:00", "Alpha", [(SOUP, "Soup", "100.10", "soups"),
                                                                     (TEA, "Tea", "0.10", "drinks")])],
        users=[(U, ts("2022-01-01 00:00:00"), "Ann", "ann")],
        orders=[order(oid("d4", 1), "2022-05-02 10:00:00", "2022-05-02 10:00:00", R, U, "CLOSED"),
                order(oid("d4", 2), "2022-05-02 18:00:00", "2022-05-02 18:00:00", R, U, "CLOSED"),
                order(oid("d4", 3), "2022-05-02 19:00:00", "2022-05-02 19:00:00", R, U, "CANCELLED")],
        outbox=[bonus_event(1, "2022-05-02 10:00:00", oid("d4", 1), [line(SOUP, 2, "100.10", "200.20", "20.00", "9.01"),
                                                                     line(TEA, 1, "0.10", "0.10", "0", "0.01")]),
                bonus_event(2, "2022-05-02 18:00:00", oid("d4", 2), [line(TEA, 1, "0.10", "0.10", "0", "0.01")]),
                bonus_event(3, "2022-05-02 19:00:00", oid("d4", 3), [line(SOUP, 1, "100.10", "100.10", "0", "5.01")])],
    )


EXPECTED = (R, "Alpha", "2022-05-02", Decimal("4"), Decimal("200.40"), Decimal("20.00"), Decimal("9.03"),
            Decimal("50.11"), Decimal("130.29"))


def _row(r):
    return (r.restaurant_id, r.restaurant_name, str(r.settlement_date), r.orders_count, r.orders_total_sum,
            r.orders_bonus_payment_sum, r.orders_bonus_granted_sum, r.order_processing_fee, r.restaurant_reward_sum)


def test_four_fact_rows(golden):
    facts = star.fact_product_sales(golden.outbox, golden.restaurant_docs).collect()
    assert len(facts) == 4
    assert all(f.product_active_from is not None for f in facts)


def test_report_counts_units_and_rounds_fees_per_line(golden):
    rows = star.settlement_report(golden.outbox, golden.order_docs, golden.restaurant_docs).collect()
    assert [_row(r) for r in rows] == [EXPECTED]


def test_compat_gives_the_same_report(golden):
    rows = compat.settlement_report_compat(golden.outbox, golden.order_docs, golden.restaurant_docs).collect()
    assert [_row(r) for r in rows] == [EXPECTED]


def test_total_equals_fee_plus_bonus_plus_reward(spark, data_root):
    from forkline.sources import Sources
    s = Sources(spark, f"{data_root}/sf0.01")
    rep = star.settlement_report(s.outbox, s.order_docs, s.restaurant_docs)
    lines = star.with_line_fees(star.fact_lines(s.outbox)).where(
        "total_sum IS NOT NULL AND bonus_payment IS NOT NULL")
    bad = lines.where("total_sum <> fee + bonus_payment + reward").count()
    assert bad == 0
    assert rep.count() > 0


def test_no_differences_when_no_quirk_applies(golden):
    diff = compat.settlement_compat_differences(golden.outbox, golden.order_docs, golden.restaurant_docs)
    assert diff.count() == 0


def test_differences_show_a_day_moved_by_change_time(spark):
    from tests.rows import oid as _oid
    s = sources(spark, restaurants=[restaurant(R, "2022-05-01 00:00:00", "Alpha", [(SOUP, "Soup", "100.10", "soups")])],
                orders=[order(_oid("d4", 9), "2022-05-03 00:30:00", "2022-05-02 23:30:00", R, U, "CLOSED")],
                outbox=[bonus_event(9, "2022-05-02 23:40:00", _oid("d4", 9),
                                    [line(SOUP, 1, "100.10", "100.10", "0", "5.01")])])
    diff = {(r.settlement_date.isoformat(), r.total_difference)
            for r in compat.settlement_compat_differences(s.outbox, s.order_docs, s.restaurant_docs).collect()}
    assert diff == {("2022-05-02", Decimal("100.10")), ("2022-05-03", Decimal("-100.10"))}
