"""Small source tables built inside tests. All names, ids and amounts here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from forkline import schemas
from forkline.sources import Sources


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def oid(tag: str, n: int) -> str:
    """A 24-hex-digit object id: a 2-digit tag and a zero-padded number."""
    return f"{tag}{n:022x}"


def money(x) -> Decimal:
    return Decimal(str(x))


def restaurant(rid, at, name, menu):
    return (rid, ts(at), name, [(pid, pname, None if price is None else money(price), cat)
                                for pid, pname, price, cat in menu] if menu is not None else None)


def order(okey, changed, placed, rid, uid, status, items=(), cost=None):
    return (okey, ts(changed), ts(placed), None if rid is None else (rid,), None if uid is None else (uid,), status,
            [(pid, n, money(p), q) for pid, n, p, q in items], [(status, ts(changed))],
            None if cost is None else money(cost), None, None, None)


def line(product_id, quantity, price, cost, bonus_payment, bonus_grant=None, name="item") -> str:
    parts = [f'"product_id": "{product_id}"', f'"product_name": "{name}"', f'"price": {price}',
             f'"quantity": {quantity}', f'"product_cost": {cost}', f'"bonus_payment": {bonus_payment}']
    if bonus_grant is not None:
        parts.append(f'"bonus_grant": {bonus_grant}')
    return "{" + ", ".join(parts) + "}"


def bonus_event(eid, at, order_id, lines, user_id=1):
    body = f'{{"user_id": {user_id}, "order_id": "{order_id}", "order_date": "{at[:19]}", ' \
           f'"product_payments": [{", ".join(lines)}]}}'
    return (eid, ts(at), "bonus_transaction", body)


def sources(spark, restaurants=(), users=(), orders=(), outbox=(), ranks=(), bonus_users=(), deletes=()) -> Sources:
    frames = {
        "restaurant_docs": spark.createDataFrame(list(restaurants), schemas.RESTAURANT_DOCS),
        "user_docs": spark.createDataFrame(list(users), schemas.USER_DOCS),
        "order_docs": spark.createDataFrame(list(orders), schemas.ORDER_DOCS),
        "outbox": spark.createDataFrame(list(outbox), schemas.OUTBOX),
        "loyalty_ranks": spark.createDataFrame(list(ranks), schemas.LOYALTY_RANKS),
        "bonus_users": spark.createDataFrame(list(bonus_users), schemas.BONUS_USERS),
        "document_deletes": spark.createDataFrame(list(deletes), schemas.DOCUMENT_DELETES),
    }
    return Sources.of(spark, **frames)
