"""Document envelopes: the staged form of a document is (object id, JSON text, change time).

Object ids are written as {"$oid": hex} and times as {"$date": "yyyy-MM-dd HH:mm:ss.SSSSSS"}, the
extended JSON shapes the star-schema loads unwrap again. All of it is built-in column expressions,
so encoding runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline import schemas
from forkline.functions import calendar

JSON_OPTIONS = {"ignoreNullFields": "false"}


def object_id(c: Column) -> Column:
    """Wrap an id as {"$oid": id}; NULL stays NULL."""
    return F.when(c.isNotNull(), F.struct(c.alias("$oid")))


def document_date(c: Column) -> Column:
    """Wrap a timestamp as {"$date": text} with microseconds; NULL stays NULL."""
    return F.when(c.isNotNull(), F.struct(calendar.micros_text(c).alias("$date")))


def unwrap_object_id(c: Column) -> Column:
    return F.when(c.isNotNull(), c.getField("$oid"))


def unwrap_date(c: Column) -> Column:
    """Read a {"$date": text} value back as timestamp_ntz."""
    return F.when(c.isNotNull(), F.to_timestamp_ntz(c.getField("$date"), F.lit(schemas.TS_TEXT_FORMAT)))


def restaurant_json(df: DataFrame) -> Column:
    menu = F.transform(
        F.col("menu"),
        lambda m: F.when(m.isNotNull(), F.struct(object_id(m["_id"]).alias("_id"), m["name"].alias("name"),
                                                  m["price"].alias("price"), m["category"].alias("category"))),
    )
    return F.to_json(F.struct(object_id(F.col("_id")).alias("_id"), document_date(F.col("update_ts")).alias("update_ts"),
                              F.col("name"), menu.alias("menu")), JSON_OPTIONS)


def user_json(df: DataFrame) -> Column:
    return F.to_json(F.struct(object_id(F.col("_id")).alias("_id"), document_date(F.col("update_ts")).alias("update_ts"),
                              F.col("name"), F.col("login")), JSON_OPTIONS)


def order_json(df: DataFrame) -> Column:
    def ref(name):
        return F.when(F.col(name).isNotNull(), F.struct(object_id(F.col(f"{name}.id")).alias("id")))

    items = F.transform(
        F.col("order_items"),
        lambda i: F.when(i.isNotNull(), F.struct(object_id(i["id"]).alias("id"), i["name"].alias("name"),
                                                  i["price"].alias("price"), i["quantity"].alias("quantity"))),
    )
    statuses = F.transform(
        F.col("statuses"),
        lambda s: F.when(s.isNotNull(), F.struct(s["status"].alias("status"), document_date(s["dttm"]).alias("dttm"))),
    )
    return F.to_json(F.struct(
        object_id(F.col("_id")).alias("_id"), document_date(F.col("update_ts")).alias("update_ts"),
        document_date(F.col("date")).alias("date"), ref("restaurant").alias("restaurant"), ref("user").alias("user"),
        F.col("final_status"), items.alias("order_items"), statuses.alias("statuses"),
        F.col("cost"), F.col("payment"), F.col("bonus_payment"), F.col("bonus_grant"),
    ), JSON_OPTIONS)


ENCODERS = {"restaurants": restaurant_json, "users": user_json, "orders": order_json}


def to_envelope(docs: DataFrame, collection: str) -> DataFrame:
    """Turn typed documents into staging envelopes (object_id, object_value, update_ts)."""
    return docs.select(F.col("_id").alias("object_id"), ENCODERS[collection](docs).alias("object_value"),
                       F.col("update_ts"))


# Shapes of the staged JSON, with ids and dates still wrapped.
_OID = "struct<`$oid`: string>"
_DATE = "struct<`$date`: string>"
STAGED_SHAPES = {
    "users": f"struct<_id: {_OID}, update_ts: {_DATE}, name: string, login: string>",
    "restaurants": (f"struct<_id: {_OID}, update_ts: {_DATE}, name: string, menu: array<struct<_id: {_OID}, "
                    "name: string, price: decimal(19,5), category: string>>>"),
    "orders": (f"struct<_id: {_OID}, update_ts: {_DATE}, date: {_DATE}, restaurant: struct<id: {_OID}>, "
               f"user: struct<id: {_OID}>, final_status: string, order_items: array<struct<id: {_OID}, name: string, "
               f"price: decimal(19,5), quantity: int>>, statuses: array<struct<status: string, dttm: {_DATE}>>, "
               "cost: decimal(19,5), payment: decimal(19,5), bonus_payment: decimal(19,5), bonus_grant: decimal(19,5)>"),
}


def from_envelope(envelopes: DataFrame, collection: str) -> DataFrame:
    """Read staged JSON back into typed documents, unwrapping $oid and $date.

    Parsing goes through VARIANT, so amounts come back as the exact decimals that were written.
    """
    d = F.try_variant_get(F.try_parse_json(F.col("object_value")), "$", STAGED_SHAPES[collection]).alias("d")
    e = envelopes.select(d)
    base = [unwrap_object_id(F.col("d._id")).alias("_id"), unwrap_date(F.col("d.update_ts")).alias("update_ts")]
    if collection == "users":
        return e.select(*base, F.col("d.name").alias("name"), F.col("d.login").alias("login"))
    if collection == "restaurants":
        menu = F.transform("d.menu", lambda m: F.when(m.isNotNull(), F.struct(
            unwrap_object_id(m["_id"]).alias("_id"), m["name"].alias("name"), m["price"].alias("price"),
            m["category"].alias("category"))))
        return e.select(*base, F.col("d.name").alias("name"), menu.alias("menu"))

    def ref(name):
        return F.when(F.col(f"d.{name}").isNotNull(), F.struct(unwrap_object_id(F.col(f"d.{name}.id")).alias("id")))

    items = F.transform("d.order_items", lambda i: F.when(i.isNotNull(), F.struct(
        unwrap_object_id(i["id"]).alias("id"), i["name"].alias("name"), i["price"].alias("price"),
        i["quantity"].alias("quantity"))))
    statuses = F.transform("d.statuses", lambda s: F.when(s.isNotNull(), F.struct(
        s["status"].alias("status"), unwrap_date(s["dttm"]).alias("dttm"))))
    return e.select(*base, unwrap_date(F.col("d.date")).alias("date"), ref("restaurant").alias("restaurant"),
                    ref("user").alias("user"), F.col("d.final_status").alias("final_status"),
                    items.alias("order_items"), statuses.alias("statuses"), F.col("d.cost").alias("cost"),
                    F.col("d.payment").alias("payment"), F.col("d.bonus_payment").alias("bonus_payment"),
                    F.col("d.bonus_grant").alias("bonus_grant"))


# How each staged field is unwrapped and which shape it is parsed with.
_FIELDS = {
    "name": ("string", lambda c: c), "login": ("string", lambda c: c), "final_status": ("string", lambda c: c),
    "date": (_DATE, unwrap_date),
    **{name: (f"struct<id: {_OID}>", lambda c: F.when(c.isNotNull(), F.struct(unwrap_object_id(c["id"]).alias("id"))))
       for name in ("restaurant", "user")},
}


def read_staged(envelopes: DataFrame, collection: str, fields: list[str]) -> DataFrame:
    """(_id, update_ts, *fields) of staged documents, parsing these fields only; id and time come from the envelope.

    `from_envelope` reads whole documents. Texts and times survive both exactly.
    """
    unknown = [name for name in fields if name not in _FIELDS or f"{name}:" not in STAGED_SHAPES[collection]]
    if unknown:
        raise ValueError(f"no field of staged {collection}: {unknown}")
    shape = ", ".join(f"{name}: {_FIELDS[name][0]}" for name in fields)
    parsed = envelopes.select("object_id", "update_ts", F.try_variant_get(F.try_parse_json(F.col("object_value")), "$", f"struct<{shape}>").alias("d"))
    return parsed.select(F.col("object_id").alias("_id"), "update_ts", *[_FIELDS[name][1](F.col(f"d.{name}")).alias(name) for name in fields])
