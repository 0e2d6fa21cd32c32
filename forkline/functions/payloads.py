"""Outbox payloads: parse each JSON event value once, into a VARIANT, and read typed fields.

Spark's VARIANT parser keeps JSON numbers as exact decimals (the JSON reader would round them
through double), decodes escapes, and `try_parse_json` gives NULL for malformed text instead of
failing the job, so invalid events can be quarantined while the rest load. Of a repeated key the last
value counts; `Sources` turns on the setting this needs. Fields are read with
`try_variant_get`: a missing key, a JSON null or a value of another type gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BONUS_TRANSACTION = "bonus_transaction"
USER_RANK = "user_rank"
BALANCE_CHANGE = "user_balance_change"

# Typed shape of product_payments; amounts are exact decimal(19,5).
PAYMENT_LINES = ("array<struct<product_id: string, product_name: string, price: decimal(19,5), "
                 "quantity: decimal(19,5), product_cost: decimal(19,5), bonus_payment: decimal(19,5), "
                 "bonus_grant: decimal(19,5)>>")
# Typed shapes of the three payloads. Reading the whole payload with one variant_get parses each
# event once; the result is NULL exactly when the text is not a JSON object.
BONUS_PAYLOAD = f"struct<user_id: bigint, order_id: string, product_payments: {PAYMENT_LINES}>"
RANK_PAYLOAD = "struct<user_id: bigint, rank_id: bigint>"
BALANCE_PAYLOAD = "struct<user_id: bigint, delta: decimal(19,5), reason: string>"
PAYLOADS = {BONUS_TRANSACTION: BONUS_PAYLOAD, USER_RANK: RANK_PAYLOAD, BALANCE_CHANGE: BALANCE_PAYLOAD}


def typed(c: Column, shape: str) -> Column:
    """The payload text read into `shape`; NULL for malformed text or a non-object value.

    The parser stops after the first value, so the text is put into an array with its own length
    behind it: text after the object makes the array malformed or longer than two elements.
    """
    length = F.length(c)
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), length.cast("string"), F.lit("]")))
    whole = (F.size(F.try_variant_get(pair, "$", "array<variant>")) == 2) & (F.try_variant_get(pair, "$[1]", "int") == length)
    return F.when(whole, F.try_variant_get(pair, "$[0]", shape))


def payloads_of_type(outbox: DataFrame, event_type: str) -> DataFrame:
    """Events of one type with the typed payload in `p` (NULL when invalid)."""
    return (outbox.where(F.col("event_type") == F.lit(event_type))
            .select("id", "event_ts", typed(F.col("event_value"), PAYLOADS[event_type]).alias("p")))


def bonus_transactions(outbox: DataFrame) -> DataFrame:
    """Valid bonus transaction events: id, event_ts, user_id, order_id and typed `lines`."""
    ev = payloads_of_type(outbox, BONUS_TRANSACTION).where(F.col("p").isNotNull())
    return ev.select("id", "event_ts", F.col("p.user_id").alias("user_id"), F.col("p.order_id").alias("order_id"),
                     F.col("p.product_payments").alias("lines"))


def bonus_lines(outbox: DataFrame) -> DataFrame:
    """One row per payment line of each valid bonus transaction; empty or absent arrays give none.

    A single posexplode generates all line fields together, so n elements give n rows. An invalid
    payload has no lines, so no separate validity filter is needed. The event's own fields travel
    inside the generated element, so filters that later joins infer on them (such as a non-null
    order id) stay above the generator instead of being pushed down with a second parse.
    """
    tx = payloads_of_type(outbox, BONUS_TRANSACTION)
    p = F.col("p")
    elements = F.transform(p["product_payments"], lambda l: F.struct(
        p["user_id"].alias("user_id"), p["order_id"].alias("order_id"), l.alias("line")))
    return (tx.select("id", "event_ts", F.posexplode(elements).alias("pos", "e"))
            .select(
                F.col("id").alias("event_id"), (F.col("pos") + 1).cast("int").alias("line_no"), "event_ts",
                F.col("e.user_id").alias("user_id"), F.col("e.order_id").alias("order_id"),
                F.col("e.line.product_id").alias("product_id"), F.col("e.line.product_name").alias("product_name"),
                F.col("e.line.quantity").alias("quantity"), F.col("e.line.price").alias("price"),
                F.col("e.line.product_cost").alias("product_cost"),
                F.col("e.line.bonus_payment").alias("bonus_payment"), F.col("e.line.bonus_grant").alias("bonus_grant"),
            ))


def rank_events(outbox: DataFrame) -> DataFrame:
    ev = payloads_of_type(outbox, USER_RANK).where(F.col("p").isNotNull())
    return ev.select("id", "event_ts", F.col("p.user_id").alias("user_id"), F.col("p.rank_id").alias("rank_id"))


def balance_changes(outbox: DataFrame) -> DataFrame:
    ev = payloads_of_type(outbox, BALANCE_CHANGE).where(F.col("p").isNotNull())
    return ev.select("id", "event_ts", F.col("p.user_id").alias("user_id"), F.col("p.delta").alias("delta"),
                     F.col("p.reason").alias("reason"))
