"""Declared schemas of the sources, the staging envelope and the JSON payloads."""

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 5)
SUM_MONEY = T.DecimalType(38, 5)
TS = T.TimestampNTZType()

# End of the open validity interval of the newest version of a dimension row.
OPEN_END = "2099-12-31 00:00:00"
# Position of a document cursor before anything was loaded.
CURSOR_START = "1980-01-01 00:00:00"
# Text form of document dates inside staged JSON.
TS_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


LOYALTY_RANKS = T.StructType([
    _f("id", T.LongType()), _f("name", T.StringType()),
    _f("bonus_percent", MONEY), _f("min_payment_threshold", MONEY),
])

BONUS_USERS = T.StructType([_f("id", T.LongType()), _f("order_user_id", T.StringType())])

USER_DOCS = T.StructType([
    _f("_id", T.StringType()), _f("update_ts", TS), _f("name", T.StringType()), _f("login", T.StringType()),
])

MENU_ITEM = T.StructType([
    _f("_id", T.StringType()), _f("name", T.StringType()), _f("price", MONEY), _f("category", T.StringType()),
])

RESTAURANT_DOCS = T.StructType([
    _f("_id", T.StringType()), _f("update_ts", TS), _f("name", T.StringType()),
    _f("menu", T.ArrayType(MENU_ITEM)),
])

ORDER_ITEM = T.StructType([
    _f("id", T.StringType()), _f("name", T.StringType()), _f("price", MONEY), _f("quantity", T.IntegerType()),
])

ORDER_DOCS = T.StructType([
    _f("_id", T.StringType()), _f("update_ts", TS), _f("date", TS),
    _f("restaurant", T.StructType([_f("id", T.StringType())])),
    _f("user", T.StructType([_f("id", T.StringType())])),
    _f("final_status", T.StringType()),
    _f("order_items", T.ArrayType(ORDER_ITEM)),
    _f("statuses", T.ArrayType(T.StructType([_f("status", T.StringType()), _f("dttm", TS)]))),
    _f("cost", MONEY), _f("payment", MONEY), _f("bonus_payment", MONEY), _f("bonus_grant", MONEY),
])

OUTBOX = T.StructType([
    _f("id", T.LongType()), _f("event_ts", TS), _f("event_type", T.StringType()), _f("event_value", T.StringType()),
])

DOCUMENT_DELETES = T.StructType([
    _f("id", T.LongType()), _f("deleted_ts", TS), _f("collection", T.StringType()), _f("document_id", T.StringType()),
])

SOURCES = {
    "loyalty_ranks": LOYALTY_RANKS,
    "bonus_users": BONUS_USERS,
    "user_docs": USER_DOCS,
    "restaurant_docs": RESTAURANT_DOCS,
    "order_docs": ORDER_DOCS,
    "outbox": OUTBOX,
    "document_deletes": DOCUMENT_DELETES,
}

ENVELOPE = T.StructType([_f("object_id", T.StringType()), _f("object_value", T.StringType()), _f("update_ts", TS)])

REPORT_MEASURES = [
    "orders_count", "orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum",
    "order_processing_fee", "restaurant_reward_sum",
]
REPORT_KEYS = ["restaurant_id", "restaurant_active_from", "settlement_date"]
REPORT = T.StructType(
    [_f("restaurant_id", T.StringType()), _f("restaurant_active_from", TS), _f("restaurant_name", T.StringType()),
     _f("settlement_date", T.DateType())] + [_f(m, SUM_MONEY) for m in REPORT_MEASURES]
)
