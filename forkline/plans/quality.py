"""Data-quality checks that guard the star-schema loads: payloads, order documents, duplicates.

Each check emits one row per (record, problem), built as an array of conditional labels exploded
once, so a record is read and tested in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions import payloads
from forkline.operators.latest import distinct_versions
from forkline.sources import Sources

ORDER_STATUSES = ["OPEN", "CLOSED", "CANCELLED"]


def _problems(*labelled) -> F.Column:
    return F.filter(F.array(*[F.when(cond, F.lit(label)) for label, cond in labelled]), lambda x: x.isNotNull())


def outbox_problems(outbox: DataFrame) -> DataFrame:
    shape = "struct<order_id: string, product_payments: " + payloads.PAYMENT_LINES + ">"
    e = outbox.select("id", "event_type", payloads.typed(F.col("event_value"), shape).alias("p")).withColumn(
        "valid", F.col("p").isNotNull())
    lines = F.col("p.product_payments")
    order_id = F.col("p.order_id")
    amount_missing = F.exists(lines, lambda l: l.isNull() | l["quantity"].isNull() | l["price"].isNull()
                              | l["product_cost"].isNull() | l["bonus_payment"].isNull() | l["bonus_grant"].isNull())
    bonus = F.col("valid") & (F.col("event_type") == payloads.BONUS_TRANSACTION)
    problems = _problems(
        ("invalid_json", ~F.col("valid")),
        ("missing_order_id", bonus & (order_id.isNull() | (order_id == ""))),
        ("no_payment_lines", bonus & (lines.isNull() | (F.size(lines) == 0))),
        ("missing_amount", bonus & F.coalesce(amount_missing, F.lit(False))),
    )
    return e.select("id", "event_type", F.explode(problems).alias("problem"))


def quarantine(outbox: DataFrame) -> DataFrame:
    """Events whose payload is not a well-formed JSON object, kept whole for later inspection."""
    return outbox.where(payloads.typed(F.col("event_value"), "struct<>").isNull())


def order_document_problems(order_docs: DataFrame, restaurant_docs: DataFrame, user_docs: DataFrame) -> DataFrame:
    v = distinct_versions(order_docs.select("_id", "update_ts", "date", "final_status", "restaurant", "user"),
                          ["_id", "update_ts"])
    first = restaurant_docs.groupBy(F.col("_id").alias("_rid")).agg(F.min("update_ts").alias("_first"))
    users = user_docs.select(F.col("_id").alias("_uid")).distinct()
    v = v.join(first, v["restaurant.id"] == first["_rid"], "left").join(users, v["user.id"] == users["_uid"], "left")
    rid, uid = F.col("restaurant.id"), F.col("user.id")
    problems = _problems(
        ("unknown_status", ~F.coalesce(F.col("final_status").isin(*ORDER_STATUSES), F.lit(False))),
        ("missing_restaurant", rid.isNull()),
        ("unknown_restaurant", rid.isNotNull() & F.col("_rid").isNull()),
        ("before_restaurant", F.col("_rid").isNotNull() & (F.col("date") < F.col("_first"))),
        ("missing_user", uid.isNull()),
        ("unknown_user", uid.isNotNull() & F.col("_uid").isNull()),
        ("change_before_order", F.col("update_ts") < F.col("date")),
    )
    return v.select("_id", "update_ts", F.explode(problems).alias("problem"))


def duplicate_stats(df: DataFrame, collection: str) -> DataFrame:
    """Rows, distinct rows (all columns, nested, NULLs equal) and distinct documents of a feed."""
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    s = g.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
              F.count(F.lit(1)).alias("distinct_rows"), F.count_distinct("_id").alias("documents"))
    return s.select(F.lit(collection).alias("collection"), "row_count", "distinct_rows", "documents",
                    (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"))


def duplicate_document_rows(restaurant_docs: DataFrame, user_docs: DataFrame, order_docs: DataFrame) -> DataFrame:
    return (duplicate_stats(restaurant_docs, "restaurants").unionByName(duplicate_stats(user_docs, "users"))
            .unionByName(duplicate_stats(order_docs, "orders")))


# ---------------------------------------------------------------- jobs over a source folder

def validate_outbox_payloads_job(spark, source_dir, quarantine_path: str | None = None):
    """Problems per event; invalid events are also written whole to a new quarantine table.

    The quarantine path must not exist yet; an existing folder is never replaced.
    """
    from forkline.session import new_workspace

    outbox = Sources(spark, source_dir).outbox
    path = quarantine_path or new_workspace(spark, "quarantine")
    quarantine(outbox).write.mode("errorifexists").parquet(path)
    return outbox_problems(outbox)


def validate_order_documents_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return order_document_problems(s.order_docs, s.restaurant_docs, s.user_docs)


def duplicate_document_rows_job(spark, source_dir):
    s = Sources(spark, source_dir)
    return duplicate_document_rows(s.restaurant_docs, s.user_docs, s.order_docs)


def quarantined_events_by_day(outbox: DataFrame) -> DataFrame:
    """Events held back for malformed payloads, per event day and type, with their id range."""
    q = quarantine(outbox)
    return q.groupBy(F.to_date("event_ts").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))


def quarantined_events_by_day_job(spark, source_dir):
    return quarantined_events_by_day(Sources(spark, source_dir).outbox)
