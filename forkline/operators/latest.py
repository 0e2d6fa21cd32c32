"""Latest row per key and distinct versions, as aggregations with map-side combine.

`latest_per_key` uses max_by inside a hash aggregate instead of a row_number window: partial
aggregation collapses versions of a key inside each map task, so the shuffle moves at most one row
per key and partition, and a key with many versions never becomes one huge sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct value of `keys`.

    Rows equal on the keys are expected to be copies; should they differ, the greatest row (fields
    compared in column order, NULL smallest) is kept, so reruns always choose the same one.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.distinct()
    g = df.groupBy(*keys).agg(F.max(F.struct(*payload)).alias("_v"))
    return g.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in payload]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, tiebreak: str | None = None) -> DataFrame:
    """The row with the greatest `order_col` for each key (ties broken by the greatest `tiebreak`)."""
    keys = list(keys)
    lead = [order_col] + ([tiebreak] if tiebreak else [])
    rest = [c for c in df.columns if c not in keys and c not in lead]
    # The maximum of (order, tiebreak, rest of the row) is the latest row; equal times fall back to
    # comparing the remaining fields, so the choice is deterministic even for conflicting copies.
    latest = df.groupBy(*keys).agg(F.max(F.struct(*lead, *rest)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in lead + rest])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, tiebreak: str | None = None) -> DataFrame:
    """The row with the smallest `order_col` for each key."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    rank = F.struct(F.col(order_col), F.col(tiebreak)) if tiebreak else F.col(order_col)
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), rank).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload])
