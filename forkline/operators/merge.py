"""Merges on Parquet: append-if-new, upsert and column-wise upsert, as pure DataFrame functions.

Each takes the current table and the incoming rows and returns the next table; the caller writes it
to a new location. Replaying the same input returns the same table, which is what makes loads safe
to restart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.latest import latest_per_key


def _null_safe_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def append_new(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `incoming` whose key is not in `current` (deduplicated); append these to the table."""
    keys = list(keys)
    fresh = incoming.dropDuplicates(keys)
    return fresh.join(current.select(*keys), keys, "left_anti")


def upsert(current: DataFrame, incoming: DataFrame, keys: Sequence[str], order_by: str | None = None) -> DataFrame:
    """Insert new keys, replace existing ones, never delete.

    With `order_by`, the row with the greatest value wins among old and new rows alike, so an older
    version arriving late never replaces a newer one. Without it, incoming rows replace old ones.
    """
    keys = list(keys)
    cols = current.columns
    incoming = incoming.select(*cols)
    if order_by is None:
        fresh = incoming.dropDuplicates(keys)
        kept = current.join(fresh.select(*keys), keys, "left_anti")
        return kept.unionByName(fresh)
    # Only keys present in the batch are compared; the rest of the table passes through an
    # anti-join against the (usually small) set of incoming keys.
    incoming_keys = incoming.select(*keys).distinct()
    untouched = current.join(incoming_keys, keys, "left_anti")
    touched = current.join(incoming_keys, keys, "left_semi")
    winners = latest_per_key(touched.unionByName(incoming), keys, order_by).select(*cols)
    return untouched.unionByName(winners)


def upsert_columns(current: DataFrame, incoming: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
                   delete_missing: bool = False) -> DataFrame:
    """Insert incoming rows with new keys; for known keys take only `update_cols` from incoming.

    Keys compare null-safely. The choice per column follows row presence, not coalesce, so an
    incoming NULL still overwrites. With `delete_missing`, keys absent from `incoming` are dropped.
    """
    keys = list(keys)
    cols = current.columns
    old = current.withColumn("_in_old", F.lit(True))
    new = incoming.select(*cols).withColumn("_in_new", F.lit(True))
    o = old.alias("o")
    n = new.alias("n")
    cond = None
    for k in keys:
        c = F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}"))
        cond = c if cond is None else cond & c
    joined = o.join(n, cond, "full_outer")
    has_new = F.col("n._in_new").isNotNull()
    has_old = F.col("o._in_old").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(has_old, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        else:
            out.append(F.when(has_old, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c))
    merged = joined
    if delete_missing:
        merged = merged.where(has_new)
    return merged.select(*out)
