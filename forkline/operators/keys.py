"""Stable surrogate keys: an md5 of the natural key, equal across runs, engines and clusters.

Unlike monotonically_increasing_id or a global row_number, the hash needs no coordination between
tasks and gives the same value on every rerun. A separator and a NULL marker keep (a, NULL) and
(NULL, a) apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forkline.functions import calendar

SEPARATOR = "\u001f"
NULL_MARKER = "\u0000"


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_MARKER))


def surrogate_key(*cols: Column) -> Column:
    parts = []
    for c in cols:
        parts.append(_text(c))
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def version_key(key: Column, active_from: Column) -> Column:
    """Surrogate key of one version of a dimension row."""
    return surrogate_key(key, calendar.micros_text(active_from))
