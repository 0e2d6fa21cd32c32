"""Physical plans: cursor filters reach the scan, projections prune columns, and no query uses a
cartesian product, a nested-loop join or a Python UDF."""

import contextlib
import datetime as dt
import io

import pytest

from forkline.operators.incremental import changes_after
from forkline.plans import models, orders
from forkline.sources import read_source
from forkline.sources.store import Cursor
from tests.test_oracle import JOBS

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
# Jobs that write tables while they are called are planned by running them; skip them here.
EAGER = {"stage_loyalty_ranks", "stage_bonus_users", "stage_outbox_events", "stage_restaurant_documents",
         "stage_user_documents", "stage_order_documents", "cursor_positions", "catch_up_document_batches",
         "warehouse_refresh", "propagate_document_deletes", "settlement_change_feed", "rebuild_from_staging", "stream_outbox_events", "stream_documents", "stream_order_status_counts",
         "stream_settlement_report", "validate_outbox_payloads"}


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(set(JOBS) - EAGER))
def test_no_cartesian_nested_loop_or_python_udf(spark, data_root, name):
    text = plan(JOBS[name](spark, f"{data_root}/sf0.001"))
    assert not [f for f in FORBIDDEN if f in text]


def test_model_features_stay_in_the_jvm(spark, data_root):
    from forkline.sources import Sources
    text = plan(models.cancellation_features(Sources(spark, f"{data_root}/sf0.001").order_docs))
    assert not [f for f in FORBIDDEN if f in text]


def test_cursor_filter_is_pushed_to_the_scan(spark, data_root):
    docs = read_source(spark, f"{data_root}/sf0.001", "order_docs")
    text = plan(changes_after(docs, Cursor(dt.datetime(2022, 6, 1), "abc")))
    pushed = [ln for ln in text.splitlines() if "PushedFilters" in ln]
    assert pushed and "GreaterThanOrEqual(update_ts" in pushed[0]


def test_reports_read_only_the_columns_they_use(spark, data_root):
    docs = read_source(spark, f"{data_root}/sf0.001", "order_docs")
    text = plan(orders.daily_active_users(docs))
    schema = [ln for ln in text.splitlines() if "ReadSchema" in ln][0]
    assert "order_items" not in schema and "statuses" not in schema and "cost" not in schema
