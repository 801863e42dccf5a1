"""Streaming jobs read a table that is stored as a folder of files like one stored as a single file.

The rows, chat turns and change events among them, are made up for these tests.
"""

import datetime as dt
import glob
import json
import os
import shutil

import pytest

from tests.duck import spark_rows
from tributary.plans import streams
from tributary.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 3, 1, 12)


def change(offset, table, after):
    payload = {"op": "c", "before": None, "after": after, "ts_ms": 1_740_000_000_500,
               "source": {"schema": "public", "table": table, "lsn": offset + 1, "ts_ms": 1_740_000_000_000}}
    return f"shopdb.public.{table}", 0, offset, None, json.dumps({"payload": payload}).encode(), DAY


ROWS = {
    "chat_messages": [(3, "ada", "bo", "a plum tart", DAY), (4, "cy", "bo", "hello", DAY), (5, "bo", "ada", "thanks", DAY)],
    "block_events": [(1, "bo", "cy", DAY)],
    "word_events": [(2, "plum", DAY)],
    "msg_log": [("notes", 0, i, None, json.dumps({"id": i, "text": f"note {i}", "timestamp": "2025-03-01T12:00:00"}).encode(), DAY)
                for i in range(3)],
    "change_log": [change(0, "users", {"id": 1, "name": "ada", "email": "ada@example.test", "created_at": 1_740_000_000_000_000}),
                   change(0, "orders", {"id": 7, "user_id": 1, "product_name": "plum", "quantity": 2, "order_date": 1_740_000_000_000_000})],
    "order_dumps": [(DAY, 7, 1, "plum", 3, DAY)],
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """The same tables as folders and as single files."""
    folders, files = (str(tmp_path_factory.mktemp(name)) for name in ("folders", "files"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folders}/{name}.parquet")
        shutil.copy(glob.glob(f"{folders}/{name}.parquet/*.parquet")[0], os.path.join(files, f"{name}.parquet"))
    return folders, files


@pytest.mark.parametrize("job", [
    "banned_words_stream",
    "cdc_change_stream",
    "blocklist_table_stream",
    "change_counts_stream",
    "dedupe_message_retries_stream",
    "ingest_message_log",
    "cdc_incremental_merge",
    "message_batch_consumer",
    "message_positions",
    "reconcile_orders_stream",
    "moderation_audit_stream",
    "moderate_chat_stream",
    "stream_block_filter",
])
def test_table_stored_as_a_folder(spark, stored, job):
    got, want = (sorted(spark_rows(getattr(streams, job)(spark, path))[1], key=repr) for path in stored)
    assert got and got == want
