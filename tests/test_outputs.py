"""Jobs that write a table, a topic or a text log: what they wrote is read back."""

import os

import pytest

from tests.duck import data_dir, spark_rows
from tributary.plans import cdc, messages, moderation


@pytest.mark.parametrize("job", [moderation.moderate_chat, moderation.moderate_chat_asof, messages.quarantine_message_log,
                                 cdc.cdc_current_users, cdc.cdc_current_orders, cdc.seed_orders_replica, messages.republish_messages],
                         ids=lambda job: job.__name__)
def test_stored_tables_hold_the_result(spark, scratch, job):
    path = os.path.join(scratch, "out")
    result = job(spark, data_dir("sf0.001"), path)
    written = spark.read.parquet(path).select(result.columns)
    assert written.count() > 0 and sorted(spark_rows(written)[1], key=repr) == sorted(spark_rows(result)[1], key=repr)


def test_rejected_messages_are_set_aside(spark, scratch):
    result = moderation.validate_chat(spark, data_dir("sf0.01"), f"{scratch}/rejected")
    rejected = {r.seq for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    assert rejected and rejected == {r.seq for r in result.where("not accepted").collect()}


def test_changes_are_written_as_text_and_as_records(spark, scratch):
    entries = cdc.render_changes(spark, data_dir("sf0.001"), f"{scratch}/log")
    lines = "\n".join(r.entry for r in entries.collect()).split("\n")
    assert sorted(lines) == sorted(r.value for r in spark.read.text(f"{scratch}/log").collect())
    encoded = cdc.encode_order_changes(spark, data_dir("sf0.001"), f"{scratch}/topic")
    sent = spark.read.parquet(f"{scratch}/topic").where("topic = 'shopdb.public.orders'")
    assert sorted(bytes(r.value).decode() for r in sent.collect()) == sorted(r.value for r in encoded.collect())
