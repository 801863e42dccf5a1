"""End-to-end scenarios: a moderated chat, a captured library database and a log of sensor notes.

All rows were written for these tests.
"""

import json

from pyspark.sql import functions as F

from tributary.functions.render import change_entry, message_line
from tributary.operators import cdc as C
from tributary.operators import messages as Msg
from tributary.operators import moderation as M

NOW = "2024-06-01T00:00:00.000000"


def test_moderation_scenario(spark):
    """A late rule spares what came before it, unless all rules apply at once."""
    words = spark.createDataFrame([(4, "spoiler"), (40, "leek")], "seq long, word string")
    blocks = spark.createDataFrame([(5, "nadia", "olaf"), (41, "petra", "quinn")],
                                   "seq long, user string, blocked_user string")
    chat = spark.createDataFrame([
        (20, "olaf", "nadia", "are you coming to the harvest fair?"),
        (21, "petra", "nadia", "no spoiler please, only leek soup"),
        (22, "quinn", "petra", "bring the ladder"),
        (23, "olaf", "petra", " "),
    ], "seq long, sender string, receiver string, text string")
    live = {r["seq"]: r["text"] for r in M.moderate(chat, blocks, words, asof=True).collect()}
    assert live[21] == "no ******* please, only leek soup" and live[22] == "bring the ladder" and 20 not in live
    whole = {r["seq"]: r["text"] for r in M.moderate(chat, blocks, words, asof=False).collect()}
    assert whole[21] == "no ******* please, only **** soup" and not {20, 22} & whole.keys()


def test_capture_scenario(spark):
    """A borrower moves, a loan is returned and another one loses its borrower."""
    def change(table, op, lsn, before, after):
        payload = {"op": op, "before": before, "after": after, "ts_ms": 1_717_200_000_500 + lsn,
                   "source": {"schema": "branch", "table": table, "lsn": lsn, "ts_ms": 1_717_200_000_000 + lsn}}
        return f"lib.branch.{table}", lsn, json.dumps({"payload": payload})

    def reader(key, mail):
        return {"id": key, "name": f"reader {key}", "email": mail, "created_at": 1_717_000_000_000_000}

    def loan(key, by, title):
        return {"id": key, "user_id": by, "product_name": title, "quantity": 1, "order_date": 1_717_100_000_000_000}

    rows = [change("users", "r", 1, None, reader(70, "seventy@library.test")),
            change("users", "c", 2, None, reader(71, "old@library.test")),
            change("orders", "c", 3, None, loan(900, 70, "Atlas of Moss")),
            change("orders", "c", 4, None, loan(901, 71, "Tide Tables")),
            change("users", "u", 5, None, reader(71, "new@library.test")),
            change("orders", "d", 6, loan(901, 71, "Tide Tables"), None),
            change("users", "d", 7, {"id": 70}, None)]
    log = spark.createDataFrame(rows, "topic string, offset long, v string").select(
        "topic", F.lit(0).alias("partition"), "offset", F.lit(None).cast("binary").alias("key"),
        F.encode("v", "UTF-8").alias("value"), F.current_timestamp().alias("timestamp"))
    changes = C.include_tables(C.classified(log), "branch", ["users", "orders"])
    users, orders = (C.apply_changes(C.typed_changes(changes.where(F.col("topic").endswith(t)), fields), list(fields))
                     for t, fields in ((".users", C.USERS), (".orders", C.ORDERS)))
    assert [(r["id"], r["email"]) for r in users.collect()] == [(71, "new@library.test")]
    assert [(r["id"], r["product_name"]) for r in orders.collect()] == [(900, "Atlas of Moss")]
    assert [r["id"] for r in C.find_orphans(orders, users, "user_id", "id").collect()] == [900]
    entries = changes.select("op", change_entry(*[F.col(c) for c in (
        "topic", "partition", "offset", "op", "kind", "shown_before", "shown_after", "raw")]).alias("entry")).collect()
    for r in entries:
        assert f"op={r['op']}" in r["entry"].split("\n")[0]


def test_topic_without_dots_is_no_table(spark):
    log = spark.createDataFrame([("plain", "x"), ("a.branch.users", "x")], "topic string, v string")
    assert [r["topic"] for r in C.include_tables(log, "branch", ["users"]).collect()] == ["a.branch.users"]


def test_message_log_scenario(spark):
    """Sensor notes written as JSON and read back say the same."""
    rows = [(31 * n, f"buoy {n}: swell {n / 4} m", f"2024-05-{10 + n}T06:30:00.250000") for n in range(1, 8)]
    encoded = Msg.encode_messages(spark.createDataFrame(rows, "id long, text string, timestamp string"))
    log = encoded.select(F.lit("buoys").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                         F.lit(None).cast("binary").alias("key"), F.encode("json", "UTF-8").alias("value"),
                         F.current_timestamp().alias("timestamp"))
    decoded = Msg.decode_messages(log, NOW)
    assert sorted((r["id"], r["text"], r["timestamp"]) for r in decoded.collect()) == rows
    lines = [r["line"] for r in decoded.orderBy("id").select(
        message_line(F.col("id"), F.col("text"), F.col("timestamp")).alias("line")).collect()]
    assert lines[1] == "Message(id=62, text='buoy 2: swell 0.5 m', timestamp=2024-05-12T06:30:00.250000)"
