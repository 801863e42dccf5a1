"""Jobs whose result has no SQL statement: round trips, brute-force versions and properties."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.duck import data_dir, duck_rows
from tributary.operators import cdc as C
from tributary.operators import messages as Msg
from tributary.operators import metrics as X
from tributary.plans import cdc, chat, messages, metrics, streams
from tributary.sources.tables import read_table

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_assign_offsets_keeps_keys_together_with_dense_offsets_in_seq_order(spark, scale):
    out = messages.assign_offsets(spark, data_dir(scale))
    chat_rows = read_table(spark, data_dir(scale), "chat_messages")
    assert out.count() == chat_rows.count()
    joined = out.join(chat_rows.select("seq", "sender"), "seq")
    assert joined.groupBy("sender").agg(F.count_distinct("partition").alias("p")).where("p > 1").count() == 0
    w = Window.partitionBy("partition").orderBy("seq")
    wrong = out.withColumn("want", F.row_number().over(w) - 1).where(F.col("want") != F.col("offset"))
    assert wrong.count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_encoded_order_snapshots_decode_back_to_the_dump(spark, scale):
    enc = cdc.encode_order_changes(spark, data_dir(scale))
    log = enc.select("topic", F.lit(0).alias("partition"),
                     F.row_number().over(Window.orderBy("id")).cast("long").alias("offset"),
                     F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
                     F.current_timestamp().alias("timestamp"))
    typed = C.typed_changes(C.classified(log), C.ORDERS)
    assert typed.where(F.col("op") != "r").count() == 0
    back = typed.select("id", *C.ORDERS)
    dump = read_table(spark, data_dir(scale), "db_orders").select("id", *C.ORDERS)
    assert back.count() == dump.count()
    assert back.exceptAll(dump).count() == 0 and dump.exceptAll(back).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_user_snapshots_hold_every_row_once(spark, scale):
    snap = cdc.snapshot_users(spark, data_dir(scale))
    dump = read_table(spark, data_dir(scale), "db_users").select("id", *C.USERS)
    assert snap.where((F.col("op") != "r") | F.col("before").isNotNull()).count() == 0
    after = snap.select("after.*")
    assert after.count() == dump.count()
    assert after.exceptAll(dump).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_rendered_changes_start_with_the_record_header(spark, scale):
    out = cdc.render_changes(spark, data_dir(scale))
    ch = C.include_tables(C.classified(read_table(spark, data_dir(scale), "change_log")), "public",
                          ["users", "orders"])
    rows = {(r["topic"], r["partition"], r["offset"]): r for r in ch.collect()}
    entries = out.collect()
    assert len(entries) == len(rows)
    first = {"CREATE": "  CREATE: ", "UPDATE": "  UPDATE before: ", "DELETE": "  DELETE: ",
             "READ": "  READ (snapshot): ", "RAW": "  RAW: ", "TOMBSTONE": "  TOMBSTONE"}
    for e in entries:
        r = rows[(e["topic"], e["partition"], e["offset"])]
        lines = e["entry"].split("\n")
        op = "None" if r["op"] is None else r["op"]
        assert lines[0] == f"[{r['topic']}] partition={r['partition']} offset={r['offset']} op={op}"
        assert lines[1].startswith(first[r["kind"]])


@pytest.mark.parametrize("scale", SCALES)
def test_message_times_match_python_parsing(spark, scale):
    out = {(r["topic"], r["partition"], r["offset"]): r
           for r in messages.message_time_parse(spark, data_dir(scale)).collect()}
    valid = Msg.valid_messages(read_table(spark, data_dir(scale), "msg_log"), messages.NOW).select(
        "topic", "partition", "offset", "timestamp_text", "timestamp").collect()
    assert len(out) == len(valid)
    iso = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
    for v in valid:
        got = out[(v["topic"], v["partition"], v["offset"])]
        text = v["timestamp_text"]
        want = None
        if text is not None and iso.match(text):
            try:
                want = dt.datetime.fromisoformat(text)
            except ValueError:
                want = None
        assert got["ts"] == want, text
        if want is None:
            assert got["skew_ms"] is None
        else:
            log = v["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            micros = (log - want) // dt.timedelta(microseconds=1)
            assert got["skew_ms"] == int(micros / 1000)


@pytest.mark.parametrize("scale", SCALES)
def test_lag_quantiles_bracket_the_exact_ranks(spark, scale):
    out = metrics.change_lag_quantiles(spark, data_dir(scale)).collect()
    classified = C.classified(read_table(spark, data_dir(scale), "change_log"))
    lags = classified.where(F.col("kind").isin(*C.ROW_KINDS) & F.col("lsn").isNotNull()
                            & F.col("source_ts_ms").isNotNull() & F.col("ts_ms").isNotNull()) \
        .select("topic", (F.col("ts_ms") - F.col("source_ts_ms")).alias("lag")).collect()
    by_topic = {}
    for r in lags:
        by_topic.setdefault(r["topic"], []).append(r["lag"])
    assert {r["topic"] for r in out} == set(by_topic)
    for r in out:
        values = sorted(by_topic[r["topic"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = values[max(0, math.floor(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(q * n + 0.01 * n))]
            assert lo <= r[col] <= hi, (r["topic"], col)


@pytest.mark.parametrize("scale", SCALES)
def test_anomaly_scores_follow_the_series_median_and_spread(spark, scale):
    out = metrics.metric_anomalies(spark, data_dir(scale))
    assert out.where(F.col("anomalous") != (F.abs(F.col("score")) > 6.0)).count() == 0
    scale_col = F.greatest(F.col("mad") * 1.4826, F.lit(1e-9))
    assert out.where(F.abs(F.col("score") - (F.col("value") - F.col("median")) / scale_col) > 1e-6).count() == 0
    sid = X.series_id()
    per = out.groupBy(sid.alias("_sid")).agg(
        F.count(F.lit(1)).alias("n"), F.first("median").alias("m"),
        F.count_if(F.col("value") <= F.col("median")).alias("below"),
        F.count_if(F.col("value") >= F.col("median")).alias("above"))
    assert per.where((F.col("below") * 2 < F.col("n") - 1) | (F.col("above") * 2 < F.col("n") - 1)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_daily_senders_are_close_to_exact(spark, scale):
    got = {r["day"]: r for r in chat.approx_daily_active_senders(spark, data_dir(scale)).collect()}
    _, _, exact = duck_rows("""
        SELECT CAST(sent_at AS DATE) AS day, count(DISTINCT sender) FILTER (WHERE length(sender) >= 1),
               count(*) FROM chat_messages WHERE sent_at IS NOT NULL GROUP BY 1""", data_dir(scale))
    assert set(got) == {e[0] for e in exact}
    for day, senders, n in exact:
        assert got[day]["messages"] == n
        assert abs(got[day]["senders"] - senders) <= max(2, 0.05 * senders)


def test_stream_retry_removal_keeps_one_copy_of_every_message(spark):
    tables = data_dir("sf0.001")
    out = streams.dedupe_message_retries_stream(spark, tables)
    batch = messages.dedupe_message_retries(spark, tables)
    valid = messages.valid_message_log(spark, tables)
    key = ["topic", "id", "text", "timestamp"]
    assert out.count() == out.select("topic", "partition", "offset").distinct().count()
    assert out.select("topic", "partition", "offset").exceptAll(valid.select("topic", "partition", "offset")) \
              .count() == 0
    assert batch.select(*key).distinct().exceptAll(out.select(*key).distinct()).count() == 0


def test_batch_consumer_summaries_add_up_to_the_whole_log(spark):
    tables = data_dir("sf0.001")
    out = streams.message_batch_consumer(spark, tables)
    whole = messages.batch_summary(spark, tables)
    per = out.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"),
                                                F.sum("records").alias("records"))
    joined = per.join(whole.select("topic", "partition", F.col("next_offset").alias("want_next"),
                                   F.col("records").alias("want_records")), ["topic", "partition"], "full")
    assert joined.where(F.col("next_offset").isNull() | F.col("want_next").isNull()).count() == 0
    assert joined.where(F.col("next_offset") != F.col("want_next")).count() == 0
    assert joined.where(F.col("records") < F.col("want_records")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_produced_chat_records_decode_to_the_accepted_messages(spark, scale):
    from tributary.plans import moderation
    out = moderation.produce_chat_messages(spark, data_dir(scale))
    accepted = moderation.validate_chat(spark, data_dir(scale)).where("accepted").select("seq")
    chat_rows = read_table(spark, data_dir(scale), "chat_messages").join(accepted, "seq")
    assert out.count() == chat_rows.count()
    back = out.select(F.decode("key", "UTF-8").alias("key"), F.from_json(
        F.decode("value", "UTF-8"), "sender string, receiver string, text string").alias("r"))
    assert back.where(F.col("key") != F.col("r.sender")).count() == 0
    assert back.select("r.*").exceptAll(chat_rows.select("sender", "receiver", "text")).count() == 0
    per_key = out.groupBy("key").agg(F.count_distinct("partition").alias("p"))
    assert per_key.where(F.col("p") > 1).count() == 0
    w = Window.partitionBy("partition").orderBy("offset")
    assert out.withColumn("n", F.row_number().over(w) - 1).where(F.col("n") != F.col("offset")).count() == 0
