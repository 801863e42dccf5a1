"""Writing topics and readable logs, read back."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.duck import data_dir
from tributary.functions.render import change_entry
from tributary.operators import cdc as C
from tributary.sources import log as L
from tributary.sources.tables import read_table


def test_written_topics_read_back_equal(spark, scratch):
    records = read_table(spark, data_dir("odd"), "msg_log").dropDuplicates(["topic", "partition", "offset"])
    path = os.path.join(scratch, "log")
    L.write_topic(records, path)
    back = L.read_topics(spark.read.parquet(path).select(*L.LOG_COLUMNS), ["notes.v1", "notes.v2"])
    assert back.count() == records.count()
    assert back.exceptAll(records.select(*L.LOG_COLUMNS)).count() == 0


def test_written_log_lines_read_back_equal(spark, scratch):
    ch = C.classified(read_table(spark, data_dir("odd"), "change_log"))
    lines = ch.select(change_entry(F.col("topic"), F.col("partition"), F.col("offset"), F.col("op"),
                                   F.col("kind"), F.col("shown_before"), F.col("shown_after"),
                                   F.col("raw")).alias("line"))
    path = os.path.join(scratch, "printed")
    L.write_log(lines, path)
    back = spark.read.option("lineSep", "\n").text(path)
    want = lines.select(F.explode(F.split(F.col("line"), "\n")).alias("value"))
    assert back.count() == want.count() > 0
    assert back.exceptAll(want).count() == 0


def test_log_stream_writes_every_line_once(spark, scratch):
    src = os.path.join(scratch, "src")
    read_table(spark, data_dir("odd"), "chat_messages").write.parquet(src)
    stream = spark.readStream.schema(read_table(spark, data_dir("odd"), "chat_messages").schema) \
        .option("maxFilesPerTrigger", "1").parquet(src)
    lines = stream.select(F.concat_ws(" -> ", F.coalesce("sender", F.lit("None")),
                                      F.coalesce("receiver", F.lit("None"))).alias("line"))
    out = os.path.join(scratch, "lines")
    q = L.write_log_stream(lines, out, os.path.join(scratch, "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.text(out).count() == spark.read.parquet(src).count()


def test_topic_listing_with_a_prefix_keeps_only_those_topics(spark):
    log = L.read_log(spark, data_dir("odd"), "msg_log", "change_log")
    every = L.partition_stats(log)
    some = L.partition_stats(log, prefix="shopdb.")
    assert some.count() > 0
    assert some.where(~F.col("topic").startswith("shopdb.")).count() == 0
    assert every.where(F.col("topic").startswith("shopdb.")).exceptAll(some).count() == 0


def test_published_records_decode_back_with_keys_together(spark):
    chat = read_table(spark, data_dir("odd"), "chat_messages")
    out = L.publish(chat, "chat.out", ["sender", "receiver", "text"], 4, ["seq"], key="sender")
    assert out.count() == chat.count()
    w = Window.partitionBy("partition").orderBy("offset")
    assert out.withColumn("n", F.row_number().over(w) - 1).where(F.col("n") != F.col("offset")).count() == 0
    keyed = out.where(F.col("key").isNotNull()).groupBy("key").agg(F.count_distinct("partition").alias("p"))
    assert keyed.where(F.col("p") > 1).count() == 0
    empty = chat.where(F.col("sender") == "").count()
    assert out.where(F.col("key").isNull()).count() == chat.where(F.col("sender").isNull()).count() + empty
    back = out.select(F.from_json(F.decode("value", "UTF-8"),
                                  "sender string, receiver string, text string").alias("r")).select("r.*")
    assert back.exceptAll(chat.select("sender", "receiver", "text")).count() == 0


def test_latest_positions_skip_what_was_there_at_start(spark):
    log = read_table(spark, data_dir("odd"), "msg_log").dropDuplicates(["topic", "partition", "offset"])
    ends = L.end_offsets(log)
    first_half = log.join(ends, ["topic", "partition"]).where(F.col("offset") < F.col("end_offset") / 2) \
        .select(*L.LOG_COLUMNS)
    at_start = L.start_positions(first_half, "latest")
    newer = L.read_after(log, at_start)
    want = log.join(first_half.select("topic", "partition", "offset"), ["topic", "partition", "offset"],
                    "left_anti")
    key = ["topic", "partition", "offset"]
    assert sorted(map(tuple, newer.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))
    assert L.read_after(log, L.start_positions(first_half, "earliest")).count() == log.count()
