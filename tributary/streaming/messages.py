"""Streaming consumers of the JSON message log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import messages as M
from tributary.streaming.common import read_batches, version_path, write_batch

RECORD_KEY = ["topic", "partition", "offset"]


def consume_batches(log: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str):
    """Hand each micro-batch to ``handler``; positions advance only after it returns.

    The checkpoint records the offsets of a batch before it runs and commits
    it afterwards, so a failed batch is handed over again (at least once);
    handlers that write per batch id make that exactly once.  Bound batches
    with ``maxFilesPerTrigger`` (files) or ``maxOffsetsPerTrigger`` (Kafka).
    """
    return log.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)


VALID_SCHEMA = ("topic string, partition int, offset bigint, id bigint, text string, timestamp string, "
                "original_timestamp string, log_timestamp timestamp")
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, error string, raw binary"
POSITION_SCHEMA = "topic string, partition int, next_offset bigint"


def stored_positions(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The next offset of every partition after the batch before ``batch_id``."""
    if batch_id == 0:
        return spark.createDataFrame([], POSITION_SCHEMA)
    return spark.read.schema(POSITION_SCHEMA).parquet(version_path(folder, batch_id - 1))


def newest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The next offset of every partition after the newest batch."""
    versions = spark.read.schema(f"{POSITION_SCHEMA}, v long").parquet(folder)
    return versions.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def unread(batch: DataFrame, positions: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The records of ``batch`` that no earlier batch has stored, each once.

    A record at or beyond its partition's position is new.  Only the others, replays and files that
    arrive out of order, are compared with stored records, so no record is taken for a copy because it is
    late.  Of these only the range of offsets in question is read, and nothing if no record is late.
    """
    # One row for each partition of the log.
    placed = batch.dropDuplicates(RECORD_KEY).join(F.broadcast(positions), ["topic", "partition"], "left")
    behind = F.coalesce(F.col("offset") < F.col("next_offset"), F.lit(False))
    if stored is None:
        return placed.drop("next_offset")
    first, last = (batch.select(*RECORD_KEY).join(F.broadcast(positions), ["topic", "partition"])
                   .where(behind).agg(F.min("offset"), F.max("offset")).first())
    if first is None:
        return placed.select(batch.columns)
    late = placed.where(behind).join(stored.where(F.col("offset").between(first, last)).select(*RECORD_KEY), RECORD_KEY, "left_anti")
    return placed.where(~behind).unionByName(late).select(batch.columns)


def store_positions(records: DataFrame, positions: DataFrame, folder: str, batch_id: int) -> None:
    reached = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    (positions.unionByName(reached).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))
     .write.mode("overwrite").parquet(version_path(folder, batch_id)))


def ingest(log: DataFrame, work_dir: str, now: str):
    """Decode the log batch by batch into a valid table, a quarantine table and positions.

    Per batch: valid messages and malformed records go to folders named by
    the batch id, and the next offset of every partition seen so far is
    stored as a new positions version.  Every record is stored once, in
    whatever order files and partitions arrive.
    """
    spark = log.sparkSession
    valid_dir, bad_dir, pos_dir = f"{work_dir}/valid", f"{work_dir}/quarantine", f"{work_dir}/positions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        positions, stored = stored_positions(spark, pos_dir, batch_id), None
        if batch_id > 0:
            stored = (read_batches(spark, valid_dir, VALID_SCHEMA, batch_id - 1).select(*RECORD_KEY)
                      .unionByName(read_batches(spark, bad_dir, QUARANTINE_SCHEMA, batch_id - 1).select(*RECORD_KEY)))
        dec = M.decode_records(unread(batch, positions, stored), now).persist()
        good, bad = M.split_malformed(dec)
        write_batch(good.select(*RECORD_KEY, "id", "text", F.col("timestamp_text").alias("timestamp"),
                                "original_timestamp", F.col("timestamp").alias("log_timestamp")),
                    valid_dir, batch_id)
        write_batch(bad.select(*RECORD_KEY, "error", F.col("value").alias("raw")), bad_dir, batch_id)
        store_positions(dec, positions, pos_dir, batch_id)
        dec.unpersist()

    writer = consume_batches(log, handle, f"{work_dir}/checkpoint")
    return writer, valid_dir, bad_dir, pos_dir


def dedupe_stream(log: DataFrame, work_dir: str, now: str, wait: str = "1 day"):
    """Valid messages with retried sends removed, for retries that come within ``wait`` of log time.

    Copies agree in topic, id, text and original timestamp; messages without
    an original timestamp are never merged.  A batch is compared with the stored
    messages within ``wait`` of its own log times; only these are read.  The waiting
    time only limits which retries are recognised: a message that comes late passes through.
    """
    spark = log.sparkSession
    out_dir, pos_dir, seen_dir = f"{work_dir}/messages", f"{work_dir}/positions", f"{work_dir}/seen"
    key = ["topic", "id", "text", "original_timestamp"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        positions, seen, earlier = stored_positions(spark, pos_dir, batch_id), None, None
        if batch_id > 0:
            seen = read_batches(spark, seen_dir, "topic string, partition int, offset bigint", batch_id - 1)
            earlier = read_batches(spark, out_dir, VALID_SCHEMA, batch_id - 1)
        records = unread(batch, positions, seen).persist()
        valid = M.decode_records(records, now).where(F.col("error").isNull())
        fresh = M.dedupe_retries(valid)
        if earlier is not None:
            # Messages without an original timestamp have a null key and so match nothing.
            span = F.expr(f"interval {wait}")
            first, last = records.agg(F.min("timestamp") - span, F.max("timestamp") + span).first()
            sent = (earlier.where(F.col("log_timestamp").between(first, last) & (F.length("original_timestamp") >= 1))
                    .select(*key, "log_timestamp"))
            near = F.abs(F.col("n.timestamp").cast("long") - F.col("e.log_timestamp").cast("long")) <= \
                F.expr(f"cast(interval {wait} as interval second)").cast("long")
            same = [F.col(f"n.{c}") == F.col(f"e.{c}") for c in key]
            fresh = fresh.alias("n").join(sent.alias("e"), [*same, near], "left_anti")
        write_batch(fresh.select(*RECORD_KEY, "id", "text", F.col("timestamp_text").alias("timestamp"),
                                 "original_timestamp", F.col("timestamp").alias("log_timestamp")), out_dir, batch_id)
        write_batch(records.select(*RECORD_KEY), seen_dir, batch_id)
        store_positions(records, positions, pos_dir, batch_id)
        records.unpersist()

    return consume_batches(log, handle, f"{work_dir}/checkpoint"), out_dir
