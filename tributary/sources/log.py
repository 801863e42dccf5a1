"""Message logs stored as tables in the schema of Spark's Kafka source.

A log is any DataFrame with topic, partition, offset, key, value and
timestamp.  Several tables can hold one log (their union).  Reading from a
group's committed positions is a join against a small positions table, so
consumer groups progress independently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.tables import LOG_SCHEMA, read_table

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
RECORD_KEY = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, tables_dir: str, *tables: str) -> DataFrame:
    """The union of log tables, projected to the log columns."""
    parts = [read_table(spark, tables_dir, t).select(*LOG_COLUMNS) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def read_topics(log: DataFrame, topics: list[str]) -> DataFrame:
    """Records of the named topics from the earliest offset; the filter reaches the scan."""
    return log.where(F.col("topic").isin(list(topics)))


def read_kafka(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest",
               stream: bool = False) -> DataFrame:
    """The same records from a Kafka cluster (needs the Kafka connector on the class path)."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", starting)
            .load().select(*LOG_COLUMNS))


def kafka_sink(records: DataFrame, servers: str, checkpoint: str | None = None):
    """A writer that sends records to the Kafka topics they name (needs the Kafka connector on the class path).

    ``save()`` sends a batch.  A stream needs ``checkpoint`` and is sent by ``start()``.  Kafka assigns the offsets.
    """
    sent = records.select(*[c for c in ("topic", "partition", "key", "value") if c in records.columns])
    writer = sent.writeStream.option("checkpointLocation", checkpoint) if records.isStreaming else sent.write
    return writer.format("kafka").option("kafka.bootstrap.servers", servers)


def write_topic(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append records to a log folder partitioned by topic (a stand-in for a broker topic)."""
    records.select(*[c for c in LOG_COLUMNS if c in records.columns]) \
        .write.mode(mode).partitionBy("topic").parquet(path)


def write_log(entries: DataFrame, path: str, line_col: str = "line", mode: str = "append") -> None:
    """Write one readable entry per record as lines of text files, as consumers print them."""
    entries.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


def write_log_stream(entries: DataFrame, path: str, checkpoint: str, line_col: str = "line"):
    """The streaming form of :func:`write_log`: a text-file sink that resumes from ``checkpoint``."""
    return (entries.select(F.col(line_col).alias("value")).writeStream.format("text")
            .option("path", path).option("checkpointLocation", checkpoint).outputMode("append"))


def publish(rows: DataFrame, topic: str, fields: list[str], partitions: int, order_by: list[str],
            key: str | None = None, existing: DataFrame | None = None) -> DataFrame:
    """Rows as records of ``topic``: UTF-8 JSON of ``fields`` (nulls kept) as the value.

    With ``key``, that column (as UTF-8; an empty key becomes null) keys the
    record and equal keys share a partition; rows without a key spread over
    the partitions by hash.  Offsets are dense per partition in ``order_by``
    order, which must order the rows totally.  They start at 0, or after the
    last record that the log ``existing`` has in the topic's partition.
    """
    from tributary.operators.offsets import dense_offsets
    value = F.encode(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), "UTF-8")
    spread_part = F.pmod(F.xxhash64(*order_by), F.lit(partitions))
    if key is not None:
        # Records without a key spread like unkeyed ones instead of piling into one partition.
        key_bytes = F.when(F.length(F.col(key)) > 0, F.encode(F.col(key), "UTF-8"))
        part = F.when(key_bytes.isNotNull(), F.pmod(F.crc32(key_bytes), F.lit(partitions))) \
                .otherwise(spread_part)
    else:
        key_bytes = F.lit(None).cast("binary")
        part = spread_part
    placed = rows.select(*order_by, key_bytes.alias("_key"), value.alias("_value"),
                         part.cast("int").alias("_partition"))
    numbered = dense_offsets(placed, "_partition", order_by, out_col="_offset")
    if existing is not None:
        # One row for each partition of the topic.
        ends = F.broadcast(end_offsets(existing.where(F.col("topic") == topic))
                           .select(F.col("partition").alias("_partition"), F.col("end_offset").alias("_end")))
        numbered = (numbered.join(ends, "_partition", "left")
                    .withColumn("_offset", F.col("_offset") + F.coalesce(F.col("_end"), F.lit(0))))
    return numbered.select(F.lit(topic).alias("topic"), F.col("_partition").alias("partition"),
                           F.col("_offset").alias("offset"), F.col("_key").alias("key"),
                           F.col("_value").alias("value"), F.current_timestamp().alias("timestamp"))


def place_changes(records: DataFrame, changes: DataFrame, log: DataFrame, topic: str, key: str) -> DataFrame:
    """Keyed ``records`` as the next records of an existing topic, each in the partition that holds its key.

    ``changes`` are the topic's earlier changes with ``key``.  A new key goes to one of the topic's partitions
    by hash.  Offsets continue after the last of each partition in ``log``.  ``records`` has one row for each key
    value, in a column named by ``key`` that must not be called ``key`` itself.
    """
    from tributary.operators.offsets import dense_offsets
    ends = end_offsets(log.where(F.col("topic") == topic))
    partitions = F.coalesce(ends.agg(F.sort_array(F.collect_set("partition"))).scalar(), F.array(F.lit(0)))
    homes = changes.groupBy(F.col(key).alias("_home")).agg(F.max_by("partition", F.struct("lsn", "offset")).alias("_partition"))
    any_one = F.element_at("_partitions", (F.pmod(F.xxhash64(key), F.size("_partitions")) + 1).cast("int"))
    placed = (records.join(homes, F.col(key) == F.col("_home"), "left").withColumn("_partitions", partitions)
              .select(F.col(key).alias("_id"), "key", "value", F.coalesce("_partition", any_one).alias("partition")))
    return (dense_offsets(placed, "partition", ["_id"], out_col="_next").join(F.broadcast(ends.drop("topic")), "partition", "left")
            .select(F.lit(topic).alias("topic"), "partition", (F.coalesce("end_offset", F.lit(0)) + F.col("_next")).alias("offset"),
                    "key", "value", F.current_timestamp().alias("timestamp")))


def start_positions(log: DataFrame, start: str) -> DataFrame:
    """Positions a new consumer group starts from: ``earliest`` (offset 0) or ``latest`` (the end).

    Per (topic, partition) of ``log`` as it is now; reading later with
    :func:`read_after` from ``latest`` positions returns only newer records.
    """
    ends = end_offsets(log)
    if start == "earliest":
        return ends.select("topic", "partition", F.lit(0).cast("long").alias("next_offset"))
    if start == "latest":
        return ends.select("topic", "partition", F.col("end_offset").alias("next_offset"))
    raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")


def read_after(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after each partition's committed ``next_offset`` (0 when none).

    ``positions`` has one row per committed (topic, partition); it grows
    with partitions, not records, so it goes to every task and the log is
    not shuffled.
    """
    pos = F.broadcast(positions.select("topic", "partition", "next_offset"))
    joined = log.join(pos, ["topic", "partition"], "left")
    return joined.where(F.col("offset") >= F.coalesce(F.col("next_offset"), F.lit(0))).drop("next_offset")


def partition_stats(log: DataFrame, prefix: str | None = None) -> DataFrame:
    """Per (topic, partition): distinct records, offset range and time range.

    With ``prefix``, only topics whose name starts with it are listed; the
    filter reaches the scan.
    """
    if prefix is not None:
        log = log.where(F.col("topic").startswith(prefix))
    return (log.groupBy("topic", "partition")
            .agg(F.count_distinct("offset").alias("records"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")))


def partition_skew(log: DataFrame) -> DataFrame:
    """Spread of distinct records over the partitions of each topic."""
    per = log.groupBy("topic", "partition").agg(F.count_distinct("offset").alias("n"))
    return (per.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("partitions"), F.min("n").alias("min_records"),
                 F.max("n").alias("max_records"), F.avg("n").alias("avg_records"))
            .withColumn("skew", F.col("max_records") / F.col("avg_records")))


def end_offsets(log: DataFrame) -> DataFrame:
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Per partition: end offset, the group's committed position (0 when none) and the lag."""
    ends = end_offsets(log)
    pos = positions.select("topic", "partition", F.col("next_offset").alias("committed"))
    out = ends.join(pos, ["topic", "partition"], "left") \
        .withColumn("committed", F.coalesce(F.col("committed"), F.lit(0).cast("long")))
    return out.select("topic", "partition", "end_offset", "committed",
                      (F.col("end_offset") - F.col("committed")).alias("lag"))
