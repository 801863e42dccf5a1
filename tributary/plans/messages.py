"""Message-log jobs over the ``msg_log`` (and ``change_log``) tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import decode_utf8 as utf8_text
from tributary.operators import messages as M
from tributary.operators.offsets import dense_offsets
from tributary.session import new_run_dir
from tributary.sources import log as L
from tributary.sources.tables import read_table, stored

# Clock of the message jobs: the moment a missing message timestamp takes.
NOW = "2025-03-06T00:00:00.000000"
OUT_KEY = ["topic", "partition", "offset"]


def _log(spark, d):
    return read_table(spark, d, "msg_log")


def _valid(spark, d):
    return M.valid_messages(_log(spark, d), NOW)


def _ingested(valid: DataFrame) -> DataFrame:
    return valid.select(*OUT_KEY, "id", "text", F.col("timestamp_text").alias("timestamp"))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record decoded strictly, or the reason it is malformed."""
    return M.decode_messages(_log(spark, tables_dir), NOW)


def quarantine_message_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set malformed records aside in ``out_dir``, with their error and raw bytes."""
    return stored(M.quarantine(_log(spark, tables_dir), NOW), "quarantine_message_log", out_dir)


def valid_message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid decoded messages of both topics, one row per record (batch form of ingestion)."""
    return _ingested(_valid(spark, tables_dir))


def dedupe_message_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages with retried sends merged into their earliest copy."""
    return _ingested(M.dedupe_retries(_valid(spark, tables_dir)))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages serialised back to compact JSON."""
    enc = M.encode_messages(_ingested(_valid(spark, tables_dir)))
    return enc.select(*OUT_KEY, "json")


def render_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable log line of each valid message."""
    return M.render_messages(_ingested(_valid(spark, tables_dir)))


def default_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message timestamps with the current time filled in where missing or empty."""
    v = _valid(spark, tables_dir)
    return v.select(*OUT_KEY, F.col("timestamp_text").alias("timestamp"),
                    (F.col("original_timestamp").isNull() | (F.col("original_timestamp") == ""))
                    .alias("filled"))


def message_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message timestamps as UTC instants and the log's delay behind them."""
    return M.parse_message_times(_valid(spark, tables_dir)).select(*OUT_KEY, "ts", "skew_ms")


def republish_messages(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish de-duplicated valid messages as JSON records of a clean three-partition topic in ``topic_dir``."""
    msgs = _ingested(M.dedupe_retries(_valid(spark, tables_dir)))
    records, path = M.republish(msgs, "notes.clean", 3), topic_dir or new_run_dir(spark, "republish_messages")
    L.write_topic(records, path)
    return spark.read.schema(records.schema).parquet(path).select(records.columns)


def decode_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and values as UTF-8 text, null where not valid."""
    recs = M.distinct_records(_log(spark, tables_dir))
    return recs.select(*OUT_KEY, utf8_text(F.col("key"), empty_as_null=True).alias("key_text"),
                       utf8_text(F.col("value")).alias("value_text"))


def read_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics notes.v2 and shopdb.public.users of the log held by both log tables."""
    log = L.read_log(spark, tables_dir, "msg_log", "change_log")
    return M.distinct_records(L.read_topics(log, ["notes.v2", "shopdb.public.users"]))


def describe_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic and partition with record counts, offset and time ranges."""
    return L.partition_stats(L.read_log(spark, tables_dir, "msg_log", "change_log"))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly records spread over the partitions of each topic."""
    return L.partition_skew(L.read_log(spark, tables_dir, "msg_log", "change_log"))


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole message log as one batch: records, malformed and next offsets."""
    return M.batch_summary(_log(spark, tables_dir), NOW)


def retry_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values sent more than once to a topic."""
    return M.retry_copies(M.distinct_records(_log(spark, tables_dir)))


def assign_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat messages keyed by sender placed into four partitions with dense offsets in seq order."""
    chat = read_table(spark, tables_dir, "chat_messages").select("seq", "sender")
    placed = chat.withColumn("partition", F.pmod(F.crc32(F.encode(F.coalesce(F.col("sender"), F.lit("")),
                                                                  "UTF-8")), F.lit(4)).cast("int"))
    out = dense_offsets(placed, "partition", ["seq"])
    return out.select("seq", F.lit("chat.by_sender").alias("topic"), "partition", "offset")


# ---------------------------------------------------------------- reference SQL

_NOW_SQL = f"'{NOW}'"

_DECODED_SQL = """
  recs AS (SELECT topic, partition, "offset", any_value(value) AS value, any_value(timestamp) AS log_ts
           FROM msg_log GROUP BY topic, partition, "offset"),
  raw AS (SELECT *, try(decode(value)) AS t FROM recs),
  txt AS (SELECT *, CASE WHEN coalesce(json_valid(t), false) THEN t END AS s FROM raw),
  dec AS (
    SELECT *, CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN t IS NULL THEN 'bad_utf8'
      WHEN s IS NULL THEN 'bad_json'
      WHEN json_type(s) <> 'OBJECT' THEN 'not_object'
      WHEN json_type(s, '$.id') IS NULL OR json_type(s, '$.text') IS NULL
           OR json_type(s, '$.timestamp') IS NULL THEN 'missing_key'
      WHEN json_type(s, '$.id') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
           OR json_type(s, '$.text') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
           OR json_type(s, '$.timestamp') NOT IN ('VARCHAR', 'NULL') THEN 'wrong_type'
      END AS error
    FROM txt),
  msg AS (
    SELECT topic, partition, "offset", log_ts, value, error,
           CASE WHEN error IS NULL THEN TRY_CAST(json_extract(s, '$.id') AS BIGINT) END AS id,
           CASE WHEN error IS NULL THEN json_extract_string(s, '$.text') END AS text,
           CASE WHEN error IS NULL THEN json_extract_string(s, '$.timestamp') END AS orig_ts
    FROM dec)"""

DECODED_MESSAGES_SQL = f"""
WITH {_DECODED_SQL}
SELECT topic, partition, "offset", error, id, text,
       CASE WHEN error IS NULL THEN coalesce(nullif(orig_ts, ''), {_NOW_SQL}) END AS timestamp
FROM msg
"""

QUARANTINED_RECORDS_SQL = f"""
WITH {_DECODED_SQL}
SELECT topic, partition, "offset", error, value AS raw FROM msg WHERE error IS NOT NULL
"""

VALID_MESSAGES_SQL = f"""
WITH {_DECODED_SQL}
SELECT topic, partition, "offset", id, text, coalesce(nullif(orig_ts, ''), {_NOW_SQL}) AS timestamp
FROM msg WHERE error IS NULL
"""

UNIQUE_MESSAGES_SQL = f"""
WITH {_DECODED_SQL},
  ok AS (SELECT * FROM msg WHERE error IS NULL),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, id, text, orig_ts
                                 ORDER BY log_ts, partition, "offset") AS rn
    FROM ok WHERE length(orig_ts) >= 1)
SELECT topic, partition, "offset", id, text, orig_ts AS timestamp FROM ranked WHERE rn = 1
UNION ALL
SELECT topic, partition, "offset", id, text, {_NOW_SQL} FROM ok WHERE coalesce(length(orig_ts), 0) = 0
"""

RENDERED_MESSAGES_SQL = f"""
WITH {_DECODED_SQL}
SELECT topic, partition, "offset",
       'Message(id=' || coalesce(id::VARCHAR, 'None') || ', text=''' || coalesce(text, 'None') ||
       ''', timestamp=' || coalesce(nullif(orig_ts, ''), {_NOW_SQL}) || ')' AS line
FROM msg WHERE error IS NULL
"""

FILLED_TIMESTAMPS_SQL = f"""
WITH {_DECODED_SQL}
SELECT topic, partition, "offset", coalesce(nullif(orig_ts, ''), {_NOW_SQL}) AS timestamp,
       coalesce(orig_ts, '') = '' AS filled
FROM msg WHERE error IS NULL
"""

UTF8_TEXT_SQL = """
SELECT topic, partition, "offset",
       CASE WHEN octet_length(key) = 0 THEN NULL ELSE try(decode(key)) END AS key_text,
       try(decode(value)) AS value_text
FROM (SELECT DISTINCT topic, partition, "offset", key, value FROM msg_log)
"""

CHOSEN_TOPICS_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, timestamp FROM (
  SELECT topic, partition, "offset", key, value, timestamp FROM msg_log
  UNION ALL SELECT topic, partition, "offset", key, value, timestamp FROM change_log)
WHERE topic IN ('notes.v2', 'shopdb.public.users')
"""

TOPIC_PARTITIONS_SQL = """
SELECT topic, partition, count(DISTINCT "offset") AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM (SELECT topic, partition, "offset", timestamp FROM msg_log
      UNION ALL SELECT topic, partition, "offset", timestamp FROM change_log)
GROUP BY topic, partition
"""

PARTITION_SPREAD_SQL = """
WITH per AS (
  SELECT topic, partition, count(DISTINCT "offset") AS n
  FROM (SELECT topic, partition, "offset" FROM msg_log
        UNION ALL SELECT topic, partition, "offset" FROM change_log)
  GROUP BY topic, partition)
SELECT topic, count(*) AS partitions, min(n) AS min_records, max(n) AS max_records,
       avg(n) AS avg_records, max(n) / avg(n) AS skew
FROM per GROUP BY topic
"""

BATCH_POSITIONS_SQL = f"""
WITH {_DECODED_SQL}
SELECT topic, partition, count(*) AS records, count(*) FILTER (WHERE error IS NOT NULL) AS malformed,
       max("offset") + 1 AS next_offset
FROM msg GROUP BY topic, partition
"""

REPEATED_VALUES_SQL = """
WITH recs AS (SELECT DISTINCT topic, partition, "offset", value, timestamp FROM msg_log)
SELECT topic, value, count(*) AS copies, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM recs WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
"""
