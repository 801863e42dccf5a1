"""The JSON message log: strict decoding, quarantine, retries, encoding and topic stats.

Log tables have the columns of Spark's Kafka source (topic, partition,
offset, key, value, timestamp).  A replayed export can repeat whole rows;
rows equal in (topic, partition, offset) are one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.json import is_json_object, is_strict_json, numbers_as_strings
from tributary.functions.render import message_line
from tributary.functions.text import decode_utf8
from tributary.functions.time import parse_iso_utc
from tributary.operators.evaluation import evaluate_once
from tributary.operators.offsets import dense_offsets

RECORD_KEY = ["topic", "partition", "offset"]

ERRORS = ("null_value", "bad_utf8", "bad_json", "not_object", "missing_key", "wrong_type")


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a record are equal everywhere."""
    return log.dropDuplicates(RECORD_KEY)


def _field(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed, f"$.{name}", "variant")


def decode_records(records: DataFrame, now: str) -> DataFrame:
    """Strictly decode message values into id, text and timestamp, or name the error.

    Adds ``error`` (first of null_value, bad_utf8, bad_json, not_object,
    missing_key, wrong_type), ``id``, ``text``, ``original_timestamp`` and
    ``timestamp_text`` (the original, or ``now`` when null or empty).  A
    number as text keeps its JSON spelling.  A repeated key takes its last
    value; extra keys are ignored.
    """
    # Variant parsing keeps the last of repeated keys instead of failing.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = decode_utf8(F.col("value"))
    kinds = {k: F.schema_of_variant(_field(F.col("_parsed"), k)) for k in ("id", "text", "timestamp")}
    missing = kinds["id"].isNull() | kinds["text"].isNull() | kinds["timestamp"].isNull()
    id_ok = kinds["id"].isin("BIGINT", "VOID")
    text_ok = kinds["text"].isin("STRING", "VOID", "BIGINT", "DOUBLE") | kinds["text"].startswith("DECIMAL")
    ts_ok = kinds["timestamp"].isin("STRING", "VOID")
    error = (F.when(F.col("value").isNull(), F.lit("null_value"))
             .when(F.col("_text").isNull(), F.lit("bad_utf8"))
             .when(~F.col("_strict"), F.lit("bad_json"))
             .when(~is_json_object(F.col("_text")), F.lit("not_object"))
             .when(missing, F.lit("missing_key"))
             .when(~(id_ok & text_ok & ts_ok), F.lit("wrong_type")))
    ok = F.col("error").isNull()
    orig_ts = F.try_variant_get(F.col("_parsed"), "$.timestamp", "string")
    # Numbers are rare as text: only such records are parsed again, for the number as it is written.
    spelled = F.try_variant_get(F.try_parse_json(numbers_as_strings(F.col("_text"))), "$.text", "string")
    message = F.when(kinds["text"].isin("STRING", "VOID"), F.try_variant_get(F.col("_parsed"), "$.text", "string")).otherwise(spelled)
    # Both parses run once per record although later steps filter on the error.
    checked = evaluate_once(records.withColumn("_text", text),
                            _parsed=F.try_parse_json(F.col("_text")),
                            _strict=is_strict_json(F.col("_text")))
    return (checked
            .withColumn("error", error)
            .withColumn("id", F.when(ok, F.try_variant_get(F.col("_parsed"), "$.id", "bigint")))
            .withColumn("text", F.when(ok, message))
            .withColumn("original_timestamp", F.when(ok, orig_ts))
            .withColumn("timestamp_text", F.when(ok, default_timestamp(F.col("original_timestamp"), now)))
            .drop("_text", "_parsed", "_strict"))


def default_timestamp(ts: Column, now: str) -> Column:
    """The current time (given as ``now``) when ``ts`` is null or empty; else ``ts`` unchanged."""
    return F.when(ts.isNull() | (ts == ""), F.lit(now)).otherwise(ts)


def decode_messages(log: DataFrame, now: str) -> DataFrame:
    """Per distinct record: error or the decoded id, text and (defaulted) timestamp."""
    dec = decode_records(distinct_records(log), now)
    return dec.select(*RECORD_KEY, "error", "id", "text", F.col("timestamp_text").alias("timestamp"))


def split_malformed(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad) halves of the output of :func:`decode_records`."""
    return decoded.where(F.col("error").isNull()), decoded.where(F.col("error").isNotNull())


def valid_messages(log: DataFrame, now: str) -> DataFrame:
    """Decoded messages without error, with the log timestamp and original timestamp kept."""
    good, _ = split_malformed(decode_records(distinct_records(log), now))
    return good


def quarantine(log: DataFrame, now: str) -> DataFrame:
    """Malformed records with the error and the raw value bytes."""
    _, bad = split_malformed(decode_records(distinct_records(log), now))
    return bad.select(*RECORD_KEY, "error", F.col("value").alias("raw"))


def dedupe_retries(messages: DataFrame) -> DataFrame:
    """One row per message: topic, id, text and original timestamp agree (non-empty timestamp).

    The kept copy has the earliest log timestamp, then smallest partition,
    then offset.  Messages without an original timestamp are never merged.
    """
    mergeable = F.coalesce(F.length("original_timestamp") >= 1, F.lit(False))
    cols = messages.columns
    row = F.struct(*[F.col(c) for c in cols])
    order = F.struct("timestamp", "partition", "offset")
    # A message that may not be merged forms a group of its own through its
    # log position, so one aggregation over one read handles both cases.
    alone = F.when(~mergeable, F.struct("topic", "partition", "offset"))
    return (messages.groupBy("topic", "id", "text", "original_timestamp", alone.alias("_alone"))
            .agg(F.min_by(row, order).alias("r")).select("r.*"))


def encode_messages(messages: DataFrame, out_col: str = "json") -> DataFrame:
    """Add ``out_col``: compact JSON of id, text, timestamp in that order, nulls kept."""
    obj = F.struct(F.col("id"), F.col("text"), F.col("timestamp"))
    return messages.withColumn(out_col, F.to_json(obj, {"ignoreNullFields": "false"}))


def render_messages(messages: DataFrame) -> DataFrame:
    return messages.select(*RECORD_KEY, message_line(F.col("id"), F.col("text"), F.col("timestamp"))
                           .alias("line"))


def parse_message_times(messages: DataFrame) -> DataFrame:
    """``ts``: the message timestamp read as UTC; ``skew_ms``: log time minus ts in whole
    milliseconds, rounded toward zero (integral division truncates)."""
    ts = parse_iso_utc(F.col("timestamp_text"))
    diff = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("ts"))
    return (messages.withColumn("ts", ts)
            .withColumn("_diff", diff)
            .withColumn("skew_ms", F.expr("_diff div 1000"))
            .drop("_diff"))


def republish(messages: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Records of ``topic`` for unkeyed messages: partition by hash, dense offsets, JSON value."""
    enc = encode_messages(messages, "_json")
    placed = enc.withColumn("_p", F.pmod(F.xxhash64(*RECORD_KEY), F.lit(partitions)).cast("int"))
    numbered = dense_offsets(placed, "_p", RECORD_KEY, out_col="_offset")
    return numbered.select(F.lit(topic).alias("topic"), F.col("_p").alias("partition"),
                           F.col("_offset").alias("offset"), F.lit(None).cast("binary").alias("key"),
                           F.encode(F.col("_json"), "UTF-8").alias("value"))


def retry_copies(records: DataFrame) -> DataFrame:
    """Values held by two or more records of a topic, byte for byte."""
    return (records.where(F.col("value").isNotNull())
            .groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time"))
            .where(F.col("copies") >= 2))


def batch_summary(batch: DataFrame, now: str) -> DataFrame:
    """Per topic and partition of a batch: records, malformed ones and the offset to resume from."""
    dec = decode_records(distinct_records(batch), now)
    return (dec.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("error").isNotNull()).alias("malformed"),
                 (F.max("offset") + 1).alias("next_offset")))
