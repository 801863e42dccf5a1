"""Parquet tables of a data folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.session import new_run_dir

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

CHAT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sender", T.StringType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

BLOCK_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("blocked_user", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

WORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

SAMPLE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

ORDER_DUMP_SCHEMA = T.StructType([
    T.StructField("taken_at", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.TimestampNTZType()),
])

SCHEMAS = {
    "chat_messages": CHAT_SCHEMA,
    "block_events": BLOCK_SCHEMA,
    "word_events": WORD_SCHEMA,
    "msg_log": LOG_SCHEMA,
    "change_log": LOG_SCHEMA,
    "metric_samples": SAMPLE_SCHEMA,
    "order_dumps": ORDER_DUMP_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``tables_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(table: DataFrame, job: str, path: str | None = None) -> DataFrame:
    """Write the result of ``job`` to ``path``, a fresh folder below the work root if none is given, and read it back."""
    path = path or new_run_dir(table.sparkSession, job)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def key_ranges(table: DataFrame, key: str, ranges: int) -> list[str]:
    """Conditions that put each row of ``table`` into one of at most ``ranges`` ranges of ``key`` of about equal size.

    Null keys are in the first.  They also serve as the ``predicates`` of ``spark.read.jdbc``, which then
    reads a database table over that many connections.
    """
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(table.agg(F.percentile_approx(key, shares)).first()[0] or [])) if shares else []
    if not cuts:
        return ["true"]
    inner = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(cuts, cuts[1:], strict=False)]
    return [f"{key} < {cuts[0]} OR {key} IS NULL", *inner, f"{key} >= {cuts[-1]}"]


def read_in_ranges(table: DataFrame, key: str, ranges: int = 8) -> DataFrame:
    """All rows of ``table``, read in parallel ranges of the integer ``key``; each reads only the files that can hold it."""
    return reduce(DataFrame.unionByName, [table.where(condition) for condition in key_ranges(table, key, ranges)])
