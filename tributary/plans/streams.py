"""Streaming jobs over the tables of a data folder, each run to completion.

Every job reads its tables as streams, keeps its state and output in a fresh
folder below the shared work root (``spark.checkpoint.dir``), processes all
available input in bounded micro-batches and returns its output table.
Running the same job again on the same folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.cdc import ORDERS, USERS
from tributary.session import new_run_dir
from tributary.sources.log import consumer_lag
from tributary.sources.tables import read_table
from tributary.streaming import cdc as SC
from tributary.streaming import messages as SM
from tributary.streaming import moderation as SMod
from tributary.streaming.common import read_batches, run_available, table_files, table_stream
from tributary.streaming.drift import watch_orders
from tributary.streaming.windows import ClosingWindows

NOW = "2025-03-06T00:00:00.000000"
# Files that one micro-batch reads at most.
MAX_FILES = 16
SCHEMA, TABLES = "public", ["users", "orders"]
TOPICS = {"users": "shopdb.public.users", "orders": "shopdb.public.orders"}


def _moderate(spark: SparkSession, tables_dir: str, job: str, work_dir: str | None, max_files: int, with_words: bool = True,
              validate: bool = True, compact_every: int = 16) -> tuple[DataFrame, DataFrame]:
    """Run live moderation over the tables; returns the delivered messages and the audit lines.

    Without ``work_dir`` the tables are the whole input and everything is delivered.  With it the job may
    go on later: messages that an earlier rule may still concern wait, and the result shows them as they
    would be delivered if none came.
    """
    work = work_dir or new_run_dir(spark, job)
    words = table_stream(spark, tables_dir, "word_events", max_files) if with_words else None
    state = SMod.run_moderation(table_stream(spark, tables_dir, "chat_messages", max_files),
                                table_stream(spark, tables_dir, "block_events", max_files), words, work,
                                validate, compact_every, ended=work_dir is None)
    delivered = read_batches(spark, f"{work}/delivered", SMod.DELIVERED_SCHEMA)
    audit = read_batches(spark, f"{work}/audit", SMod.AUDIT_SCHEMA)
    if work_dir is None:
        return delivered, audit
    kept, stopped = state.outlook()
    return delivered.unionByName(kept), audit.unionByName(SMod.audit_lines(kept, stopped))


def moderate_chat_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         max_files: int = MAX_FILES, compact_every: int = 16) -> DataFrame:
    """Moderation while block and word rules stream in; rules apply from their first seq on.

    The rules learned so far are merged into a snapshot every ``compact_every`` batches.
    """
    return _moderate(spark, tables_dir, "moderate_chat_stream", work_dir, max_files, compact_every=compact_every)[0]


def moderation_audit_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            max_files: int = MAX_FILES) -> DataFrame:
    """The audit lines the live moderation job writes: one per valid message, blocked or delivered.

    Rules apply from their first seq on, as in :func:`moderate_chat_stream`.
    """
    return _moderate(spark, tables_dir, "moderation_audit_stream", work_dir, max_files)[1]


def stream_block_filter(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        max_files: int = MAX_FILES) -> DataFrame:
    """Messages not blocked as of their arrival, with block lists kept across batches."""
    return _moderate(spark, tables_dir, "stream_block_filter", work_dir, max_files, with_words=False, validate=False)[0]


def blocklist_table_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           max_files: int = MAX_FILES, compact_every: int = 16) -> DataFrame:
    """The per-user block-list table, updated from the block stream batch after batch."""
    work = work_dir or new_run_dir(spark, "blocklist_table_stream")
    writer, table = SMod.rule_table_stream(table_stream(spark, tables_dir, "block_events", max_files),
                                           work, "blocks", compact_every)
    run_available(writer)
    return table.current()


def banned_words_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        max_files: int = MAX_FILES, compact_every: int = 16) -> DataFrame:
    """The banned-word dictionary, updated from the word stream batch after batch."""
    work = work_dir or new_run_dir(spark, "banned_words_stream")
    writer, table = SMod.rule_table_stream(table_stream(spark, tables_dir, "word_events", max_files),
                                           work, "words", compact_every)
    run_available(writer)
    return table.current()


def cdc_change_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      max_files: int = MAX_FILES) -> DataFrame:
    """Classified changes of users and orders written exactly once to a table."""
    work = work_dir or new_run_dir(spark, "cdc_change_stream")
    writer, out_dir = SC.change_stream(table_stream(spark, tables_dir, "change_log", max_files),
                                       SCHEMA, TABLES, work)
    run_available(writer)
    return spark.read.parquet(out_dir).select(*SC.CHANGE_COLUMNS)


def cdc_incremental_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          max_files: int = MAX_FILES) -> DataFrame:
    """Stored users table after merging every batch of change events (orders are merged alongside)."""
    work = work_dir or new_run_dir(spark, "cdc_incremental_merge")
    writer = SC.merge_stream(table_stream(spark, tables_dir, "change_log", max_files), TOPICS, work)
    run_available(writer)
    return SC.current_table(spark, f"{work}/users", list(USERS))


def merged_orders(spark: SparkSession, work_dir: str) -> DataFrame:
    """The stored orders table of a merge job that ran in ``work_dir``."""
    return SC.current_table(spark, f"{work_dir}/orders", list(ORDERS))


def reconcile_orders_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            max_files: int = MAX_FILES) -> DataFrame:
    """Orders in which the source's weekly dumps differ from the table rebuilt from changes, for every dump."""
    work = work_dir or new_run_dir(spark, "reconcile_orders_stream")
    return watch_orders(table_stream(spark, tables_dir, "change_log", max_files),
                        table_stream(spark, tables_dir, "order_dumps", max_files), TOPICS["orders"], work)


def message_positions(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      max_files: int = MAX_FILES) -> DataFrame:
    """Where message ingestion would resume in every partition, compared with the end of the log."""
    work = work_dir or new_run_dir(spark, "message_positions")
    writer, _, _, positions_dir = SM.ingest(table_stream(spark, tables_dir, "msg_log", max_files), work, NOW)
    run_available(writer)
    lag = consumer_lag(read_table(spark, tables_dir, "msg_log"), SM.newest_positions(spark, positions_dir))
    return lag.select("topic", "partition", F.col("committed").alias("next_offset"), "end_offset", "lag")


def change_counts_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         max_files: int = MAX_FILES) -> DataFrame:
    """Hourly change counts per table and kind: closed hours as they were emitted, and the open ones as they stand."""
    work = work_dir or new_run_dir(spark, "change_counts_stream")
    # A partition begins at offset 0, also while the files with its first records are still to come.
    partitions = (table_files(spark, tables_dir, "change_log").select("topic", "partition").distinct()
                  .withColumn("first_offset", F.lit(0).cast("long")))
    windows = ClosingWindows(spark, partitions, SCHEMA, TABLES, work)
    windows.run(table_stream(spark, tables_dir, "change_log", max_files))
    return windows.totals()


def ingest_message_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                       max_files: int = MAX_FILES) -> DataFrame:
    """Consume the message log: valid and quarantined tables plus stored positions per batch."""
    work = work_dir or new_run_dir(spark, "ingest_message_log")
    writer, valid_dir, _, _ = SM.ingest(table_stream(spark, tables_dir, "msg_log", max_files), work, NOW)
    run_available(writer)
    return read_batches(spark, valid_dir, SM.VALID_SCHEMA).select("topic", "partition", "offset", "id", "text",
                                                                  "timestamp")


def dedupe_message_retries_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                  max_files: int = MAX_FILES) -> DataFrame:
    """Valid messages with retries removed by a streaming de-duplication with bounded waiting."""
    work = work_dir or new_run_dir(spark, "dedupe_message_retries_stream")
    writer, out_dir = SM.dedupe_stream(table_stream(spark, tables_dir, "msg_log", max_files), work, NOW)
    run_available(writer)
    return read_batches(spark, out_dir, SM.VALID_SCHEMA).select("topic", "partition", "offset", "id", "text",
                                                                "timestamp")


def message_batch_consumer(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           max_files: int = 1) -> DataFrame:
    """Bounded batches of the log handed to a summarising handler; one row per batch and partition."""
    from tributary.operators.messages import batch_summary
    from tributary.streaming.common import write_batch
    work = work_dir or new_run_dir(spark, "message_batch_consumer")
    out_dir = f"{work}/summaries"

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_summary(batch, NOW).withColumn("batch_id", F.lit(batch_id).cast("long")),
                    out_dir, batch_id)

    run_available(SM.consume_batches(table_stream(spark, tables_dir, "msg_log", max_files), handler,
                                     f"{work}/checkpoint"))
    return read_batches(spark, out_dir, "topic string, partition int, records bigint, malformed bigint, "
                        "next_offset bigint, batch_id bigint")
