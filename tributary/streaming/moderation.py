"""Streaming moderation with block and word rules that arrive as streams.

Messages and rules come in as one stream of tagged events.  Every batch

1. stores its new rules, by batch (idempotent on replay), and how far each rule stream has come;
2. moderates the messages, new and waiting ones, that both rule streams have passed, as of their
   ``seq``: a rule applies only when its first ``seq`` is smaller than the message's;
3. keeps the other messages in a table of waiting messages, as an earlier rule may still come.

The result therefore does not depend on how the input is cut into files, batches and runs, or on
which stream is ahead.  Delivered messages are never recalled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.render import moderation_line
from tributary.operators import moderation as M
from tributary.streaming.common import AddOnlyTable, read_batch, run_available, write_batch

PAIR_SCHEMA = "user string, blocked_user string, first_seq bigint"
WORD_SCHEMA = "word string, first_seq bigint"
DELIVERED_SCHEMA = "seq bigint, sender string, receiver string, text string"
AUDIT_SCHEMA = "seq bigint, line string"
REACHED_SCHEMA = "kind string, seq bigint"
MESSAGE, BLOCK, WORD = "message", "block", "word"
BEFORE_ALL = -(1 << 63)


def _first_seen(keys: list[str]):
    return lambda rows: rows.groupBy(*keys).agg(F.min("first_seq").alias("first_seq"))


class RuleStore:
    """Block pairs and banned words learned so far, as add-only tables with snapshots.

    A batch writes only its new rules; reading the rules in force reads one
    snapshot and fewer than ``compact_every`` batch folders, however long the
    stream has run.
    """

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 16):
        self.blocks = AddOnlyTable(spark, f"{folder}/blocks", PAIR_SCHEMA,
                                   _first_seen(["user", "blocked_user"]), compact_every)
        self.words = AddOnlyTable(spark, f"{folder}/words", WORD_SCHEMA, _first_seen(["word"]), compact_every)

    def add_blocks(self, batch: DataFrame, batch_id: int) -> None:
        self.blocks.add(M.block_pairs(batch.select("seq", "user", "blocked_user")), batch_id)

    def add_words(self, batch: DataFrame, batch_id: int) -> None:
        self.words.add(batch.where(F.length("word") >= 1).groupBy("word").agg(F.min("seq").alias("first_seq")), batch_id)

    def block_rules(self, upto: int) -> DataFrame:
        """Rules of the batches up to ``upto``, shaped like block events (user, blocked_user, seq) for the join."""
        return self.blocks.current(upto).withColumnRenamed("first_seq", "seq")

    def word_rules(self, upto: int) -> DataFrame:
        return self.words.current(upto).withColumnRenamed("first_seq", "seq")


def tagged_events(chat: DataFrame, blocks: DataFrame, words: DataFrame | None) -> DataFrame:
    """Messages and rules as one stream; a block names its user as ``receiver`` and a word is a ``text``."""
    none = F.lit(None).cast("string")
    parts = [chat.select(F.lit(MESSAGE).alias("kind"), "seq", "sender", "receiver", "text"),
             blocks.select(F.lit(BLOCK).alias("kind"), "seq", F.col("blocked_user").alias("sender"),
                           F.col("user").alias("receiver"), none.alias("text"))]
    if words is not None:
        parts.append(words.select(F.lit(WORD).alias("kind"), "seq", none.alias("sender"), none.alias("receiver"),
                                  F.col("word").alias("text")))
    return reduce(DataFrame.unionByName, parts)


class Moderation:
    """The state of a live moderation job in ``work_dir`` and what each batch does to it.

    ``with_words=False, validate=False`` is the plain block filter.  A rule stream passes a ``seq`` with
    any row that has a larger one, also with a row that names nothing: a rule stream that is often
    silent should send such rows, or messages wait for its next rule.
    """

    def __init__(self, spark: SparkSession, work_dir: str, with_words: bool = True, validate: bool = True,
                 compact_every: int = 16):
        self.spark, self.work_dir, self.with_words, self.validate = spark, work_dir, with_words, validate
        self.rules = RuleStore(spark, f"{work_dir}/rules", compact_every)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rules = batch.where(F.col("kind") == BLOCK)
        self.rules.add_blocks(rules.select("seq", F.col("receiver").alias("user"), F.col("sender").alias("blocked_user")),
                              batch_id)
        if self.with_words:
            self.rules.add_words(batch.where(F.col("kind") == WORD).select("seq", F.col("text").alias("word")), batch_id)
        messages = batch.where(F.col("kind") == MESSAGE).drop("kind")
        if batch_id:
            messages = messages.unionByName(self.waiting(batch_id - 1))
        passed = F.col("seq") <= self.advance(batch, batch_id)
        write_batch(messages.where(~passed), f"{self.work_dir}/waiting", batch_id)
        self.deliver(messages.where(passed), batch_id, batch_id)
        batch.unpersist()

    def advance(self, batch: DataFrame, batch_id: int) -> int:
        """Store the largest ``seq`` of each rule stream so far and return the one that all have reached."""
        reached = {BLOCK: BEFORE_ALL, **({WORD: BEFORE_ALL} if self.with_words else {})}
        if batch_id:
            reached |= {r.kind: r.seq for r in read_batch(self.spark, f"{self.work_dir}/reached", REACHED_SCHEMA,
                                                          batch_id - 1).collect()}
        for kind, seq in batch.where(F.col("kind") != MESSAGE).groupBy("kind").agg(F.max("seq")).collect():
            reached[kind] = max(reached[kind], seq)
        write_batch(self.spark.createDataFrame(list(reached.items()), REACHED_SCHEMA).coalesce(1),
                    f"{self.work_dir}/reached", batch_id)
        return min(reached.values())

    def waiting(self, batch_id: int) -> DataFrame:
        """Messages that an earlier rule may still concern, as of a batch."""
        return read_batch(self.spark, f"{self.work_dir}/waiting", DELIVERED_SCHEMA, batch_id)

    def moderated(self, messages: DataFrame, upto: int) -> tuple[DataFrame, DataFrame]:
        """Delivered and blocked messages under the rules of the batches up to ``upto``."""
        valid = M.valid_messages(messages) if self.validate else messages
        blocks = self.rules.block_rules(upto)
        kept = M.drop_blocked(valid, blocks, asof=True)
        if self.with_words:
            kept = M.censor(kept, M.banned_dictionary(self.rules.word_rules(upto)), asof=True)
        return kept.select("seq", "sender", "receiver", "text"), M.blocked_messages(valid, blocks, asof=True)

    def deliver(self, messages: DataFrame, batch_id: int, upto: int) -> None:
        """Moderate messages and write the delivered ones and the audit lines."""
        kept, stopped = self.moderated(messages, upto)
        write_batch(kept, f"{self.work_dir}/delivered", batch_id)
        # The audit reads the delivered rows back instead of masking them again.
        kept = read_batch(self.spark, f"{self.work_dir}/delivered", DELIVERED_SCHEMA, batch_id)
        write_batch(audit_lines(kept, stopped), f"{self.work_dir}/audit", batch_id)

    def last_batch(self) -> int | None:
        """The newest batch that is done; None before the first."""
        return self.spark.read.schema("batch long").parquet(f"{self.work_dir}/reached").agg(F.max("batch")).first()[0]

    def finish(self) -> None:
        """Deliver the waiting messages as well: the input has ended, and no rule can come before them."""
        last = self.last_batch()
        if last is not None:
            self.deliver(self.waiting(last), last + 1, last)

    def outlook(self) -> tuple[DataFrame, DataFrame]:
        """What :meth:`finish` would deliver and block now; nothing is written and a later rule may change it."""
        last = self.last_batch()
        return self.moderated(self.waiting(last), last)


def audit_lines(kept: DataFrame, stopped: DataFrame) -> DataFrame:
    """One line for each delivered or blocked message, as the live job logs them."""
    def lines(outcome: str, rows: DataFrame, text: Column) -> DataFrame:
        return rows.select("seq", moderation_line(F.lit(outcome), F.col("sender"), F.col("receiver"), text).alias("line"))

    return lines("blocked", stopped, F.lit(None)).unionByName(lines("delivered", kept, F.col("text")))


def run_moderation(chat: DataFrame, blocks: DataFrame, words: DataFrame | None, work_dir: str, validate: bool = True,
                   compact_every: int = 16, ended: bool = False) -> Moderation:
    """Moderate until the available input is consumed; a later run in ``work_dir`` goes on from there.

    With ``ended``, no more input will ever come, so no message is left waiting.
    """
    job = Moderation(chat.sparkSession, work_dir, words is not None, validate, compact_every)
    run_available(tagged_events(chat, blocks, words).writeStream.foreachBatch(job.handle)
                  .option("checkpointLocation", f"{work_dir}/checkpoint"))
    if ended:
        job.finish()
    return job


BLOCKLIST_SCHEMA = "user string, blocked array<string>, first_seq bigint"
DICTIONARY_SCHEMA = "word string, first_seq bigint, times bigint"


def _merge_blocklists(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("blocked")))).alias("blocked"),
        F.min("first_seq").alias("first_seq"))


def _merge_dictionary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(F.min("first_seq").alias("first_seq"),
                                    F.sum("times").cast("long").alias("times"))


def rule_table(spark: SparkSession, work_dir: str, kind: str, compact_every: int = 16) -> AddOnlyTable:
    """The block-list table (``kind='blocks'``) or dictionary (``kind='words'``) of a rule stream."""
    if kind == "blocks":
        return AddOnlyTable(spark, f"{work_dir}/table", BLOCKLIST_SCHEMA, _merge_blocklists, compact_every)
    return AddOnlyTable(spark, f"{work_dir}/table", DICTIONARY_SCHEMA, _merge_dictionary, compact_every)


def rule_table_stream(events: DataFrame, work_dir: str, kind: str, compact_every: int = 16):
    """Keep the block-list table (``kind='blocks'``) or dictionary (``kind='words'``) current.

    Each batch stores its partial aggregate; the table is the merge of the
    newest snapshot and the batches after it (see :class:`AddOnlyTable`).
    Returns the stream writer and the table, read with ``table.current()``.
    """
    table = rule_table(events.sparkSession, work_dir, kind, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if kind == "blocks":
            part = M.build_blocklists(batch.select("seq", "user", "blocked_user"))
        else:
            part = M.build_banned_words(batch.select("seq", "word"))
        table.add(part, batch_id)

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work_dir}/checkpoint")
    return writer, table
