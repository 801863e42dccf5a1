"""Chat traffic reports: daily moderation totals, block and word statistics, senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.text import filled
from tributary.functions.time import utc_date
from tributary.operators import moderation as M
from tributary.sources.tables import read_table


def _chat(spark, d):
    return read_table(spark, d, "chat_messages")


def _blocks(spark, d):
    return read_table(spark, d, "block_events").select("seq", "user", "blocked_user")


def _words(spark, d):
    return read_table(spark, d, "word_events").select("seq", "word")


def moderation_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of sent_at: messages, invalid, blocked, delivered and masked (snapshot rules)."""
    out = M.moderation_outcomes(_chat(spark, tables_dir), _blocks(spark, tables_dir),
                                _words(spark, tables_dir))
    return (out.groupBy(utc_date(F.col("sent_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("outcome") == "invalid").alias("invalid"),
                 F.count_if(F.col("outcome") == "blocked").alias("blocked"),
                 F.count_if(F.col("outcome") == "delivered").alias("delivered"),
                 F.count_if(F.col("masked")).alias("masked")))


def most_blocked_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty users blocked by the most distinct users (ties in binary order)."""
    b = _blocks(spark, tables_dir).where(filled(F.col("user")) & filled(F.col("blocked_user")))
    per = b.groupBy("blocked_user").agg(F.count_distinct("user").alias("blockers"))
    # Top-k: Spark plans orderBy + limit as a per-partition top-k, then a merge of k rows each.
    top = per.orderBy(F.col("blockers").desc(), F.col("blocked_user")).limit(20)
    rank = Window.orderBy(F.col("blockers").desc(), F.col("blocked_user"))
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "blocked_user", "blockers")


def blocked_pairs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per blocking pair that stopped traffic: messages stopped, first block, last stopped message."""
    chat = _chat(spark, tables_dir).select("seq", "sender", "receiver")
    pairs = M.block_pairs(_blocks(spark, tables_dir))
    hit = chat.join(pairs, (chat["receiver"] == pairs["user"]) & (chat["sender"] == pairs["blocked_user"]))
    return (hit.groupBy("receiver", "sender")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("first_seq").alias("first_block_seq"),
                 F.max("seq").alias("last_message_seq")))


def banned_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dictionary word: delivered texts containing it and its occurrences before masking."""
    chat = M.valid_messages(M.spread(_chat(spark, tables_dir).select("seq", "sender", "receiver", "text")))
    kept = M.drop_blocked(chat, _blocks(spark, tables_dir))
    dictionary = M.banned_dictionary(_words(spark, tables_dir))
    hits = M.word_matches(kept, dictionary).groupBy("word").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("occurrences").alias("occurrences"))
    out = dictionary.words.select("word").join(hits, "word", "left")
    return out.select("word", F.coalesce("messages", F.lit(0)).alias("messages"),
                      F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"))


def conversation_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per directed (sender, receiver) pair with first and last seq."""
    c = _chat(spark, tables_dir).where(F.col("sender").isNotNull() & F.col("receiver").isNotNull())
    return c.groupBy("sender", "receiver").agg(F.count(F.lit(1)).alias("messages"),
                                               F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def approx_daily_active_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct senders per UTC day by HyperLogLog++ (about 1% relative error), exact message counts."""
    c = _chat(spark, tables_dir).where(F.col("sent_at").isNotNull())
    return c.groupBy(utc_date(F.col("sent_at")).alias("day")).agg(
        F.approx_count_distinct(F.when(filled(F.col("sender")), F.col("sender")), 0.01).alias("senders"),
        F.count(F.lit(1)).alias("messages"))


def heavy_hitter_senders(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Senders with at least ``support`` of all messages with a sender.

    Per-sender counts are combined map-side before the shuffle, so even a
    sender with a third of all traffic costs one partial count per task.
    """
    c = _chat(spark, tables_dir).where(F.col("sender").isNotNull())
    total = c.agg(F.count(F.lit(1))).scalar()
    per = c.groupBy("sender").agg(F.count(F.lit(1)).alias("messages"))
    return (per.where(F.col("messages") >= F.lit(support) * total)
            .select("sender", "messages", (F.col("messages") / total).alias("share")))


def chat_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of messages equal in sender, receiver, text and sent_at: producer retries."""
    keys = ["sender", "receiver", "text", "sent_at"]
    c = _chat(spark, tables_dir)
    c = c.where(F.col("sender").isNotNull() & F.col("receiver").isNotNull() &
                F.col("text").isNotNull() & F.col("sent_at").isNotNull())
    g = c.groupBy(*keys).agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("first_seq", "copies", *keys)


# ---------------------------------------------------------------- reference SQL

DAILY_MODERATION_SQL = """
WITH words AS (SELECT coalesce(list(word ORDER BY length(word) DESC, word), []) AS ws
               FROM (SELECT DISTINCT word FROM word_events WHERE length(word) >= 1)),
pairs AS (SELECT DISTINCT "user" AS u, blocked_user AS b FROM block_events
          WHERE "user" IS NOT NULL AND blocked_user IS NOT NULL),
o AS (
  SELECT c.*, CASE
      WHEN NOT (coalesce(length(sender), 0) >= 1 AND coalesce(length(receiver), 0) >= 1
                AND coalesce(length(text), 0) >= 1) THEN 'invalid'
      WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.u = c.receiver AND p.b = c.sender) THEN 'blocked'
      ELSE 'delivered' END AS outcome,
    list_reduce(list_prepend(c.text, words.ws), lambda t, w: replace(t, w, repeat('*', length(w)))) AS masked
  FROM chat_messages c, words)
SELECT CAST(sent_at AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE outcome = 'invalid') AS invalid,
       count(*) FILTER (WHERE outcome = 'blocked') AS blocked,
       count(*) FILTER (WHERE outcome = 'delivered') AS delivered,
       count(*) FILTER (WHERE outcome = 'delivered' AND masked <> text) AS masked
FROM o GROUP BY 1
"""

MOST_BLOCKED_SQL = """
SELECT (row_number() OVER (ORDER BY blockers DESC, blocked_user))::INTEGER AS rank, blocked_user, blockers
FROM (SELECT blocked_user, count(DISTINCT "user") AS blockers FROM block_events
      WHERE length("user") >= 1 AND length(blocked_user) >= 1 GROUP BY blocked_user)
ORDER BY blockers DESC, blocked_user LIMIT 20
"""

BLOCKED_PAIRS_SQL = """
WITH pairs AS (SELECT "user" AS u, blocked_user AS b, min(seq) AS first_seq FROM block_events
               WHERE "user" IS NOT NULL AND blocked_user IS NOT NULL GROUP BY 1, 2)
SELECT c.receiver, c.sender, count(*) AS messages, min(p.first_seq) AS first_block_seq,
       max(c.seq) AS last_message_seq
FROM chat_messages c JOIN pairs p ON p.u = c.receiver AND p.b = c.sender
GROUP BY c.receiver, c.sender
"""

WORD_HITS_SQL = """
WITH dict AS (SELECT DISTINCT word FROM word_events WHERE length(word) >= 1),
pairs AS (SELECT DISTINCT "user" AS u, blocked_user AS b FROM block_events
          WHERE "user" IS NOT NULL AND blocked_user IS NOT NULL),
msgs AS (SELECT * FROM chat_messages c
         WHERE length(sender) >= 1 AND length(receiver) >= 1 AND length(text) >= 1
           AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.u = c.receiver AND p.b = c.sender))
SELECT d.word, count(m.seq) AS messages,
       coalesce(sum((length(m.text) - length(replace(m.text, d.word, ''))) // length(d.word)), 0)::BIGINT
         AS occurrences
FROM dict d LEFT JOIN msgs m ON contains(m.text, d.word)
GROUP BY d.word
"""

CONVERSATION_VOLUME_SQL = """
SELECT sender, receiver, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM chat_messages WHERE sender IS NOT NULL AND receiver IS NOT NULL GROUP BY sender, receiver
"""

HEAVY_HITTERS_SQL = """
WITH n AS (SELECT count(*) AS total FROM chat_messages WHERE sender IS NOT NULL)
SELECT sender, count(*) AS messages, count(*) / any_value(n.total) AS share
FROM chat_messages, n WHERE sender IS NOT NULL GROUP BY sender HAVING count(*) >= 0.01 * any_value(n.total)
"""

RETRIED_MESSAGES_SQL = """
SELECT min(seq) AS first_seq, count(*) AS copies, sender, receiver, text, sent_at FROM chat_messages
WHERE sender IS NOT NULL AND receiver IS NOT NULL AND text IS NOT NULL AND sent_at IS NOT NULL
GROUP BY sender, receiver, text, sent_at HAVING count(*) >= 2
"""
