"""Moderation jobs over the chat tables of a data folder.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the SQL
constants state the same results in plain SQL over the same tables and are
used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import moderation as M
from tributary.sources.tables import read_table, stored


# Topic the accepted chat messages are published to, and its partition count.
CHAT_TOPIC = "messages"
CHAT_PARTITIONS = 4


def _chat(spark, d):
    return read_table(spark, d, "chat_messages")


def _blocks(spark, d):
    return read_table(spark, d, "block_events").select("seq", "user", "blocked_user")


def _words(spark, d):
    return read_table(spark, d, "word_events").select("seq", "word")


def moderate_chat(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver messages under all rules (snapshot) to ``out_dir``: valid, not blocked, masked."""
    return stored(M.moderate(_chat(spark, tables_dir), _blocks(spark, tables_dir), _words(spark, tables_dir)), "moderate_chat", out_dir)


def moderate_chat_asof(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver messages to ``out_dir`` where each rule applies only after its first seq."""
    delivered = M.moderate(_chat(spark, tables_dir), _blocks(spark, tables_dir), _words(spark, tables_dir), asof=True)
    return stored(delivered, "moderate_chat_asof", out_dir)


def recheck_delivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered live that today's full rules would block or mask differently."""
    then, now = moderate_chat_asof(spark, tables_dir), moderate_chat(spark, tables_dir)
    both = then.withColumnRenamed("text", "delivered_text").join(now.select("seq", F.col("text").alias("current_text")), "seq", "left")
    return (both.where(~F.col("delivered_text").eqNullSafe(F.col("current_text")))
            .select("seq", "sender", "receiver", F.when(F.col("current_text").isNull(), "blocked").otherwise("words").alias("problem"),
                    "delivered_text", "current_text"))


def validate_chat(spark: SparkSession, tables_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Accept or reject each message, name the failing fields and set the rejected messages aside in ``rejected_dir``."""
    chat = _chat(spark, tables_dir)
    stored(chat.where(~M.is_valid_chat()), "validate_chat", rejected_dir)
    return M.validate_chat(chat)


def drop_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose receiver has not blocked their sender, with all blocks."""
    chat = _chat(spark, tables_dir).select("seq", "sender", "receiver", "text")
    return M.drop_blocked(chat, _blocks(spark, tables_dir))


def blocked_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stopped by a block of the sender by the receiver."""
    chat = _chat(spark, tables_dir).select("seq", "sender", "receiver")
    return M.blocked_messages(chat, _blocks(spark, tables_dir))


def censor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message masked with the words in force when it arrived."""
    return M.censor_messages(_chat(spark, tables_dir).select("seq", "text"), _words(spark, tables_dir))


def build_blocklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the sorted set of users they blocked and their first seq."""
    return M.build_blocklists(_blocks(spark, tables_dir))


def build_banned_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The banned-word dictionary with first seq and row count per word."""
    return M.build_banned_words(_words(spark, tables_dir))


def render_moderation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit line per valid message: blocked, or delivered with its masked text."""
    from tributary.functions.render import moderation_line
    out = M.moderation_outcomes(_chat(spark, tables_dir).select("seq", "sender", "receiver", "text"),
                                _blocks(spark, tables_dir), _words(spark, tables_dir))
    return out.where(F.col("outcome") != "invalid").select(
        "seq", moderation_line(F.col("outcome"), F.col("sender"), F.col("receiver"),
                               F.col("delivered_text")).alias("line"))


def moderation_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat message with its outcome under all rules: invalid, blocked or delivered.

    Delivered messages carry their masked text and whether masking changed it;
    this is the table behind the daily totals and the audit lines.
    """
    out = M.moderation_outcomes(_chat(spark, tables_dir).select("seq", "sender", "receiver", "text"),
                                _blocks(spark, tables_dir), _words(spark, tables_dir))
    return out.select("seq", "sender", "receiver", "outcome", "delivered_text", "masked")


def produce_chat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted chat messages published to the chat topic as JSON records keyed by sender.

    Invalid messages are refused at ingress, as the send endpoint does; the
    rest keep arrival (seq) order within each of the topic's partitions.
    """
    from tributary.sources.log import publish
    valid = M.valid_messages(_chat(spark, tables_dir).select("seq", "sender", "receiver", "text"))
    return publish(valid, CHAT_TOPIC, list(M.CHAT_FIELDS), CHAT_PARTITIONS, ["seq"], key="sender")


# ---------------------------------------------------------------- reference SQL

_DICT_SQL = """
  dict AS (
    SELECT coalesce(list(struct_pack(w := word, s := first_seq)
                         ORDER BY length(word) DESC, word), []) AS ws
    FROM (SELECT word, min(seq) AS first_seq FROM word_events
          WHERE length(word) >= 1 GROUP BY word))"""

_PAIRS_SQL = """
  pairs AS (
    SELECT "user" AS u, blocked_user AS b, min(seq) AS first_seq FROM block_events
    WHERE "user" IS NOT NULL AND blocked_user IS NOT NULL GROUP BY 1, 2)"""

_MASK = ("list_reduce(list_prepend({text}, list_transform({words}, lambda e: e.w)), "
         "lambda t, w: replace(t, w, repeat('*', length(w))))")

MODERATED_MESSAGES_SQL = f"""
WITH {_DICT_SQL}, {_PAIRS_SQL}
SELECT c.seq, c.sender, c.receiver, {_MASK.format(text='c.text', words='dict.ws')} AS text
FROM chat_messages c, dict
WHERE length(c.sender) >= 1 AND length(c.receiver) >= 1 AND length(c.text) >= 1
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.u = c.receiver AND p.b = c.sender)
"""

MODERATED_MESSAGES_ASOF_SQL = f"""
WITH {_DICT_SQL}, {_PAIRS_SQL}
SELECT c.seq, c.sender, c.receiver,
       {_MASK.format(text='c.text', words='list_filter(dict.ws, lambda e: e.s < c.seq)')} AS text
FROM chat_messages c, dict
WHERE length(c.sender) >= 1 AND length(c.receiver) >= 1 AND length(c.text) >= 1
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.u = c.receiver AND p.b = c.sender
                  AND p.first_seq < c.seq)
"""

CHAT_VALIDATION_SQL = """
SELECT seq, len(failed) = 0 AS accepted, failed FROM (
  SELECT seq, list_filter([CASE WHEN coalesce(length(sender), 0) = 0 THEN 'sender' END,
                           CASE WHEN coalesce(length(receiver), 0) = 0 THEN 'receiver' END,
                           CASE WHEN coalesce(length(text), 0) = 0 THEN 'text' END],
                          lambda x: x IS NOT NULL) AS failed
  FROM chat_messages)
"""

UNBLOCKED_MESSAGES_SQL = f"""
WITH {_PAIRS_SQL}
SELECT seq, sender, receiver, text FROM chat_messages c
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.u = c.receiver AND p.b = c.sender)
"""

BLOCKED_MESSAGES_SQL = f"""
WITH {_PAIRS_SQL}
SELECT seq, sender, receiver FROM chat_messages c
WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.u = c.receiver AND p.b = c.sender)
"""

CENSORED_MESSAGES_SQL = f"""
WITH {_DICT_SQL}
SELECT seq, masked AS text, coalesce(masked <> text, false) AS masked FROM (
  SELECT c.seq, c.text,
         {_MASK.format(text='c.text', words='list_filter(dict.ws, lambda e: e.s < c.seq)')} AS masked
  FROM chat_messages c, dict)
"""

BLOCKLISTS_SQL = """
SELECT "user", coalesce(list_sort(list(DISTINCT blocked_user) FILTER (WHERE blocked_user IS NOT NULL)),
                        []) AS blocked,
       min(seq) AS first_seq
FROM block_events WHERE "user" IS NOT NULL GROUP BY "user"
"""

BANNED_WORDS_SQL = """
SELECT word, min(seq) AS first_seq, count(*) AS times FROM word_events
WHERE length(word) >= 1 GROUP BY word
"""

MODERATION_LOG_SQL = f"""
WITH {_DICT_SQL}, {_PAIRS_SQL}
SELECT c.seq,
       CASE WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.u = c.receiver AND p.b = c.sender)
            THEN '[MESSAGE BLOCKED] ' || c.sender || ' -> ' || c.receiver
            ELSE '[MESSAGE DELIVERED] ' || c.sender || ' -> ' || c.receiver || ': ' ||
                 {_MASK.format(text='c.text', words='dict.ws')} END AS line
FROM chat_messages c, dict
WHERE length(c.sender) >= 1 AND length(c.receiver) >= 1 AND length(c.text) >= 1
"""

UNBLOCKED_ASOF_SQL = f"""
WITH {_PAIRS_SQL}
SELECT seq, sender, receiver, text FROM chat_messages c
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.u = c.receiver AND p.b = c.sender AND p.first_seq < c.seq)
"""

MODERATION_OUTCOMES_SQL = f"""
WITH {_DICT_SQL}, {_PAIRS_SQL},
  o AS (
    SELECT c.seq, c.sender, c.receiver, c.text, CASE
        WHEN NOT (coalesce(length(c.sender), 0) >= 1 AND coalesce(length(c.receiver), 0) >= 1
                  AND coalesce(length(c.text), 0) >= 1) THEN 'invalid'
        WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.u = c.receiver AND p.b = c.sender) THEN 'blocked'
        ELSE 'delivered' END AS outcome,
      {_MASK.format(text='c.text', words='dict.ws')} AS m
    FROM chat_messages c, dict)
SELECT seq, sender, receiver, outcome, CASE WHEN outcome = 'delivered' THEN m END AS delivered_text,
       coalesce(outcome = 'delivered' AND m <> text, false) AS masked
FROM o
"""

MODERATION_LOG_ASOF_SQL = f"""
WITH {_DICT_SQL}, {_PAIRS_SQL}
SELECT c.seq,
       CASE WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.u = c.receiver AND p.b = c.sender AND p.first_seq < c.seq)
            THEN '[MESSAGE BLOCKED] ' || c.sender || ' -> ' || c.receiver
            ELSE '[MESSAGE DELIVERED] ' || c.sender || ' -> ' || c.receiver || ': ' ||
                 {_MASK.format(text='c.text', words='list_filter(dict.ws, lambda e: e.s < c.seq)')} END AS line
FROM chat_messages c, dict
WHERE length(c.sender) >= 1 AND length(c.receiver) >= 1 AND length(c.text) >= 1
"""

RECHECKED_MESSAGES_SQL = f"""
SELECT t.seq, t.sender, t.receiver, CASE WHEN n.seq IS NULL THEN 'blocked' ELSE 'words' END AS problem,
       t.text AS delivered_text, n.text AS current_text
FROM ({MODERATED_MESSAGES_ASOF_SQL}) t LEFT JOIN ({MODERATED_MESSAGES_SQL}) n ON n.seq = t.seq
WHERE n.text IS DISTINCT FROM t.text
"""
