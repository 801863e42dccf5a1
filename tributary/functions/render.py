"""Readable log lines for messages, moderation decisions and change events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


RULE = "-" * 60

# One JSON token: a string literal, a run of other characters, or a separator.
_JSON_TOKEN = r'"(?:[^"\\]|\\.)*"|[^",:]+|[,:]'


def _shown(col: Column) -> Column:
    """A value as text, with null written None."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def message_line(id_: Column, text: Column, timestamp: Column) -> Column:
    """``Message(id=.., text='..', timestamp=..)`` with text inserted as is."""
    return F.concat(F.lit("Message(id="), _shown(id_), F.lit(", text='"), _shown(text),
                    F.lit("', timestamp="), _shown(timestamp), F.lit(")"))


def moderation_line(outcome: Column, sender: Column, receiver: Column, text: Column) -> Column:
    """Audit line of the moderation processor for a blocked or delivered message."""
    pair = F.concat(_shown(sender), F.lit(" -> "), _shown(receiver))
    return F.when(outcome == "blocked", F.concat(F.lit("[MESSAGE BLOCKED] "), pair)) \
            .otherwise(F.concat(F.lit("[MESSAGE DELIVERED] "), pair, F.lit(": "), _shown(text)))


def spaced_json(compact: Column) -> Column:
    """Compact JSON rewritten with ', ' and ': ' separators; string contents untouched."""
    tokens = F.regexp_extract_all(compact, F.lit(_JSON_TOKEN), 0)
    spaced = F.transform(tokens, lambda t: F.when(t == ",", F.lit(", "))
                         .when(t == ":", F.lit(": ")).otherwise(t))
    return F.coalesce(F.array_join(spaced, ""), F.lit("null"))


def change_entry(topic: Column, partition: Column, offset: Column, op: Column, kind: Column,
                 before: Column, after: Column, raw: Column) -> Column:
    """Multi-line entry of the change consumer: header, images by kind, then a rule."""
    header = F.concat(F.lit("["), topic, F.lit("] partition="), _shown(partition),
                      F.lit(" offset="), _shown(offset), F.lit(" op="), _shown(op))
    a, b = spaced_json(after), spaced_json(before)
    body = (F.when(kind == "CREATE", F.concat(F.lit("  CREATE: "), a))
            .when(kind == "UPDATE", F.concat(F.lit("  UPDATE before: "), b,
                                             F.lit("\n         after : "), a))
            .when(kind == "DELETE", F.concat(F.lit("  DELETE: "), b))
            .when(kind == "READ", F.concat(F.lit("  READ (snapshot): "), a))
            .when(kind == "RAW", F.concat(F.lit("  RAW: "), _shown(raw)))
            .otherwise(F.lit("  TOMBSTONE")))
    return F.concat_ws("\n", header, body, F.lit(RULE))
