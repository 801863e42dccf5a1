"""tributary: message-log, chat-moderation, change-capture and connector-metric
pipelines written as Spark DataFrame functions.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code runs over batch tables and inside
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
