"""Structured Streaming jobs: checkpointed, restartable, idempotent per batch."""
