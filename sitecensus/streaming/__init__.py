"""Streaming versions of the feed jobs (Structured Streaming, checkpointed, restartable)."""
