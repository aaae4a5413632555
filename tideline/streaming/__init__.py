"""Structured Streaming forms of the batch-driven loads (header polling, outbox triggers)."""
