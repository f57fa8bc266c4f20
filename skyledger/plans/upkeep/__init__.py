"""Incremental, idempotent maintenance of stored tables."""
