"""Incremental updates and compaction of stored tables without a full rebuild. All jobs are idempotent."""
