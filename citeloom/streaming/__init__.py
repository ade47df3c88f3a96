"""Streaming ingestion of snapshot lines into tables, with exactly-once semantics across restarts."""
