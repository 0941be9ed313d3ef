"""Structured Streaming ingestion from files to tables, with exactly-once output across restarts and replays."""
