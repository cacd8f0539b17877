"""Readers of stored tables, topic scans and sinks."""
