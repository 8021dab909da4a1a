"""Exactly-once ingestion of landed responses and lookup files into the raw layer."""
