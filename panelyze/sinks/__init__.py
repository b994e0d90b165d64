"""Outputs: JSON and CSV exports, and the keyed (upsert) panel table."""
