"""Structured Streaming jobs that keep the panel and its analyses current as data lands."""
