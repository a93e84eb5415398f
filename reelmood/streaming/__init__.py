"""Structured Streaming jobs and write-once micro-batch outputs."""
