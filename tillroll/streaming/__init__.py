"""Incremental versions of the shop's jobs on Structured Streaming."""
