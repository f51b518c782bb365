"""Restartable incremental loads over the lake with Structured Streaming."""
