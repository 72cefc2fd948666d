"""Incremental jobs on Structured Streaming: arriving sample chunks and identification requests."""
