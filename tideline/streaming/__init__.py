"""Incremental jobs on Structured Streaming: landed files to raw rows, raw
rows to clean rows and clean rows to dimensions, each a checkpointed query
whose micro-batches are written exactly once."""
