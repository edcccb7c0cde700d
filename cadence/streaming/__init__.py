"""Structured Streaming forms of the jobs: file-stream sources with declared
schemas, checkpointed queries and idempotent ``foreachBatch`` sinks."""
