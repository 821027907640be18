"""Structured Streaming forms of the relay, cleaner, scorers and sinks.

Sinks are exactly-once across restarts: file sinks record committed files in
their ``_spark_metadata`` log, and ``foreachBatch`` sinks write each
micro-batch into a folder named by its batch id with overwrite, so a retried
batch replaces its own output.  Every query keeps its own checkpoint.
"""
