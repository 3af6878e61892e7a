"""Structured Streaming jobs: featurize and score intake messages, count and trend.

Streams are built from the same operators as the batch jobs. Sources are the
Kafka topic or a folder of captured topic rows; sinks are the native Parquet
file sink (exactly once through its commit log) or ``foreachBatch`` writers
that overwrite one folder per batch id, so a retried batch replaces its own
output instead of adding to it.
"""
