"""Stroke-risk analytics on Spark.

The package cleans and profiles patient records, fits a reusable feature
state, trains and evaluates a class-weighted random forest, decodes and
scores intake messages in batch and as Structured Streaming jobs, and
reports on the stored prediction log.

Layout:

* ``functions`` - column expressions (parsing, hashing, time buckets, JSON).
* ``sources``   - readers and writers (Parquet tables, CSV, topic, JDBC).
* ``operators`` - DataFrame-to-DataFrame operators.
* ``plans``     - end-to-end jobs that read tables from a folder.
* ``streaming`` - Structured Streaming jobs and sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
