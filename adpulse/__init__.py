"""adpulse: Spark jobs that turn raw video-advertising event logs into hourly reports.

The package reads JSON ad messages from a message-queue topic, pipe-delimited collector
lines, and a warehouse log table; validates and parses them once; and builds click and
impression ("expose") reports, device-behaviour tables and time-keyed views as ordinary
DataFrame plans that serve batch backfills and Structured Streaming alike.

Layout:
    functions/  column expressions (blank tests, JSON parsing, time keys)
    sources/    readers and writers (tables, text files, Kafka, JDBC, replay-safe Parquet)
    operators/  DataFrame -> DataFrame transformations (validation, parsing, reports)
    plans/      named queries over a folder of tables, and batch jobs
    streaming/  micro-batch runners for the streaming jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
