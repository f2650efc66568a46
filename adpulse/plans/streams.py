"""Streaming queries run over a landed table replayed as a stream.

Each function lays the landed table out as files below a fresh run folder, streams them
through the production streaming job and returns what the job appended, read back from its
output tables. Report outputs are partial counts per batch; the ``*_stream`` queries return
them summed per key, which must equal the batch report over the same table.

A job starts with its own processing-time trigger, whose first batch runs at once. It is stopped
after that batch and resumes from its checkpoint to read what is left without waiting.
"""

from __future__ import annotations

import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.operators import reports as R
from adpulse.plans.ingest import AD_MESSAGES, FLUME_LINES
from adpulse.plans.jobs import JSON_TABLE_COLUMNS, side_by_side, summarize_tables
from adpulse.schemas import DEVICE_RECORD_COLUMNS
from adpulse.sources.replay import FILE_ROWS, land_as_text_files, land_for_replay, replay_stream
from adpulse.sources.tables import read_table, stream_text_lines
from adpulse.streaming import handlers as H
from adpulse.streaming.jobs import json_stream_job, pipe_stream_job, profile_extract_stream
from adpulse.streaming.outputs import ParquetBatchTables
from adpulse.workspace import new_run_dir

PROFILE_MESSAGES = "profile_messages"
POLL_SECONDS = 0.1

DEVICE_RECORD_DDL = ", ".join(f"{c} string" for c in DEVICE_RECORD_COLUMNS)
REJECT_DDL = "reason string, lines bigint"


def stop_after_first_batch(query: StreamingQuery, timeout_seconds: float = 3600.0) -> None:
    """Waits until a stream with a processing-time trigger has finished a batch, and stops it before the next."""
    deadline = time.monotonic() + timeout_seconds
    try:
        while not (query.recentProgress or query.status["message"].startswith("Waiting for")):
            if query.exception() is not None:
                raise query.exception()
            if time.monotonic() > deadline:
                raise TimeoutError("no batch finished before the deadline")
            time.sleep(POLL_SECONDS)
    finally:
        query.stop()


class Replay:
    """A landed table laid out for replay, with a checkpoint and output tables.

    With ``batches``, it is replayed in at least so many micro-batches, whatever its size.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, table: str, job: str, batches: int = 1):
        self.spark = spark
        self.batches = batches
        self.run = new_run_dir(spark, job)
        source = read_table(spark, tables_dir, table)
        self.schema = source.schema
        file_rows = FILE_ROWS if batches == 1 else min(FILE_ROWS, max(1, source.count() // batches))
        land_for_replay(source, f"{self.run}/landing", file_rows)
        self.checkpoint = f"{self.run}/checkpoint"
        self.tables = ParquetBatchTables(f"{self.run}/tables")

    def stream(self) -> DataFrame:
        return replay_stream(self.spark, f"{self.run}/landing", self.schema, batches=self.batches)

    def run_job(self, job, **options) -> None:
        """Runs ``job`` over the whole table: one batch with its own trigger, then the rest.

        Should the stop ever cut a batch off, the second run replays it under the same batch id and it
        replaces its own partial rows, so every message is counted once either way.
        """
        stop_after_first_batch(job(self.stream(), self.tables, self.checkpoint, **options))
        job(self.stream(), self.tables, self.checkpoint, available_now=True, **options).awaitTermination()

    def read(self, name: str, ddl: str, finished: tuple | None = None) -> DataFrame:
        return self.tables.read(self.spark, name, ddl, finished=finished)


def _json_report_stream(spark, tables_dir, spec: R.ReportSpec) -> DataFrame:
    replay = Replay(spark, tables_dir, AD_MESSAGES, f"{spec.name}_stream")
    replay.run_job(json_stream_job, reports=[spec], device_records=False)
    return replay.tables.totals(spark, spec)


def placement_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch placement counts of the replayed ad topic, summed per key."""
    return _json_report_stream(spark, tables_dir, R.PLACEMENT_HOURLY)


def ad_serving_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch ad-serving counts of the replayed ad topic, summed per key."""
    return _json_report_stream(spark, tables_dir, R.AD_SERVING_HOURLY)


def audience_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch audience counts of the replayed ad topic, summed per key."""
    return _json_report_stream(spark, tables_dir, R.AUDIENCE_HOURLY)


def device_activity_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch device activity counts of the replayed ad topic, summed per key."""
    return _json_report_stream(spark, tables_dir, R.DEVICE_ACTIVITY_HOURLY)


def media_industry_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch media industry counts of the replayed ad topic, summed per key."""
    return _json_report_stream(spark, tables_dir, R.MEDIA_INDUSTRY_HOURLY)


def device_behavior_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's distinct device behaviour records, as appended (repeats across batches stay)."""
    replay = Replay(spark, tables_dir, AD_MESSAGES, "device_behavior_stream")
    replay.run_job(json_stream_job, reports=(), device_records=True)
    return replay.read(H.DEVICE_TABLE, DEVICE_RECORD_DDL)


def ad_serving_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops the ad-serving stream after its first of several batches, restarts it on the same checkpoint,
    and returns everything both runs appended, summed per key."""
    spec = R.AD_SERVING_HOURLY
    replay = Replay(spark, tables_dir, AD_MESSAGES, "ad_serving_stream_restart", batches=3)
    replay.run_job(json_stream_job, reports=[spec], device_records=False)
    return replay.tables.totals(spark, spec)


class FailingOnce:
    """Batch tables of which one write fails the first time, to rehearse a batch that stops halfway."""

    def __init__(self, tables: ParquetBatchTables, batch_id: int, name: str):
        self.tables, self.failing = tables, (batch_id, name)

    def __getattr__(self, attribute: str):
        return getattr(self.tables, attribute)

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        if (batch_id, name) == self.failing:
            self.failing = None
            raise OSError(f"rehearsed failure of {name} in batch {batch_id}")
        self.tables.write(name, df, batch_id)


def json_report_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five hourly reports as the JSON stream stores them after a failure, a replay and two merges.

    The second of several batches fails after some of its tables are written. No reader sees it until the restarted
    stream has replayed it. Finished batches are merged after every other batch and at the end, so each
    report holds one row per key.
    """
    replay = Replay(spark, tables_dir, AD_MESSAGES, "json_report_store", batches=4)
    tables = FailingOnce(replay.tables, 1, R.JSON_HOURLY_REPORTS[-1].name)
    options = {"device_records": False, "available_now": True, "merge_every": 2}
    try:
        json_stream_job(replay.stream(), tables, replay.checkpoint, **options).awaitTermination()
    except StreamingQueryException:
        if tables.failing:
            raise
        json_stream_job(replay.stream(), tables, replay.checkpoint, **options).awaitTermination()
    replay.tables.merge(spark)
    finished = replay.tables.finished(spark)
    return side_by_side({spec.name: replay.read(spec.name, spec.ddl, finished) for spec in R.JSON_HOURLY_REPORTS}, JSON_TABLE_COLUMNS)


def device_behavior_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device behaviour records of all batches, each once."""
    return device_behavior_stream(spark, tables_dir).distinct()


def json_stream_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full JSON stream job over the replayed topic; one summary row per table."""
    replay = Replay(spark, tables_dir, AD_MESSAGES, "json_stream_job")
    replay.run_job(json_stream_job)
    tables = {spec.name: replay.read(spec.name, spec.ddl) for spec in R.JSON_HOURLY_REPORTS}
    tables[H.DEVICE_TABLE] = replay.read(H.DEVICE_TABLE, DEVICE_RECORD_DDL)
    tables[H.JSON_REJECTS] = replay.read(H.JSON_REJECTS, REJECT_DDL)
    return summarize_tables(tables)


def _pipe_report_stream(spark, tables_dir, spec: R.ReportSpec) -> DataFrame:
    replay = Replay(spark, tables_dir, FLUME_LINES, f"{spec.name}_stream")
    replay.run_job(pipe_stream_job, reports=[spec])
    return replay.tables.totals(spark, spec)


def pipe_placement_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch pipe placement counts of the replayed collector lines, summed per key."""
    return _pipe_report_stream(spark, tables_dir, R.PIPE_PLACEMENT_HOURLY)


def pipe_ad_serving_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch pipe ad-serving counts of the replayed collector lines, summed per key."""
    return _pipe_report_stream(spark, tables_dir, R.PIPE_AD_SERVING_HOURLY)


def collector_folder_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-serving counts of each collector file, from a stream over the folder in which the files arrive.

    The first file is there when the stream starts. The others arrive while it is stopped after that
    batch, and it resumes from its checkpoint. Lines end with the record separator (U+001E), so a line may
    hold line breaks.
    """
    run = new_run_dir(spark, "collector_folder_stream")
    lines = read_table(spark, tables_dir, FLUME_LINES)
    first = lines.agg(F.min("file_name")).first()[0]
    tables = ParquetBatchTables(f"{run}/tables")

    def start(**options) -> StreamingQuery:
        arriving = stream_text_lines(spark, f"{run}/files", line_sep="\x1e", by="file_name")
        return pipe_stream_job(arriving, tables, f"{run}/checkpoint", reports=[R.PIPE_AD_SERVING_BY_FILE], carry=["file_name"], **options)

    land_as_text_files(lines.where(F.col("file_name") == F.lit(first)), f"{run}/files", line_sep="\x1e", by="file_name")
    stop_after_first_batch(start())
    land_as_text_files(lines.where(F.col("file_name") != F.lit(first)), f"{run}/files", line_sep="\x1e", by="file_name")
    start(available_now=True).awaitTermination()
    return tables.totals(spark, R.PIPE_AD_SERVING_BY_FILE)


def pipe_stream_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full pipe stream job over the replayed lines; one summary row per table."""
    replay = Replay(spark, tables_dir, FLUME_LINES, "pipe_stream_job")
    replay.run_job(pipe_stream_job)
    tables = {spec.name: replay.read(spec.name, spec.ddl) for spec in R.PIPE_HOURLY_REPORTS}
    tables[H.PIPE_REJECTS] = replay.read(H.PIPE_REJECTS, REJECT_DDL)
    return summarize_tables(tables)


def complete_pipe_stream_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both reports of the pipe stream job over complete lines only, summed per key, side by side."""
    replay = Replay(spark, tables_dir, FLUME_LINES, "complete_pipe_stream")
    replay.run_job(pipe_stream_job, complete_only=True)
    totals = {f"{spec.name}_complete": replay.tables.totals(spark, spec) for spec in R.PIPE_HOURLY_REPORTS}
    return side_by_side(totals, R.PIPE_EVENT_COUNTS.columns)


def profile_extract_stream_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, age and sex of every profile message, as appended by the profile stream."""
    replay = Replay(spark, tables_dir, PROFILE_MESSAGES, "profile_extract_stream")
    replay.run_job(profile_extract_stream)
    return replay.read(H.PROFILE_TABLE, "name string, age string, sex string")


# Reference SQL (DuckDB): every kept profile message once, whatever the batching.
PROFILE_EXTRACT_STREAM_SQL = """SELECT coalesce(json_extract_string(value, '$.name'), 'null') AS name,
  coalesce(json_extract_string(value, '$.age'), 'null') AS age,
  coalesce(json_extract_string(value, '$.sex'), 'null') AS sex
FROM profile_messages
WHERE coalesce(regexp_matches(value, '[^\\x00-\\x20]'), false)
  AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'"""
