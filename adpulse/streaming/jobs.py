"""The streaming jobs: JSON ad messages, pipe collector lines and profile messages.

Each job takes any streaming DataFrame with the message (or line) columns, for example
:func:`adpulse.sources.kafka.read_kafka_lines` in production or
:func:`adpulse.sources.replay.replay_stream` for a landed table, and a table writer from
:mod:`adpulse.streaming.outputs`. Progress is kept in ``checkpoint``: a restarted job
resumes after the last finished batch. Production triggers are processing-time
intervals; ``available_now`` processes what is there and stops (backfills, tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adpulse.operators.reports import JSON_HOURLY_REPORTS, PIPE_HOURLY_REPORTS
from adpulse.streaming.handlers import JsonReportBatch, PipeReportBatch, ProfileExtractBatch

JSON_TRIGGER = "600 seconds"
PIPE_TRIGGER = "60 seconds"
PROFILE_TRIGGER = "60 seconds"
#: Batches between two merges of the finished ones.
MERGE_EVERY = 100


def start_micro_batches(stream: DataFrame, handler, checkpoint: str, trigger: str,
                        available_now: bool = False, name: str | None = None,
                        merge_every: int | None = None) -> StreamingQuery:
    """Starts ``stream`` with ``handler`` called once per micro-batch.

    A batch that was finished before the stream stopped isn't handled again. After every
    ``merge_every`` batches, the finished ones are merged in the tables.
    """
    tables = handler.tables

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not tables.is_finished(batch.sparkSession, batch_id):
            handler(batch, batch_id)
        if merge_every and (batch_id + 1) % merge_every == 0:
            tables.merge(batch.sparkSession)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def json_stream_job(messages: DataFrame, tables, checkpoint: str, reports=JSON_HOURLY_REPORTS,
                    device_records=True, trigger: str = JSON_TRIGGER,
                    available_now: bool = False, stage_dir: str | None = None,
                    merge_every: int | None = MERGE_EVERY) -> StreamingQuery:
    """Five hourly click/expose reports, device records and reject counts per batch.

    ``device_records``: ``True``/``"distinct"`` (distinct records per batch), ``"log"`` (one
    record per device event with a MAC address) or ``False``. ``stage_dir``: stage each
    parsed batch as Parquet in this shared folder instead of persisting it.
    """
    handler = JsonReportBatch(tables, reports, device_records=device_records, stage_dir=stage_dir)
    return start_micro_batches(messages.select("kafka_partition", "kafka_offset", "value"),
                               handler, checkpoint, trigger, available_now, merge_every=merge_every)


def pipe_stream_job(lines: DataFrame, tables, checkpoint: str, reports=PIPE_HOURLY_REPORTS,
                    min_fields: int = 15, complete_only: bool = False,
                    trigger: str = PIPE_TRIGGER, available_now: bool = False,
                    carry=(), merge_every: int | None = MERGE_EVERY) -> StreamingQuery:
    """Hourly pipe placement and ad-serving counts, and short-line counts, per batch.

    ``carry`` names columns of the lines that ``reports`` group by, such as the file name.
    """
    handler = PipeReportBatch(tables, reports, min_fields=min_fields, complete_only=complete_only, carry=carry)
    return start_micro_batches(lines.select("value", *carry), handler, checkpoint, trigger, available_now,
                               merge_every=merge_every)


def profile_extract_stream(messages: DataFrame, tables, checkpoint: str,
                           trigger: str = PROFILE_TRIGGER, available_now: bool = False,
                           merge_every: int | None = MERGE_EVERY) -> StreamingQuery:
    """Each profile message's name, age and sex as text, appended per batch."""
    return start_micro_batches(messages.select("value"), ProfileExtractBatch(tables), checkpoint,
                               trigger, available_now, merge_every=merge_every)
