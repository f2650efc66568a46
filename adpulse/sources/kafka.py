"""Message-queue input.

Production jobs subscribe to a Kafka topic. Landed copies of a topic (one row per
message, with the columns below) can be replayed through the same jobs, see
:mod:`adpulse.sources.replay`.

Message columns: ``msg_key, value, topic, kafka_partition, kafka_offset, kafka_ts, ts_type``.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decode_kafka_messages(raw: DataFrame) -> DataFrame:
    """Kafka source rows (binary key/value) as text message columns."""
    return raw.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("kafka_ts"),
        F.col("timestampType").alias("ts_type"),
    )


def read_kafka_lines(spark: SparkSession, brokers: str, topic: str,
                     starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                     options: dict | None = None) -> DataFrame:
    """A streaming DataFrame of one topic's messages (needs the Kafka connector package).

    Offsets are tracked in the streaming query's checkpoint, so a restarted job resumes
    after the last finished batch instead of at the latest offsets.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return decode_kafka_messages(reader.load())


def kafka_range_options(topic: str, start=None, end=None) -> dict[str, str]:
    """Source options for the messages of a topic from ``start`` to before ``end``.

    A bound is a time (:class:`datetime.datetime`, with a zone or in local time), compared with the broker's
    time of each message, or the offsets of all partitions (``{partition: offset}``). None is the
    topic's first or last message. The end of a range is the start of the next one.
    """
    options = {}
    for bound, name, default in ((start, "starting", "earliest"), (end, "ending", "latest")):
        if isinstance(bound, dt.datetime):
            options[f"{name}Timestamp"] = str(round(bound.timestamp() * 1000))
        elif bound is None:
            options[f"{name}Offsets"] = default
        else:
            options[f"{name}Offsets"] = json.dumps({topic: {str(p): o for p, o in sorted(bound.items())}})
    # A start after the last message means that the range has none yet.
    return options | {"startingOffsetsByTimestampStrategy": "latest"}


def read_kafka_range(spark: SparkSession, brokers: str, topic: str, start=None, end=None,
                     min_partitions: int | None = None, options: dict | None = None) -> DataFrame:
    """The messages of a topic between two times or offsets as a table, for backfills and corrections.

    The bounds are those of :func:`kafka_range_options`. ``min_partitions`` splits large topic partitions
    into several tasks.
    """
    given = kafka_range_options(topic, start, end) | (options or {})
    if min_partitions:
        given["minPartitions"] = str(min_partitions)
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", brokers).option("subscribe", topic)
    return decode_kafka_messages(reader.options(**given).load())


def messages_between(messages: DataFrame, start=None, end=None) -> DataFrame:
    """The landed messages that the broker got from ``start`` to before ``end`` (wall-clock text or time)."""
    for bound, after in ((start, True), (end, False)):
        if bound is not None:
            time = F.lit(bound).cast("timestamp_ntz")
            messages = messages.where(F.col("kafka_ts") >= time if after else F.col("kafka_ts") < time)
    return messages
