"""Ingest queries: validation, parsing and reject counts of the ad and collector logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import parse, validate
from adpulse.schemas import EVENT_KEYS, MESSAGE_POSITION, REPORT_FIELDS
from adpulse.sources.tables import read_table

AD_MESSAGES = "ad_messages"
FLUME_LINES = "flume_lines"
WAREHOUSE_ADLOG = "warehouse_adlog"


def ad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed ad topic."""
    return read_table(spark, tables_dir, AD_MESSAGES)


def parsed_events(spark: SparkSession, tables_dir: str, carry=MESSAGE_POSITION, keys=EVENT_KEYS) -> DataFrame:
    """Valid ad messages parsed into event fields (one parse per message).

    ``keys`` narrows the parse to the fields a query reads; unread fields are skipped by
    the parser instead of being materialised.
    """
    return parse.parse_json_events(ad_messages(spark, tables_dir), tuple(keys), carry=carry)


def complete_events(spark: SparkSession, tables_dir: str, carry=MESSAGE_POSITION, extra=None) -> DataFrame:
    """Parsed ad events with all 19 reporting fields non-blank: every JSON report's input.

    With ``extra`` given, only the reporting fields and those extra fields are parsed;
    without it, all 35 event fields are.
    """
    keys = EVENT_KEYS if extra is None else tuple(dict.fromkeys((*REPORT_FIELDS, *extra)))
    return validate.keep_complete_ad_events(parsed_events(spark, tables_dir, carry, keys))


def valid_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad messages whose value is one JSON object, as (kafka_partition, kafka_offset, value)."""
    return parse.valid_json_lines(ad_messages(spark, tables_dir))


def parsed_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid ad message as kafka_partition, kafka_offset and the 35 event keys as text."""
    return parsed_events(spark, tables_dir)


def complete_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ad events whose 19 reporting fields are all non-blank."""
    return complete_events(spark, tables_dir)


def device_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ad events with date, hour, fingerprint, action and time non-blank."""
    return validate.keep_device_events(parsed_events(spark, tables_dir))


def device_events_with_mac(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device events that also carry a non-blank MAC address."""
    return validate.keep_device_events_with_mac(parsed_events(spark, tables_dir))


def json_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad messages per validation class, all five classes present; sums to the table."""
    return validate.json_reject_counts(ad_messages(spark, tables_dir))


def pipe_events(spark: SparkSession, tables_dir: str, min_fields: int = 15) -> DataFrame:
    """Collector lines with at least ``min_fields`` fields as line_id plus the 11 named fields."""
    return parse.split_pipe_events(read_table(spark, tables_dir, FLUME_LINES), min_fields)


def complete_pipe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipe events whose 11 named fields are all non-empty (untrimmed)."""
    return validate.keep_complete_pipe_events(pipe_events(spark, tables_dir))


def pipe_reject_counts(spark: SparkSession, tables_dir: str, min_fields: int = 15) -> DataFrame:
    """Collector lines per class: short, incomplete, complete; sums to the table."""
    return validate.pipe_reject_counts(read_table(spark, tables_dir, FLUME_LINES), min_fields)


def warehouse_hour_rows(spark: SparkSession, tables_dir: str, h: int = 3) -> DataFrame:
    """Warehouse log rows of hour ``h`` over all days (h outside 0-22 means 23)."""
    return validate.select_hour(read_table(spark, tables_dir, WAREHOUSE_ADLOG), h)


def warehouse_pipe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table read by column position as pipe events, null as 'null'."""
    return parse.table_as_pipe_events(read_table(spark, tables_dir, WAREHOUSE_ADLOG))


def distinct_ad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (topic, partition, offset): broker redeliveries collapse, resent events stay.

    Rows equal in these three columns are copies in all columns, so comparing whole rows gives the same.
    """
    msgs = ad_messages(spark, tables_dir).select(
        "topic", "kafka_partition", "kafka_offset", "msg_key", "value", "kafka_ts")
    return msgs.distinct()


# Reference SQL (DuckDB) for the queries above, over the tables registered as views.

_BLANK_FREE = r"'[^\x00-\x20]'"


def _nonblank_sql(c: str) -> str:
    return f"coalesce(regexp_matches({c}, {_BLANK_FREE}), false)"


_OBJECT_ROWS_SQL = f"""
  SELECT * FROM ad_messages
  WHERE {_nonblank_sql('value')}
    AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'"""

_EVENT_FIELDS_SQL = ",\n  ".join(f"json_extract_string(value, '$.{k}') AS {k}" for k in EVENT_KEYS)

VALID_JSON_LINES_SQL = f"SELECT kafka_partition, kafka_offset, value FROM ({_OBJECT_ROWS_SQL})"


def parsed_events_sql(carry=MESSAGE_POSITION) -> str:
    """DuckDB SQL of the parsed ad events with the ``carry`` message columns first."""
    return f"""SELECT {', '.join(carry)},
  {_EVENT_FIELDS_SQL}
FROM ({_OBJECT_ROWS_SQL})"""


def _all_nonblank_sql(cols) -> str:
    return " AND ".join(_nonblank_sql(c) for c in cols)


def complete_events_sql(carry=MESSAGE_POSITION) -> str:
    """DuckDB SQL of the complete ad events with the ``carry`` message columns first."""
    return f"""SELECT * FROM ({parsed_events_sql(carry)})
WHERE {_all_nonblank_sql(validate.REPORT_FIELDS)}"""


PARSED_AD_EVENTS_SQL = parsed_events_sql()

COMPLETE_AD_EVENTS_SQL = complete_events_sql()

DEVICE_EVENTS_SQL = f"""SELECT * FROM ({PARSED_AD_EVENTS_SQL})
WHERE {_all_nonblank_sql(validate.DEVICE_FIELDS)}"""

DEVICE_EVENTS_WITH_MAC_SQL = f"""SELECT * FROM ({PARSED_AD_EVENTS_SQL})
WHERE {_all_nonblank_sql(validate.DEVICE_FIELDS_WITH_MAC)}"""

_JSON_CLASS_SQL = f"""CASE
    WHEN NOT {_nonblank_sql('value')} THEN 'blank'
    WHEN NOT json_valid(value) THEN 'malformed'
    WHEN (CASE WHEN json_valid(value) THEN json_type(value) END) <> 'OBJECT' THEN 'not_object'
    WHEN NOT ({' AND '.join(_nonblank_sql(f"json_extract_string(value, '$.{k}')") for k in validate.REPORT_FIELDS)}) THEN 'incomplete'
    ELSE 'complete' END"""

JSON_REJECT_COUNTS_SQL = f"""SELECT r.reason, CAST(count(m.cls) AS BIGINT) AS lines
FROM (VALUES ('blank'), ('malformed'), ('not_object'), ('incomplete'), ('complete')) r(reason)
LEFT JOIN (SELECT {_JSON_CLASS_SQL} AS cls FROM ad_messages) m ON m.cls = r.reason
GROUP BY r.reason"""

_PIPE_NAMED_SQL = ",\n  ".join(
    f"string_split(value, '|')[{pos + 1}] AS {name}" for name, pos in parse.PIPE_POSITIONS)

PIPE_EVENTS_SQL = f"""SELECT line_id,
  {_PIPE_NAMED_SQL}
FROM flume_lines WHERE len(string_split(value, '|')) >= 15"""

COMPLETE_PIPE_EVENTS_SQL = f"""SELECT * FROM ({PIPE_EVENTS_SQL})
WHERE {' AND '.join(f"coalesce(length({n}) > 0, false)" for n, _ in parse.PIPE_POSITIONS)}"""

PIPE_REJECT_COUNTS_SQL = f"""WITH c AS (
  SELECT CASE WHEN value IS NULL OR len(string_split(value, '|')) < 15 THEN 'short'
              WHEN {' AND '.join(f"length(string_split(value, '|')[{pos + 1}]) > 0" for _, pos in parse.PIPE_POSITIONS)} THEN 'complete'
              ELSE 'incomplete' END AS cls
  FROM flume_lines)
SELECT r.reason, CAST(count(c.cls) AS BIGINT) AS lines
FROM (VALUES ('short'), ('incomplete'), ('complete')) r(reason)
LEFT JOIN c ON c.cls = r.reason GROUP BY r.reason"""

WAREHOUSE_HOUR_ROWS_SQL = r"""SELECT * FROM warehouse_adlog
WHERE regexp_matches(log_hour, '^\s*[0-9]+\s*$')
  AND TRY_CAST(trim(regexp_extract(log_hour, '^\s*([0-9]+)\s*$', 1)) AS HUGEINT) = 3"""

WAREHOUSE_PIPE_EVENTS_SQL = """SELECT coalesce(event_type, 'null') AS event_type,
  coalesce(log_date, 'null') AS log_date, coalesce(log_hour, 'null') AS log_hour,
  coalesce(media_id, 'null') AS media_id, coalesce(scene_id, 'null') AS scene_id,
  coalesce(video_resource_id, 'null') AS video_resource_id,
  coalesce(video_name, 'null') AS video_name, coalesce(style_id, 'null') AS style_id,
  coalesce(ad_id, 'null') AS ad_id, coalesce(ad_name, 'null') AS ad_name,
  coalesce(advertiser_id, 'null') AS advertiser_id
FROM warehouse_adlog"""

DISTINCT_AD_MESSAGES_SQL = """SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts
FROM ad_messages"""
