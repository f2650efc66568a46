"""Event-time queries over parsed ad events: time keys, ranges, days, lag and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import timeops
from adpulse.plans.ingest import complete_events, complete_events_sql, parsed_events, parsed_events_sql

_CARRY = ("kafka_partition", "kafka_offset", "kafka_ts")


def _timed(spark, tables_dir) -> DataFrame:
    events = parsed_events(spark, tables_dir, carry=_CARRY, keys=("time",))
    return timeops.add_time_keys(events)


def event_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed event with its parsed time and day, hour and minute bucket keys."""
    return _timed(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", "time", "event_ts", "day_key", "day_key_compact",
        "hour_key", "minute_key")


def events_in_time_range(spark: SparkSession, tables_dir: str, after: str = "2026-03-05 00:00:00",
                         before: str = "2026-03-06 12:00:00") -> DataFrame:
    """Parsed events whose time lies strictly between ``after`` and ``before``."""
    kept = timeops.select_time_range(_timed(spark, tables_dir), after, before)
    return kept.select("kafka_partition", "kafka_offset", "time", "event_ts")


def ingest_lag_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each event's time to its broker time (0 when unknown or out of range)."""
    lagged = timeops.add_elapsed_seconds(_timed(spark, tables_dir), "kafka_ts", "event_ts", out="lag_seconds")
    return lagged.select("kafka_partition", "kafka_offset", "time", "lag_seconds")


def events_of_day(spark: SparkSession, tables_dir: str, day: str = "today",
                  as_of: str = "2026-03-08") -> DataFrame:
    """Parsed events of one calendar day: 'today', 'yesterday' or a 'yyyyMMdd' key."""
    kept = timeops.select_day(_timed(spark, tables_dir), day, as_of=as_of)
    return kept.select("kafka_partition", "kafka_offset", "time", "event_ts")


def late_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour, complete events and those reaching the broker over an hour late."""
    events = complete_events(spark, tables_dir, carry=_CARRY, extra=("time",))
    return timeops.late_event_counts(timeops.add_time_keys(events))


# Reference SQL (DuckDB). Times are parsed with a regular expression and make_timestamp;
# impossible dates are rejected by checking that the parts survive a round trip.

_TIME_RE = r"'^(\d{1,4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$'"
_PARTS = ", ".join(f"CAST(regexp_extract(time, {_TIME_RE}, {i}) AS INTEGER)" for i in range(1, 7))
EVENT_TS_SQL = f"""CASE WHEN regexp_matches(time, {_TIME_RE})
   AND CAST(regexp_extract(time, {_TIME_RE}, 2) AS INTEGER) BETWEEN 1 AND 12
   AND CAST(regexp_extract(time, {_TIME_RE}, 3) AS INTEGER) BETWEEN 1 AND 31
   AND CAST(regexp_extract(time, {_TIME_RE}, 4) AS INTEGER) < 24
   AND CAST(regexp_extract(time, {_TIME_RE}, 5) AS INTEGER) < 60
   AND CAST(regexp_extract(time, {_TIME_RE}, 6) AS INTEGER) < 60
   AND day(make_date(CAST(regexp_extract(time, {_TIME_RE}, 1) AS INTEGER),
                     CAST(regexp_extract(time, {_TIME_RE}, 2) AS INTEGER), 1)
           + INTERVAL (CAST(regexp_extract(time, {_TIME_RE}, 3) AS INTEGER) - 1) DAY)
       = CAST(regexp_extract(time, {_TIME_RE}, 3) AS INTEGER)
  THEN make_timestamp({_PARTS}) END"""

_TIMED_SQL = f"""SELECT kafka_partition, kafka_offset, kafka_ts, time, {EVENT_TS_SQL} AS event_ts
FROM ({parsed_events_sql(_CARRY)})"""

EVENT_TIME_KEYS_SQL = f"""SELECT kafka_partition, kafka_offset, time, event_ts,
  strftime(event_ts, '%Y-%m-%d') AS day_key, strftime(event_ts, '%Y%m%d') AS day_key_compact,
  CASE WHEN strpos(time, ' ') > 0
       THEN split_part(time, ' ', 1) || '_' || split_part(substr(time, strpos(time, ' ') + 1), ':', 1) END AS hour_key,
  strftime(event_ts, '%Y%m%d%H%M') AS minute_key
FROM ({_TIMED_SQL})"""

EVENTS_IN_TIME_RANGE_SQL = f"""SELECT kafka_partition, kafka_offset, time, event_ts FROM ({_TIMED_SQL})
WHERE event_ts > TIMESTAMP '2026-03-05 00:00:00' AND event_ts < TIMESTAMP '2026-03-06 12:00:00'"""

INGEST_LAG_SECONDS_SQL = f"""SELECT kafka_partition, kafka_offset, time,
  CAST(CASE WHEN event_ts IS NULL THEN 0
            WHEN lag BETWEEN -2147483648 AND 2147483647 THEN lag ELSE 0 END AS INTEGER) AS lag_seconds
FROM (SELECT *, CAST(trunc((epoch_us(kafka_ts) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lag
      FROM ({_TIMED_SQL}))"""

EVENTS_OF_DAY_SQL = f"""SELECT kafka_partition, kafka_offset, time, event_ts FROM ({_TIMED_SQL})
WHERE CAST(event_ts AS DATE) = DATE '2026-03-08'"""

LATE_EVENT_COUNTS_SQL = f"""SELECT date_trunc('hour', event_ts) AS event_hour,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE kafka_ts > event_ts + INTERVAL 3600 SECOND) AS BIGINT) AS late_events
FROM (SELECT kafka_ts, {EVENT_TS_SQL} AS event_ts
      FROM ({complete_events_sql(_CARRY)}))
WHERE event_ts IS NOT NULL GROUP BY 1"""
