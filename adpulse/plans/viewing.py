"""Queries on viewing behaviour and ads, and a comparison of the three event sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import nonblank
from adpulse.functions.timekeys import parse_event_time
from adpulse.operators import viewing
from adpulse.operators.validate import keep_device_events
from adpulse.plans.ingest import (
    DEVICE_EVENTS_SQL, PIPE_EVENTS_SQL, WAREHOUSE_PIPE_EVENTS_SQL, complete_events, complete_events_sql,
    parsed_events, pipe_events, warehouse_pipe_events,
)
from adpulse.plans.timeline import EVENT_TS_SQL
from adpulse.schemas import DEVICE_FIELDS


def _complete_with_device(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    events = complete_events(spark, tables_dir, extra=("device_fingerprint", *extra))
    return events.where(nonblank("device_fingerprint"))


def _timed_device_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = keep_device_events(parsed_events(spark, tables_dir, keys=DEVICE_FIELDS))
    return events.withColumn("event_ts", parse_event_time("time"))


def device_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """Viewing sessions of each device, split where it was silent for over half an hour."""
    return viewing.device_sessions(_timed_device_events(spark, tables_dir), gap_seconds)


def device_retention_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the devices first seen on a day were active again so many days later."""
    return viewing.device_retention_daily(_timed_device_events(spark, tables_dir))


def click_expose_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with the latest earlier expose of the same ad on the same device."""
    events = _complete_with_device(spark, tables_dir, "time").withColumn("event_ts", parse_event_time("time"))
    return viewing.match_clicks_to_exposes(events)


def ad_frequency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many devices were shown an ad once, twice, three times and so on, per date."""
    return viewing.ad_frequency_daily(_complete_with_device(spark, tables_dir))


def media_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many devices two media both reached."""
    return viewing.media_audience_overlap(_complete_with_device(spark, tables_dir))


def ad_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest name and advertiser of every ad."""
    return viewing.ad_catalog(complete_events(spark, tables_dir, carry=("kafka_ts",), extra=()))


def source_totals_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and clicks per date and ad in the message topic, the collector lines and the warehouse table."""
    sources = {
        "json": complete_events(spark, tables_dir, extra=()).select(F.col("date").alias("log_date"), "ad_id", F.col("action").alias("event_type")),
        "pipe": pipe_events(spark, tables_dir).select("log_date", "ad_id", "event_type"),
        "warehouse": warehouse_pipe_events(spark, tables_dir).select("log_date", "ad_id", "event_type"),
    }
    rows = reduce(DataFrame.unionByName, [df.withColumn("source", F.lit(name)) for name, df in sources.items()])
    counts = []
    for name in sources:
        own = F.col("source") == name
        counts += [F.count_if(own).alias(f"{name}_events"), F.count_if(own & (F.col("event_type") == "click")).alias(f"{name}_clicks")]
    return rows.groupBy("log_date", "ad_id").agg(*counts)


# Reference SQL (DuckDB) for the queries above.

_WITH_DEVICE_SQL = f"""SELECT * FROM ({complete_events_sql(("kafka_partition", "kafka_offset", "kafka_ts"))})
WHERE coalesce(regexp_matches(device_fingerprint, '[^\\x00-\\x20]'), false)"""

_TIMED_DEVICES_SQL = f"""SELECT * FROM (SELECT *, {EVENT_TS_SQL} AS event_ts FROM ({DEVICE_EVENTS_SQL}))
WHERE event_ts IS NOT NULL"""

DEVICE_SESSIONS_SQL = f"""WITH marked AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE, false) AS starts
  FROM ({_TIMED_DEVICES_SQL}) WINDOW w AS (PARTITION BY device_fingerprint ORDER BY event_ts)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY device_fingerprint ORDER BY event_ts) AS session FROM marked)
SELECT device_fingerprint, min(event_ts) AS session_start, max(event_ts) AS session_end,
  count(*) AS events, count(*) FILTER (WHERE action = 'click') AS clicks
FROM numbered GROUP BY device_fingerprint, session"""

DEVICE_RETENTION_DAILY_SQL = f"""WITH days AS (
  SELECT DISTINCT device_fingerprint, event_ts::DATE AS day FROM ({_TIMED_DEVICES_SQL})),
firsts AS (SELECT device_fingerprint, min(day) AS first_day FROM days GROUP BY 1),
counts AS (
  SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS devices
  FROM days JOIN firsts USING (device_fingerprint) GROUP BY ALL)
SELECT c.first_day, c.days_later, c.devices, c.devices / a.devices AS return_rate
FROM counts c JOIN counts a ON a.first_day = c.first_day AND a.days_later = 0"""

CLICK_EXPOSE_MATCH_SQL = f"""WITH events AS (
  SELECT * FROM (SELECT *, {EVENT_TS_SQL} AS event_ts FROM ({_WITH_DEVICE_SQL})) WHERE event_ts IS NOT NULL),
exposes AS (SELECT DISTINCT device_fingerprint, ad_id, event_ts AS expose_ts FROM events WHERE action = 'expose')
SELECT c.kafka_partition, c.kafka_offset, c.device_fingerprint, c.ad_id, c.event_ts AS click_ts, e.expose_ts,
  date_diff('second', e.expose_ts, c.event_ts) AS seconds_since_expose
FROM (SELECT * FROM events WHERE action = 'click') c ASOF LEFT JOIN exposes e
  ON c.device_fingerprint = e.device_fingerprint AND c.ad_id = e.ad_id AND c.event_ts >= e.expose_ts"""

AD_FREQUENCY_DAILY_SQL = f"""SELECT log_date, ad_id, exposes, count(*) AS devices FROM (
  SELECT date AS log_date, ad_id, device_fingerprint, count(*) AS exposes
  FROM ({_WITH_DEVICE_SQL}) WHERE action = 'expose' GROUP BY ALL)
GROUP BY ALL"""

MEDIA_AUDIENCE_OVERLAP_SQL = f"""WITH reached AS (SELECT DISTINCT media_id, device_fingerprint FROM ({_WITH_DEVICE_SQL})),
totals AS (SELECT media_id, count(*) AS devices FROM reached GROUP BY 1)
SELECT a.media_id AS media_a, b.media_id AS media_b, count(*) AS shared_devices,
  any_value(ta.devices) AS devices_a, any_value(tb.devices) AS devices_b
FROM reached a JOIN reached b ON a.device_fingerprint = b.device_fingerprint AND a.media_id < b.media_id
JOIN totals ta ON ta.media_id = a.media_id JOIN totals tb ON tb.media_id = b.media_id
GROUP BY ALL"""

AD_CATALOG_SQL = f"""WITH events AS ({complete_events_sql(("kafka_ts",))})
SELECT ad_id, ad_name, advertiser_id, advertiser_name, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY kafka_ts DESC NULLS LAST, ad_name DESC, advertiser_id DESC, advertiser_name DESC) AS place,
    count(DISTINCT (ad_name, advertiser_id, advertiser_name)) OVER (PARTITION BY ad_id) AS versions
  FROM events)
WHERE place = 1"""

SOURCE_TOTALS_COMPARE_SQL = f"""WITH rows AS (
  SELECT 'json' AS source, date AS log_date, ad_id, action AS event_type FROM ({complete_events_sql()})
  UNION ALL SELECT 'pipe', log_date, ad_id, event_type FROM ({PIPE_EVENTS_SQL})
  UNION ALL SELECT 'warehouse', log_date, ad_id, event_type FROM ({WAREHOUSE_PIPE_EVENTS_SQL}))
SELECT log_date, ad_id,
  {", ".join(f"count(*) FILTER (source = '{s}') AS {s}_events, count(*) FILTER (source = '{s}' AND event_type = 'click') AS {s}_clicks" for s in ("json", "pipe", "warehouse"))}
FROM rows GROUP BY ALL"""
