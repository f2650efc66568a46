"""Queries on campaigns, devices, media, interests and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.text import nonblank
from adpulse.functions.timekeys import parse_event_time
from adpulse.operators import insights
from adpulse.operators.click_model import click_probabilities
from adpulse.operators.parse import parse_json_events
from adpulse.operators.validate import keep_complete_ad_events, keep_device_events
from adpulse.plans.ingest import DEVICE_EVENTS_SQL, PARSED_AD_EVENTS_SQL, complete_events, complete_events_sql, distinct_ad_messages, parsed_events
from adpulse.plans.timeline import EVENT_TS_SQL
from adpulse.schemas import DEVICE_FIELDS, EVENT_KEYS, NOT_OBTAINED, REPORT_FIELDS


def campaign_reach_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, exposes and devices reached per ad, advertiser and date, with all subtotals."""
    return insights.campaign_reach_totals(complete_events(spark, tables_dir, extra=("device_fingerprint",)))


def device_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per device."""
    keys = dict.fromkeys([*DEVICE_FIELDS, *(src for _, src in insights.DEVICE_DETAILS)])
    events = keep_device_events(parsed_events(spark, tables_dir, keys=tuple(keys)))
    return insights.device_profiles(events.withColumn("event_ts", parse_event_time("time")))


def event_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each field of the ad events is missing or blank, and what that costs the reports."""
    return insights.event_field_quality(parsed_events(spark, tables_dir, keys=EVENT_KEYS))


def interest_click_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which viewer interests click an advertiser's ads more or less often than all its viewers."""
    return insights.interest_click_lift(complete_events(spark, tables_dir, extra=("user_interest",)))


def media_click_credit(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Which media earned the clicks on an advertiser's ads."""
    keys = (*REPORT_FIELDS, "device_fingerprint", "time")
    events = keep_complete_ad_events(parse_json_events(distinct_ad_messages(spark, tables_dir), keys, carry=()))
    return insights.media_click_credit(events.where(nonblank("device_fingerprint")).withColumn("event_ts", parse_event_time("time")), days)


def click_probability_model(spark: SparkSession, tables_dir: str, cut: str = "2026-03-13 00:00:00") -> DataFrame:
    """How likely each event from ``cut`` on is a click, as learned from the events before."""
    carry = ("topic", "kafka_partition", "kafka_offset")
    events = keep_complete_ad_events(parse_json_events(distinct_ad_messages(spark, tables_dir), (*REPORT_FIELDS, "time"), carry=carry))
    return click_probabilities(events.withColumn("event_ts", parse_event_time("time")), cut, carry)


def device_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which devices belong to the same people, to count people instead of devices."""
    return insights.device_identity_groups(parsed_events(spark, tables_dir, carry=(), keys=("device_fingerprint", "user_id", "device_mac")))


def media_traffic_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each medium's events per hour against the same hour of the week before, to notice outages and surges."""
    events = complete_events(spark, tables_dir, carry=(), extra=("time",))
    return insights.media_traffic_watch(events.withColumn("event_ts", parse_event_time("time")))


# Reference SQL (DuckDB) for the queries above.

_COUNTS_SQL = "count(*) FILTER (WHERE action = 'click') AS click_count, count(*) FILTER (WHERE action = 'expose') AS expose_count"


def _filled_sql(field: str) -> str:
    return f"coalesce(regexp_matches({field}, '[^\\x00-\\x20]'), false)"


CAMPAIGN_REACH_TOTALS_SQL = "\nUNION ALL ".join(f"""SELECT '{name}' AS level,
  {', '.join((k if k in keys else 'NULL') + ' AS ' + k for k in ('advertiser_id', 'ad_id', 'log_date'))},
  {_COUNTS_SQL}, count(DISTINCT device_fingerprint) FILTER (WHERE {_filled_sql('device_fingerprint')}) AS devices
FROM (SELECT *, date AS log_date FROM ({complete_events_sql()})) {'GROUP BY ' + ', '.join(keys) if keys else ''}"""
    for name, keys in insights.CAMPAIGN_LEVELS.items())

DEVICE_PROFILES_SQL = f"""SELECT device_fingerprint, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
  {', '.join(f"coalesce(max(CASE WHEN {src} <> '' THEN {{'at': event_ts, 'value': {src}}} END).value, '{NOT_OBTAINED}') AS {out}"
             for out, src in insights.DEVICE_DETAILS)}
FROM (SELECT *, {EVENT_TS_SQL} AS event_ts FROM ({DEVICE_EVENTS_SQL})) WHERE event_ts IS NOT NULL GROUP BY 1"""

_LACKING_SQL = " + ".join(f"(NOT {_filled_sql(f)})::INT" for f in REPORT_FIELDS)

EVENT_FIELD_QUALITY_SQL = f"WITH events AS MATERIALIZED (SELECT *, {_LACKING_SQL} AS lacking FROM ({PARSED_AD_EVENTS_SQL}))\n" + "\nUNION ALL ".join(
    f"""SELECT '{f}' AS field, {f in REPORT_FIELDS} AS required, count(*) FILTER (WHERE {f} IS NULL) AS missing,
  count(*) FILTER (WHERE {f} IS NOT NULL AND NOT {_filled_sql(f)}) AS blank, count(*) FILTER (WHERE {_filled_sql(f)}) AS filled,
  count(DISTINCT {f}) FILTER (WHERE {_filled_sql(f)}) AS distinct_values,
  {f"count(*) FILTER (WHERE lacking = 1 AND NOT {_filled_sql(f)})" if f in REPORT_FIELDS else "0"} AS sole_cause FROM events""" for f in EVENT_KEYS)

INTEREST_CLICK_LIFT_SQL = f"""WITH events AS (SELECT * FROM ({complete_events_sql()})),
overall AS (SELECT advertiser_id, {_COUNTS_SQL} FROM events GROUP BY 1),
parts AS (SELECT advertiser_id, action, unnest(list_distinct(string_split(user_interest, ','))) AS interest FROM events),
rated AS (
  SELECT advertiser_id, interest, {_COUNTS_SQL} FROM parts WHERE {_filled_sql('interest')} GROUP BY 1, 2)
SELECT r.*, r.click_count / nullif(r.expose_count, 0) AS click_rate,
  r.click_count / nullif(r.expose_count, 0) / nullif(o.click_count / nullif(o.expose_count, 0), 0) AS lift
FROM rated r JOIN overall o USING (advertiser_id)"""

MEDIA_CLICK_CREDIT_SQL = f"""WITH events AS (
  SELECT *, row_number() OVER () AS event FROM (
    SELECT DISTINCT *, {EVENT_TS_SQL} AS event_ts FROM ({complete_events_sql(('topic', 'kafka_partition', 'kafka_offset'))}))
  WHERE event_ts IS NOT NULL AND {_filled_sql('device_fingerprint')}),
pairs AS (
  SELECT c.event, c.advertiser_id, e.media_id, count(*) OVER (PARTITION BY c.event) AS n
  FROM events c LEFT JOIN events e ON e.action = 'expose' AND e.device_fingerprint = c.device_fingerprint
    AND e.advertiser_id = c.advertiser_id AND e.event_ts BETWEEN c.event_ts - INTERVAL 7 DAY AND c.event_ts
  WHERE c.action = 'click')
SELECT advertiser_id, media_id, sum(1 / n) AS credit FROM pairs GROUP BY 1, 2"""

MEDIA_TRAFFIC_WATCH_SQL = f"""WITH hours AS (
  SELECT media_id, date_trunc('hour', event_ts) AS event_hour, count(*) AS n
  FROM (SELECT *, {EVENT_TS_SQL} AS event_ts FROM ({complete_events_sql()})) WHERE event_ts IS NOT NULL GROUP BY 1, 2),
listed AS (
  SELECT DISTINCT media_id, event_hour + to_days(d) AS event_hour FROM hours, (SELECT unnest(range(8))::INT AS d)
  WHERE event_hour + to_days(d) <= (SELECT max(event_hour) FROM hours)),
compared AS (
  SELECT l.media_id, l.event_hour, coalesce(h.n, 0) AS events,
    CASE WHEN l.event_hour >= (SELECT min(event_hour) FROM hours) + INTERVAL 7 DAY THEN coalesce((
      SELECT sum(p.n) FROM hours p WHERE p.media_id = l.media_id
        AND p.event_hour IN (SELECT l.event_hour - to_days(d) FROM (SELECT unnest(range(1, 8))::INT AS d))), 0) / 7 END AS usual_events
  FROM listed l LEFT JOIN hours h USING (media_id, event_hour))
SELECT *, events / nullif(usual_events, 0) AS ratio FROM compared"""

DEVICE_IDENTITY_GROUPS_SQL = f"""WITH RECURSIVE events AS MATERIALIZED (
  SELECT DISTINCT device_fingerprint AS device, CASE WHEN {_filled_sql('user_id')} AND user_id <> 'null' THEN user_id END AS user_id,
    CASE WHEN {_filled_sql('device_mac')} AND device_mac <> 'null' THEN device_mac END AS mac
  FROM ({PARSED_AD_EVENTS_SQL}) WHERE {_filled_sql('device_fingerprint')}),
links AS MATERIALIZED (
  SELECT a.device AS a, b.device AS b FROM events a JOIN events b USING (user_id)
  UNION SELECT a.device, b.device FROM events a JOIN events b USING (mac)
  UNION SELECT device, device FROM events),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
groups AS (SELECT a AS device, min(b) AS group_id FROM reached GROUP BY 1)
SELECT device AS device_fingerprint, group_id, group_devices, group_users FROM groups JOIN (
  SELECT group_id, count(DISTINCT device) AS group_devices, count(DISTINCT user_id) AS group_users
  FROM groups JOIN events USING (device) GROUP BY 1) USING (group_id)"""
