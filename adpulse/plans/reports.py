"""Report queries over complete JSON ad events and over collector lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import nonblank
from adpulse.operators import reports as R
from adpulse.operators.devices import (
    device_behavior_distinct as _distinct, device_behavior_log as _log,
    device_behavior_projection as _projection,
)
from adpulse.operators.digest import placement_digest
from adpulse.operators.validate import keep_complete_pipe_events
from adpulse.plans.ingest import (
    COMPLETE_AD_EVENTS_SQL, FLUME_LINES, PIPE_EVENTS_SQL,
    COMPLETE_PIPE_EVENTS_SQL, complete_events, parsed_events, pipe_events,
)
from adpulse.plans.ingest import DEVICE_EVENTS_SQL, DEVICE_EVENTS_WITH_MAC_SQL
from adpulse.schemas import DEVICE_FIELDS_WITH_MAC, DEVICE_RECORD, NOT_OBTAINED
from adpulse.sources.tables import read_table
from adpulse.sources.sinks import append_parquet
from adpulse.workspace import new_run_dir


def _sources(spec: R.ReportSpec) -> tuple:
    """Event fields a report reads besides the reporting fields."""
    return tuple(src if isinstance(src, str) else src.column for _, src in spec.keys)


def _report(spark, tables_dir, spec) -> DataFrame:
    return R.build_report(complete_events(spark, tables_dir, extra=_sources(spec)), spec)


def placement_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and exposes per date, hour, media, video, scene and style."""
    return _report(spark, tables_dir, R.PLACEMENT_HOURLY)


def ad_serving_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and exposes per date, hour, ad and advertiser."""
    return _report(spark, tables_dir, R.AD_SERVING_HOURLY)


def audience_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and exposes per date, hour and audience dimensions (user id null as 'null')."""
    return _report(spark, tables_dir, R.AUDIENCE_HOURLY)


def device_activity_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete events of any action per date, hour, media, platform, location and sex."""
    return _report(spark, tables_dir, R.DEVICE_ACTIVITY_HOURLY)


def media_industry_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete events of any action per date, hour, media industry and media name."""
    return _report(spark, tables_dir, R.MEDIA_INDUSTRY_HOURLY)


# Event fields the device record queries read: the record's sources and the device filters.
_DEVICE_KEYS = tuple(dict.fromkeys((*(src for _, src in DEVICE_RECORD), *DEVICE_FIELDS_WITH_MAC)))


def device_behavior_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct device behaviour records of device events, details defaulted to '未获取'."""
    return _distinct(parsed_events(spark, tables_dir, keys=_DEVICE_KEYS))


def device_behavior_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device behaviour records of device events with a MAC address; repeats stay."""
    return _log(parsed_events(spark, tables_dir, keys=_DEVICE_KEYS))


def device_behavior_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device behaviour records, one per device event; repeats stay."""
    return _projection(parsed_events(spark, tables_dir, keys=_DEVICE_KEYS))


def pipe_placement_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement clicks and exposes from collector lines; every non-click is an expose."""
    return R.build_report(pipe_events(spark, tables_dir), R.PIPE_PLACEMENT_HOURLY)


def pipe_ad_serving_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-serving clicks and exposes from collector lines; every non-click is an expose."""
    return R.build_report(pipe_events(spark, tables_dir), R.PIPE_AD_SERVING_HOURLY)


def pipe_placement_hourly_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement counts from lines whose 11 named fields are all non-empty."""
    return R.build_report(keep_complete_pipe_events(pipe_events(spark, tables_dir)), R.PIPE_PLACEMENT_HOURLY)


def pipe_ad_serving_hourly_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-serving counts from lines whose 11 named fields are all non-empty."""
    return R.build_report(keep_complete_pipe_events(pipe_events(spark, tables_dir)), R.PIPE_AD_SERVING_HOURLY)


def placement_digest_capped(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """Per date and hour, the first ``k`` placement items of collector lines, sorted."""
    return placement_digest(read_table(spark, tables_dir, FLUME_LINES), limit=k)


def ad_serving_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and exposes per date, ad and advertiser (the hourly report rolled up to days)."""
    return _report(spark, tables_dir, R.AD_SERVING_DAILY)


def ad_click_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks, exposes and click-through rate per ad."""
    return R.ad_click_rate_daily(complete_events(spark, tables_dir, extra=()))


def top_ads_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most exposed ads of each event date."""
    return R.top_ads_daily(complete_events(spark, tables_dir, extra=()), k)


def platform_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete events of any action per date and platform."""
    return _report(spark, tables_dir, R.PLATFORM_ACTIVITY_DAILY)


def audience_region_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and exposes per date, user province, city and sex."""
    return _report(spark, tables_dir, R.AUDIENCE_REGION_DAILY)


_MEDIA_HOUR = (("log_date", "date"), ("log_hour", "hour"), ("media_id", "media_id"))


def media_device_reach_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-blank device fingerprints per date, hour and media."""
    return R.device_reach(complete_events(spark, tables_dir, extra=("device_fingerprint",)), _MEDIA_HOUR)


# Buckets (log2) of the HLL sketches of the approximate reach queries: 2**12 buckets give a
# relative standard error near 1.6% and at most a few KB of state per group.
APPROX_LG_K = 12


def media_device_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices per date, hour and media (HLL sketches)."""
    events = complete_events(spark, tables_dir, extra=("device_fingerprint",))
    return R.device_reach(events, _MEDIA_HOUR, approx_lg_k=APPROX_LG_K)


_AD_DAY = (("log_date", "date"), ("ad_id", "ad_id"))


def _known_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete events with the user id as ``_user``, null where it names nobody."""
    known = nonblank("user_id") & (F.col("user_id") != F.lit("null"))
    return complete_events(spark, tables_dir, extra=("user_id",)).withColumn("_user", F.when(known, F.col("user_id")))


def ad_unique_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per date and ad, ignoring missing, blank and 'null' ids."""
    return R.device_reach(_known_users(spark, tables_dir), _AD_DAY, device="_user",
                          approx_lg_k=APPROX_LG_K, out="user_reach")


def report_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and hour, whether the five hourly reports agree on their totals.

    The complete events are parsed and written once; each report then reads its own columns.
    """
    path = f"{new_run_dir(spark, 'report_totals_check')}/events"
    append_parquet(complete_events(spark, tables_dir, extra=("user_id",)), path)
    return R.report_totals_check(spark.read.parquet(path))


def ad_reach_daily_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per date and ad, ignoring missing, blank and 'null' ids."""
    return R.device_reach(_known_users(spark, tables_dir), _AD_DAY, device="_user", out="user_reach")


# Reference SQL (DuckDB) for the queries above.

_CLICKS_EXPOSES = """CAST(count(*) FILTER (WHERE action = 'click') AS BIGINT) AS click_count,
  CAST(count(*) FILTER (WHERE action = 'expose') AS BIGINT) AS expose_count"""
_PIPE_CLICKS_EXPOSES = """CAST(count(*) FILTER (WHERE event_type IS NOT DISTINCT FROM 'click') AS BIGINT) AS click_count,
  CAST(count(*) FILTER (WHERE event_type IS DISTINCT FROM 'click') AS BIGINT) AS expose_count"""


def _spec_sql(spec, source: str) -> str:
    keys = ", ".join(f"{src if isinstance(src, str) else f"coalesce({src.column}, 'null')"} AS {out}"
                     for out, src in spec.keys)
    group = ", ".join(str(i + 1) for i in range(len(spec.keys)))
    if spec.rule == "exact":
        measures = _CLICKS_EXPOSES
    elif spec.rule == "non_click":
        measures = _PIPE_CLICKS_EXPOSES
    else:
        measures = f"CAST(count(*) AS BIGINT) AS {spec.events_measure}"
    return f"SELECT {keys},\n  {measures}\nFROM ({source}) GROUP BY {group}"


PLACEMENT_HOURLY_SQL = _spec_sql(R.PLACEMENT_HOURLY, COMPLETE_AD_EVENTS_SQL)
AD_SERVING_HOURLY_SQL = _spec_sql(R.AD_SERVING_HOURLY, COMPLETE_AD_EVENTS_SQL)
AUDIENCE_HOURLY_SQL = _spec_sql(R.AUDIENCE_HOURLY, COMPLETE_AD_EVENTS_SQL)
DEVICE_ACTIVITY_HOURLY_SQL = _spec_sql(R.DEVICE_ACTIVITY_HOURLY, COMPLETE_AD_EVENTS_SQL)
MEDIA_INDUSTRY_HOURLY_SQL = _spec_sql(R.MEDIA_INDUSTRY_HOURLY, COMPLETE_AD_EVENTS_SQL)
AD_SERVING_DAILY_SQL = _spec_sql(R.AD_SERVING_DAILY, COMPLETE_AD_EVENTS_SQL)
PLATFORM_ACTIVITY_DAILY_SQL = _spec_sql(R.PLATFORM_ACTIVITY_DAILY, COMPLETE_AD_EVENTS_SQL)
AUDIENCE_REGION_DAILY_SQL = _spec_sql(R.AUDIENCE_REGION_DAILY, COMPLETE_AD_EVENTS_SQL)
PIPE_PLACEMENT_HOURLY_SQL = _spec_sql(R.PIPE_PLACEMENT_HOURLY, PIPE_EVENTS_SQL)
PIPE_AD_SERVING_HOURLY_SQL = _spec_sql(R.PIPE_AD_SERVING_HOURLY, PIPE_EVENTS_SQL)
PIPE_PLACEMENT_HOURLY_COMPLETE_SQL = _spec_sql(R.PIPE_PLACEMENT_HOURLY, COMPLETE_PIPE_EVENTS_SQL)
PIPE_AD_SERVING_HOURLY_COMPLETE_SQL = _spec_sql(R.PIPE_AD_SERVING_HOURLY, COMPLETE_PIPE_EVENTS_SQL)

AD_CLICK_RATE_DAILY_SQL = f"""SELECT date AS log_date, ad_id, {_CLICKS_EXPOSES},
  CASE WHEN count(*) FILTER (WHERE action = 'expose') > 0
       THEN CAST(count(*) FILTER (WHERE action = 'click') AS DOUBLE)
            / CAST(count(*) FILTER (WHERE action = 'expose') AS DOUBLE) END AS click_rate
FROM ({COMPLETE_AD_EVENTS_SQL}) GROUP BY 1, 2"""

TOP_ADS_DAILY_SQL = f"""SELECT log_date, CAST(rank AS INTEGER) AS rank, ad_id, expose_count FROM (
  SELECT log_date, ad_id, expose_count,
         row_number() OVER (PARTITION BY log_date ORDER BY expose_count DESC, ad_id ASC) AS rank
  FROM (SELECT date AS log_date, ad_id,
               CAST(count(*) FILTER (WHERE action = 'expose') AS BIGINT) AS expose_count
        FROM ({COMPLETE_AD_EVENTS_SQL}) GROUP BY 1, 2))
WHERE rank <= 10"""

_BLANK_FREE = r"'[^\x00-\x20]'"

MEDIA_DEVICE_REACH_HOURLY_SQL = f"""SELECT date AS log_date, hour AS log_hour, media_id,
  CAST(count(DISTINCT CASE WHEN coalesce(regexp_matches(device_fingerprint, {_BLANK_FREE}), false)
                           THEN device_fingerprint END) AS BIGINT) AS device_reach
FROM ({COMPLETE_AD_EVENTS_SQL}) GROUP BY 1, 2, 3"""

AD_REACH_DAILY_EXACT_SQL = f"""SELECT date AS log_date, ad_id,
  CAST(count(DISTINCT CASE WHEN coalesce(regexp_matches(user_id, {_BLANK_FREE}), false) AND user_id <> 'null'
                           THEN user_id END) AS BIGINT) AS user_reach
FROM ({COMPLETE_AD_EVENTS_SQL}) GROUP BY 1, 2"""

_DEVICE_RECORD_SQL = ",\n  ".join(
    [f"{src} AS {out}" for out, src in DEVICE_RECORD[:3]]
    + [f"CASE WHEN {src} IS NULL OR {src} = '' THEN '{NOT_OBTAINED}' ELSE {src} END AS {out}"
       for out, src in DEVICE_RECORD[3:]])

DEVICE_BEHAVIOR_PROJECTION_SQL = f"""SELECT {_DEVICE_RECORD_SQL}
FROM ({DEVICE_EVENTS_SQL})"""

DEVICE_BEHAVIOR_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({DEVICE_BEHAVIOR_PROJECTION_SQL})"

DEVICE_BEHAVIOR_LOG_SQL = f"""SELECT {_DEVICE_RECORD_SQL}
FROM ({DEVICE_EVENTS_WITH_MAC_SQL})"""

REPORT_TOTALS_CHECK_SQL = f"""SELECT date AS log_date, hour AS log_hour,
  CAST(count(*) AS BIGINT) AS complete_events,
  CAST(count(*) FILTER (WHERE action = 'click') AS BIGINT) AS click_total,
  CAST(count(*) FILTER (WHERE action = 'expose') AS BIGINT) AS expose_total,
  true AS consistent
FROM ({COMPLETE_AD_EVENTS_SQL}) GROUP BY 1, 2"""

DIGEST_ITEMS_SQL = """SELECT p[2] AS log_data, p[3] AS log_time,
         p[5] || '|' || p[7] || '|' || p[8] || '|' || p[6] || '|' || p[10] AS item
  FROM (SELECT string_split(value, '|') AS p FROM flume_lines)
  WHERE len(p) >= 10"""

PLACEMENT_DIGEST_CAPPED_SQL = f"""SELECT log_data, log_time,
  translate(string_agg(item, ', ' ORDER BY item COLLATE C), '[]', '') AS log_info
FROM (SELECT *, row_number() OVER (PARTITION BY log_data, log_time ORDER BY item COLLATE C) AS n
      FROM ({DIGEST_ITEMS_SQL}))
WHERE n <= 1000 GROUP BY 1, 2"""
