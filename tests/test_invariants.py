"""Laws that tie the reports together."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.plans import ingest, reports
from adpulse.sources.tables import read_table


def _totals(df, *cols):
    return tuple(df.agg(*[F.sum(c) for c in cols]).first())


def test_json_report_totals_agree(spark, medium_dir):
    base = _totals(reports.placement_hourly(spark, medium_dir), "click_count", "expose_count")
    assert _totals(reports.ad_serving_hourly(spark, medium_dir), "click_count", "expose_count") == base
    assert _totals(reports.audience_hourly(spark, medium_dir), "click_count", "expose_count") == base
    n = ingest.complete_ad_events(spark, medium_dir).count()
    assert _totals(reports.device_activity_hourly(spark, medium_dir), "dev_count") == (n,)
    assert _totals(reports.media_industry_hourly(spark, medium_dir), "expose_count") == (n,)
    assert reports.report_totals_check(spark, medium_dir).where(~F.col("consistent")).count() == 0


def test_pipe_counts_cover_every_row(spark, medium_dir):
    n = ingest.pipe_events(spark, medium_dir).count()
    assert sum(_totals(reports.pipe_placement_hourly(spark, medium_dir), "click_count", "expose_count")) == n
    assert sum(_totals(reports.pipe_ad_serving_hourly(spark, medium_dir), "click_count", "expose_count")) == n


def test_reject_counts_sum_to_tables(spark, medium_dir):
    assert _totals(ingest.json_reject_counts(spark, medium_dir), "lines")[0] == \
        read_table(spark, medium_dir, "ad_messages").count()
    assert _totals(ingest.pipe_reject_counts(spark, medium_dir), "lines")[0] == \
        read_table(spark, medium_dir, "flume_lines").count()


def test_distinct_device_records_are_distinct_projection(spark, medium_dir):
    projection = reports.device_behavior_projection(spark, medium_dir).distinct()
    distinct = reports.device_behavior_distinct(spark, medium_dir)
    assert projection.exceptAll(distinct).count() == 0
    assert distinct.exceptAll(projection).count() == 0


def test_daily_rollups_equal_hourly_sums(spark, medium_dir):
    hourly = reports.ad_serving_hourly(spark, medium_dir)
    rolled = hourly.groupBy("log_date", "ad_id", "ad_name", "advertiser_id", "advertiser_name").agg(
        F.sum("click_count").alias("click_count"), F.sum("expose_count").alias("expose_count"))
    daily = reports.ad_serving_daily(spark, medium_dir)
    assert rolled.exceptAll(daily).count() == 0 and daily.exceptAll(rolled).count() == 0
    platform = reports.device_activity_hourly(spark, medium_dir).groupBy("log_date", "platform").agg(
        F.sum("dev_count").alias("events"))
    assert platform.exceptAll(reports.platform_activity_daily(spark, medium_dir)).count() == 0


def test_totals_check_flags_a_report_with_another_rule(spark, small_dir, monkeypatch):
    from dataclasses import replace

    from adpulse.operators import reports as R
    from adpulse.plans.ingest import complete_events

    events = complete_events(spark, small_dir, extra=("user_id",)).cache()
    assert R.report_totals_check(events).where("NOT consistent").count() == 0
    broken = [replace(s, rule="non_click") if s.name == "ad_serving_hourly" else s for s in R.JSON_HOURLY_REPORTS]
    monkeypatch.setattr(R, "JSON_HOURLY_REPORTS", broken)
    assert R.report_totals_check(events).where("NOT consistent").count() > 0
    events.unpersist()
