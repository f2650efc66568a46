"""Streaming jobs against their batch counterparts on replayed tables."""

from __future__ import annotations

from adpulse.operators.parse import extract_json_text
from adpulse.plans import jobs, reports, streams
from adpulse.sources.tables import read_table
from tests.conftest import assert_same_rows, duck


def test_json_report_stream_sums_to_batch(spark, small_dir):
    got = streams.audience_hourly_stream(spark, small_dir).toPandas()
    assert_same_rows(got, reports.audience_hourly(spark, small_dir).toPandas())


def test_pipe_report_stream_sums_to_batch(spark, small_dir):
    got = streams.pipe_placement_hourly_stream(spark, small_dir).toPandas()
    assert_same_rows(got, reports.pipe_placement_hourly(spark, small_dir).toPandas())


def test_restart_counts_each_message_once(spark, small_dir):
    got = streams.ad_serving_stream_restart(spark, small_dir).toPandas()
    assert_same_rows(got, reports.ad_serving_hourly(spark, small_dir).toPandas())


def test_device_stream_dedups_within_batches_only(spark, small_dir):
    streamed = streams.device_behavior_stream(spark, small_dir)
    batch = reports.device_behavior_distinct(spark, small_dir)
    assert streamed.distinct().exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.distinct()).count() == 0
    assert streamed.count() >= batch.count()


def test_profile_stream_equals_batch_extract(spark, small_dir):
    got = streams.profile_extract_stream_run(spark, small_dir).toPandas()
    profiles = read_table(spark, small_dir, "profile_messages")
    expected = extract_json_text(profiles, ("name", "age", "sex")).toPandas()
    assert_same_rows(got, expected)
    assert_same_rows(got, duck(small_dir).sql(streams.PROFILE_EXTRACT_STREAM_SQL).df())


def test_batch_job_tables_match_queries(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "ad_messages").select("value")
    written = jobs.json_batch_job(lines, str(tmp_path / "out"))
    got = spark.read.parquet(written["placement_hourly"]).toPandas()
    assert_same_rows(got, reports.placement_hourly(spark, small_dir).toPandas())
    devices = spark.read.parquet(written["device_behavior"]).toPandas()
    assert_same_rows(devices, reports.device_behavior_log(spark, small_dir).toPandas())
