"""Batch jobs: digest replacement and short-line counts, inserts by column position."""

from __future__ import annotations

import uuid

from pyspark.sql.types import StructType

from adpulse.operators import reports as R
from adpulse.plans.jobs import pipe_batch_job, placement_digest_job
from tests.events import lines, pipe_line


def test_digest_job_replaces_target_and_counts_short_lines(spark, tmp_path):
    target = str(tmp_path / "digest")
    first = lines(spark, [pipe_line(), pipe_line(fields=9), "", pipe_line(hour="4")])
    assert placement_digest_job(first.select("value"), target) == 2
    assert spark.read.parquet(target).count() == 2
    second = lines(spark, [pipe_line(hour="5")])
    assert placement_digest_job(second.select("value"), target) == 0
    assert [r["log_time"] for r in spark.read.parquet(target).collect()] == ["5"]


def test_pipe_batch_job_inserts_by_position(spark, tmp_path):
    names = {}
    for spec in R.PIPE_HOURLY_REPORTS:
        # Target columns named differently from the report's: only their order matters.
        ddl = ", ".join(f"c{i} string" for i in range(len(spec.key_names))) + ", clicks bigint, exposes bigint"
        name = f"t_{spec.name}_{uuid.uuid4().hex[:8]}"
        spark.catalog.createTable(name, path=str(tmp_path / name), source="parquet", schema=StructType.fromDDL(ddl))
        names[spec.name] = name
    src = lines(spark, [pipe_line("click", ad_id="a1"), pipe_line("expose", ad_id="a1"), pipe_line("x", ad_id="a2")])
    pipe_batch_job(src.select("value"), names["pipe_placement_hourly"], names["pipe_ad_serving_hourly"])
    got = sorted(tuple(r) for r in spark.table(names["pipe_ad_serving_hourly"]).select("c2", "clicks", "exposes").collect())
    assert got == [("a1", 1, 1), ("a2", 0, 1)]


def test_json_batch_run_over_files_matches_queries(spark, small_dir):
    from adpulse.plans import ingest, jobs, reports
    got = {r["table_name"]: r["rows"] for r in jobs.json_batch_job_run(spark, small_dir).collect()}
    assert got["placement_hourly"] == reports.placement_hourly(spark, small_dir).count()
    assert got["audience_hourly"] == reports.audience_hourly(spark, small_dir).count()
    assert got["device_behavior"] == reports.device_behavior_log(spark, small_dir).count()
    assert got["json_reject_counts"] == 5
    total = ingest.json_reject_counts(spark, small_dir).collect()
    assert sum(r["lines"] for r in total) == spark.read.parquet(f"{small_dir}/ad_messages.parquet").count()


def test_pipe_batch_run_over_files_matches_queries(spark, small_dir):
    from adpulse.plans import jobs, reports
    got = {r["table_name"]: r["rows"] for r in jobs.pipe_batch_job_run(spark, small_dir).collect()}
    assert got["pipe_placement_hourly"] == reports.pipe_placement_hourly(spark, small_dir).count()
    assert got["pipe_ad_serving_hourly"] == reports.pipe_ad_serving_hourly(spark, small_dir).count()
