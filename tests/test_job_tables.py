"""Every table that the full jobs write, against the batch query of the same report."""

from __future__ import annotations

import inspect

import pytest

from adpulse.operators import reports as R
from adpulse.plans import ingest, jobs, reports, streams, warehouse
from adpulse.sources.jdbc import append_jdbc, read_jdbc
from adpulse.sources.tables import read_table
from adpulse.streaming import jobs as stream_jobs
from adpulse.streaming.handlers import JSON_REJECTS, PIPE_REJECTS
from adpulse.streaming.outputs import JdbcTables
from tests.conftest import assert_same_rows


class RecordedDatabase:
    """Stands in for a relational store: keeps the rows that jobs add to its tables."""

    def __init__(self):
        self.tables = {}

    def append(self, df, table):
        self.tables[table] = df.toPandas()

    insert_by_position = append


def _assert_reports(got, spark, tables_dir, specs, suffix=""):
    for spec in specs:
        own = got[got["report"] == spec.name + suffix][spec.columns]
        expected = getattr(reports, spec.name + suffix)(spark, tables_dir).toPandas()
        assert_same_rows(own.astype({m: "int64" for m in spec.measures}), expected)


def test_json_batch_job_writes_the_published_reports(spark, small_dir):
    got = jobs.json_batch_job_tables(spark, small_dir).toPandas()
    _assert_reports(got, spark, small_dir, R.JSON_HOURLY_REPORTS)


def test_complete_pipe_stream_writes_the_published_reports(spark, small_dir):
    got = streams.complete_pipe_stream_tables(spark, small_dir).toPandas()
    _assert_reports(got, spark, small_dir, R.PIPE_HOURLY_REPORTS, "_complete")


@pytest.mark.parametrize("job,table,specs,rejects,reject_query", [
    (stream_jobs.json_stream_job, "ad_messages", R.JSON_HOURLY_REPORTS, JSON_REJECTS, ingest.json_reject_counts),
    (stream_jobs.pipe_stream_job, "flume_lines", R.PIPE_HOURLY_REPORTS, PIPE_REJECTS, ingest.pipe_reject_counts),
])
def test_stream_jobs_write_the_published_reports(spark, small_dir, job, table, specs, rejects, reject_query):
    replay = streams.Replay(spark, small_dir, table, "content_test")
    replay.run_job(job)
    for spec in specs:
        assert_same_rows(replay.tables.totals(spark, spec).toPandas(), getattr(reports, spec.name)(spark, small_dir).toPandas())
    dropped = replay.read(rejects, streams.REJECT_DDL).groupBy("reason").sum("lines").toDF("reason", "lines")
    assert_same_rows(dropped.toPandas(), reject_query(spark, small_dir).toPandas())


def test_production_triggers():
    triggers = {"json_stream_job": "600 seconds", "pipe_stream_job": "60 seconds", "profile_extract_stream": "60 seconds"}
    for job, interval in triggers.items():
        assert inspect.signature(getattr(stream_jobs, job)).parameters["trigger"].default == interval


def test_warehouse_hour_job_writes_both_reports(spark, small_dir, tmp_path):
    table = read_table(spark, small_dir, "warehouse_adlog")
    warehouse.warehouse_hour_job(table, 3, str(tmp_path / "placement"), str(tmp_path / "serving"))
    for name, query in (("placement", warehouse.warehouse_hour_placement), ("serving", warehouse.warehouse_hour_serving)):
        assert_same_rows(spark.read.parquet(str(tmp_path / name)).toPandas(), query(spark, small_dir).toPandas())


def test_loads_store_what_they_return(spark, small_dir):
    database = RecordedDatabase()
    loaded = jobs.load_json_reports(spark, small_dir, database).collect()
    assert {r["target_table"]: r["rows_appended"] for r in loaded} == {t: len(rows) for t, rows in database.tables.items()}
    assert_same_rows(database.tables["onehouradserving"], reports.ad_serving_hourly(spark, small_dir).toPandas())
    assert_same_rows(database.tables["device_detail_info"], reports.device_behavior_distinct(spark, small_dir).toPandas())

    database = RecordedDatabase()
    inserted = jobs.load_pipe_reports(spark, small_dir, database)
    assert inserted.count() == sum(map(len, database.tables.values()))
    assert_same_rows(database.tables["onehouradexposure"], reports.pipe_placement_hourly(spark, small_dir).toPandas())
    serving = inserted.where("target_table = 'onehouradserving'")
    assert serving.where("p7 IS NULL OR p8 IS NOT NULL OR p9 IS NOT NULL").count() == 0


def test_batches_go_to_the_named_database_tables(spark):
    database = RecordedDatabase()
    JdbcTables(database, {"profiles": "user_profiles"}).write("profiles", spark.range(3), 0)
    assert len(database.tables["user_profiles"]) == 3


def test_database_arguments_are_checked(spark):
    with pytest.raises(ValueError, match="lower_bound"):
        read_jdbc(spark, "jdbc:none:", "t", partition_column="id")
    with pytest.raises(ValueError, match="at least 1"):
        append_jdbc(spark.range(1), "jdbc:none:", "t", 0)
