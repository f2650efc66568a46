"""Tables that survive failures: stream batches, database loads, corrected reports, and tables read in parts."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from adpulse.__main__ import main as cli
from adpulse.operators import reports as R
from adpulse.plans import corrections, jobs, reports, streams, warehouse
from adpulse.plans.ingest import distinct_ad_messages
from adpulse.sources import jdbc
from adpulse.sources.kafka import kafka_range_options, messages_between
from adpulse.sources.replay import land_as_text_files
from adpulse.sources.tables import read_table
from adpulse.streaming.handlers import JsonReportBatch
from adpulse.streaming.outputs import JdbcTables, ParquetBatchTables
from tests.conftest import assert_same_rows
from tests.events import event, messages

SPECS = (R.AD_SERVING_HOURLY, R.PLACEMENT_HOURLY)


def clicks(tables, spark) -> list[int]:
    return [tables.totals(spark, spec).agg(F.coalesce(F.sum("click_count"), F.lit(0))).first()[0] for spec in SPECS]


def test_a_batch_shows_in_all_tables_or_in_none(spark, tmp_path):
    tables = ParquetBatchTables(str(tmp_path))
    assert clicks(tables, spark) == [0, 0]
    handler = JsonReportBatch(streams.FailingOnce(tables, 1, SPECS[1].name), SPECS, device_records=False)
    handler(messages(spark, [event()]), 0)
    with pytest.raises(OSError, match="rehearsed"):
        handler(messages(spark, [event(), event()]), 1)
    assert clicks(tables, spark) == [1, 1]
    handler(messages(spark, [event(), event()]), 1)
    assert clicks(tables, spark) == [3, 3]


def test_merged_batches_keep_their_totals(spark, tmp_path):
    tables = ParquetBatchTables(str(tmp_path))
    handler = JsonReportBatch(tables, SPECS, device_records=True)
    for batch in range(5):
        handler(messages(spark, [event(), event(ad_id=f"ad{batch % 2}")]), batch)
        if batch % 2:
            tables.merge(spark)
            stored = tables.read(spark, R.AD_SERVING_HOURLY.name, R.AD_SERVING_HOURLY.ddl, with_batch=True).collect()
            assert len(stored) == len({r["ad_id"] for r in stored}) and {r["batch_id"] for r in stored} == {batch}
        assert clicks(tables, spark) == [2 * batch + 2] * 2
    assert tables.read(spark, "device_behavior", streams.DEVICE_RECORD_DDL).count() == 8  # the two events of batches 1 and 3 are equal
    assert sorted(p.name for p in tmp_path.iterdir()) == ["generation-1", "generation-2", "generations"]
    # A writer that starts anew knows which batches are finished, merged ones included.
    assert [ParquetBatchTables(str(tmp_path)).is_finished(spark, batch) for batch in (0, 3, 4, 5)] == [True, True, True, False]


def test_tables_read_together_show_the_same_batches(spark, tmp_path):
    tables = ParquetBatchTables(str(tmp_path))
    handler = JsonReportBatch(tables, SPECS, device_records=False)
    assert tables.read(spark, SPECS[0].name, SPECS[0].ddl, finished=tables.finished(spark)).count() == 0
    handler(messages(spark, [event()]), 0)
    tables.finish(spark, 0, {spec.name: tables.read(spark, spec.name, spec.ddl) for spec in SPECS})  # listed twice, counted once
    finished = tables.finished(spark)
    handler(messages(spark, [event(), event()]), 1)
    assert [tables.read(spark, spec.name, spec.ddl, finished=finished).first()["click_count"] for spec in SPECS] == [1, 1]
    assert clicks(tables, spark) == [3, 3]


def test_report_store_holds_the_batch_reports(spark, small_dir, monkeypatch):
    lookups, finished = [], ParquetBatchTables.finished
    monkeypatch.setattr(ParquetBatchTables, "finished", lambda self, spark: lookups.append(self) or finished(self, spark))
    stored = streams.json_report_store(spark, small_dir).toPandas()
    assert len(lookups) == 1  # for all five reports
    for spec in R.JSON_HOURLY_REPORTS:
        own = stored[stored["report"] == spec.name][spec.columns]
        assert_same_rows(own.astype({m: "int64" for m in spec.measures}), getattr(reports, spec.name)(spark, small_dir).toPandas())


def test_restarted_stream_has_messages_left(spark, small_dir):
    replay = streams.Replay(spark, small_dir, "ad_messages", "restart_test", batches=3)
    streams.stop_after_first_batch(streams.json_stream_job(replay.stream(), replay.tables, replay.checkpoint, reports=SPECS, device_records=False))
    before = replay.tables.totals(spark, SPECS[0]).agg(F.sum("expose_count")).first()[0]
    replay.run_job(streams.json_stream_job, reports=SPECS, device_records=False)
    after = replay.tables.totals(spark, SPECS[0]).agg(F.sum("expose_count")).first()[0]
    assert 0 < before < after
    assert_same_rows(replay.tables.totals(spark, SPECS[0]).toPandas(), reports.ad_serving_hourly(spark, small_dir).toPandas())


def test_collector_files_are_read_once_as_they_arrive(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "flume_lines").withColumn("file_name", F.concat(F.lit("f=1 "), F.col("line_id") % 3))
    lines.write.parquet(str(tmp_path / "flume_lines.parquet"))
    got = streams.collector_folder_stream(spark, str(tmp_path))
    expected = jobs.split_pipe_events(lines, 15, carry=["file_name"])
    assert got.select("file_name").distinct().count() == 3
    assert_same_rows(got.toPandas(), R.build_report(expected, R.PIPE_AD_SERVING_BY_FILE).toPandas())


def test_cli_counts_files_in_a_folder(spark, small_dir, tmp_path):
    folder = land_as_text_files(read_table(spark, small_dir, "flume_lines"), str(tmp_path / "flume"))
    for _ in range(2):  # the second run finds nothing new
        cli(["pipe-files", "--input", folder, "--out", str(tmp_path / "out"), "--checkpoint", str(tmp_path / "check"), "--available-now"])
    got = ParquetBatchTables(str(tmp_path / "out")).totals(spark, R.PIPE_AD_SERVING_HOURLY)
    assert_same_rows(got.toPandas(), reports.pipe_ad_serving_hourly(spark, small_dir).toPandas())


def test_hour_job_reads_only_its_partitions(spark, small_dir, tmp_path):
    table = jobs.load_warehouse_log(distinct_ad_messages(spark, small_dir), str(tmp_path / "load"), by_hour=True)
    plan = warehouse.hour_placement(table, 20)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*hour_of_day#\d+ = 20", plan)
    loaded = jobs.load_warehouse(spark, small_dir)
    assert_same_rows(warehouse.hour_placement(table, 20).toPandas(), warehouse.hour_placement(loaded, 20).toPandas())
    got = jobs.warehouse_load_hour_reports(spark, small_dir)
    assert_same_rows(got.where("report = 'serving'").select(R.PIPE_AD_SERVING_HOURLY.columns).toPandas(), warehouse.hour_serving(loaded, 20).toPandas())


def test_corrections_add_up_to_the_report(spark, small_dir, tmp_path):
    full, spec = reports.ad_serving_hourly(spark, small_dir), R.AD_SERVING_HOURLY
    path, days = str(tmp_path / "report"), ["2026-03-05 00:00:00", "2026-03-09 12:00:00", None]
    table, start = read_table(spark, small_dir, "ad_messages"), None
    warehouse.write_hour_partitions(full.limit(0), path)
    for i, end in enumerate(days):
        part = messages_between(table, start, end)
        part.write.parquet(str(tmp_path / f"{i}" / "ad_messages.parquet"))
        events = corrections.keep_complete_ad_events(corrections.parse_json_events(part, corrections.REPORT_FIELDS, carry=()))
        changed = corrections.correct_report(path, events, spec, str(tmp_path / f"run{i}"))
        own = reports.ad_serving_hourly(spark, str(tmp_path / f"{i}"))
        added = changed.select(*spec.key_names, *[(F.col(m) - F.col(f"old_{m}")).alias(m) for m in spec.measures])
        assert_same_rows(added.toPandas(), own.toPandas())
        start = end
    assert_same_rows(warehouse.read_hour_partitions(spark, path, spec).toPandas(), full.toPandas())


class Statement:
    """A statement of :class:`Connection`; it does what the few kinds of statements used here mean."""

    def __init__(self, connection, sql):
        self.connection, self.sql, self.values = connection, sql, []

    def setString(self, _, value):
        self.values.append(value)

    def executeQuery(self):
        self.known = [(v,) for v in self.values if v in [r["load_id"] for r in self.connection.rows(jdbc.LOADS)]]
        return self

    def next(self):
        return bool(self.known)

    def executeUpdate(self):
        kind, table = re.match(r"(DELETE FROM|INSERT INTO|DROP TABLE) (\S+)", self.sql).groups()
        if self.connection.store.failing and table in self.connection.store.failing:
            raise OSError(f"no {table}")
        if kind == "INSERT INTO":
            source = re.search(r"FROM (\S+)$", self.sql)
            new = self.connection.rows(source[1]) if source else [{"load_id": self.values[0]}]
            self.connection.changes[table] = self.connection.rows(table) + new
        else:
            self.connection.changes[table] = []


class Connection:
    """A connection to :class:`Store`, whose changes show once they are committed."""

    def __init__(self, store):
        self.store, self.changes = store, {}

    def rows(self, table):
        return self.changes.get(table, self.store.tables.get(table, []))

    def prepareStatement(self, sql):
        return Statement(self, sql)

    def commit(self):
        self.store.tables.update(self.changes)
        self.changes = {}

    def rollback(self):
        self.changes = {}

    def setAutoCommit(self, on):
        assert not on

    def close(self):
        assert not self.changes


class Store:
    """Stands in for a relational store behind Spark's JDBC source."""

    def __init__(self, monkeypatch):
        self.tables, self.failing = {}, None
        monkeypatch.setattr(jdbc, "connect", lambda spark, url, **conn: Connection(self))
        monkeypatch.setattr(jdbc, "_write", self.write)
        monkeypatch.setattr(jdbc, "read_jdbc", self.read)

    def write(self, df, url, table, mode, *_, **__):
        old = self.tables.get(table, []) if mode == "append" else []
        self.tables[table] = old + [r.asDict() for r in df.collect()]

    def read(self, spark, url, table, where=None, **_):
        rows = spark.createDataFrame([tuple(r.values()) for r in self.tables[table]], "load_id string")
        return rows.where(where)


def test_a_load_counts_once_and_as_a_whole(spark, small_dir, monkeypatch):
    store = Store(monkeypatch)
    database = jdbc.JdbcDatabase("jdbc:none:", 4)
    store.tables = {"testInfo": [{"log_data": "old"}], "onehouradserving": [{"ad_id": "kept"}]}
    store.failing = {"onehouradserving"}
    with pytest.raises(OSError, match="onehouradserving"):
        jobs.nightly_database_load(spark, small_dir, database=database, load_id="night 1")
    assert store.tables["testInfo"] == [{"log_data": "old"}] and store.tables["onehouradexposure"] == store.tables[jdbc.LOADS] == []

    store.failing = None
    loaded = jobs.nightly_database_load(spark, small_dir, database=database, load_id="night 1")
    counts = {r["target_table"]: r["count"] for r in loaded.groupBy("target_table").count().collect()}
    assert {t: len(store.tables[t]) for t in counts} == counts | {"onehouradserving": counts["onehouradserving"] + 1}
    assert "old" not in [r["log_data"] for r in store.tables["testInfo"]]
    assert store.tables[jdbc.LOADS] == [{"load_id": "night 1"}]
    assert not any(rows for table, rows in store.tables.items() if "_load_" in table)


def test_stream_batches_reach_a_database_once(spark, monkeypatch):
    store = Store(monkeypatch)
    tables = JdbcTables(jdbc.JdbcDatabase("jdbc:none:", 4), stream="ads")
    handler = JsonReportBatch(tables, SPECS, device_records=False)
    assert not tables.is_finished(spark, 0)
    handler(messages(spark, [event()]), 0)
    assert tables.is_finished(spark, 0) and not tables.is_finished(spark, 1)
    handler(messages(spark, [event()]), 0)
    assert [len(store.tables[spec.name]) for spec in SPECS] == [1, 1]


def test_names_in_statements_are_checked():
    with pytest.raises(ValueError, match="plain"):
        jdbc._name("t; DROP TABLE u")


@pytest.mark.parametrize("bounds", [[], ["h"], ["d", "m", "o'b", "t"], ["t", "d", "m", "d"]])
def test_text_ranges_cover_every_row_once(spark, bounds):
    rows = spark.createDataFrame([(t,) for t in [None, "", "a", "d", "da", "m", "o'b", "t", "é", "中"]], "name string")
    ranges = jdbc.text_ranges("name", bounds)
    assert len(ranges) == len(set(bounds)) + 1
    held = rows.select(*[F.coalesce(F.expr(r), F.lit(False)).cast("int").alias(f"r{i}") for i, r in enumerate(ranges)]).collect()
    assert [sum(row) for row in held] == [1] * 10


def test_bounds_of_a_topic_range():
    at = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
    options = kafka_range_options("adlog", at, {1: 20, 0: 7})
    assert options["startingTimestamp"] == "1772928000000"
    assert json.loads(options["endingOffsets"]) == {"adlog": {"0": 7, "1": 20}}
    assert kafka_range_options("adlog") == {"startingOffsets": "earliest", "endingOffsets": "latest", "startingOffsetsByTimestampStrategy": "latest"}
