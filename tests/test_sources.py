"""Sources and sinks: Kafka decoding, replay-safe batch tables, text-file jobs, the CLI."""

from __future__ import annotations

import datetime as dt
import json

from adpulse.__main__ import main as cli
from adpulse.operators.reports import AD_SERVING_HOURLY
from adpulse.plans import reports
from adpulse.sources.kafka import decode_kafka_messages
from adpulse.sources.sinks import read_partitioned_text_table, write_replacing_partitions
from adpulse.sources.tables import read_table
from adpulse.streaming.handlers import JsonReportBatch
from adpulse.streaming.outputs import ParquetBatchTables
from tests.conftest import assert_same_rows
from tests.events import event, messages


def test_decode_kafka_rows(spark):
    raw = spark.createDataFrame(
        [(b"ad1", json.dumps(event()).encode(), "adlog", 3, 17, dt.datetime(2026, 3, 5, 1, 2, 3), 0),
         (None, None, "adlog", 3, 18, dt.datetime(2026, 3, 5, 1, 2, 4), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    got = decode_kafka_messages(raw).orderBy("kafka_offset").collect()
    assert got[0]["msg_key"] == "ad1" and got[0]["kafka_partition"] == 3 and got[0]["kafka_offset"] == 17
    assert json.loads(got[0]["value"])["ad_id"] == "ad1"
    assert got[1]["msg_key"] is None and got[1]["value"] is None


def test_replayed_batch_replaces_its_rows(spark, tmp_path):
    tables = ParquetBatchTables(str(tmp_path / "tables"))
    handler = JsonReportBatch(tables, [AD_SERVING_HOURLY], device_records=False)
    batch = messages(spark, [event(), event(action="expose")])
    handler(batch, 0)
    handler(batch, 0)  # the same batch again, as after a failure before its commit
    handler(messages(spark, [event()]), 1)
    rows = tables.read(spark, AD_SERVING_HOURLY.name,
                       "log_date string, log_hour string, ad_id string, ad_name string, advertiser_id string, "
                       "advertiser_name string, click_count bigint, expose_count bigint").collect()
    assert sorted((r["click_count"], r["expose_count"]) for r in rows) == [(1, 0), (1, 1)]


def test_partition_rewrite_keeps_text_keys(spark, tmp_path):
    df = spark.createDataFrame([("2026-03-05", "03", 1), ("2026-03-05", "3", 2), ("", "7", 3)],
                               "log_date string, log_hour string, n bigint")
    path = str(tmp_path / "t")
    write_replacing_partitions(df, path, ["log_date", "log_hour"])
    write_replacing_partitions(df.where("n = 2").selectExpr("log_date", "log_hour", "20 AS n"), path,
                               ["log_date", "log_hour"])
    got = read_partitioned_text_table(spark, path, ["log_date", "log_hour", "n"], ["log_date", "log_hour"],
                                      {"n": "bigint"})
    assert sorted(tuple(r) for r in got.collect()) == [("", "7", 3), ("2026-03-05", "03", 1), ("2026-03-05", "3", 20)]


def test_cli_json_batch_on_text_files(spark, small_dir, tmp_path):
    values = [r["value"] for r in read_table(spark, small_dir, "ad_messages").select("value").collect()]
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "part-0.json").write_text("\n".join(v if v is not None else "" for v in values), encoding="utf-8")
    out = tmp_path / "out"
    cli(["json-batch", "--input", str(folder), "--out", str(out)])
    got = spark.read.parquet(str(out / "ad_serving_hourly")).toPandas()
    expected = reports.ad_serving_hourly(spark, small_dir).toPandas()
    # Text lines cannot hold a newline inside a value; the landed values hold none.
    assert not any(v is not None and "\n" in v for v in values)
    assert_same_rows(got, expected)


def test_stream_handler_device_log_mode(spark, tmp_path):
    from adpulse.schemas import DEVICE_RECORD_COLUMNS
    from adpulse.streaming.handlers import DEVICE_TABLE
    tables = ParquetBatchTables(str(tmp_path / "tables"))
    handler = JsonReportBatch(tables, [], device_records="log")
    handler(messages(spark, [event(), event(), event(device_mac=None)]), 0)
    ddl = ", ".join(f"{c} string" for c in DEVICE_RECORD_COLUMNS)
    assert tables.read(spark, DEVICE_TABLE, ddl).count() == 2


def test_same_event_in_two_batches_counts_in_each(spark, tmp_path):
    from adpulse.schemas import DEVICE_RECORD_COLUMNS
    from adpulse.streaming.handlers import DEVICE_TABLE
    tables = ParquetBatchTables(str(tmp_path / "tables"))
    handler = JsonReportBatch(tables, [AD_SERVING_HOURLY], device_records=True)
    late = event(date="2026-03-04", hour="23", time="2026-03-04 23:59:00")  # arrives in the later batch
    handler(messages(spark, [event()]), 0)
    handler(messages(spark, [event(), late]), 1)
    partial = tables.read(spark, AD_SERVING_HOURLY.name, AD_SERVING_HOURLY.ddl)
    assert partial.count() == 3
    totals = {(r["log_date"], r["log_hour"]): r["click_count"] for r in tables.totals(spark, AD_SERVING_HOURLY).collect()}
    assert totals == {("2026-03-05", "3"): 2, ("2026-03-04", "23"): 1}
    ddl = ", ".join(f"{c} string" for c in DEVICE_RECORD_COLUMNS)
    assert tables.read(spark, DEVICE_TABLE, ddl).count() == 3


def test_partition_keys_with_path_characters_round_trip(spark, tmp_path):
    keys = ["a/b", "x:y", "中文", " 3", "%41", "null", "a=b", "tab\there"]
    df = spark.createDataFrame([(k, k, i) for i, k in enumerate(keys)], "log_date string, log_hour string, n bigint")
    path = str(tmp_path / "t")
    write_replacing_partitions(df, path, ["log_date", "log_hour"])
    got = read_partitioned_text_table(spark, path, ["log_date", "log_hour", "n"], ["log_date", "log_hour"],
                                      {"n": "bigint"})
    assert sorted(tuple(r) for r in got.collect()) == sorted((k, k, i) for i, k in enumerate(keys))


def test_staged_batches_give_the_same_reports(spark, small_dir, tmp_path):
    batch = read_table(spark, small_dir, "ad_messages").select("kafka_partition", "kafka_offset", "value")
    kept = ParquetBatchTables(str(tmp_path / "kept"))
    staged = ParquetBatchTables(str(tmp_path / "staged"))
    JsonReportBatch(kept, [AD_SERVING_HOURLY], device_records=False)(batch, 7)
    JsonReportBatch(staged, [AD_SERVING_HOURLY], device_records=False, stage_dir=str(tmp_path / "stage"))(batch, 7)
    assert_same_rows(staged.totals(spark, AD_SERVING_HOURLY).toPandas(), kept.totals(spark, AD_SERVING_HOURLY).toPandas())
    assert_same_rows(kept.totals(spark, AD_SERVING_HOURLY).toPandas(), reports.ad_serving_hourly(spark, small_dir).toPandas())


def test_cli_digest_and_warehouse_hour(spark, small_dir, tmp_path):
    from adpulse.plans import warehouse
    from adpulse.sources.replay import land_as_text_files
    flume = land_as_text_files(read_table(spark, small_dir, "flume_lines"), str(tmp_path / "flume"))
    cli(["digest", "--input", flume, "--target", str(tmp_path / "digest")])
    assert spark.read.parquet(str(tmp_path / "digest")).count() > 0
    read_table(spark, small_dir, "warehouse_adlog").createOrReplaceTempView("cli_warehouse_adlog")
    cli(["warehouse-hour", "--table", "cli_warehouse_adlog", "--hour", "3", "--out", str(tmp_path / "wh")])
    got = spark.read.parquet(str(tmp_path / "wh" / "placement")).toPandas()
    assert_same_rows(got, warehouse.warehouse_hour_placement(spark, small_dir, h=3).toPandas())


def test_write_all_runs_every_write_then_raises(spark):
    import pytest

    from adpulse.sources.sinks import write_all
    done = []

    def ok(i):
        return lambda: done.append(spark.range(i + 1).count())

    def bad():
        raise RuntimeError("write failed")

    with pytest.raises(RuntimeError, match="write failed"):
        write_all([ok(0), bad, ok(1), ok(2)], max_parallel=2)
    assert sorted(done) == [1, 2, 3]
