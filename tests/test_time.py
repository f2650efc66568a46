"""Event-time parsing and the time operators on hand-written values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adpulse.operators.timeops import add_time_keys, elapsed_seconds, late_event_counts, select_day, select_time_range


def _keys(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "time string")
    return {r["time"]: r for r in add_time_keys(df).collect()}


def test_parse_shapes(spark):
    got = _keys(spark, ["2026-03-05 03:04:05", "2026-3-5 9:7:1", "2026-02-30 01:00:00", "1773428595",
                        "2026-03-05T03:04:05Z", "N/A", "2026-03-08 02:30:00", "2026-03-05 10:59:60",
                        "2026-03-05 24:00:00", "2026-13-01 00:00:00"])
    assert got["2026-03-05 03:04:05"]["event_ts"] == dt.datetime(2026, 3, 5, 3, 4, 5)
    assert got["2026-3-5 9:7:1"]["event_ts"] == dt.datetime(2026, 3, 5, 9, 7, 1)
    assert got["2026-3-5 9:7:1"]["hour_key"] == "2026-3-5_9"
    assert got["2026-3-5 9:7:1"]["minute_key"] == "202603050907"
    assert got["2026-03-08 02:30:00"]["event_ts"] == dt.datetime(2026, 3, 8, 2, 30)
    for bad in ("2026-02-30 01:00:00", "1773428595", "2026-03-05T03:04:05Z", "N/A", "2026-03-05 10:59:60",
                "2026-03-05 24:00:00", "2026-13-01 00:00:00"):
        assert got[bad]["event_ts"] is None and got[bad]["day_key"] is None
    assert got["1773428595"]["hour_key"] is None
    assert got["2026-03-05T03:04:05Z"]["hour_key"] is None


def test_range_day_and_lag(spark):
    df = add_time_keys(spark.createDataFrame(
        [("2026-03-05 00:00:00",), ("2026-03-05 00:00:01",), ("2026-03-07 10:00:00",), ("bad",)], "time string"))
    kept = [r["time"] for r in select_time_range(df, "2026-03-05 00:00:00", "2026-03-06 12:00:00").collect()]
    assert kept == ["2026-03-05 00:00:01"]
    assert select_day(df, "yesterday", as_of="2026-03-08").count() == 1
    assert select_day(df, "20260305", as_of="2026-03-08").count() == 2
    assert select_day(df, "20260230").count() == 0
    lag = spark.createDataFrame([(dt.datetime(2026, 3, 5, 0, 0, 10), dt.datetime(2026, 3, 5, 0, 0, 0, 900000)),
                                 (dt.datetime(2026, 3, 5), None), (dt.datetime(9999, 1, 1), dt.datetime(1, 1, 1))],
                                "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in lag.select(elapsed_seconds(F.col("a"), F.col("b"))).collect()]
    assert got == [9, 0, 0]


def test_late_means_strictly_more_than_an_hour(spark):
    from adpulse.operators.timeops import late_event_counts
    base = dt.datetime(2026, 3, 5, 10, 0, 0)
    rows = [(base, base + dt.timedelta(seconds=3600)),
            (base, base + dt.timedelta(seconds=3600, microseconds=500000)),
            (base, base + dt.timedelta(seconds=3601)),
            (base, base - dt.timedelta(hours=2)),
            (None, base)]
    df = spark.createDataFrame(rows, "event_ts timestamp_ntz, kafka_ts timestamp_ntz")
    got = late_event_counts(df).collect()
    assert [(r["event_hour"], r["events"], r["late_events"]) for r in got] == [(base, 4, 2)]


def test_session_zone_changes_nothing(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # This zone has no 02:30 on that day.
        row = _keys(spark, ["2026-03-08 02:30:00", "2026-03-08 02:30:00\n"])
        assert row["2026-03-08 02:30:00"]["minute_key"] == "202603080230"
        assert row["2026-03-08 02:30:00\n"]["event_ts"] is None
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' AS event_ts, timestamp_ntz'2026-03-08 04:30:00' AS kafka_ts")
        assert df.select(elapsed_seconds(F.col("kafka_ts"), F.col("event_ts"))).first()[0] == 7200
        assert late_event_counts(df).selectExpr("CAST(event_hour AS string)", "late_events").first()[:] == ("2026-03-08 02:00:00", 1)
        assert select_time_range(df, "2026-03-08 02:00:00", "2026-03-08 02:45:00").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
