"""Approximate reach against exact distinct counts computed by brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.functions.text import nonblank
from adpulse.plans import reports
from adpulse.plans.ingest import complete_events


def _check(approx: dict, exact: dict):
    assert approx.keys() == exact.keys()
    errors = []
    for k, e in exact.items():
        a = approx[k]
        if e == 0:
            assert a == 0
            continue
        errors.append(abs(a - e) / e)
    assert all(err <= 0.15 for err in errors)
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)


def test_media_device_reach_approx(spark, medium_dir):
    approx = {(r[0], r[1], r[2]): r[3] for r in reports.media_device_reach_approx(spark, medium_dir).collect()}
    exact = {}
    for r in complete_events(spark, medium_dir).select("date", "hour", "media_id", "device_fingerprint").collect():
        s = exact.setdefault((r[0], r[1], r[2]), set())
        fp = r[3]
        if fp is not None and any(ord(ch) > 0x20 for ch in fp):
            s.add(fp)
    _check(approx, {k: len(v) for k, v in exact.items()})


def test_ad_unique_users_approx(spark, medium_dir):
    approx = {(r[0], r[1]): r[2] for r in reports.ad_unique_users_approx(spark, medium_dir).collect()}
    events = complete_events(spark, medium_dir)
    exact = {}
    for r in events.select("date", "ad_id", "user_id").collect():
        s = exact.setdefault((r[0], r[1]), set())
        u = r[2]
        if u is not None and u != "null" and any(ord(ch) > 0x20 for ch in u):
            s.add(u)
    _check(approx, {k: len(v) for k, v in exact.items()})


def test_exact_reach_ignores_blank_fingerprints(spark, medium_dir):
    events = complete_events(spark, medium_dir)
    blank = events.where(~nonblank("device_fingerprint")).count()
    assert blank > 0
    total = reports.media_device_reach_hourly(spark, medium_dir).agg(F.sum("device_reach")).first()[0]
    assert total <= events.count() - blank


def test_sketch_error_on_large_groups(spark):
    from adpulse.operators.reports import device_reach
    from adpulse.plans.reports import APPROX_LG_K
    # Invented devices: 40 groups of 20,000 to 60,000 distinct ids, every id seen twice.
    ids = spark.range(0, 1_600_000).select(
        (F.col("id") % 40).cast("string").alias("g"),
        F.concat(F.lit("dev"), (F.col("id") % 800_000 * 7919 % 1_000_003).cast("string")).alias("fp"))
    approx = {r[0]: r[1] for r in device_reach(ids, (("g", "g"),), device="fp",
                                                approx_lg_k=APPROX_LG_K).collect()}
    exact = {r[0]: r[1] for r in ids.groupBy("g").agg(F.count_distinct("fp")).collect()}
    _check(approx, exact)
