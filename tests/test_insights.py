"""Click model, device groups and traffic watch on small made-up events."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Observation
from pyspark.sql import functions as F

from adpulse.operators.click_model import CLICK_FEATURES, click_probabilities
from adpulse.operators.insights import device_identity_groups, event_field_quality, media_traffic_watch
from adpulse.operators.parse import parse_json_events
from adpulse.schemas import EVENT_KEYS, REPORT_FIELDS
from tests.events import event, messages

CUT = dt.datetime(2026, 3, 13)


def _events(spark, rows):
    """Made-up events: number, ad, action and time."""
    fields = [f for f in CLICK_FEATURES if f not in ("ad_id", "hour_of_day")]
    found = spark.createDataFrame(rows, "n long, ad_id string, action string, event_ts timestamp_ntz")
    return found.selectExpr("*", *(f"'same' AS {f}" for f in fields))


def _probabilities(spark, rows):
    return {r.n: r.click_probability for r in click_probabilities(_events(spark, rows), CUT, ("n",)).collect()}


def test_click_model_learns_ads_from_the_past_only(spark):
    past = [(i, f"ad{i % 4}", "click" if i % 4 == 0 else "expose", CUT - dt.timedelta(minutes=i + 1)) for i in range(2000)]
    later = [(5000 + i, f"ad{i % 5}", "expose", CUT + dt.timedelta(minutes=i)) for i in range(10)]
    left_out = [(7000, "ad0", "click", None), (7001, "ad0", "close", CUT)]
    found = _probabilities(spark, past + later + left_out)
    assert found.keys() == {n for n, *_ in later}
    assert found[5000] > 0.4 > 0.25 > found[5001] > 0
    assert found[5001] < found[5004] < found[5000]  # an ad that was never seen lies between
    clicked = [(n, ad, "click", at) for n, ad, _, at in later]
    assert _probabilities(spark, past + clicked) == found


def test_click_model_without_past_or_with_one_kind_of_action(spark):
    later = [(1, "ad", "click", CUT), (2, None, "expose", CUT)]
    assert all(math.isclose(p, 0.5, abs_tol=1e-6) for p in _probabilities(spark, later).values())
    past = [(i, "ad", "expose", CUT - dt.timedelta(hours=1)) for i in range(10, 400)]
    assert all(0 < p < 0.1 for p in _probabilities(spark, past + later).values())
    assert _probabilities(spark, past) == {}


def test_click_model_in_a_session_that_observed_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    past = [(i, f"ad{i % 2}", "click" if i % 2 else "expose", CUT - dt.timedelta(hours=1)) for i in range(400)]
    found = _probabilities(spark, past + [(1000, "ad0", "expose", CUT), (1001, "ad1", "expose", CUT)])
    assert found[1000] < 0.5 < found[1001]


def test_devices_are_grouped_through_chains(spark):
    rows = [("d", "u1", "m1"), ("b", "u1", None), ("b", "u2", "null"), ("a", "u2", " "), ("a", "u2", " "), ("c", "null", "m9"),
            ("e", "", "null"), ("f", "m1", None), ("null", "u7", "m7"), ("g", "u8", "m7"), (" ", "u1", "m9"), (None, "u8", "m9")]
    events = spark.createDataFrame(rows, "device_fingerprint string, user_id string, device_mac string")
    found = {tuple(r) for r in device_identity_groups(events).collect()}
    assert found == {("a", "a", 3, 2), ("b", "a", 3, 2), ("d", "a", 3, 2), ("c", "c", 1, 0), ("e", "e", 1, 0), ("f", "f", 1, 1),
                     ("null", "g", 2, 2), ("g", "g", 2, 2)}
    assert device_identity_groups(events.limit(0)).collect() == []


def test_traffic_watch_lists_silent_hours_in_any_time_zone(spark):
    start = dt.datetime(2026, 3, 1, 2)  # New York has no such hour a week later
    rows = [("m", start + dt.timedelta(days=d, minutes=59)) for d in range(7) for _ in range(2)] + [("n", start + dt.timedelta(days=8)), ("n", None)]
    events = spark.createDataFrame(rows, "media_id string, event_ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {(r.media_id, r.event_hour): (r.events, r.usual_events, r.ratio) for r in media_traffic_watch(events).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {("m", start + dt.timedelta(days=d)): (2, None, None) for d in range(7)} | {
        ("m", start + dt.timedelta(days=7)): (0, 2.0, 0.0), ("m", start + dt.timedelta(days=8)): (0, 12 / 7, 0.0),
        ("n", start + dt.timedelta(days=8)): (1, 0.0, None)}
    assert media_traffic_watch(events.limit(0)).collect() == []


def test_field_quality_finds_the_sole_cause_once_per_event(spark):
    rows = [event(), event(), event(ad_id=None), event(ad_id=" \t"), event(ad_id="", hour=None), event(user_id=None), {}, "no object", None]
    events = parse_json_events(messages(spark, rows))
    quality = event_field_quality(events)
    found = {r.field: tuple(r)[1:] for r in quality.collect()}
    assert found.keys() == set(EVENT_KEYS)
    assert found["ad_id"] == (True, 2, 2, 3, 1, 2)
    assert found["hour"] == (True, 2, 0, 5, 1, 0)
    assert found["user_id"] == (False, 2, 0, 5, 1, 0)
    assert {tuple(r)[1:] for r in event_field_quality(events.limit(0)).collect()} == {(True, 0, 0, 0, 0, 0), (False, 0, 0, 0, 0, 0)}
    # What stands above the explode in the plan is done for every field of every event.
    above, _ = quality._jdf.queryExecution().optimizedPlan().toString().split("Generate explode(")
    assert f"RLIKE({REPORT_FIELDS[0]}#" not in above
