"""Hand-written cases for the semantics that are easy to get wrong."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.operators import reports as R
from adpulse.operators.devices import (
    device_behavior_distinct, device_behavior_log, device_behavior_projection,
)
from adpulse.operators.digest import placement_digest
from adpulse.operators.parse import (
    extract_json_text, parse_json_events, split_pipe_events, table_as_pipe_events, valid_json_lines,
)
from adpulse.operators.validate import (
    json_reject_counts, keep_complete_ad_events, keep_complete_pipe_events, pipe_reject_counts,
    select_hour,
)
from tests.events import event, lines, messages, pipe_line


def _complete(spark, values):
    return keep_complete_ad_events(parse_json_events(messages(spark, values)))


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_other_actions_create_zero_groups(spark):
    events = _complete(spark, [event(action="close", ad_id="a"), event(action="Click", ad_id="b"),
                               event(action=" click", ad_id="c"), event(action="expose", ad_id="d")])
    got = _rows(R.build_report(events, R.AD_SERVING_HOURLY), "ad_id", "click_count", "expose_count")
    assert got == [("a", 0, 0), ("b", 0, 0), ("c", 0, 0), ("d", 0, 1)]
    dev = R.build_report(events, R.DEVICE_ACTIVITY_HOURLY).agg(F.sum("dev_count")).first()[0]
    assert dev == 4
    media = R.build_report(events, R.MEDIA_INDUSTRY_HOURLY).agg(F.sum("expose_count")).first()[0]
    assert media == 4


def test_pipe_rule_counts_every_non_click_as_expose(spark):
    src = lines(spark, [pipe_line("click"), pipe_line("Click"), pipe_line("close"), pipe_line("")])
    got = R.build_report(split_pipe_events(src), R.PIPE_AD_SERVING_HOURLY).first()
    assert (got["click_count"], got["expose_count"]) == (1, 3)


def test_repeated_event_counts_twice_but_collapses_in_distinct(spark):
    values = [event(), event()]
    events = parse_json_events(messages(spark, values))
    got = R.build_report(keep_complete_ad_events(events), R.AD_SERVING_HOURLY).first()
    assert got["click_count"] == 2
    assert device_behavior_distinct(events).count() == 1
    assert device_behavior_log(events).count() == 2


def test_missing_ctype_leaves_reports_but_not_device_records(spark):
    events = parse_json_events(messages(spark, [event(ctype=None)]))
    assert keep_complete_ad_events(events).count() == 0
    assert device_behavior_distinct(events).count() == 1


def test_user_id_null_text_and_empty(spark):
    events = _complete(spark, [event(user_id=None), event(user_id="null"), event(user_id="")])
    got = _rows(R.build_report(events, R.AUDIENCE_HOURLY), "user_id", "click_count")
    assert got == [("", 1), ("null", 2)]


def test_blank_means_no_character_above_space(spark):
    events = parse_json_events(messages(spark, [event(ad_name="\t"), event(ad_name="　"),
                                                event(ad_name="  ")]))
    kept = keep_complete_ad_events(events)
    assert _rows(kept, "ad_name") == [("　",)]
    records = _rows(device_behavior_projection(events), "ad_name")
    assert records == [("\t",), ("  ",), ("　",)]


def test_device_defaults_merge_missing_and_empty(spark):
    events = parse_json_events(messages(spark, [event(device_cpu=None), event(device_cpu="")]))
    got = device_behavior_distinct(events)
    assert _rows(got, "device_cpu") == [("未获取",)]
    no_mac = parse_json_events(messages(spark, [event(device_mac=None)]))
    assert _rows(device_behavior_distinct(no_mac), "device_mac") == [("未获取",)]
    assert device_behavior_log(no_mac).count() == 0


def test_pipe_inside_json_value_keeps_columns(spark):
    events = _complete(spark, [event(video_name="a|b|c")])
    got = R.build_report(events, R.PLACEMENT_HOURLY).first()
    assert got["video_name"] == "a|b|c" and got["scene_id"] == "scene_id-1"


def test_short_pipe_lines_drop_by_default_and_pass_digest(spark):
    short = pipe_line(fields=12)
    src = lines(spark, [short, pipe_line(), "", "junk"])
    assert split_pipe_events(src).count() == 1
    assert placement_digest(src).count() == 1
    counts = dict(_rows(pipe_reject_counts(src)))
    assert counts == {"short": 3, "incomplete": 0, "complete": 1}


def test_pipe_fields_untrimmed_and_trailing_empty_kept(spark):
    src = lines(spark, [pipe_line(ad_name=" ") + "\r", "|".join(["click"] + [""] * 14)])
    events = split_pipe_events(src)
    assert events.count() == 2
    complete = keep_complete_pipe_events(events)
    assert _rows(complete, "ad_name") == [(" ",)]


def test_json_validation_classes(spark):
    values = ["", None, "   ", "null", "42", "[]", '"text"', '{"date":"2026-03-0', "{}",
              event(), event(platform=None)]
    counts = dict(_rows(json_reject_counts(messages(spark, values))))
    assert counts == {"blank": 3, "malformed": 1, "not_object": 4, "incomplete": 2, "complete": 1}
    assert valid_json_lines(messages(spark, values)).count() == 3


def test_numeric_hour_joins_text_hour_but_padded_hour_does_not(spark):
    values = [event(), event(hour=3), event(hour="03")]
    got = _rows(R.build_report(_complete(spark, values), R.AD_SERVING_HOURLY), "log_hour", "click_count")
    assert got == [("03", 1), ("3", 2)]


def test_hour_argument(spark):
    table = spark.createDataFrame([("3",), ("03",), (" 3 ",), ("23",), ("-1",), ("24",), ("",), (None,), ("3.0",)],
                                  "log_hour string")
    assert _rows(select_hour(table, 3)) == [(" 3 ",), ("03",), ("3",)]
    for h in (-1, 23, 99):
        assert _rows(select_hour(table, h)) == [("23",)]


def test_table_read_by_position_with_null_text(spark):
    cols = [f"c{i}" for i in range(22)]
    row = tuple([None] + [f"v{i}" for i in range(1, 22)])
    table = spark.createDataFrame([row], ", ".join(f"{c} string" for c in cols))
    got = table_as_pipe_events(table).first()
    assert got["event_type"] == "null" and got["media_id"] == "v4" and got["advertiser_id"] == "v14"


def test_digest_sorts_repeats_and_strips_brackets(spark):
    src = lines(spark, [pipe_line(video_name="[HD]x"), pipe_line(video_name="[HD]x"),
                        pipe_line(video_name="a"), pipe_line(hour="03")])
    got = {(r["log_data"], r["log_time"]): r["log_info"] for r in placement_digest(src).collect()}
    item = "f4|f6|{}|f5|f9"
    assert got[("2026-03-05", "3")] == ", ".join([item.format("HDx")] * 2 + [item.format("a")])
    assert got[("2026-03-05", "03")] == item.format("f7")


def test_extract_json_text(spark):
    src = messages(spark, [{"action": "a", "api_version": 2}, {}, "[]", "cut{", {"sdk_version": None}])
    got = _rows(extract_json_text(src, ("action", "api_version", "sdk_version"), sep="--"), "info")
    assert got == [("a--2--null",), ("null--null--null",), ("null--null--null",)]
    names = extract_json_text(messages(spark, [{"name": "Li, Wei", "age": 30}]), ("name", "age", "sex"))
    assert _rows(names) == [("Li, Wei", "30", "null")]
