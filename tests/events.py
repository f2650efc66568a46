"""Builders of small hand-made inputs. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from adpulse.schemas import EVENT_KEYS

MESSAGE_DDL = ("msg_key string, value string, topic string, kafka_partition int, "
               "kafka_offset bigint, kafka_ts timestamp_ntz, ts_type int")


def event(**overrides) -> dict:
    """One complete JSON ad event (invented values); ``None`` removes a key."""
    base = {k: f"{k}-1" for k in EVENT_KEYS}
    base.update({"date": "2026-03-05", "hour": "3", "time": "2026-03-05 03:04:05",
                 "action": "click", "ad_id": "ad1", "user_id": "u1"})
    for k, v in overrides.items():
        if v is None:
            base.pop(k, None)
        else:
            base[k] = v
    return base


def messages(spark, values, broker_ts=dt.datetime(2026, 3, 5, 3, 10, 0)):
    """An ad_messages-shaped DataFrame; dict values are serialised, strings kept as given."""
    rows = []
    for i, v in enumerate(values):
        text = json.dumps(v, ensure_ascii=False) if isinstance(v, dict) else v
        rows.append(("k", text, "adlog", 0, i, broker_ts, 0))
    return spark.createDataFrame(rows, MESSAGE_DDL)


def lines(spark, values):
    """A flume_lines-shaped DataFrame of the given raw lines."""
    rows = [(i, "FlumeData.1.log", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")


def pipe_line(event_type="click", date="2026-03-05", hour="3", fields=21, **named) -> str:
    """A pipe-delimited line with the named positions filled (invented values)."""
    parts = [f"f{i}" for i in range(fields)]
    parts[0], parts[1], parts[2] = event_type, date, hour
    positions = {"media_id": 4, "scene_id": 5, "video_resource_id": 6, "video_name": 7,
                 "style_id": 9, "ad_id": 11, "ad_name": 12, "advertiser_id": 14}
    for k, v in named.items():
        parts[positions[k]] = v
    return "|".join(parts)
