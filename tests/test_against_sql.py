"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from adpulse.plans import  reports, streams
from tests.conftest import assert_same_rows, data_dir, duck

FOLDERS = ["sf0.01", "odd"]


def _folder(name: str) -> str:
    path = data_dir(name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


STREAM_CASES = [
    (streams.placement_hourly_stream, reports.PLACEMENT_HOURLY_SQL),
    (streams.ad_serving_hourly_stream, reports.AD_SERVING_HOURLY_SQL),
    (streams.device_activity_hourly_stream, reports.DEVICE_ACTIVITY_HOURLY_SQL),
    (streams.media_industry_hourly_stream, reports.MEDIA_INDUSTRY_HOURLY_SQL),
    (streams.pipe_ad_serving_hourly_stream, reports.PIPE_AD_SERVING_HOURLY_SQL),
    (streams.profile_extract_stream_run, streams.PROFILE_EXTRACT_STREAM_SQL),
    (streams.device_behavior_stream_totals, reports.DEVICE_BEHAVIOR_DISTINCT_SQL),
]


@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[q.__name__ for q, _ in STREAM_CASES])
def test_stream_query_matches_sql(spark, query, sql):
    tables = _folder("sf0.001")
    assert_same_rows(query(spark, tables).toPandas(), duck(tables).sql(sql).df())
