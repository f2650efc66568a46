"""Physical plan checks: one JSON parse, pruned scans, partial aggregation, no Python."""

from __future__ import annotations

import pytest

from adpulse.plans import ingest, reports, timeline, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [ingest.parsed_ad_events, ingest.json_reject_counts, ingest.pipe_events,
           reports.placement_hourly, reports.ad_serving_hourly, reports.audience_hourly,
           reports.device_behavior_distinct, reports.pipe_placement_hourly,
           reports.placement_digest_capped, reports.media_device_reach_approx,
           reports.report_totals_check, reports.top_ads_daily, timeline.late_event_counts,
           warehouse.warehouse_hour_placement]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


@pytest.mark.parametrize("query", [reports.placement_hourly, reports.audience_hourly,
                                   reports.device_behavior_distinct, timeline.late_event_counts])
def test_json_parsed_once(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert plan.count("from_json(") == 1


def test_report_aggregates_partially_before_one_shuffle(spark, small_dir):
    df = reports.ad_serving_hourly(spark, small_dir)
    plan = _plan(df)
    assert plan.count("HashAggregate") >= 2
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.pipe_placement_hourly(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in plan
    plan = _plan(reports.ad_serving_hourly(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in plan


def test_hour_rows_need_no_shuffle(spark, small_dir):
    assert "Exchange" not in _plan(ingest.warehouse_hour_rows(spark, small_dir, 3))


def test_totals_check_reads_written_events(spark, small_dir):
    assert "from_json(" not in _plan(reports.report_totals_check(spark, small_dir))


def test_digest_range_partitions_items_before_joining(spark, small_dir):
    plan = _plan(reports.placement_digest_capped(spark, small_dir))
    assert "rangepartitioning" in plan
    assert "collect_list" in plan


def test_capped_digest_cuts_item_lists_before_they_meet(spark, small_dir):
    df = reports.placement_digest_capped(spark, small_dir)
    below_window = df._jdf.queryExecution().optimizedPlan().toString().split("Window [")[-1]
    assert "slice(" in below_window
