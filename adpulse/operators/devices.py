"""Device behaviour records: a renamed projection of device events with defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adpulse.functions.text import default_missing_sql, quoted, select_sql
from adpulse.operators.validate import keep_device_events, keep_device_events_with_mac
from adpulse.schemas import DEVICE_RECORD, NOT_OBTAINED

_KEPT_AS_IS = 3  # log_date, log_hour and device_fingerprint are never defaulted


def device_behavior_records(events: DataFrame, default: str = NOT_OBTAINED) -> DataFrame:
    """The 26 record columns; in all but the first three, null or empty becomes ``default``."""
    exprs = []
    for i, (out, src) in enumerate(DEVICE_RECORD):
        expr = quoted(src) if i < _KEPT_AS_IS else default_missing_sql(src, default)
        exprs.append(f"{expr} AS {quoted(out)}")
    return select_sql(events, exprs)


def device_behavior_projection(events: DataFrame) -> DataFrame:
    """One record per device event (date, hour, fingerprint, action, time present)."""
    return device_behavior_records(keep_device_events(events))


def device_behavior_distinct(events: DataFrame) -> DataFrame:
    """Distinct records over all 26 columns after defaulting: repeated events collapse.

    The distinct is a hash aggregation on the whole record; its key includes the event
    time and device, so no single group can hold a large share of the rows.
    """
    return device_behavior_projection(events).distinct()


def device_behavior_log(events: DataFrame) -> DataFrame:
    """One record per device event that also carries a MAC address; repeats stay."""
    return device_behavior_records(keep_device_events_with_mac(events))
