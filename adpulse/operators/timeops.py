"""Event-time views of parsed ad events: time keys, ranges, days, lag and lateness.

All times are wall-clock ``timestamp_ntz`` values; no time-zone conversion happens.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.timekeys import parse_event_time, text_hour_key

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def add_time_keys(events: DataFrame, col: str = "time") -> DataFrame:
    """Adds ``event_ts`` and the bucket keys ``day_key`` (yyyy-MM-dd), ``day_key_compact``
    (yyyyMMdd), ``hour_key`` (textual date_hour) and ``minute_key`` (yyyyMMddHHmm)."""
    with_ts = events.withColumn("event_ts", parse_event_time(col))
    # Formatting functions would first read the wall-clock time in the session's zone; its text does not.
    text = F.col("event_ts").cast("string")
    return with_ts.withColumns({
        "day_key": F.substring(text, 1, 10),
        "day_key_compact": F.translate(F.substring(text, 1, 10), "-", ""),
        "hour_key": text_hour_key(col),
        "minute_key": F.translate(F.substring(text, 1, 16), "- :", ""),
    })


def _ntz(value) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def select_time_range(events: DataFrame, after, before, ts: str = "event_ts") -> DataFrame:
    """Rows strictly between ``after`` and ``before``; a null time never qualifies."""
    return events.where((F.col(ts) > _ntz(after)) & (F.col(ts) < _ntz(before)))


def seconds_between(end: Column, start: Column) -> Column:
    """``end - start`` in whole seconds, truncated toward zero, in any session time zone."""
    span = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    parts = [F.extract(F.lit(unit), span).cast("decimal(20,6)") * size for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))]
    return reduce(Column.__add__, parts).cast("bigint")


def elapsed_seconds(end, start) -> F.Column:
    """``end - start`` in whole seconds, truncated toward zero; 0 on null or int overflow."""
    secs = seconds_between(end, start)
    fits = (secs >= F.lit(INT_MIN)) & (secs <= F.lit(INT_MAX))
    return F.coalesce(F.when(fits, secs.cast("int")), F.lit(0))


def add_elapsed_seconds(events: DataFrame, end: str, start: str, out: str = "elapsed_seconds") -> DataFrame:
    """Adds ``end - start`` in whole seconds (see :func:`elapsed_seconds`)."""
    return events.withColumn(out, elapsed_seconds(F.col(end), F.col(start)))


def select_day(events: DataFrame, day: str, as_of=None, ts: str = "event_ts") -> DataFrame:
    """Rows on one calendar day: ``today``, ``yesterday`` or a ``yyyyMMdd`` key.

    ``as_of`` is the date that stands for today (default: the session's current date).
    A key that is not a real date selects nothing.
    """
    if as_of is None:
        today = F.current_date()
    else:
        today = F.lit(dt.date.fromisoformat(str(as_of)) if isinstance(as_of, str) else as_of)
    if day == "today":
        target = today
    elif day == "yesterday":
        target = F.date_sub(today, 1)
    else:
        target = F.try_to_date(F.lit(day), "yyyyMMdd") if len(day) == 8 and day.isdigit() else F.lit(None).cast("date")
    return events.where(F.coalesce(F.to_date(F.col(ts)) == target, F.lit(False)))


def late_event_counts(events: DataFrame, broker_ts: str = "kafka_ts", ts: str = "event_ts",
                      late_after_seconds: int = 3600) -> DataFrame:
    """Per event hour, events and those that reached the broker over an hour late."""
    timed = events.where(F.col(ts).isNotNull())
    zero = F.lit(0)
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero).alias("event_hour")
    late = F.col(broker_ts) > F.col(ts) + F.make_dt_interval(secs=F.lit(late_after_seconds))
    return timed.groupBy(hour).agg(F.count(F.lit(1)).alias("events"),
                                   F.count_if(F.coalesce(late, F.lit(False))).alias("late_events"))
