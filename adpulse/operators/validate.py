"""Filters that decide which events reach the reports, and counts of what they drop."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.jsontext import CORRUPT_COLUMN, is_json_value
from adpulse.functions.text import all_nonblank, nonblank
from adpulse.operators.parse import expand_json, pipe_parts
from adpulse.schemas import (
    DEVICE_FIELDS, DEVICE_FIELDS_WITH_MAC, PIPE_FIELDS, PIPE_POSITIONS, REPORT_FIELDS,
)

_log = logging.getLogger(__name__)

JSON_CLASSES = ("blank", "malformed", "not_object", "incomplete", "complete")
PIPE_CLASSES = ("short", "incomplete", "complete")


def keep_nonblank(events: DataFrame, fields) -> DataFrame:
    """Rows whose ``fields`` are all non-blank (see :mod:`adpulse.functions.text`)."""
    return events.where(all_nonblank(fields))


def keep_complete_ad_events(events: DataFrame, fields=REPORT_FIELDS) -> DataFrame:
    """Events fit for the hourly reports: the 19 reporting fields are all non-blank."""
    return keep_nonblank(events, fields)


def keep_device_events(events: DataFrame) -> DataFrame:
    """Events with date, hour, device fingerprint, action and time non-blank."""
    return keep_nonblank(events, DEVICE_FIELDS)


def keep_device_events_with_mac(events: DataFrame) -> DataFrame:
    """Device events that also carry a non-blank device MAC address."""
    return keep_nonblank(events, DEVICE_FIELDS_WITH_MAC)


def all_nonempty(fields) -> Column:
    """Every field has at least one character; nothing is trimmed."""
    return reduce(lambda a, b: a & b,
                  [F.coalesce(F.length(F.col(c)) > 0, F.lit(False)) for c in fields], F.lit(True))


def keep_complete_pipe_events(events: DataFrame, fields=PIPE_FIELDS) -> DataFrame:
    """Pipe events whose named fields are all non-empty, without trimming."""
    return events.where(all_nonempty(fields))


def hour_argument(hour: int) -> int:
    """The hour a job argument selects: 0-22 as given, anything else 23 (with a warning)."""
    if 0 <= hour <= 22:
        return hour
    if hour != 23:
        _log.warning("hour argument %s is outside 0-22; selecting hour 23", hour)
    return 23


def select_hour(table: DataFrame, hour: int, column: str = "log_hour") -> DataFrame:
    """Rows of one hour of the day, over all days.

    ``column`` matches when it is the decimal text of an integer equal to the hour, with
    leading zeros and surrounding white space allowed ('3', '03', ' 3'). Null, empty and
    other text never match. Arguments outside 0-22 select hour 23.
    """
    h = hour_argument(hour)
    return table.where(F.coalesce(hour_of_day(column) == F.lit(h), F.lit(False)))


def hour_of_day(column: str = "log_hour") -> Column:
    """The integer an hour text spells (leading zeros and surrounding white space allowed),
    or null for null, empty, signed or non-numeric text."""
    digits = F.regexp_extract(F.col(column), r"^\s*([0-9]+)\s*$", 1)
    return digits.try_cast("long")


def _class_counts(classified: DataFrame, classes) -> DataFrame:
    """One row per class, all present, from a single global aggregate (no key shuffle)."""
    counts = classified.agg(*[F.count_if(F.col("_class") == F.lit(c)).alias(c) for c in classes])
    pairs = ", ".join(f"'{c}', `{c}`" for c in classes)
    return counts.selectExpr(f"stack({len(classes)}, {pairs}) as (reason, lines)")


def json_class(required=REPORT_FIELDS, value: str = "value") -> Column:
    """Validation class of a row expanded by :func:`adpulse.operators.parse.expand_json`.

    Tested in order: ``blank`` (null or no character above U+0020), ``malformed`` (not
    JSON), ``not_object`` (JSON but not an object), ``incomplete`` (an object missing a
    required field), ``complete``.
    """
    return (
        F.when(~nonblank(value), F.lit("blank"))
        .when(F.col(CORRUPT_COLUMN).isNotNull(),
              F.when(is_json_value(value), F.lit("not_object")).otherwise(F.lit("malformed")))
        .when(~all_nonblank(required), F.lit("incomplete"))
        .otherwise(F.lit("complete"))
    )


def classify_json_messages(messages: DataFrame, required=REPORT_FIELDS,
                           value: str = "value") -> DataFrame:
    """Tags each message with what validation does with it (``_class``), parsing once."""
    expanded = expand_json(messages, list(required), value, carry=[value])
    return expanded.select(json_class(required, value).alias("_class"))


def class_counts(classified: DataFrame, classes) -> DataFrame:
    """(reason, lines) for every class in ``classes`` from a ``_class`` column."""
    return _class_counts(classified, classes)


def json_reject_counts(messages: DataFrame, required=REPORT_FIELDS) -> DataFrame:
    """Lines per validation class: blank, malformed, not_object, incomplete, complete."""
    return _class_counts(classify_json_messages(messages, required), JSON_CLASSES)


def pipe_class(parts: str = "_parts", min_fields: int = 15) -> Column:
    """Validation class of a line split into the array column ``parts``: ``short`` (fewer
    than ``min_fields`` fields), ``incomplete`` (a named field empty) or ``complete``."""
    named = [F.get(F.col(parts), pos) for _, pos in PIPE_POSITIONS]
    nonempty = reduce(lambda a, b: a & b, [F.coalesce(F.length(c) > 0, F.lit(False)) for c in named])
    return (
        F.when(F.coalesce(F.size(parts) < min_fields, F.lit(True)), F.lit("short"))
        .when(~nonempty, F.lit("incomplete"))
        .otherwise(F.lit("complete"))
    )


def classify_pipe_lines(lines: DataFrame, min_fields: int = 15, value: str = "value") -> DataFrame:
    """Tags each collector line as short, incomplete or complete (``_class``)."""
    parts = lines.select(pipe_parts(value).alias("_parts"))
    return parts.select(pipe_class("_parts", min_fields).alias("_class"))


def pipe_reject_counts(lines: DataFrame, min_fields: int = 15) -> DataFrame:
    """Lines per pipe validation class: short, incomplete, complete."""
    return _class_counts(classify_pipe_lines(lines, min_fields), PIPE_CLASSES)
