"""Event-time parsing without time zones.

Event times arrive as text ``year-month-day hour:minute:second`` with unpadded fields
allowed (``2026-3-5 9:7:1``). They are parsed to ``timestamp_ntz`` (wall clock, no zone
conversion, so daylight-saving gaps of the session zone do not matter). Other shapes,
such as epoch digits, ISO ``T``/``Z`` forms or ``N/A``, and impossible dates give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_SHAPE = r"^(\d{1,4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"


def parse_event_time(c) -> Column:
    """``timestamp_ntz`` of the text, or null when it is not a real wall-clock time."""
    col = F.col(c) if isinstance(c, str) else c
    part = [F.regexp_extract(col, _TIME_SHAPE, i).try_cast("int") for i in range(1, 7)]
    parsed = F.try_make_timestamp_ntz(*part)
    # make_timestamp rolls a second of 60 over into the next minute; as text it is impossible.
    return F.when(col.rlike(_TIME_SHAPE) & (part[5] < F.lit(60)), parsed)


def text_hour_key(c) -> Column:
    """``date_hour`` key cut from the text itself: before the first space, ``_``, then up to ``:``.

    Null when the text is null or holds no space.
    """
    col = F.col(c) if isinstance(c, str) else c
    day = F.substring_index(col, " ", 1)
    rest = F.substring(col, F.length(day) + 2, 1 << 30)
    hour = F.substring_index(rest, ":", 1)
    return F.when(F.instr(col, " ") > 0, F.concat(day, F.lit("_"), hour))
