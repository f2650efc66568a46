"""Column expressions shared by the operators; all are built-in Spark functions."""

from adpulse.functions.jsontext import CORRUPT_COLUMN, json_text_fields, strict_json_options
from adpulse.functions.text import (
    all_nonblank, default_missing, default_missing_sql, nonblank, nonblank_sql, null_as_text, select_sql,
)
from adpulse.functions.timekeys import parse_event_time, text_hour_key

__all__ = [
    "all_nonblank", "default_missing", "default_missing_sql", "nonblank", "nonblank_sql", "null_as_text",
    "select_sql", "CORRUPT_COLUMN", "json_text_fields", "strict_json_options", "parse_event_time",
    "text_hour_key",
]
