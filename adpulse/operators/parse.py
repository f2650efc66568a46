"""Turning raw lines and rows into named event fields.

* :func:`parse_json_events` - one JSON object per message into text columns, parsed once.
* :func:`split_pipe_events` - positional ``|``-delimited lines into the named fields.
* :func:`table_as_pipe_events` - a warehouse table read by column position.
* :func:`extract_json_text` - chosen keys of JSON lines as text, or joined into one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.jsontext import CORRUPT_COLUMN, json_text_fields
from adpulse.functions.text import nonblank, null_as_text
from adpulse.schemas import EVENT_KEYS, MESSAGE_POSITION, PIPE_POSITIONS

PIPE = "|"


def expand_json(lines: DataFrame, keys, value: str = "value", carry=None) -> DataFrame:
    """Parse ``value`` once and expand the keys next to the carried columns.

    Rows whose value is blank stay, with every field null; ``_corrupt_record`` is set on
    values that are not one JSON object. The generator keeps Catalyst from copying the
    parse into filters pushed beneath it.
    """
    carry = list(lines.columns if carry is None else carry)
    return lines.select(*carry, F.inline(F.array(json_text_fields(value, keys))))


def is_json_object(value: str = "value") -> Column:
    """Row test to use after :func:`expand_json`: non-blank and parsed as one object."""
    return nonblank(value) & F.col(CORRUPT_COLUMN).isNull()


def parse_json_events(messages: DataFrame, keys=EVENT_KEYS, carry=MESSAGE_POSITION,
                      value: str = "value") -> DataFrame:
    """Valid JSON objects of ``messages`` as ``carry`` columns plus ``keys`` as text.

    Blank values, cut-off objects and JSON that is not an object are dropped; ``{}``
    passes with every key null. Values are never trimmed.
    """
    kept = messages.where(nonblank(value))
    expanded = expand_json(kept, keys, value, carry=list(carry))
    return expanded.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)


def valid_json_lines(messages: DataFrame, carry=MESSAGE_POSITION, value: str = "value") -> DataFrame:
    """The messages whose value is one JSON object, with ``carry`` and ``value`` unchanged."""
    kept = messages.where(nonblank(value))
    expanded = expand_json(kept, [], value, carry=[*carry, value])
    return expanded.where(F.col(CORRUPT_COLUMN).isNull()).select(*carry, value)


def pipe_parts(value: str = "value") -> Column:
    """All ``|``-separated fields; no quoting, escaping or trimming, trailing empties kept."""
    return F.split(F.col(value), r"\|", -1)


def split_pipe_events(lines: DataFrame, min_fields: int = 15, carry=("line_id",),
                      value: str = "value") -> DataFrame:
    """Lines with at least ``min_fields`` fields as ``carry`` plus the 11 named fields."""
    parts = lines.select(*carry, pipe_parts(value).alias("_parts"))
    kept = parts.where(F.size("_parts") >= min_fields)
    fields = [F.get(F.col("_parts"), pos).alias(name) for name, pos in PIPE_POSITIONS]
    return kept.select(*carry, *fields)


def table_as_pipe_events(table: DataFrame) -> DataFrame:
    """The named pipe fields taken **by column position** from a log table.

    A null becomes the text ``null``; other values, empty text included, are unchanged.
    A ``|`` inside a value never shifts columns because no text is joined and re-split.
    """
    cols = table.columns
    return table.select(*[null_as_text(F.col(cols[pos])).alias(name) for name, pos in PIPE_POSITIONS])


def extract_json_text(lines: DataFrame, keys, sep: str | None = None, carry=(),
                      value: str = "value", out: str = "info") -> DataFrame:
    """Chosen keys of JSON-object lines as text columns, or one text joined by ``sep``.

    Lines that are blank or not one JSON object are dropped. A missing key or JSON null
    becomes the text ``null``.
    """
    parsed = parse_json_events(lines, keys=keys, carry=carry, value=value)
    texts = [null_as_text(k).alias(k) for k in keys]
    if sep is None:
        return parsed.select(*carry, *texts)
    return parsed.select(*carry, F.concat_ws(sep, *[null_as_text(k) for k in keys]).alias(out))
