"""Parsing JSON text into string columns with Spark's JSON reader.

Every requested key is read as a string: a JSON string is kept as it is, a number is
rendered as its text (``3`` gives ``"3"``), a missing key or JSON ``null`` gives null.
Anything that is not one JSON object (a cut-off object, ``null``, ``42``, ``[]``, a string)
lands in the corrupt-record column, which is how callers tell objects from the rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.text import quoted, sql_text

CORRUPT_COLUMN = "_corrupt_record"


def strict_json_options() -> dict[str, str]:
    """Reader options that keep to standard JSON where Spark allows it."""
    return {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_COLUMN,
        "allowSingleQuotes": "false",
        "allowUnquotedFieldNames": "false",
        "allowComments": "false",
        "allowNumericLeadingZeros": "false",
        "allowNonNumericNumbers": "false",
        "allowBackslashEscapingAnyCharacter": "false",
        "allowUnquotedControlChars": "false",
    }


def text_schema(keys) -> T.StructType:
    """All-string struct of ``keys`` plus the corrupt-record column."""
    fields = [T.StructField(k, T.StringType(), True) for k in keys]
    fields.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    return T.StructType(fields)


def json_text_fields(value, keys) -> Column:
    """Struct column of ``keys`` as text, plus ``_corrupt_record`` for non-objects.

    Callers should expand it through a generator (``inline(array(...))``) so that filters
    on the fields cannot be pushed below the parse and make Spark parse the text again.
    """
    if not isinstance(value, str):
        return F.from_json(value, text_schema(keys), strict_json_options())
    ddl = ", ".join(f"{quoted(k)}: STRING" for k in [*keys, CORRUPT_COLUMN])
    options = ", ".join(f"{sql_text(k)}, {sql_text(v)}" for k, v in strict_json_options().items())
    return F.expr(f"from_json({quoted(value)}, {sql_text('STRUCT<' + ddl + '>')}, map({options}))")


def is_json_value(value) -> Column:
    """True when the text is valid JSON of any kind (object, array, scalar or null)."""
    col = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(col).isNotNull()
