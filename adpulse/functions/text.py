"""Text tests and defaults.

A value is *blank* when it is null or holds no character above U+0020, the set that a
Java-style trim removes. Spark's ``trim`` strips only spaces, so the test is a regular
expression instead: a tab or a control character alone is blank, while U+3000 and other
Unicode spaces count as content.

Tests over many columns are built as one SQL expression, which Spark parses on its side
in one step instead of one call per column and operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTENT = r"[^\x00-\x20]"
# The same pattern as a Spark SQL string literal (backslashes escaped for the SQL parser).
_CONTENT_SQL = r"'[^\\x00-\\x20]'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def nonblank_sql(name: str) -> str:
    """SQL text of :func:`nonblank` for column ``name``."""
    return f"coalesce({quoted(name)} RLIKE {_CONTENT_SQL}, false)"


def nonblank(c) -> Column:
    """True when ``c`` holds a character above U+0020; never null."""
    if isinstance(c, str):
        return F.expr(nonblank_sql(c))
    return F.coalesce(c.rlike(_CONTENT), F.lit(False))


def all_nonblank(cols) -> Column:
    """AND of :func:`nonblank` over the named columns ``cols`` (true when empty)."""
    cols = list(cols)
    if not cols:
        return F.lit(True)
    return F.expr(" AND ".join(nonblank_sql(c) for c in cols))


def null_as_text(c) -> Column:
    """A null becomes the four-letter text ``null``, as string concatenation renders it."""
    return F.coalesce(_col(c), F.lit("null"))


def default_missing_sql(name: str, default: str) -> str:
    """SQL text of :func:`default_missing` for column ``name``."""
    q = quoted(name)
    return f"CASE WHEN {q} IS NULL OR {q} = '' THEN {sql_text(default)} ELSE {q} END"


def default_missing(c, default: str) -> Column:
    """Null or empty text becomes ``default``; any other value, white space included, stays."""
    col = _col(c)
    return F.when(col.isNull() | (col == F.lit("")), F.lit(default)).otherwise(col)


def select_sql(df: DataFrame, exprs) -> DataFrame:
    """``df.selectExpr(*exprs)`` sent to Spark as one expression.

    The projections are wrapped in one struct and expanded again; Catalyst removes the
    struct, so the plan is the same as a plain projection.
    """
    packed = F.expr("struct(" + ", ".join(exprs) + ")").alias("_row")
    return df.select(packed).select("_row.*")
