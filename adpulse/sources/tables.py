"""Batch readers for landed tables, text files and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schemas import LANDED_TABLES


def read_table(spark: SparkSession, folder: str, name: str, columns=None, schema: str | None = None) -> DataFrame:
    """The Parquet table ``name`` in ``folder`` (``<folder>/<name>.parquet``).

    Landed tables of known layout (:data:`adpulse.schemas.LANDED_TABLES`) are read with their
    declared schema, which skips footer-based schema discovery; ``schema`` overrides it.
    Selecting ``columns`` up front is optional; Catalyst prunes unread columns anyway.
    """
    reader = spark.read
    declared = schema or LANDED_TABLES.get(name)
    if declared:
        reader = reader.schema(declared)
    df = reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_text_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Lines of text files as one ``value`` column (JSON or pipe-delimited event logs).

    Lines end at ``line_sep`` only, so a carriage return inside a line is kept as data.
    """
    return spark.read.option("lineSep", line_sep).text(path)


def stream_text_lines(spark: SparkSession, folder: str, line_sep: str = "\n", files_per_batch: int | None = None,
                      by: str | None = None) -> DataFrame:
    """A stream of the lines of text files, those in ``folder`` and those that arrive there later.

    Each file is read once; the stream's checkpoint remembers which. A file has to appear complete, by being moved
    there. The columns are ``value`` and ``file_name``, the name of the file. With ``by``, files
    lie in subfolders ``<by>=<name>``, and ``file_name`` is that name.
    """
    schema = f"value string, {by} string" if by else "value string"
    reader = spark.readStream.schema(schema).option("lineSep", line_sep)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    name = F.coalesce(F.col(by), F.lit("")) if by else F.col("_metadata.file_name")
    return reader.text(folder).select("value", name.alias("file_name"))


def read_log_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """A catalog (warehouse) table; the name is an identifier, never spliced into SQL text."""
    return spark.table(f"{database}.{table}" if database else table)
