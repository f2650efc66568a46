"""Replaying landed tables: as a stream, or as the text files they were collected from.

Message tables landed from a topic can be fed back through the streaming jobs, for
backfills and for checking a streaming job against its batch counterpart. The table's own
scan tasks write it as files of a bounded number of rows, without a shuffle, and a file
stream reads a bounded number of bytes per micro-batch. Rows are copied unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


FILE_ROWS = 1_000_000
BATCH_BYTES = 1 << 30


def land_for_replay(table: DataFrame, folder: str, file_rows: int = FILE_ROWS) -> str:
    """Writes ``table`` to ``folder`` in files of at most ``file_rows`` rows."""
    table.write.mode("errorifexists").option("maxRecordsPerFile", file_rows).parquet(folder)
    return folder


def replay_stream(spark: SparkSession, folder: str, schema, batch_bytes: int = BATCH_BYTES,
                  batches: int = 1) -> DataFrame:
    """A streaming DataFrame over the files in ``folder``: up to ``batch_bytes``, or one larger file, per batch.

    With ``batches``, the files are dealt to at least so many batches instead, if there are enough.
    """
    reader = spark.readStream.schema(schema)
    if batches > 1:
        n_files = len(spark.read.schema(schema).parquet(folder).inputFiles())
        return reader.option("maxFilesPerTrigger", max(1, n_files // batches)).parquet(folder)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def land_as_text_files(table: DataFrame, folder: str, value: str = "value", line_sep: str = "\n",
                       by: str | None = None) -> str:
    """Writes ``table``'s ``value`` lines to ``folder`` as text files, one for each task of its scan.

    This lays a landed line table out again the way its collector wrote it, so file-based
    jobs can be run over it. A null value becomes an empty line. With ``by``, there is one file for each
    value of that column, in a subfolder named after it, and files can be added to a folder later.
    """
    if by:
        lines = table.select(value, by).repartition(by).write.mode("append").partitionBy(by)
    else:
        lines = table.select(value).write.mode("errorifexists")
    lines.option("lineSep", line_sep).text(folder)
    return folder
