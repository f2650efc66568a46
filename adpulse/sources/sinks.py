"""Parquet table sinks, including replay-safe partition replacement.

``write_replacing_partitions`` overwrites only the partitions present in the data
(dynamic partition overwrite), so rerunning a job, or replaying a streaming batch that
is keyed by its batch id, replaces its own rows instead of appending a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append_parquet(df: DataFrame, path: str) -> None:
    """Appends ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replaces the whole Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_replacing_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Writes ``df`` partitioned by ``partition_by``, replacing just the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def read_partitioned_text_table(spark: SparkSession, path: str, columns, partition_by,
                                types: dict | None = None) -> DataFrame:
    """Reads a table written by :func:`write_replacing_partitions` with text partition keys.

    Partition values are read as text (never inferred as numbers, so '03' stays '03').
    Spark stores empty text keys as its default partition, read back as null; since
    the writers here never store a null key, null is turned back into empty text.
    """
    types = types or {}
    fields = [T.StructField(c, T.DataType.fromDDL(types.get(c, "string")), True) for c in columns]
    df = spark.read.schema(T.StructType(fields)).parquet(path)
    fixed = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in partition_by else F.col(c) for c in columns]
    return df.select(*fixed)


def write_all(writes, max_parallel: int = 8) -> None:
    """Runs independent writes (zero-argument callables) as concurrent Spark jobs.

    Several small outputs of one input (the reports of a batch) then share the cluster
    instead of queueing one after another. The writes run on threads that inherit the
    caller's Spark job properties, so a stopped stream cancels them with its own jobs.
    The first failure is raised after all writes have finished or failed.
    """
    from pyspark import InheritableThread

    pending = list(writes)
    if len(pending) <= 1 or max_parallel <= 1:
        for w in pending:
            w()
        return
    errors: list[BaseException] = []

    def run(write) -> None:
        try:
            write()
        except BaseException as error:
            errors.append(error)

    while pending:
        wave, pending = pending[:max_parallel], pending[max_parallel:]
        threads = [InheritableThread(target=run, args=(w,)) for w in wave]
        for t in threads:
            t.start()
        for t in threads:
            t.join()
    if errors:
        raise errors[0]
