"""Table writers used by the micro-batch handlers.

A batch writes several tables one after another and may fail in between. Both writers therefore
finish a batch in one step once all its tables are written: readers see the rows of a finished batch in every
table, and those of an unfinished one in none. A batch replayed after a failure replaces
its own rows, and one that had finished is not written again, so output is exactly once.

:class:`ParquetBatchTables` keeps Parquet tables and merges them from time to time; :class:`JdbcTables`
fills tables of a relational store.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.reports import ReportSpec, sum_partial_counts
from adpulse.sources.jdbc import JdbcDatabase
from adpulse.sources.sinks import write_all
from adpulse.workspace import remove_own_folder

BATCH_COLUMN = "batch_id"
_FINISHED = "batch_id bigint, table_name string, columns string"


class ParquetBatchTables:
    """Parquet tables below ``root`` with one folder per batch, for a single writing stream.

    The folders of a *generation* are listed in its ``finished`` table, which gets a batch's entries
    in one write. :meth:`merge` writes all finished batches as one folder of the next generation and then
    names that generation in ``generations``, so readers switch to it at once.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._last_finished: int | None = None
        self._own_generations: set[int] = set()

    def _folder(self, generation: int, name: str, batch_id: int | None = None) -> str:
        table = f"{self.root}/generation-{generation}/{name}"
        return table if batch_id is None else f"{table}/{BATCH_COLUMN}={int(batch_id)}"

    def _generation(self, spark: SparkSession) -> int:
        rows = _read_if_there(spark, f"{self.root}/generations", "generation int")
        return rows.agg(F.coalesce(F.max("generation"), F.lit(0))).first()[0]

    def _finished(self, spark: SparkSession, generation: int) -> list:
        """Which tables each finished batch wrote; :meth:`merge` keeps this list short."""
        return list(dict.fromkeys(_read_if_there(spark, self._folder(generation, "finished"), _FINISHED).collect()))

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Writes a batch's rows of one table, in place of any that an earlier attempt left."""
        df.write.mode("overwrite").parquet(self._folder(self._current(df.sparkSession), name, batch_id))

    def _current(self, spark: SparkSession) -> int:
        """The generation to write to. Only this object's own merges change it once it is known."""
        if self._last_finished is None:
            self._current_generation = self._generation(spark)
            finished = self._finished(spark, self._current_generation)
            self._last_finished = max((row["batch_id"] for row in finished), default=-1)
            if not finished:
                self._own_generations.add(self._current_generation)
        return self._current_generation

    def is_finished(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether a batch's tables are complete. Batches finish in the order of their ids."""
        self._current(spark)
        return batch_id <= self._last_finished

    def finish(self, spark: SparkSession, batch_id: int, outputs: dict[str, DataFrame]) -> None:
        """Shows a batch to readers, once all its ``outputs`` are written."""
        rows = _finished_rows(spark, batch_id, {name: df.schema for name, df in outputs.items()})
        rows.write.mode("append").parquet(self._folder(self._current(spark), "finished"))
        self._last_finished = max(self._last_finished, int(batch_id))

    def merge(self, spark: SparkSession) -> None:
        """Merges the finished batches into one, with one row per key in tables of counts.

        Those are the tables with ``bigint`` columns, which are summed over rows that agree in all others.
        The rows of other tables stay as they are. Folders that this object wrote are removed one merge
        later, when readers that had begun with them are done.
        """
        generation = self._current(spark)
        finished = self._finished(spark, generation)
        if len({row["batch_id"] for row in finished}) < 2:
            return
        last = max(row["batch_id"] for row in finished)
        columns = {row["table_name"]: T.StructType.fromJson(json.loads(row["columns"])) for row in finished}

        def write(name: str, schema: T.StructType) -> None:
            rows = self._rows(spark, generation, finished, name, schema).drop(BATCH_COLUMN)
            counts = [f.name for f in schema if f.dataType == T.LongType()]
            if counts:
                sums = rows.groupBy([c for c in schema.names if c not in counts]).agg(*[F.sum(c).alias(c) for c in counts])
                rows = sums.select(schema.names)
            rows.write.mode("overwrite").parquet(self._folder(generation + 1, name, last))

        write_all([lambda name=name, schema=schema: write(name, schema) for name, schema in columns.items()])
        _finished_rows(spark, last, columns).write.mode("overwrite").parquet(self._folder(generation + 1, "finished"))
        spark.range(1, numPartitions=1).select(F.lit(generation + 1).alias("generation")).write.mode("append").parquet(f"{self.root}/generations")
        self._current_generation = generation + 1
        self._own_generations.add(generation + 1)
        if generation - 1 in self._own_generations:
            self._own_generations.remove(generation - 1)
            remove_own_folder(spark, f"{self.root}/generation-{generation - 1}")

    def _rows(self, spark: SparkSession, generation: int, finished: list, name: str, schema: T.StructType) -> DataFrame:
        schema = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        paths = [self._folder(generation, name, row["batch_id"]) for row in finished if row["table_name"] == name]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self._folder(generation, name)).parquet(*paths)

    def finished(self, spark: SparkSession) -> tuple[int, list]:
        """The batches that readers see now. Tables that are read with it all show these, and it is looked up once."""
        generation = self._generation(spark)
        return generation, self._finished(spark, generation)

    def read(self, spark: SparkSession, name: str, schema: str, with_batch: bool = False, finished: tuple | None = None) -> DataFrame:
        """Rows of all finished batches, or of those in ``finished``; ``schema`` is the DDL of the written columns.

        After a merge, ``batch_id`` is that of the last batch merged.
        """
        generation, batches = finished or self.finished(spark)
        rows = self._rows(spark, generation, batches, name, T.StructType.fromDDL(schema))
        return rows if with_batch else rows.drop(BATCH_COLUMN)

    def totals(self, spark: SparkSession, spec: ReportSpec) -> DataFrame:
        """A report's appended partial rows summed per key: the report over all finished batches."""
        return sum_partial_counts(self.read(spark, spec.name, spec.ddl), spec)


def _finished_rows(spark: SparkSession, batch_id: int, tables: dict[str, T.StructType]) -> DataFrame:
    """The entries of a finished batch, which are written as one file and so appear at once."""
    listed = [(F.lit(name).alias("table_name"), F.lit(json.dumps(schema.jsonValue())).alias("columns")) for name, schema in tables.items()]
    entries = F.array(*[F.struct(*entry) for entry in listed])
    return spark.range(1, numPartitions=1).select(F.lit(int(batch_id)).cast("bigint").alias("batch_id"), F.inline(entries))


def _read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class JdbcTables:
    """Adds each batch's rows to same-named tables of a relational store.

    ``stream`` names the writing stream within the store. Its batches are loaded once each, all tables
    of a batch in one transaction. Without a name, rows are appended as they come, and those of a replayed
    batch are added twice.
    """

    def __init__(self, database: JdbcDatabase, table_names: dict | None = None, stream: str | None = None):
        self.database = database
        self.table_names = table_names or {}
        self.stream = stream

    def _load_id(self, batch_id: int) -> str:
        return f"{self.stream}/{batch_id}"

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        table = self.table_names.get(name, name)
        if self.stream is None:
            self.database.append(df, table)
        else:
            self.database.stage(df, table, self._load_id(batch_id))

    def is_finished(self, spark: SparkSession, batch_id: int) -> bool:
        return self.stream is not None and self.database.is_loaded(spark, self._load_id(batch_id))

    def finish(self, spark: SparkSession, batch_id: int, outputs: dict[str, DataFrame]) -> None:
        if self.stream is not None:
            added = {self.table_names.get(name, name): df.columns for name, df in outputs.items()}
            self.database.finish_load(spark, self._load_id(batch_id), added)

    def merge(self, spark: SparkSession) -> None:
        """Nothing to do: the store keeps the rows of all batches together."""
