"""Relational reads and writes through Spark's JDBC data source.

Connections are opened by executors, one per partition; ``num_partitions`` caps them and has
to be given for every write.

A plain append adds its rows again if a job is retried. :class:`JdbcDatabase` can also load several
tables at once under a load id: executors write the rows to side tables, over many connections, and
one transaction then moves them to their tables inside the database and notes the id. A repeated load
changes nothing, and readers see all of a load or nothing of it.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOADS = "finished_loads"


def _props(user=None, password=None, driver=None, extra=None) -> dict:
    props = {"characterEncoding": "UTF-8", "useUnicode": "true"}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    props.update(extra or {})
    return props


def read_jdbc(spark: SparkSession, url: str, table: str, where=None, columns=None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, predicates=None, **conn) -> DataFrame:
    """A table of a relational store; ``where`` and ``columns`` are pushed to the database.

    With ``partition_column``, both bounds and ``num_partitions``, the read is split into that
    many parallel range queries over a number, date or time. With ``predicates``, such as those of
    :func:`text_ranges`, one task reads the rows of each. Without either, one task reads the whole table.
    """
    if predicates is not None:
        if partition_column is not None:
            raise ValueError("give either partition_column or predicates")
        return _narrowed(spark.read.jdbc(url, table, predicates=list(predicates), properties=_props(**conn)), where, columns)
    if partition_column is not None and None in (lower_bound, upper_bound, num_partitions):
        raise ValueError("a split read needs lower_bound, upper_bound and num_partitions")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in _props(**conn).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return _narrowed(reader.load(), where, columns)


def _narrowed(df: DataFrame, where, columns) -> DataFrame:
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


def text_ranges(column: str, bounds) -> list[str]:
    """Predicates that split a table by the text in ``column``, for tables without a number to split by.

    ``bounds`` are the first texts of the second range, the third and so on. Together the predicates hold for
    every row exactly once, whatever order the database sorts texts in; null belongs to the first.
    """
    texts = ["'" + bound.replace("'", "''") + "'" for bound in dict.fromkeys(bounds)]
    if not texts:
        return ["1 = 1"]
    # A range is what lies below its upper bound and below no earlier one, so the order of the bounds can't open gaps.
    below = [f"{column} < {text}" for text in texts]
    ranges = [f"{below[0]} OR {column} IS NULL"]
    ranges += [f"{b} AND NOT ({' OR '.join(below[:i])})" for i, b in enumerate(below) if i]
    return [*ranges, f"NOT ({' OR '.join(below)})"]


def _write(df: DataFrame, url: str, table: str, mode: str, batch_size: int,
           num_partitions: int, column_types: str | None, **conn) -> None:
    if num_partitions < 1:
        raise ValueError(f"num_partitions must be at least 1, not {num_partitions}")
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size)).option("numPartitions", str(num_partitions))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in _props(**conn).items():
        writer = writer.option(k, v)
    writer.save()


def append_jdbc(df: DataFrame, url: str, table: str, num_partitions: int, batch_size: int = 1000,
                column_types: str | None = None, **conn) -> None:
    """Appends ``df`` to ``table`` (created if missing)."""
    _write(df, url, table, "append", batch_size, num_partitions, column_types, **conn)


def overwrite_jdbc(df: DataFrame, url: str, table: str, num_partitions: int, batch_size: int = 1000,
                   column_types: str | None = None, **conn) -> None:
    """Replaces the whole ``table`` with ``df``."""
    _write(df, url, table, "overwrite", batch_size, num_partitions, column_types, **conn)


def insert_jdbc_by_position(df: DataFrame, url: str, table: str, target_columns, num_partitions: int,
                            batch_size: int = 1000, **conn) -> None:
    """Inserts into an existing table by column position: ``df``'s i-th column goes to
    ``target_columns[i]``. Rows are sent in batches; database errors raise."""
    cols = list(target_columns)
    if len(cols) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns for {len(cols)} target columns")
    append_jdbc(df.toDF(*cols), url, table, num_partitions, batch_size=batch_size, **conn)


def connect(spark: SparkSession, url: str, **conn):
    """A connection of Spark's JVM to the database, for statements that Spark's data source doesn't offer."""
    properties = spark._jvm.java.util.Properties()
    for k, v in _props(**conn).items():
        properties.setProperty(k, v)
    if conn.get("driver"):  # a driver that came with the job is unknown to DriverManager
        loader = spark._jvm.java.lang.Thread.currentThread().getContextClassLoader()
        return loader.loadClass(conn["driver"]).newInstance().connect(url, properties)
    return spark._jvm.java.sql.DriverManager.getConnection(url, properties)


def _name(identifier: str) -> str:
    """A table or column name for use in a statement."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", identifier, re.ASCII):
        raise ValueError(f"not a plain table or column name: {identifier!r}")
    return identifier


class JdbcDatabase:
    """A relational store that jobs add rows to, over at most ``max_connections`` connections at once."""

    def __init__(self, url: str, max_connections: int, **conn):
        self.url, self.max_connections, self.conn = url, max_connections, conn

    def read(self, spark: SparkSession, table: str, **options) -> DataFrame:
        """Rows of a table; the options are those of :func:`read_jdbc`."""
        return read_jdbc(spark, self.url, table, **options, **self.conn)

    def append(self, df: DataFrame, table: str) -> None:
        """Adds rows by column name; the table is created if missing."""
        append_jdbc(df, self.url, table, self.max_connections, **self.conn)

    def insert_by_position(self, df: DataFrame, table: str) -> None:
        """Adds rows to an existing table, whatever its columns are called."""
        columns = self.read(df.sparkSession, table).columns
        insert_jdbc_by_position(df, self.url, table, columns, self.max_connections, **self.conn)

    def load(self, spark: SparkSession, load_id: str, added: dict[str, DataFrame], replaced: dict[str, DataFrame] | None = None) -> bool:
        """Adds rows to some tables and replaces all rows of others, once for each ``load_id``.

        Returns whether this run did it, and not an earlier one. Tables are created if missing. Readers see
        the old rows of all tables until they see the new ones of all.
        """
        if self.is_loaded(spark, load_id):
            return False
        replaced = replaced or {}
        for table, df in {**added, **replaced}.items():
            self.stage(df, table, load_id)
        return self.finish_load(spark, load_id, *({t: df.columns for t, df in part.items()} for part in (added, replaced)))

    def _side_table(self, table: str, load_id: str) -> str:
        return f"{_name(table)}_load_{zlib.crc32(load_id.encode()):08x}"

    def stage(self, df: DataFrame, table: str, load_id: str) -> None:
        """Writes rows for ``table`` to a side table, in place of what an earlier attempt left there."""
        append_jdbc(df.limit(0), self.url, table, 1, **self.conn)
        overwrite_jdbc(df, self.url, self._side_table(table, load_id), self.max_connections, **self.conn)

    def is_loaded(self, spark: SparkSession, load_id: str) -> bool:
        """Whether a load is finished. The table of finished loads is created if missing."""
        none = spark.createDataFrame([], "load_id string")
        append_jdbc(none, self.url, LOADS, 1, column_types="load_id VARCHAR(255)", **self.conn)
        return not self.read(spark, LOADS, where=F.col("load_id") == F.lit(load_id)).isEmpty()

    def finish_load(self, spark: SparkSession, load_id: str, added: dict[str, list[str]], replaced: dict[str, list[str]] | None = None) -> bool:
        """Moves the staged rows of all tables (with their columns) and notes the load, in one transaction.

        False if the load was finished already. If two runs of one load may end at the same moment, give the
        table of finished loads a unique key; the later run then fails.
        """
        statements = [f"DELETE FROM {_name(table)}" for table in replaced or ()]
        for table, columns in {**added, **(replaced or {})}.items():
            names = ", ".join(map(_name, columns))
            statements.append(f"INSERT INTO {_name(table)} ({names}) SELECT {names} FROM {self._side_table(table, load_id)}")
        connection = connect(spark, self.url, **self.conn)
        try:
            connection.setAutoCommit(False)
            known = connection.prepareStatement(f"SELECT load_id FROM {LOADS} WHERE load_id = ?")
            known.setString(1, load_id)
            new = not known.executeQuery().next()
            if new:
                for statement in statements:
                    connection.prepareStatement(statement).executeUpdate()
                note = connection.prepareStatement(f"INSERT INTO {LOADS} (load_id) VALUES (?)")
                note.setString(1, load_id)
                note.executeUpdate()
            connection.commit()
            for table in {**added, **(replaced or {})}:
                connection.prepareStatement(f"DROP TABLE {self._side_table(table, load_id)}").executeUpdate()
            connection.commit()
            return new
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
