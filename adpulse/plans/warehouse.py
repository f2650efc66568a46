"""Warehouse log queries: one hour across all days, full backfills and replay-safe reruns.

The warehouse table is read by column position as pipe events (nulls become 'null'),
so its reports count exactly like the collector-line reports: every non-click is an
expose. Written tables are partitioned by log_date and log_hour and replace only the
partitions they hold, so reruns never double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import reports as R
from adpulse.operators.parse import table_as_pipe_events
from adpulse.operators.validate import hour_argument, hour_of_day, select_hour
from adpulse.plans.ingest import WAREHOUSE_ADLOG, WAREHOUSE_HOUR_ROWS_SQL
from adpulse.sources.sinks import append_parquet, read_partitioned_text_table, write_replacing_partitions
from adpulse.sources.tables import read_table
from adpulse.workspace import new_run_dir

PARTITION_BY = ("log_date", "log_hour")
#: Partition column of log tables that are split by day and hour: the hour that log_hour spells, or null.
HOUR_PARTITION = "hour_of_day"


def rows_of_hour(table: DataFrame, hour: int) -> DataFrame:
    """A log table's rows of one hour, see :func:`select_hour`. Only the hour's partitions are read, if it has such."""
    if HOUR_PARTITION in table.columns:
        table = table.where(F.col(HOUR_PARTITION) == F.lit(hour_argument(hour)))
    return select_hour(table, hour)


def hour_placement(table: DataFrame, hour: int) -> DataFrame:
    """Placement clicks and exposes of one hour of the day over all days."""
    return R.build_report(table_as_pipe_events(rows_of_hour(table, hour)), R.PIPE_PLACEMENT_HOURLY)


def hour_serving(table: DataFrame, hour: int) -> DataFrame:
    """Ad-serving clicks and exposes of one hour of the day over all days."""
    return R.build_report(table_as_pipe_events(rows_of_hour(table, hour)), R.PIPE_AD_SERVING_HOURLY)


def all_hours_placement(table: DataFrame) -> DataFrame:
    """Placement counts of every row whose hour is 0-23; each hour text stays its own group."""
    in_day = hour_of_day("log_hour").between(0, 23)
    return R.build_report(table_as_pipe_events(table.where(F.coalesce(in_day, F.lit(False)))),
                          R.PIPE_PLACEMENT_HOURLY)


def write_hour_partitions(report: DataFrame, path: str) -> None:
    """Writes a report partitioned by date and hour, replacing the partitions it holds.

    Rows are first gathered per (date, hour) so each partition is one file; reports are
    already aggregated, so no partition is large. The shuffle has an explicit width (the
    session's shuffle partitions) so that adaptive execution cannot fold a small report
    into one task that would then write every partition folder in turn.
    """
    width = int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    write_replacing_partitions(report.repartition(width, *PARTITION_BY), path, PARTITION_BY)


def read_hour_partitions(spark: SparkSession, path: str, spec: R.ReportSpec) -> DataFrame:
    types = {m: "bigint" for m in spec.measures}
    return read_partitioned_text_table(spark, path, spec.columns, PARTITION_BY, types)


def warehouse_hour_job(table: DataFrame, hour: int, placement_path: str, serving_path: str) -> None:
    """For one hour argument, appends placement and ad-serving counts to their tables."""
    R.write_pipe_reports(table_as_pipe_events(rows_of_hour(table, hour)), {
        R.PIPE_PLACEMENT_HOURLY: lambda report: append_parquet(report, placement_path),
        R.PIPE_AD_SERVING_HOURLY: lambda report: append_parquet(report, serving_path)})


def _appended(report: DataFrame, name: str) -> DataFrame:
    """Appends a report to a table of this run and reads the table back."""
    path = f"{new_run_dir(report.sparkSession, f'warehouse_hour_{name}')}/{name}"
    append_parquet(report, path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def warehouse_hour_placement(spark: SparkSession, tables_dir: str, h: int = 3) -> DataFrame:
    """Placement clicks and exposes of hour ``h`` (outside 0-22 means 23) over all days."""
    return _appended(hour_placement(read_table(spark, tables_dir, WAREHOUSE_ADLOG), h), "placement")


def warehouse_hour_serving(spark: SparkSession, tables_dir: str, h: int = 3) -> DataFrame:
    """Ad-serving clicks and exposes of hour ``h`` (outside 0-22 means 23) over all days."""
    return _appended(hour_serving(read_table(spark, tables_dir, WAREHOUSE_ADLOG), h), "serving")


def warehouse_placement_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement counts of every hour in one run, written as replaceable date/hour partitions."""
    path = f"{new_run_dir(spark, 'warehouse_placement_backfill')}/placement"
    write_hour_partitions(all_hours_placement(read_table(spark, tables_dir, WAREHOUSE_ADLOG)), path)
    return read_hour_partitions(spark, path, R.PIPE_PLACEMENT_HOURLY)


def warehouse_hour_rerun(spark: SparkSession, tables_dir: str, h: int = 3, runs: int = 2) -> DataFrame:
    """Runs the hour placement job ``runs`` times into one table; it ends holding one run."""
    path = f"{new_run_dir(spark, 'warehouse_hour_rerun')}/placement"
    table = read_table(spark, tables_dir, WAREHOUSE_ADLOG)
    for _ in range(runs):
        write_hour_partitions(hour_placement(table, h), path)
    return read_hour_partitions(spark, path, R.PIPE_PLACEMENT_HOURLY)


_P3_SQL = """SELECT coalesce(event_type, 'null') AS event_type,
  coalesce(log_date, 'null') AS log_date, coalesce(log_hour, 'null') AS log_hour,
  coalesce(media_id, 'null') AS media_id, coalesce(scene_id, 'null') AS scene_id,
  coalesce(video_resource_id, 'null') AS video_resource_id,
  coalesce(video_name, 'null') AS video_name, coalesce(style_id, 'null') AS style_id,
  coalesce(ad_id, 'null') AS ad_id, coalesce(ad_name, 'null') AS ad_name,
  coalesce(advertiser_id, 'null') AS advertiser_id"""

_COUNTS_SQL = """CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS click_count,
  CAST(count(*) FILTER (WHERE event_type <> 'click') AS BIGINT) AS expose_count"""

WAREHOUSE_HOUR_PLACEMENT_SQL = f"""SELECT log_date, log_hour, media_id, video_resource_id, video_name,
  scene_id, style_id, {_COUNTS_SQL}
FROM ({_P3_SQL} FROM ({WAREHOUSE_HOUR_ROWS_SQL})) GROUP BY ALL"""

WAREHOUSE_HOUR_SERVING_SQL = f"""SELECT log_date, log_hour, ad_id, ad_name, advertiser_id, {_COUNTS_SQL}
FROM ({_P3_SQL} FROM ({WAREHOUSE_HOUR_ROWS_SQL})) GROUP BY ALL"""

WAREHOUSE_HOUR_RERUN_SQL = WAREHOUSE_HOUR_PLACEMENT_SQL

WAREHOUSE_PLACEMENT_BACKFILL_SQL = rf"""SELECT log_date, log_hour, media_id, video_resource_id, video_name,
  scene_id, style_id, {_COUNTS_SQL}
FROM ({_P3_SQL} FROM warehouse_adlog
      WHERE regexp_matches(log_hour, '^\s*[0-9]+\s*$')
        AND TRY_CAST(regexp_extract(log_hour, '^\s*([0-9]+)\s*$', 1) AS HUGEINT) BETWEEN 0 AND 23)
GROUP BY ALL"""
