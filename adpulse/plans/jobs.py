"""Batch jobs that write several report tables from one read of their input.

Each job takes its input as a DataFrame (text lines, a message table or a warehouse
table) plus output locations, parses the input once and writes every table. The
``(spark, tables_dir)`` functions run a job on the landed tables of ``tables_dir`` into a
fresh folder below the shared checkpoint folder and return one summary row per table
written, read back from the tables themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.operators import reports as R
from adpulse.operators.devices import device_behavior_distinct, device_behavior_log
from adpulse.operators.digest import placement_digest
from adpulse.operators.parse import expand_json, parse_json_events, pipe_parts, split_pipe_events
from adpulse.operators.validate import JSON_CLASSES, class_counts, hour_of_day, json_class, keep_complete_ad_events
from adpulse.plans import warehouse
from adpulse.plans.ingest import AD_MESSAGES, FLUME_LINES, WAREHOUSE_ADLOG, complete_events_sql, distinct_ad_messages
from adpulse.plans.reports import DIGEST_ITEMS_SQL
from adpulse.schemas import EVENT_KEYS, LANDED_TABLES, REPORT_FIELDS, WAREHOUSE_COLUMNS
from adpulse.sources.replay import land_as_text_files
from adpulse.sources.sinks import append_parquet, overwrite_parquet, write_all
from adpulse.sources.tables import read_log_table, read_table, read_text_lines
from adpulse.workspace import new_run_dir


def summarize_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) per written table; each count is a distributed aggregate."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def json_batch_job(lines: DataFrame, out_dir: str, reports=R.JSON_HOURLY_REPORTS,
                   distinct_devices: bool = False, stage_dir: str | None = None) -> dict[str, str]:
    """JSON ad lines -> five hourly reports, device behaviour records and reject counts.

    The lines are parsed once and the parsed events are staged as Parquet (``stage_dir``,
    default ``<out_dir>/_parsed``); every report then reads just its columns from the
    staged table, so a lost executor never forces a second JSON parse of the input.
    Device records are one per device event with a MAC address, or distinct records
    over all device events with ``distinct_devices``. Returns ``{table: path}``.
    """
    stage = stage_dir or f"{out_dir}/_parsed"
    expanded = expand_json(lines, EVENT_KEYS, carry=["value"])
    staged = expanded.select(json_class(REPORT_FIELDS).alias("_class"), *EVENT_KEYS)
    staged.write.mode("overwrite").parquet(stage)
    spark = lines.sparkSession
    parsed = spark.read.parquet(stage)
    events = parsed.where(F.col("_class").isin("incomplete", "complete"))
    complete = parsed.where(F.col("_class") == F.lit("complete"))
    outputs = {"json_reject_counts": class_counts(parsed, JSON_CLASSES)}
    outputs.update({spec.name: R.build_report(complete, spec) for spec in reports})
    outputs["device_behavior"] = device_behavior_distinct(events) if distinct_devices else device_behavior_log(events)
    written = {name: f"{out_dir}/{name}" for name in outputs}
    write_all([lambda df=df, path=written[name]: overwrite_parquet(df, path) for name, df in outputs.items()])
    return written


def _count_short_lines(lines: DataFrame, min_fields: int) -> tuple[DataFrame, Observation]:
    """The lines, and how many of them are too short, counted while they are read for something else."""
    seen = Observation("short_lines")
    short = F.coalesce(F.size(pipe_parts("value")), F.lit(0)) < min_fields
    return lines.observe(seen, F.count_if(short).alias("lines")), seen


def _keep_short_lines(spark: SparkSession, short_lines: int, path: str) -> DataFrame:
    """Adds a job's count of dropped lines to the reject table at ``path``; returns the table."""
    append_parquet(spark.createDataFrame([("short", short_lines)], "reason string, lines bigint"), path)
    return spark.read.parquet(path)


def pipe_batch_job(lines: DataFrame, placement_table: str, serving_table: str, min_fields: int = 15, database=None) -> int:
    """Collector lines -> placement and ad-serving counts inserted into existing tables
    **by column position**; returns lines dropped as short. The lines are read once.

    The tables are those of the catalog, or of ``database``, a :class:`adpulse.sources.jdbc.JdbcDatabase`.
    """
    def insert(report: DataFrame, table: str) -> None:
        if database:
            database.insert_by_position(report, table)
        else:
            report.write.insertInto(table)

    observed, seen = _count_short_lines(lines, min_fields)
    R.write_pipe_reports(split_pipe_events(observed, min_fields, carry=()), {
        R.PIPE_PLACEMENT_HOURLY: lambda report: insert(report, placement_table),
        R.PIPE_AD_SERVING_HOURLY: lambda report: insert(report, serving_table)})
    return int(seen.get["lines"])


def placement_digest_job(lines: DataFrame, target: str, min_fields: int = 10) -> int:
    """Replaces ``target`` with the per-hour placement digest; returns lines dropped as short.

    The short-line count is observed while the digest is written, in the same pass.
    """
    observed, seen = _count_short_lines(lines, min_fields)
    overwrite_parquet(placement_digest(observed, min_fields=min_fields), target)
    return int(seen.get["lines"])


def json_batch_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lays the landed ad messages out as JSON log files, runs :func:`json_batch_job` over
    the files, and returns one summary row per table written."""
    run = new_run_dir(spark, "json_batch_job")
    messages = read_table(spark, tables_dir, AD_MESSAGES)
    logs = land_as_text_files(messages, f"{run}/logs")
    written = json_batch_job(read_text_lines(spark, logs), f"{run}/out")
    return summarize_tables({n: spark.read.parquet(p) for n, p in written.items()})


def json_batch_job_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the five hourly reports that one run of :func:`json_batch_job` wrote, side by side.

    The messages are laid out as files of JSON records that end with the record separator (U+001E),
    which JSON text never holds, so records may have line breaks.
    """
    run = new_run_dir(spark, "json_batch_job_tables")
    messages = read_table(spark, tables_dir, AD_MESSAGES)
    logs = land_as_text_files(messages, f"{run}/logs", line_sep="\x1e")
    written = json_batch_job(read_text_lines(spark, logs, line_sep="\x1e"), f"{run}/out", distinct_devices=True)
    return side_by_side({s.name: spark.read.schema(s.ddl).parquet(written[s.name]) for s in R.JSON_HOURLY_REPORTS}, JSON_TABLE_COLUMNS)


def side_by_side(tables: dict[str, DataFrame], columns) -> DataFrame:
    """All rows of several reports, each named in ``report``; columns that a report lacks are null."""
    rows = [df.withColumn("report", F.lit(name)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).select("report", *columns)


def pipe_batch_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates the two target tables, lays the collector lines out as files, inserts the
    counts by position, and summarises the tables."""
    run = new_run_dir(spark, "pipe_batch_job")
    suffix = run.rsplit("/", 1)[-1]
    names = {}
    for spec in R.PIPE_HOURLY_REPORTS:
        name = f"{spec.name}_{suffix}"
        ddl = ", ".join(f"{c} string" for c in spec.key_names) + ", click_count bigint, expose_count bigint"
        spark.catalog.createTable(name, path=f"{run}/{spec.name}", source="parquet", schema=StructType.fromDDL(ddl))
        names[spec.name] = name
    collected = read_table(spark, tables_dir, FLUME_LINES)
    files = land_as_text_files(collected, f"{run}/flume")
    short = pipe_batch_job(read_text_lines(spark, files), names["pipe_placement_hourly"], names["pipe_ad_serving_hourly"])
    rejects = _keep_short_lines(spark, short, f"{run}/pipe_reject_counts")
    return summarize_tables({n: spark.table(t) for n, t in names.items()} | {"pipe_reject_counts": rejects})


def placement_digest_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lays the collector lines out as collector files, runs :func:`placement_digest_job`
    over them, and returns the target table."""
    run = new_run_dir(spark, "placement_digest_job")
    collected = read_table(spark, tables_dir, FLUME_LINES)
    files = land_as_text_files(collected, f"{run}/flume")
    short = placement_digest_job(read_text_lines(spark, files), f"{run}/digest")
    _keep_short_lines(spark, short, f"{run}/pipe_reject_counts")
    return spark.read.parquet(f"{run}/digest")


def warehouse_hour_job_run(spark: SparkSession, tables_dir: str, h: int = 3) -> DataFrame:
    """Runs the warehouse hour job for ``h``; one summary row per appended table."""
    run = new_run_dir(spark, "warehouse_hour_job")
    table = read_table(spark, tables_dir, WAREHOUSE_ADLOG)
    placement, serving = f"{run}/placement", f"{run}/serving"
    warehouse.warehouse_hour_job(table, h, placement, serving)
    return summarize_tables({"placement": spark.read.parquet(placement),
                             "serving": spark.read.parquet(serving)})


def load_json_reports(spark: SparkSession, tables_dir: str, database=None) -> DataFrame:
    """Appends the JSON reports and device records to relational tables; returns the rows added to each.

    ``database`` is a :class:`adpulse.sources.jdbc.JdbcDatabase`, or anything with its methods. Without
    one, the reports are built and counted but stored nowhere.
    """
    run = new_run_dir(spark, "json_report_load")
    written = json_batch_job(read_table(spark, tables_dir, AD_MESSAGES).select("value"), run, distinct_devices=True)
    results = {target: spark.read.parquet(written[name]) for name, target in JSON_DATABASE_TABLES.items()}
    for target, rows in results.items() if database else ():
        database.append(rows, target)
    return summarize_tables(results).toDF("target_table", "rows_appended")


def load_pipe_reports(spark: SparkSession, tables_dir: str, database=None) -> DataFrame:
    """Inserts the pipe reports by position into existing relational tables; returns the inserted values as text.

    ``database`` is as in :func:`load_json_reports`. The count of short lines is kept in a reject table.
    """
    run = new_run_dir(spark, "pipe_report_load")
    observed, seen = _count_short_lines(read_table(spark, tables_dir, FLUME_LINES).select("value"), 15)
    R.write_pipe_reports(split_pipe_events(observed, 15, carry=()), {
        spec: lambda report, name=spec.name: append_parquet(report, f"{run}/{name}") for spec in R.PIPE_HOURLY_REPORTS})
    _keep_short_lines(spark, int(seen.get["lines"]), f"{run}/pipe_reject_counts")
    inserted = []
    for spec, target in zip(R.PIPE_HOURLY_REPORTS, PIPE_DATABASE_TABLES, strict=True):
        rows = spark.read.schema(spec.ddl).parquet(f"{run}/{spec.name}")
        if database:
            database.insert_by_position(rows, target)
        inserted.append(values_by_position(rows, target))
    return reduce(DataFrame.unionByName, inserted)


def load_warehouse_log(messages: DataFrame, run: str, by_hour: bool = False) -> DataFrame:
    """Loads the complete ad events of ``messages`` into a new catalog table with the warehouse log layout.

    The table has a partition for each day, ``dt``, and with ``by_hour`` also for each hour of the day. It lies
    below ``run``, beside ``quarantine``, which gets the events whose date is no calendar day.
    """
    spark = messages.sparkSession
    events = keep_complete_ad_events(parse_json_events(messages, EVENT_KEYS, carry=()))
    compact = F.when(F.col("date").rlike(r"\A(\d{4}-\d{2}-\d{2}|\d{8})\z"), F.translate("date", "-", ""))
    day = F.when(F.try_to_date(compact, "yyyyMMdd").isNotNull(), compact)
    fields = {c: F.col(WAREHOUSE_SOURCES.get(c, c)) for c in WAREHOUSE_COLUMNS if c not in ("request_id", "dt")}
    fields |= {"request_id": F.lit(None).cast("string"), "dt": day}
    append_parquet(events.select(*[fields[c].alias(c) for c in WAREHOUSE_COLUMNS]), f"{run}/events")
    staged = spark.read.schema(LANDED_TABLES[WAREHOUSE_ADLOG]).parquet(f"{run}/events")
    append_parquet(staged.where("dt IS NULL"), f"{run}/quarantine")

    rows, partitions = staged.where("dt IS NOT NULL"), ["dt"]
    if by_hour:
        hour = hour_of_day("log_hour")
        rows = rows.withColumn(warehouse.HOUR_PARTITION, F.when(hour.between(0, 23), hour.cast("int")))
        partitions.append(warehouse.HOUR_PARTITION)
    # Rows of a partition are gathered so that it gets few files; a very large one is still split.
    name = f"{WAREHOUSE_ADLOG}_{run.rsplit('/', 1)[-1]}"
    rows.hint("rebalance", *partitions).write.partitionBy(*partitions).option("path", f"{run}/{WAREHOUSE_ADLOG}").saveAsTable(name)
    return read_log_table(spark, name)


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete ad events in a table with the warehouse log layout, one partition a day. A redelivered message loads once."""
    return load_warehouse_log(distinct_ad_messages(spark, tables_dir), new_run_dir(spark, "warehouse_load")).select(*WAREHOUSE_COLUMNS)


def warehouse_load_hour_reports(spark: SparkSession, tables_dir: str, h: int = 20) -> DataFrame:
    """Loads the ad events into a log table split by day and hour, runs the warehouse hour job on it, and returns both reports."""
    run = new_run_dir(spark, "warehouse_load_hour")
    table = load_warehouse_log(distinct_ad_messages(spark, tables_dir), run, by_hour=True)
    paths = {"placement": f"{run}/placement", "serving": f"{run}/serving"}
    warehouse.warehouse_hour_job(table, h, *paths.values())
    specs = (R.PIPE_PLACEMENT_HOURLY, R.PIPE_AD_SERVING_HOURLY)
    reports = {name: spark.read.schema(spec.ddl).parquet(paths[name]) for name, spec in zip(paths, specs, strict=True)}
    return side_by_side(reports, R.PIPE_EVENT_COUNTS.columns)


def values_by_position(rows: DataFrame, target: str, width: int = 9) -> DataFrame:
    """``target_table`` and the rows' values as text in ``p1``, ``p2`` and so on; null beyond their last column."""
    values = [F.col(c).cast("string") for c in rows.columns] + [F.lit(None).cast("string")] * width
    return rows.select(F.lit(target).alias("target_table"), *[v.alias(f"p{i}") for i, v in enumerate(values[:width], 1)])


def load_warehouse_hour(table: DataFrame, hour: int, database, load_id: str, run: str) -> None:
    """The warehouse hour job into the relational tables of the pipe reports, once for each ``load_id``."""
    paths = dict(zip(PIPE_DATABASE_TABLES, (f"{run}/placement", f"{run}/serving"), strict=True))
    warehouse.warehouse_hour_job(table, hour, *paths.values())
    database.load(table.sparkSession, load_id, {name: table.sparkSession.read.parquet(path) for name, path in paths.items()})


def load_placement_digest(lines: DataFrame, database, load_id: str, run: str) -> int:
    """The digest job into its relational table, in place of the rows there; returns lines dropped as short."""
    short = placement_digest_job(lines, f"{run}/digest")
    database.load(lines.sparkSession, load_id, {}, {DIGEST_TABLE: lines.sparkSession.read.parquet(f"{run}/digest")})
    return short


def nightly_database_load(spark: SparkSession, tables_dir: str, h: int = 20, database=None, load_id: str | None = None, attempts: int = 2) -> DataFrame:
    """Loads one warehouse hour's two reports and the placement digest into their relational tables.

    The reports are added to the rows of other nights, the digest replaces the one before. The load is sent
    ``attempts`` times under one ``load_id`` (by default a new one), as a scheduler does that got no reply; only the
    first has an effect. ``database`` is a :class:`adpulse.sources.jdbc.JdbcDatabase`, or anything with its
    ``load``; without one, nothing is stored. Returns the loaded rows' values as text, by position.
    """
    run = new_run_dir(spark, "nightly_load")
    placement, serving = PIPE_DATABASE_TABLES
    paths = {placement: f"{run}/placement", serving: f"{run}/serving", DIGEST_TABLE: f"{run}/digest"}
    warehouse.warehouse_hour_job(read_table(spark, tables_dir, WAREHOUSE_ADLOG), h, paths[placement], paths[serving])
    short = placement_digest_job(read_table(spark, tables_dir, FLUME_LINES).select("value"), paths[DIGEST_TABLE])
    _keep_short_lines(spark, short, f"{run}/pipe_reject_counts")
    rows = {table: spark.read.parquet(path) for table, path in paths.items()}
    for _ in range(attempts if database else 0):
        database.load(spark, load_id or run, {t: rows[t] for t in PIPE_DATABASE_TABLES}, {DIGEST_TABLE: rows[DIGEST_TABLE]})
    return reduce(DataFrame.unionByName, [values_by_position(df, table) for table, df in rows.items()])


# Warehouse columns that have another name in the ad events.
WAREHOUSE_SOURCES = {"event_type": "action", "log_date": "date", "log_hour": "hour", "log_time": "time",
                     "province": "user_current_province", "city": "user_current_city", "sex": "ui_sex"}

# The relational tables that the reports are loaded into.
JSON_DATABASE_TABLES = {
    "placement_hourly": "onehouradexposure", "ad_serving_hourly": "onehouradserving",
    "audience_hourly": "ad_expose_matser", "device_activity_hourly": "devices_stats",
    "media_industry_hourly": "medowner_adexp_stats", "device_behavior": "device_detail_info",
}
PIPE_DATABASE_TABLES = ("onehouradexposure", "onehouradserving")
DIGEST_TABLE = "testInfo"

JSON_TABLE_COLUMNS = (
    "log_date", "log_hour", "user_id", "media_id", "media_name", "media_industry", "video_resource_id", "video_name",
    "scene_id", "style_id", "ad_id", "ad_name", "advertiser_id", "advertiser_name", "platform", "province", "city",
    "sex", "ctype", "click_count", "expose_count", "dev_count",
)

PLACEMENT_DIGEST_JOB_SQL = f"""SELECT log_data, log_time,
  translate(string_agg(item, ', ' ORDER BY item COLLATE C), '[]', '') AS log_info
FROM ({DIGEST_ITEMS_SQL}) GROUP BY 1, 2"""

_LOADED_SQL = f"""SELECT *, replace(date, '-', '') AS day
FROM ({complete_events_sql(("kafka_partition", "kafka_offset", "topic"))})
WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{8}}')"""

LOAD_WAREHOUSE_SQL = f"""SELECT {", ".join(
    "day AS dt" if c == "dt" else "CAST(NULL AS VARCHAR) AS request_id" if c == "request_id" else f"{WAREHOUSE_SOURCES.get(c, c)} AS {c}"
    for c in WAREHOUSE_COLUMNS)}
FROM (SELECT DISTINCT * FROM ({_LOADED_SQL})) WHERE try_strptime(day, '%Y%m%d') IS NOT NULL"""
