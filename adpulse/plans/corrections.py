"""Corrections of a stored report by messages that arrived after it was built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import reports as R
from adpulse.operators.parse import parse_json_events
from adpulse.operators.validate import keep_complete_ad_events
from adpulse.plans.ingest import AD_MESSAGES
from adpulse.plans.warehouse import PARTITION_BY, read_hour_partitions, write_hour_partitions
from adpulse.schemas import REPORT_FIELDS
from adpulse.sources.kafka import messages_between
from adpulse.sources.sinks import append_parquet
from adpulse.sources.tables import read_table
from adpulse.workspace import new_run_dir


def correct_report(report_path: str, events: DataFrame, spec: R.ReportSpec, run: str) -> DataFrame:
    """Adds new events to a stored report with a partition for each date and hour.

    Returns a row for every key among the events: its keys, its old counts (``old_..``, 0 if it is new), its
    counts from now on, and ``is_new``. Only the partitions with such keys are read and written again. Corrections
    and partitions are first written below ``run``, since a table can't be read and replaced at once.
    """
    spark = events.sparkSession
    added = R.build_report(events, spec).select(*spec.key_names, *[F.col(m).alias(f"new_{m}") for m in spec.measures])
    stored = read_hour_partitions(spark, report_path, spec)
    before = stored.select(*spec.key_names, *[F.col(m).alias(f"old_{m}") for m in spec.measures], F.lit(False).alias("is_new"))
    old = [F.coalesce(F.col(f"old_{m}"), F.lit(0)) for m in spec.measures]
    corrected = added.join(before, spec.key_names, "left").select(
        *spec.key_names,
        *[count.alias(f"old_{m}") for count, m in zip(old, spec.measures, strict=True)],
        *[(count + F.col(f"new_{m}")).alias(m) for count, m in zip(old, spec.measures, strict=True)],
        F.coalesce("is_new", F.lit(True)).alias("is_new"),
    )
    append_parquet(corrected, f"{run}/corrections")
    corrected = spark.read.schema(corrected.schema).parquet(f"{run}/corrections")

    touched = stored.join(corrected.select(*PARTITION_BY).distinct(), list(PARTITION_BY), "left_semi")
    unchanged = touched.join(corrected, spec.key_names, "left_anti")
    append_parquet(unchanged.select(*spec.columns).unionByName(corrected.select(*spec.columns)), f"{run}/partitions")
    write_hour_partitions(spark.read.schema(spec.ddl).parquet(f"{run}/partitions"), report_path)
    return corrected


def late_report_corrections(spark: SparkSession, tables_dir: str, start: str = "2026-03-08 00:00:00",
                            end: str = "2026-03-09 00:00:00") -> DataFrame:
    """What the messages that the broker got from ``start`` to before ``end`` change in the hourly ad-serving report.

    The report so far holds all earlier messages. Late events correct the hour in which they happened.
    """
    run, spec = new_run_dir(spark, "late_corrections"), R.AD_SERVING_HOURLY
    messages = read_table(spark, tables_dir, AD_MESSAGES)

    def events(*bounds) -> DataFrame:
        return keep_complete_ad_events(parse_json_events(messages_between(messages, *bounds), REPORT_FIELDS, carry=()))

    write_hour_partitions(R.build_report(events(None, start), spec), f"{run}/report")
    return correct_report(f"{run}/report", events(start, end), spec, run)
