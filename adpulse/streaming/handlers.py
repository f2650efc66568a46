"""Micro-batch handlers for ``foreachBatch``: parse a batch once, write every output.

Each handler persists the parsed batch while it feeds several outputs and releases it
afterwards; a lost executor only means that Spark recomputes the batch from its source
offsets, which are fixed per batch id. A batch that arrives in fewer partitions than
there are cores is spread over them before its JSON is parsed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import null_as_text
from adpulse.operators.devices import device_behavior_distinct, device_behavior_log
from adpulse.operators.parse import expand_json, pipe_parts
from adpulse.operators.reports import build_report
from adpulse.operators.validate import JSON_CLASSES, PIPE_CLASSES, class_counts, json_class, pipe_class
from adpulse.schemas import (
    DEVICE_FIELDS_WITH_MAC, DEVICE_RECORD, EVENT_KEYS, MESSAGE_POSITION, PIPE_POSITIONS, REPORT_FIELDS,
)
from adpulse.sources.sinks import write_all

JSON_REJECTS = "json_reject_counts"
PIPE_REJECTS = "pipe_reject_counts"
PROFILE_REJECTS = "profile_reject_counts"
DEVICE_TABLE = "device_behavior"
PROFILE_TABLE = "profiles"
PROFILE_KEYS = ("name", "age", "sex")


def _write_outputs(tables, outputs: dict, batch_id: int) -> None:
    """Writes every output of one batch over the persisted batch.

    The first output (the reject counts, which read every row) fills the persisted
    batch; the others then run as concurrent jobs that share it. Once all are written,
    the batch is finished and shows in the tables.
    """
    items = list(outputs.items())
    first_name, first_df = items[0]
    tables.write(first_name, first_df, batch_id)
    write_all([lambda n=name, df=df: tables.write(n, df, batch_id) for name, df in items[1:]])
    tables.finish(first_df.sparkSession, batch_id, outputs)


class JsonReportBatch:
    """JSON messages -> the chosen hourly reports, device records and reject counts.

    ``device_records`` picks the device table: ``True`` or ``"distinct"`` writes each
    batch's distinct records of device events, ``"log"`` one record per device event that
    carries a MAC address, ``False`` none.

    By default the parsed batch is persisted while the outputs read it. With
    ``stage_dir`` (a shared folder) it is written there as Parquet instead, under
    ``batch_id=<id>``, and the outputs read their columns from that copy. This is meant
    for batches too large to keep in executor memory: losing an executor then never
    means parsing the batch again.
    """

    def __init__(self, tables, reports, device_records=True, required=REPORT_FIELDS,
                 stage_dir: str | None = None):
        if device_records not in (True, False, "distinct", "log"):
            raise ValueError(f"unknown device record mode {device_records!r}")
        self.tables = tables
        self.reports = tuple(reports)
        self.device_records = device_records
        self.required = tuple(required)
        self.stage_dir = stage_dir.rstrip("/") if stage_dir else None
        self.keys = self._fields_read()

    def _fields_read(self) -> tuple:
        """The event fields the configured outputs read; only these are parsed."""
        fields = list(self.required)
        for spec in self.reports:
            fields += [src if isinstance(src, str) else src.column for _, src in spec.keys]
        if self.device_records:
            fields += [src for _, src in DEVICE_RECORD] + list(DEVICE_FIELDS_WITH_MAC)
        return tuple(k for k in EVENT_KEYS if k in set(fields))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        expanded = expand_json(batch, self.keys, carry=[*MESSAGE_POSITION, "value"])
        # The raw text is only needed to classify the row; the kept batch holds the fields.
        classified = expanded.withColumn("_class", json_class(self.required)).drop("value")
        if self.stage_dir:
            staged = f"{self.stage_dir}/batch_id={int(batch_id)}"
            classified.write.mode("overwrite").parquet(staged)
            classified = batch.sparkSession.read.parquet(staged)
        else:
            classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            events = classified.where(F.col("_class").isin("incomplete", "complete"))
            complete = classified.where(F.col("_class") == F.lit("complete"))
            outputs = {JSON_REJECTS: class_counts(classified, JSON_CLASSES)}
            outputs.update({spec.name: build_report(complete, spec) for spec in self.reports})
            if self.device_records == "log":
                outputs[DEVICE_TABLE] = device_behavior_log(events)
            elif self.device_records:
                outputs[DEVICE_TABLE] = device_behavior_distinct(events)
            _write_outputs(self.tables, outputs, batch_id)
        finally:
            classified.unpersist()


class PipeReportBatch:
    """Collector lines -> the chosen pipe reports and counts of short lines.

    ``carry`` names columns of the lines that the reports have among their keys.
    """

    def __init__(self, tables, reports, min_fields: int = 15, complete_only: bool = False, carry=()):
        self.tables = tables
        self.reports = tuple(reports)
        self.min_fields = min_fields
        self.complete_only = complete_only
        self.carry = tuple(carry)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parts = batch.select(pipe_parts("value").alias("_parts"), *self.carry).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            classified = parts.select(pipe_class("_parts", self.min_fields).alias("_class"), *self.carry,
                                      *[F.get(F.col("_parts"), pos).alias(n) for n, pos in PIPE_POSITIONS])
            kept = ("complete",) if self.complete_only else ("incomplete", "complete")
            events = classified.where(F.col("_class").isin(*kept))
            outputs = {PIPE_REJECTS: class_counts(classified, PIPE_CLASSES)}
            outputs.update({spec.name: build_report(events, spec) for spec in self.reports})
            _write_outputs(self.tables, outputs, batch_id)
        finally:
            parts.unpersist()


class ProfileExtractBatch:
    """Profile messages -> (name, age, sex) as text, and counts of dropped messages."""

    def __init__(self, tables, keys=PROFILE_KEYS):
        self.tables = tables
        self.keys = tuple(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        expanded = expand_json(batch, self.keys, carry=["value"])
        classified = (expanded.withColumn("_class", json_class((), "value")).drop("value")
                      .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            kept = classified.where(F.col("_class") == F.lit("complete"))
            _write_outputs(self.tables, {
                PROFILE_REJECTS: class_counts(classified, ("blank", "malformed", "not_object", "complete")),
                PROFILE_TABLE: kept.select(*[null_as_text(k).alias(k) for k in self.keys]),
            }, batch_id)
        finally:
            classified.unpersist()
