"""Command-line runner for the batch and streaming jobs.

    python -m adpulse json-batch    --input 'logs/*.json' --out /reports/json
    python -m adpulse pipe-batch    --input 'flume/*.log' --placement-table t1 --serving-table t2
    python -m adpulse digest        --input 'flume/*.log' --target /reports/digest
    python -m adpulse warehouse-hour --table adlog --database logs --hour 3 --out /reports/warehouse
    python -m adpulse json-stream   --brokers b1:9092 --topic adlog --out /reports/stream --checkpoint /ckpt/adlog
    python -m adpulse pipe-stream   --brokers b1:9092 --topic flume --out /reports/pipe --checkpoint /ckpt/pipe
    python -m adpulse profile-stream --brokers b1:9092 --topic userprofile --out /reports/profiles --checkpoint /ckpt/prof

    python -m adpulse pipe-files    --input /landing/flume --out /reports/pipe --checkpoint /ckpt/flume

json-batch can read a span of a topic instead of files: ``--brokers``, ``--topic``, ``--from`` and ``--to``.
pipe-files counts collector files as they arrive in a folder. Streaming jobs run until stopped;
``--available-now`` processes what is there and exits. With ``--jdbc-url``, jobs fill the tables of a database.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession

from adpulse.plans import jobs, warehouse
from adpulse.sources.jdbc import JdbcDatabase
from adpulse.sources.kafka import read_kafka_lines, read_kafka_range
from adpulse.sources.tables import read_log_table, read_text_lines, stream_text_lines
from adpulse.streaming import jobs as stream_jobs
from adpulse.streaming.outputs import JdbcTables, ParquetBatchTables
from adpulse.workspace import new_run_dir


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m adpulse", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("json-batch", help="five hourly reports and device records from JSON log files")
    s.add_argument("--input")
    s.add_argument("--brokers")
    s.add_argument("--topic")
    s.add_argument("--from", dest="start", type=dt.datetime.fromisoformat, help="broker time of the first message")
    s.add_argument("--to", dest="end", type=dt.datetime.fromisoformat, help="broker time after the last message")
    s.add_argument("--out", required=True)
    s.add_argument("--distinct-devices", action="store_true")
    s = sub.add_parser("pipe-batch", help="pipe placement and ad-serving counts into existing tables")
    s.add_argument("--input", required=True)
    s.add_argument("--placement-table", required=True)
    s.add_argument("--serving-table", required=True)
    s = sub.add_parser("digest", help="per-hour placement digest, replacing the target")
    s.add_argument("--input", required=True)
    s.add_argument("--target", help="folder of the digest; not needed with --jdbc-url")
    s = sub.add_parser("warehouse-hour", help="one hour of the warehouse log table")
    s.add_argument("--table", required=True)
    s.add_argument("--database")
    s.add_argument("--hour", type=int, required=True)
    s.add_argument("--out", help="folder of both reports; not needed with --jdbc-url")
    for name in ("digest", "warehouse-hour"):
        sub.choices[name].add_argument("--load-id", help="name of this load in the database; a repeated load has no effect")
    for name in ("json-stream", "pipe-stream", "profile-stream", "pipe-files"):
        s = sub.add_parser(name, help=f"{name.split('-')[0]} messages from a Kafka topic" if name != "pipe-files" else "collector files arriving in a folder")
        if name == "pipe-files":
            s.add_argument("--input", required=True)
        else:
            s.add_argument("--brokers", required=True)
            s.add_argument("--topic", required=True)
        s.add_argument("--out", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--trigger")
        s.add_argument("--available-now", action="store_true")
        if name == "json-stream":
            s.add_argument("--stage-dir", help="shared folder to stage each parsed batch in")
        if name.startswith("pipe"):
            s.add_argument("--complete-only", action="store_true", help="leave out lines with empty fields")
    for s in sub.choices.values():
        s.add_argument("--jdbc-url", help="add the rows to tables of this database")
        s.add_argument("--jdbc-connections", type=int, help="connections to open at once; needed with --jdbc-url")
        s.add_argument("--jdbc-user", help="its password is read from the environment variable JDBC_PASSWORD")
    return p


def _database(args) -> JdbcDatabase | None:
    """The database that the arguments name, if any."""
    if not getattr(args, "jdbc_url", None):
        return None
    if not args.jdbc_connections:
        raise SystemExit("--jdbc-url needs --jdbc-connections")
    return JdbcDatabase(args.jdbc_url, args.jdbc_connections, user=args.jdbc_user, password=os.environ.get("JDBC_PASSWORD"))


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    database = _database(args)
    if args.job in ("digest", "warehouse-hour") and not (database or getattr(args, "target", None) or getattr(args, "out", None)):
        raise SystemExit("name a folder or --jdbc-url for the results")
    if args.job == "json-batch" and not (args.input or (args.brokers and args.topic)):
        raise SystemExit("json-batch needs --input, or --brokers and --topic")
    spark = SparkSession.builder.appName(f"adpulse-{args.job}").getOrCreate()
    run = new_run_dir(spark, args.job) if database else None
    load_id = getattr(args, "load_id", None) or uuid.uuid4().hex
    if args.job == "json-batch":
        if args.topic:
            lines = read_kafka_range(spark, args.brokers, args.topic, args.start, args.end).select("value")
        else:
            lines = read_text_lines(spark, args.input)
        written = jobs.json_batch_job(lines, args.out, distinct_devices=args.distinct_devices)
        for name, path in written.items() if database else ():
            database.append(spark.read.parquet(path), name)
    elif args.job == "pipe-batch":
        jobs.pipe_batch_job(read_text_lines(spark, args.input), args.placement_table, args.serving_table, database=database)
    elif args.job == "digest":
        lines = read_text_lines(spark, args.input)
        dropped = jobs.load_placement_digest(lines, database, load_id, run) if database else jobs.placement_digest_job(lines, args.target)
        print(f"lines dropped as too short: {dropped}")
    elif args.job == "warehouse-hour":
        table = read_log_table(spark, args.table, args.database)
        if database:
            jobs.load_warehouse_hour(table, args.hour, database, load_id, run)
        else:
            warehouse.warehouse_hour_job(table, args.hour, f"{args.out}/placement", f"{args.out}/serving")
    else:
        messages = stream_text_lines(spark, args.input) if args.job == "pipe-files" else read_kafka_lines(spark, args.brokers, args.topic)
        tables = JdbcTables(database, stream=args.checkpoint) if database else ParquetBatchTables(args.out)
        start = {"json-stream": stream_jobs.json_stream_job, "pipe-stream": stream_jobs.pipe_stream_job, "pipe-files": stream_jobs.pipe_stream_job,
                 "profile-stream": stream_jobs.profile_extract_stream}[args.job]
        kwargs = {"available_now": args.available_now}
        if args.trigger:
            kwargs["trigger"] = args.trigger
        if getattr(args, "complete_only", False):
            kwargs["complete_only"] = True
        if getattr(args, "stage_dir", None):
            kwargs["stage_dir"] = args.stage_dir
        start(messages, tables, args.checkpoint, **kwargs).awaitTermination()


if __name__ == "__main__":
    main()
