"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from gapwise import schemas
from gapwise.catalog import QUERIES
from gapwise.functions.times import SECOND_MS
from gapwise.jobs.backfill import backfill
from gapwise.jobs.daily import DailySessions
from gapwise.jobs.devices import sessionize_lines
from gapwise.jobs.exports import quarantine_records
from gapwise.jobs.handover import save_open_sessions
from gapwise.jobs.reconciliation import reconcile
from gapwise.jobs.recovery import replay_quarantine
from gapwise.rule import CHECKPOINT_INTERVAL_MS, DEFAULT_RULE, SessionRule
from gapwise.sources.clock import with_heartbeats
from gapwise.sources.files import read_lines, read_parquet_stream
from gapwise.sources.generator import OrderGenerator
from gapwise.sources.topics import FolderTopic, KafkaTopic
from gapwise.spark import build_session
from gapwise.storage.outputs import BatchSink, VersionedOutput, print_lines
from gapwise.streaming.checkpointing import IMMEDIATE_TRIGGER, CheckpointConfig
from gapwise.streaming.closed import ClosedSessionsJob
from gapwise.streaming.consumer import SessionTotalsJob
from gapwise.streaming.dedup import DeduplicationJob
from gapwise.streaming.intake import QualityMonitor
from gapwise.streaming.live import (
    PUBLISHED_RECORDS_SCHEMA,
    EventSessionsJob,
    TopicSessionsJob,
)
from gapwise.streaming.merge import PartitionMergeJob
from gapwise.streaming.ordered import OrderedSessionsJob
from gapwise.streaming.orders import HourlyTotalsJob, OrderTable, print_orders
from gapwise.streaming.releases import SessionReleasesJob
from gapwise.streaming.session_table import SessionTable

Handler = Callable[[SparkSession, argparse.Namespace], None]

# File-based streaming jobs. Session jobs apply the session rule to parsed events; the other jobs
# are paired with their input schema.
SESSION_STREAMING_JOBS = {
    "sessions": EventSessionsJob,
    "ordered-sessions": OrderedSessionsJob,
    "closed-sessions": ClosedSessionsJob,
    "session-table": SessionTable,
    "session-releases": SessionReleasesJob,
}
OTHER_STREAMING_JOBS = {
    "deduplicate": (DeduplicationJob, schemas.APP_EVENTS_SCHEMA),
    "quality": (QualityMonitor, schemas.TOPIC_RECORDS_SCHEMA),
    "session-totals": (SessionTotalsJob, schemas.KEYED_RECORDS_SCHEMA),
    "orders": (OrderTable, schemas.ORDERS_SCHEMA),
    "order-totals": (HourlyTotalsJob, schemas.ORDERS_SCHEMA),
}

_TOPIC_HELP = "kafka://SERVERS/TOPIC?OPTION=VALUE, or a folder"
_TICK_HELP = (
    "free idle sessions this often by the wall clock, even while nothing arrives"
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand using ``spark``, or a SparkSession with the recommended settings."""
    args = _build_parser().parse_args(argv)
    args.handler(
        spark or build_session(f"gapwise {args.command}", dict(args.conf)), args
    )


def _run_serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sessionise JSON records from one topic and publish them to another."""
    source = parse_kafka_topic(spark, args.input) or FolderTopic(spark, args.input)
    sink = parse_kafka_topic(spark, args.output) or BatchSink(
        spark, args.output, PUBLISHED_RECORDS_SCHEMA
    )
    job = TopicSessionsJob(
        spark,
        sink,
        args.side_output,
        rule=_rule(args),
        clock=args.clock,
        time_text_unit=args.unit,
        console=args.console,
        report_delays=args.report_delays,
    )
    job.serve(
        source, args.start, _build_checkpointing(args), args.tick_seconds
    ).awaitTermination()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    if args.job in SESSION_STREAMING_JOBS:
        job = SESSION_STREAMING_JOBS[args.job](spark, args.output, _rule(args))
        schema = schemas.APP_EVENTS_SCHEMA
    else:
        job_class, schema = OTHER_STREAMING_JOBS[args.job]
        job = job_class(spark, args.output)
    stream = read_parquet_stream(spark, args.input, schema)
    if args.tick_seconds:
        if not isinstance(job, SessionReleasesJob):
            raise SystemExit("--tick-seconds applies to the session-releases job only")
        stream = with_heartbeats(stream, args.tick_seconds)
    job.start(stream, _build_checkpointing(args)).awaitTermination()


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a topic's partitions, checking records against the slowest partition's watermark."""
    source = parse_kafka_topic(spark, args.input) or FolderTopic(spark, args.input)
    job = PartitionMergeJob(spark, args.output, args.partitions)
    records = source.subscribe("earliest", args.checkpoint)
    job.start(records, _build_checkpointing(args)).awaitTermination()


def _run_drain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flush the buffered events of a stopped ordered-sessions stream and end it permanently."""
    OrderedSessionsJob(spark, args.output, _rule(args)).drain(
        CheckpointConfig(args.checkpoint)
    )


def _run_generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a rate-limited stream of synthetic orders; print it or insert it into a table."""
    generator = OrderGenerator(
        args.count,
        args.start_ms,
        args.per_second,
        tuple(args.prices),
        first_id=args.first_id,
    )
    start_query = OrderTable(spark, args.output).start if args.output else print_orders
    checkpoint_config = CheckpointConfig(args.checkpoint, SECOND_MS)
    generator.await_last_order(start_query(generator.stream(spark), checkpoint_config))


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the enriched events from an archived topic, partitioned by date."""
    backfill(
        _read_parquet(spark, args.input, schemas.TOPIC_RECORDS_SCHEMA),
        args.output,
        _rule(args),
    )
    _print_output_version(spark, args.output)


def _run_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the records of an archived topic that cannot be sessionised."""
    quarantine_records(
        _read_parquet(spark, args.input, schemas.TOPIC_RECORDS_SCHEMA), args.output
    )
    _print_output_version(spark, args.output)


def _run_recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the records that a backfill rejected, and replay them into its enriched table."""
    replay_quarantine(spark, args.tables, _rule(args))
    _print_output_version(spark, args.tables)


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report events missing or duplicated in an archived output topic relative to its input."""
    received = _read_parquet(spark, args.received, schemas.TOPIC_RECORDS_SCHEMA)
    reconcile(
        received,
        _read_parquet(spark, args.published, schemas.KEYED_RECORDS_SCHEMA),
        args.report,
    )
    _print_output_version(spark, args.report)


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sessionise events for an arrival date or date range, resuming from the prior run's state."""
    events = _read_parquet(spark, args.input, schemas.APP_EVENTS_SCHEMA)
    DailySessions(spark, args.output, _rule(args)).run(events, args.date, args.until)
    _print_output_version(spark, args.output)


def _run_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Snapshot the sessions that are still open after processing an events table."""
    events = _read_parquet(spark, args.input, schemas.APP_EVENTS_SCHEMA)
    initial_state = (
        _read_parquet(spark, args.saved, schemas.SAVED_SESSIONS_SCHEMA)
        if args.saved
        else None
    )
    save_open_sessions(events, args.output, initial_state, _rule(args))
    _print_output_version(spark, args.output)


def _run_devices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sessionise anonymous JSON log lines by IP address and print the results."""
    if args.format == "text":
        lines = read_lines(spark, args.input)
    else:
        lines = _read_parquet(spark, args.input, schemas.DEVICE_LINES_SCHEMA)
    sessions = sessionize_lines(lines, args.output, _rule(args))
    if not args.quiet:
        print_lines(sessions.select("printed"))
    _print_output_version(spark, args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def parse_kafka_topic(spark: SparkSession, uri: str) -> KafkaTopic | None:
    """Parse a ``kafka://`` URI into a topic; return None for any other scheme."""
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return None
    return KafkaTopic(
        spark, parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
    )


def _print_output_version(spark: SparkSession, output: str) -> None:
    print(
        f"Written to {VersionedOutput(spark, output).current().path}", file=sys.stderr
    )


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _rule(args: argparse.Namespace) -> SessionRule:
    return SessionRule(
        args.short_minutes, args.long_minutes, args.opening_type, args.closing_type
    )


def _build_checkpointing(args: argparse.Namespace) -> CheckpointConfig:
    return CheckpointConfig(args.checkpoint, None if args.once else args.interval_ms)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gapwise", description="Sessions with timeouts by event type."
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark setting, KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    io_opts = _io_options("a folder")
    rule_opts = _rule_options()
    checkpoint_opts = _checkpoint_options()

    serve = add_command(
        "serve",
        _run_serve,
        _io_options(_TOPIC_HELP),
        rule_opts,
        _checkpoint_options(IMMEDIATE_TRIGGER),
    )
    serve.add_argument(
        "--side-output", required=True, help="folder for rejects and debug lines"
    )
    serve.add_argument("--start", choices=["latest", "earliest"], default="latest")
    serve.add_argument(
        "--clock", choices=["wall", "arrival"], default="wall", help="ages state"
    )
    serve.add_argument(
        "--unit", choices=["ms", "s"], default="ms", help="how ts_str reads ts"
    )
    serve.add_argument("--tick-seconds", type=int, help=_TICK_HELP)
    serve.add_argument(
        "--console", action="store_true", help="also print every enriched event"
    )
    serve.add_argument(
        "--report-delays", action="store_true", help="log the time to publish"
    )

    stream = add_command("stream", _run_stream, io_opts, rule_opts, checkpoint_opts)
    stream.add_argument(
        "--job", choices=[*SESSION_STREAMING_JOBS, *OTHER_STREAMING_JOBS], required=True
    )
    stream.add_argument("--tick-seconds", type=int, help=_TICK_HELP)

    merge = add_command("merge", _run_merge, checkpoint_opts)
    merge.add_argument("input", help=_TOPIC_HELP)
    merge.add_argument("output", help="a folder")
    merge.add_argument(
        "--partitions", type=int, required=True, help="how many the topic has"
    )

    drain = add_command("drain", _run_drain, rule_opts)
    drain.add_argument("output")
    drain.add_argument("--checkpoint", required=True)

    generate = add_command("generate", _run_generate)
    generate.add_argument("--checkpoint", required=True)
    generate.add_argument("--output", help="table to insert into, in place of printing")
    generate.add_argument("--count", type=int, default=OrderGenerator.count)
    generate.add_argument("--per-second", type=int, default=OrderGenerator.per_second)
    generate.add_argument("--start-ms", type=int, default=OrderGenerator.start_ms)
    generate.add_argument("--first-id", type=int, default=OrderGenerator.first_id)
    generate.add_argument(
        "--prices",
        type=float,
        nargs=2,
        default=OrderGenerator.price_range,
        metavar=("LOW", "HIGH"),
    )

    add_command("backfill", _run_backfill, io_opts, rule_opts)
    add_command("quarantine", _run_quarantine, io_opts)
    add_command("recover", _run_recover, rule_opts).add_argument(
        "tables", help="the output of a backfill"
    )

    reconciliation = add_command("reconcile", _run_reconcile)
    for arg_name in ("received", "published", "report"):
        reconciliation.add_argument(arg_name, help="a folder")

    daily = add_command("daily", _run_daily, io_opts, rule_opts)
    daily.add_argument("--date", type=date.fromisoformat, required=True)
    daily.add_argument("--until", type=date.fromisoformat, help="last date of a range")

    snapshot = add_command("snapshot", _run_snapshot, io_opts, rule_opts)
    snapshot.add_argument("--saved", help="table of the sessions to start from")

    devices = add_command("devices", _run_devices, io_opts, rule_opts)
    devices.add_argument("--format", choices=["text", "parquet"], default="text")
    devices.add_argument(
        "--quiet", action="store_true", help="only write the lines to files"
    )

    query_subparsers = add_command("query", _run_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query_fn in QUERIES.items():
        query = query_subparsers.add_parser(
            name, help=inspect.getdoc(query_fn).splitlines()[0]
        )
        query.add_argument("data_dir")
        query.add_argument(
            "--output", help="new folder for the result; else 20 rows are previewed"
        )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _io_options(help_text: str) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("input", help=help_text)
    options.add_argument("output", help=help_text)
    return options


def _rule_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--short-minutes", type=int, default=DEFAULT_RULE.short_minutes
    )
    options.add_argument("--long-minutes", type=int, default=DEFAULT_RULE.long_minutes)
    options.add_argument("--opening-type", default=DEFAULT_RULE.opening_type)
    options.add_argument("--closing-type", default=DEFAULT_RULE.closing_type)
    return options


def _checkpoint_options(
    interval_ms: int = CHECKPOINT_INTERVAL_MS,
) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--checkpoint", required=True, help="folder from which a restart resumes"
    )
    options.add_argument(
        "--interval-ms", type=int, default=interval_ms, help="between batches"
    )
    options.add_argument(
        "--once", action="store_true", help="stop when the input is used up"
    )
    return options
