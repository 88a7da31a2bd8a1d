"""Command-line interface for streaming jobs on the telemetry topic and built-in jobs on stored tables."""

import argparse
import inspect
import os
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from rackwatch.operators.windows import SLIDING, STANDARD_REPORTS, Windows
from rackwatch.plans.catalog import JOBS
from rackwatch.rules import DEFAULT_RULES, INACTIVITY_TIMEOUT, Rules, load_rules
from rackwatch.schema import KAFKA_PREFIX, TELEMETRY_TOPIC
from rackwatch.service import TopicService
from rackwatch.session import build_session
from rackwatch.sinks.tables import FILE_FORMATS
from rackwatch.sinks.topics import event_sink
from rackwatch.sources.topics import (
    DEFAULT_BROKER,
    EARLIEST,
    LATEST,
    read_saved_offsets,
)
from rackwatch.storage import Folder
from rackwatch.streaming.alert_ledger import AlertSettings, sweep_incidents
from rackwatch.streaming.alerts import LIVE_ALERTS
from rackwatch.streaming.jobs import OUTPUT_MODES, StreamJob
from rackwatch.streaming.windows import WINDOW_MODES, WindowOutput

_TOPIC_COMMANDS = {
    "tail": "show newly published readings, decoded",
    "ingest": "decode the topic into a table of readings",
    "report": "stream one window report to a Spark sink",
    "analytics": "validate the topic and keep the three window tables",
    "alerts": "validate the topic, detect incidents and fill the outbox",
    "monitor": "run analytics and alerts as one job",
}
_REPORTS = {report.name: report for report in STANDARD_REPORTS}


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv, os.environ)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        run_batch_job(build_session(), args)
    elif args.command == "sweep":
        run_sweep(build_session(), args)
    elif args.once:
        build_stream_job(build_session(), args).catch_up()
    else:
        build_stream_job(build_session(), args).run(args.every)


def parse_arguments(
    argv: Sequence[str] | None, env: Mapping[str, str]
) -> argparse.Namespace:
    """Parse CLI arguments. Explicit arguments override environment variables, which override defaults."""
    parser = argparse.ArgumentParser(prog="rackwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    commands = {
        name: subparsers.add_parser(name, help=help_text)
        for name, help_text in _TOPIC_COMMANDS.items()
    }
    for name, command in commands.items():
        _add_topic_arguments(
            command, env, default_start=LATEST if name == "tail" else EARLIEST
        )
    for name in ("ingest", "analytics", "alerts", "monitor"):
        commands[name].add_argument(
            "--output", required=True, help="the folder for tables and checkpoint"
        )
    for name in ("tail", "report"):
        _add_sink_arguments(commands[name])
    for name in ("report", "analytics", "monitor"):
        _add_window_arguments(commands[name])
    for name in ("alerts", "monitor"):
        _add_alert_arguments(commands[name])
    for name in ("analytics", "monitor"):
        _add_table_arguments(commands[name])
    for name in ("analytics", "alerts", "monitor"):
        commands[name].add_argument(
            "--clock-lead",
            type=_parse_seconds,
            default=LIVE_ALERTS.clock_lead,
            help="seconds that a clock may run ahead",
        )
    commands["report"].set_defaults(clock_lead=None)
    commands["report"].add_argument("report", choices=_REPORTS)
    commands["report"].add_argument("--mode", choices=OUTPUT_MODES, default="update")

    sweep_parser = subparsers.add_parser(
        "sweep", help="close silent servers' incidents in the state of a stopped job"
    )
    sweep_parser.add_argument("--output", required=True, help="the folder of the job")
    sweep_parser.add_argument(
        "--clock", default=datetime.now(UTC), help="the time in ISO 8601 (default: now)"
    )
    _add_closing_arguments(sweep_parser, default_timeout=INACTIVITY_TIMEOUT)
    subparsers.add_parser("jobs", help="list the ready-made jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of stored tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("--data", required=True, help="the folder of stored tables")
    run_parser.add_argument(
        "--output",
        help="where the job keeps its tables, or where its result is written",
    )
    return parser.parse_args(argv)


def build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    starting_offsets = (
        args.start
        if args.start in (EARLIEST, LATEST)
        else read_saved_offsets(Folder(spark, args.start))
    )
    service = TopicService(
        spark,
        args.source,
        args.topic,
        starting_offsets,
        args.output,
        dict(args.kafka_option),
        args.partitions,
    )
    match args.command:
        case "tail":
            return service.tail(args.sink, **dict(args.sink_option))
        case "ingest":
            return service.ingest()
        case "report":
            report = _REPORTS[args.report]
            return service.report(
                report, _windows(args), args.sink, args.mode, **dict(args.sink_option)
            )
        case "analytics":
            return service.monitor(
                STANDARD_REPORTS,
                windows=_windows(args),
                output=_build_window_output(args),
            )
        case "alerts":
            return service.monitor(alerts=_build_alert_settings(spark, args))
        case _:
            alert_settings = _build_alert_settings(spark, args)
            return service.monitor(
                STANDARD_REPORTS,
                alert_settings,
                _windows(args),
                _build_window_output(args),
            )


def run_batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job and write its result, or show the first rows if no output path is given."""
    job = JOBS[args.job]
    if args.output is None:
        job(spark, args.data).show(truncate=False)
    elif "output" in inspect.signature(job).parameters:
        job(spark, args.data, output=args.output)
    else:
        job(spark, args.data).write.parquet(args.output)


def run_sweep(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = AlertSettings(
        _resolve_rules(spark, args), args.timeout, forward=args.forward
    )
    sweep_incidents(Folder(spark, args.output), args.clock, settings)


def _windows(args: argparse.Namespace) -> Windows:
    return Windows(args.window, args.slide, args.lateness, args.clock_lead)


def _build_window_output(args: argparse.Namespace) -> WindowOutput:
    return WindowOutput(args.mode, args.format, args.buckets)


def _resolve_rules(spark: SparkSession, args: argparse.Namespace) -> Rules:
    return load_rules(spark.read.parquet(args.rules)) if args.rules else DEFAULT_RULES


def _build_alert_settings(
    spark: SparkSession, args: argparse.Namespace
) -> AlertSettings:
    return AlertSettings(
        rules=_resolve_rules(spark, args),
        timeout=args.timeout,
        hold_back=args.hold_back,
        clock_lead=args.clock_lead,
        keep_notifications=True,
        keep_records=args.records,
        forward=args.forward,
    )


def _add_topic_arguments(
    parser: argparse.ArgumentParser, env: Mapping[str, str], default_start: str
) -> None:
    parser.add_argument(
        "--source",
        default=KAFKA_PREFIX + env.get("KAFKA_BOOTSTRAP_SERVERS", DEFAULT_BROKER),
        help="kafka://host:port or a folder of stored tables (default: the broker in KAFKA_BOOTSTRAP_SERVERS)",
    )
    parser.add_argument(
        "--topic",
        default=env.get("KAFKA_TOPIC", TELEMETRY_TOPIC),
        help="its name (default: KAFKA_TOPIC)",
    )
    parser.add_argument(
        "--start",
        default=env.get("STARTING_OFFSETS", default_start),
        help="earliest, latest or the path of a table of saved positions (default: STARTING_OFFSETS)",
    )
    _add_key_value_argument(
        parser,
        "--kafka-option",
        "for the Kafka connector, such as maxOffsetsPerTrigger=50000000",
    )
    parser.add_argument(
        "--partitions",
        type=int,
        help="how many the topic has; lets Kafka seek to saved positions",
    )
    parser.add_argument(
        "--every",
        type=_parse_seconds,
        default=timedelta(0),
        help="least seconds between two batches",
    )
    parser.add_argument(
        "--once",
        action="store_true",
        help="stop when the topic has been read to its end",
    )


def _add_sink_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="the folder for the checkpoint; without one the job cannot be resumed",
    )
    parser.add_argument(
        "--sink", default="console", help="any streaming format that Spark knows"
    )
    _add_key_value_argument(
        parser, "--sink-option", "for the sink, such as path=/data/heat"
    )


def _add_window_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--window",
        type=_parse_seconds,
        default=SLIDING.length,
        help="seconds that a window lasts",
    )
    parser.add_argument(
        "--slide",
        type=_parse_seconds,
        default=SLIDING.slide,
        help="seconds between two windows",
    )
    parser.add_argument(
        "--lateness",
        type=_parse_seconds,
        default=SLIDING.lateness,
        help="seconds that a window stays open",
    )


def _add_table_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--mode",
        choices=WINDOW_MODES,
        default="complete",
        help="what the window tables hold",
    )
    parser.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="of the window tables"
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="into how many parts a slot of a window table is divided",
    )


def _add_alert_arguments(parser: argparse.ArgumentParser) -> None:
    _add_closing_arguments(parser, default_timeout=None)
    parser.add_argument(
        "--hold-back",
        type=_parse_seconds,
        default=LIVE_ALERTS.hold_back,
        help="seconds to wait for stragglers",
    )
    parser.add_argument(
        "--records",
        action="store_true",
        help="also keep one current record per incident",
    )


def _add_closing_arguments(
    parser: argparse.ArgumentParser, default_timeout: timedelta | None
) -> None:
    parser.add_argument(
        "--rules", help="a Parquet table of alert rules, instead of the standard five"
    )
    parser.add_argument(
        "--timeout",
        type=_parse_seconds,
        default=default_timeout,
        help="seconds of silence that close a server's incidents",
    )
    parser.add_argument(
        "--forward",
        type=event_sink,
        help="also hand events to console[:rows] or kafka://host:port",
    )


def _add_key_value_argument(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
