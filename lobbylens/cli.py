"""Command-line interface. Run with ``python -m lobbylens <command>`` or ``spark-submit``."""

import argparse
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lobbylens.plans.directory import ServerDirectory
from lobbylens.plans.history import PollHistory, ReportHistory
from lobbylens.plans.intake import PollArchive
from lobbylens.plans.log_table import LogTable, recover_polls
from lobbylens.plans.monitor import run_monitor
from lobbylens.plans.report import monitor_and_report, refresh_reports
from lobbylens.queries import catalog
from lobbylens.rules import DEFAULT_RULE, DEFAULT_WORDING, AlertRule, Wording
from lobbylens.session import build_session
from lobbylens.sources import tables
from lobbylens.sources.landing import stream_responses
from lobbylens.sources.text_log import scan_log, stream_log
from lobbylens.streaming import follow
from lobbylens.streaming.alarms import SilentFeedDetector
from lobbylens.streaming.logs import DeliveryOutcomes, LiveReports
from lobbylens.streaming.monitor import FeedStatus, LiveMonitor, PollSummaries
from lobbylens.streaming.sessions import ServerSessions
from lobbylens.streaming.sliding import SlidingPeaks

_PLAIN_STREAMS = {
    "archive": PollArchive,
    "directory": ServerDirectory,
    "history": PollHistory,
    "summaries": PollSummaries,
    "sessions": ServerSessions,
    "silence": SilentFeedDetector,
}
_LOG_SOURCES = {
    "reports": stream_log,
    "deliveries": lambda spark, path: LogTable(spark, path).stream(),
}
_STREAMS = ["monitor", "status", "sliding-peaks", *_PLAIN_STREAMS, *_LOG_SOURCES]


def _table(spark: SparkSession, path: str | None, schema: str) -> DataFrame | None:
    return None if path is None else spark.read.schema(schema).parquet(path)


def _wording(args: argparse.Namespace) -> Wording:
    return Wording(
        **{name: getattr(args, f"{name}_text") for name in asdict(DEFAULT_WORDING)}
    )


def _monitor_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    return {
        "threshold": args.threshold,
        "daily_limit": args.daily_limit,
        "feeds": args.feeds,
        "quota_files": _table(spark, args.quota_files, tables.QUOTA_FILES_SCHEMA),
        "log_dir": args.log or f"{args.output}/log",
        "wording": _wording(args),
    }


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    job = monitor_and_report if args.report else run_monitor
    job(
        spark,
        input_dir=args.input,
        output_dir=args.output,
        **_monitor_options(spark, args),
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh_reports(spark, args.input, args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    options = _monitor_options(spark, args)
    feeds = options["feeds"]
    rule = AlertRule(args.threshold, args.daily_limit)
    if args.job == "monitor":
        job = LiveMonitor(
            spark, args.output, feeds, options["log_dir"], rule, options["wording"]
        )
        if options["quota_files"] is not None:
            job.start_from(options["quota_files"])
    elif args.job == "reports":
        job = LiveReports(spark, args.output)
    elif args.job == "status":
        known_feeds = (
            tables.empty_table(spark, tables.FEEDS_SCHEMA) if feeds is None else feeds
        )
        job = FeedStatus(spark, args.output, known_feeds, rule)
    elif args.job == "sliding-peaks":
        job = SlidingPeaks(spark, args.output, rule)
    elif args.job == "deliveries":
        job = DeliveryOutcomes(spark, args.output, options["wording"])
    else:
        job = _PLAIN_STREAMS[args.job](spark, args.output)
    read_stream = _LOG_SOURCES.get(args.job, stream_responses)
    progress_dir = f"{args.output}/progress/{args.job}"
    follow(
        read_stream(spark, args.input), job, progress_dir, args.every
    ).awaitTermination()


def _run_load_log(spark: SparkSession, args: argparse.Namespace) -> None:
    LogTable(spark, args.output).load(args.input)


def _run_recover(spark: SparkSession, args: argparse.Namespace) -> None:
    rule = AlertRule(daily_limit=args.daily_limit)
    polls = recover_polls(spark, args.input, args.output, rule, _wording(args))
    polls.write.parquet(f"{args.output}/recovered_polls")


def _run_history(spark: SparkSession, args: argparse.Namespace) -> None:
    history = ReportHistory(spark, args.output)
    if args.log is not None:
        history.refresh(scan_log(spark, args.log))
    if args.as_of is not None:
        history.as_of(args.as_of).show(truncate=60)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    PollHistory(spark, args.output).compact(args.cutoff)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = catalog()[args.name](spark, args.data)
    if args.output is None:
        result.show(truncate=60)
    else:
        result.write.parquet(args.output)


def _parse_count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number of 0 or more")
    return int(text)


def _add_wording_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("a poller's own wording")
    for name, text in asdict(DEFAULT_WORDING).items():
        option = f"--{name.replace('_', '-')}-text"
        group.add_argument(
            option, default=text, metavar="TEXT", help=f"default: {text}"
        )


def _add_monitor_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="folder in which the input lands")
    parser.add_argument(
        "output", help="folder for the job's tables; reuse it to resume"
    )
    parser.add_argument(
        "--threshold", type=_parse_count, default=DEFAULT_RULE.threshold
    )
    parser.add_argument(
        "--daily-limit", type=_parse_count, default=DEFAULT_RULE.daily_limit
    )
    parser.add_argument("--feeds", help="Parquet table of feeds and their recipients")
    parser.add_argument(
        "--quota-files", help="Parquet table of counter files to start from"
    )
    parser.add_argument("--log", help="text log to append to (default: OUTPUT/log)")
    _add_wording_arguments(parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lobbylens")
    commands = parser.add_subparsers(required=True, metavar="command")

    monitor = commands.add_parser(
        "monitor", help="decide landed polls; write log, outbox, ledger"
    )
    _add_monitor_arguments(monitor)
    monitor.add_argument(
        "--report", action="store_true", help="then rebuild the reports"
    )
    monitor.set_defaults(run=_run_monitor)

    report = commands.add_parser(
        "report", help="rebuild the three reports from a text log"
    )
    report.add_argument(
        "input", help="a folder of feed=<name> folders, or one poller's log"
    )
    report.add_argument("output", help="folder for the report tables")
    report.set_defaults(run=_run_report)

    stream = commands.add_parser(
        "stream",
        help="follow landed responses; for reports a text log, for deliveries a log table",
    )
    stream.add_argument("job", choices=_STREAMS)
    _add_monitor_arguments(stream)
    stream.add_argument(
        "--every", help='keep running, e.g. "5 minutes" (default: catch up, stop)'
    )
    stream.set_defaults(run=_run_stream)

    load = commands.add_parser(
        "load-log", help="add a text log's new lines to a numbered table"
    )
    load.add_argument(
        "input", help="a folder of feed=<name> folders, or one poller's log"
    )
    load.add_argument("output", help="Parquet table that can stand in for activity_log")
    load.set_defaults(run=_run_load_log)

    recover = commands.add_parser("recover", help="rebuild the polls from a text log")
    recover.add_argument(
        "input", help="a folder of feed=<name> folders, or one poller's log"
    )
    recover.add_argument(
        "output", help="new folder for recovered_polls and stray_lines"
    )
    recover.add_argument(
        "--daily-limit", type=_parse_count, default=DEFAULT_RULE.daily_limit
    )
    _add_wording_arguments(recover)
    recover.set_defaults(run=_run_recover)

    history = commands.add_parser(
        "report-history", help="keep or show past days' reports"
    )
    history.add_argument("output", help="folder for the report_history table")
    history.add_argument("--log", help="text log to refresh the table from")
    history.add_argument(
        "--as-of", type=date.fromisoformat, help="print this date's first rows"
    )
    history.set_defaults(run=_run_history)

    compact = commands.add_parser(
        "compact", help="fold the old polls of a history into hours"
    )
    compact.add_argument("output", help="output folder of `stream history`")
    compact.add_argument(
        "cutoff", type=date.fromisoformat, help="first date to keep whole"
    )
    compact.set_defaults(run=_run_compact)

    query_descriptions = "\n".join(
        f"{name}: {query.__doc__}" for name, query in catalog().items()
    )
    query = commands.add_parser(
        "query",
        help="run a named query over archived tables",
        epilog=query_descriptions,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=catalog(), metavar="name")
    query.add_argument("data", help="folder with the four Parquet tables")
    query.add_argument(
        "--output", help="new Parquet folder (default: print the first rows)"
    )
    query.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(build_session(), args)
