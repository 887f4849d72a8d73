"""Argument parser for the CLI subcommands and their options."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter

from fleetposture.cli import commands
from fleetposture.cli.catalogue import STREAM_JOBS, discover_reports
from fleetposture.plans.job import OUTPUT_COMPRESSION
from fleetposture.plans.sync import PILOT_USERS
from fleetposture.sinks.export import DEFAULT_EXPORT_ROWS
from fleetposture.streaming.feeds import DEVICE_BUCKETS


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fleetposture", description="Device-compliance records and fleet reports."
    )
    parser.add_argument(
        "--config",
        metavar="FILE",
        help="TOML file with table locations, policy and service",
    )
    parser.add_argument(
        "--folder", help="folder that holds each table as <name>.parquet"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    parser.add_argument(
        "--debug", action="store_true", help="log the settings in effect"
    )

    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, *option_groups in (
        (commands.sync, _scope_options, _sync_options),
        (commands.progress, _progress_options),
        (commands.snapshot, _target_options),
        (commands.evidence, _target_options, _scope_options),
        (commands.check,),
        (commands.export, _export_options),
        (commands.sql, _sql_options, _result_options),
        (commands.replay, _replay_options),
        (commands.report, _report_options, _result_options),
        (commands.stream, _stream_options, _result_options),
    ):
        command = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
    return parser


def _scope_options(scope: ArgumentParser) -> None:
    scope.add_argument(
        "--snapshot",
        metavar="FOLDER",
        help="read this snapshot in place of the source tables",
    )
    scope.add_argument(
        "--users",
        choices=("directory", "roster"),
        default="directory",
        help="where users come from",
    )
    scope.add_argument(
        "--roster-files", metavar="PATH", help="take the users from these CSV files"
    )
    scope.add_argument(
        "--limit",
        type=_count,
        default=PILOT_USERS,
        help="users, 0 for all (default %(default)s)",
    )
    scope.add_argument(
        "--full", action="store_true", help="all users, whatever the limit"
    )
    scope.add_argument(
        "--reply-log",
        action="store_true",
        help="take statuses from personnel_replies without asking",
    )


def _sync_options(sync: ArgumentParser) -> None:
    sync.add_argument(
        "--test-mode", action="store_true", help="force the monitored controls to pass"
    )
    sync.add_argument(
        "--sandbox", action="store_true", help="use the sandbox email domain"
    )
    sync.add_argument(
        "--dry-run", action="store_true", help="do everything but deliver"
    )
    sync.add_argument(
        "--output", metavar="FOLDER", default="output", help="default: %(default)s"
    )
    sync.add_argument("--output-raw", metavar="PATH")
    sync.add_argument("--output-payload", metavar="PATH")
    sync.add_argument("--output-rejected", metavar="PATH")
    _add_compression_option(sync)
    sync.add_argument(
        "--resume",
        metavar="STAMP",
        help="finish the run whose outputs carry this time stamp",
    )
    sync.add_argument(
        "--ledger",
        metavar="PATH",
        help="keep outcomes here from run to run, and send only what changed",
    )
    sync.add_argument(
        "--register",
        metavar="PATH",
        help="also upsert the valid records into this register",
    )


def _progress_options(progress: ArgumentParser) -> None:
    progress.add_argument("log", help="the log folder of a sync")


def _target_options(command: ArgumentParser) -> None:
    command.add_argument("target", help="a new folder")


def _export_options(export: ArgumentParser) -> None:
    export.add_argument("table", help="a source table, or any catalog table")
    export.add_argument(
        "--limit",
        type=_count,
        default=DEFAULT_EXPORT_ROWS,
        help="0 for all (default %(default)s)",
    )
    export.add_argument(
        "--output", metavar="PATH", help="default: output/<table>_<time>.json"
    )


def _sql_options(sql: ArgumentParser) -> None:
    sql.add_argument("statement")
    sql.add_argument("--catalog", help="for names without a catalog")
    sql.add_argument("--schema", help="for names without a schema")


def _add_compression_option(command: ArgumentParser) -> None:
    codecs = ("gzip", "bzip2", "snappy", "lz4", "none")
    command.add_argument(
        "--compression",
        choices=codecs,
        default=OUTPUT_COMPRESSION,
        help="default: %(default)s",
    )


def _replay_options(replay: ArgumentParser) -> None:
    replay.add_argument("archive", help="the raw output of a sync")
    replay.add_argument("--output", metavar="PATH", required=True)
    _add_compression_option(replay)


def _report_options(report: ArgumentParser) -> None:
    descriptions = {
        name: inspect.getdoc(function).splitlines()[0]
        for name, function in discover_reports().items()
    }
    report.epilog = "reports:\n" + "\n".join(
        f"  {name}\n      {description}" for name, description in descriptions.items()
    )
    report.formatter_class = RawDescriptionHelpFormatter
    report.add_argument("name", choices=descriptions, metavar="NAME")
    report.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )


def _stream_options(stream: ArgumentParser) -> None:
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--feed",
        type=_assignment,
        action="append",
        required=True,
        metavar="TABLE=FOLDER",
    )
    stream.add_argument(
        "--state",
        metavar="FOLDER",
        required=True,
        help="for the job's checkpoint and tables",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; by default it stops once caught up",
    )
    stream.add_argument("--files-per-batch", type=_count, metavar="N")
    stream.add_argument(
        "--buckets",
        type=_count,
        default=DEVICE_BUCKETS,
        help="for history; the first run decides",
    )


def _result_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        metavar="PATH",
        help="write all rows here instead of showing the first few",
    )
    command.add_argument("--format", choices=("json", "parquet"), default="parquet")


def _count(text: str) -> int:
    if not text.isdecimal():
        raise ArgumentTypeError(f"{text!r} is not a count")
    return int(text)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} has no '='")
    return name, value
