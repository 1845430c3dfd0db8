"""Command-line interface: run a batch job, or process new inbox files with a streaming monitor."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from afterdesk import jobs, scratch
from afterdesk.folders import Folder
from afterdesk.rules import Rules, StatusRule
from afterdesk.session import build_session
from afterdesk.sinks.csv_report import write_csv_report
from afterdesk.sinks.datasets import write_dataset
from afterdesk.streaming.callbacks import OpenCallbackMonitor
from afterdesk.streaming.cancellations import CancelledCallMonitor
from afterdesk.streaming.first_calls import FirstCallMonitor
from afterdesk.streaming.messages import MissingSmsMonitor
from afterdesk.streaming.redials import RedialMonitor
from afterdesk.streaming.sla import SlaMonitor
from afterdesk.streaming.statuses import StatusMismatchMonitor
from afterdesk.streaming.uploads import UploadLoader

MONITORS = {
    "uploads": UploadLoader,
    "status_mismatches": StatusMismatchMonitor,
    "missing_sms": MissingSmsMonitor,
    "missing_first_calls": FirstCallMonitor,
    "open_callbacks": OpenCallbackMonitor,
    "sla_alerts": SlaMonitor,
    "cancelled_call_windows": CancelledCallMonitor,
    "redial_sessions": RedialMonitor,
}


class UsageError(Exception):
    """Raised when the arguments are invalid for the selected job or monitor."""


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    repeatable = {"type": _assignment, "action": "append", "default": []}
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--rule", metavar="NAME=VALUE", help="change a rule", **repeatable
    )
    shared.add_argument(
        "--option", metavar="NAME=VALUE", help="set a parameter", **repeatable
    )
    shared.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="afterdesk", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser("run", parents=[shared], help="run a job")
    run.add_argument("job", choices=jobs.__all__, metavar="JOB")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder that holds the input tables")
    source.add_argument(
        "--files", metavar="KIND=PATH", help="uploaded files", **repeatable
    )
    run.add_argument(
        "--output", help="folder for the results; without it they are only printed"
    )
    run.add_argument(
        "--csv", action="store_true", help="also write the result as Windows-1251 CSV"
    )

    watch = commands.add_parser(
        "watch", parents=[shared], help="process new exports in an inbox"
    )
    watch.add_argument("monitor", choices=MONITORS)
    watch.add_argument(
        "--inbox", required=True, help="folder with one subfolder per table"
    )
    watch.add_argument(
        "--output", required=True, help="folder for progress and results"
    )
    return parser


def _parse_kwargs(
    target: Callable, assignments: Sequence[tuple[str, str]]
) -> dict[str, Any]:
    """Parse ``assignments`` into keyword arguments for the optional parameters of ``target``.

    Values are decoded as JSON. They stay strings if the default is a string or decoding fails.
    """
    parameters = inspect.signature(target).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    kwargs = {}
    for name, text in assignments:
        if name not in defaults:
            raise UsageError(f"{target.__name__} has no setting {name!r}")
        try:
            kwargs[name] = text if isinstance(defaults[name], str) else json.loads(text)
        except json.JSONDecodeError:
            kwargs[name] = text
    return kwargs


def _rules(overrides: Mapping[str, Any]) -> Rules:
    values = {
        name: tuple(v) if isinstance(v, list) else v for name, v in overrides.items()
    }
    if "status_rules" in values:
        values["status_rules"] = tuple(
            StatusRule(**rule) for rule in values["status_rules"]
        )
    return Rules(**values)


def _settings(target: Callable, arguments: argparse.Namespace) -> dict[str, Any]:
    settings = _parse_kwargs(target, arguments.option)
    if arguments.rule:
        if "rules" not in inspect.signature(target).parameters:
            raise UsageError(f"{target.__name__} does not depend on the rules")
        settings["rules"] = _rules(_parse_kwargs(Rules, arguments.rule))
    return settings


def _prepare_run(arguments: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    job = getattr(jobs, arguments.job)
    parameters = inspect.signature(job).parameters
    settings = _settings(job, arguments)
    if arguments.files and "source" not in parameters:
        raise UsageError(f"{arguments.job} reads loaded tables; name them with --data")
    if arguments.csv and not arguments.output:
        raise UsageError("--csv needs --output")
    files: dict[str, list[str]] = {}
    for kind, path in arguments.files:
        files.setdefault(kind, []).append(path)
    source = files or arguments.data

    def run_job(spark: SparkSession) -> DataFrame:
        if "output_dir" in parameters:
            result = job(spark, source, arguments.output, **settings)
        else:
            result = job(spark, source, **settings)
            if arguments.output:
                result = write_dataset(
                    result, Folder(spark, arguments.output), arguments.job
                )
        if arguments.csv:
            write_csv_report(
                result, Folder(spark, arguments.output), f"{arguments.job}_csv"
            )
        return result

    return run_job


def _prepare_watch(
    arguments: argparse.Namespace,
) -> Callable[[SparkSession], DataFrame]:
    monitor_class = MONITORS[arguments.monitor]
    settings = _settings(monitor_class, arguments)

    def run_monitor(spark: SparkSession) -> DataFrame:
        inbox = Folder(spark, arguments.inbox)
        output_folder = Folder(spark, arguments.output)
        monitor = monitor_class(inbox, output_folder, **settings)
        monitor.catch_up()
        return monitor.result()

    return run_monitor


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to ``sys.argv[1:]``."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name in jobs.__all__:
            print(f"{name}: {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")
        return
    try:
        command = (_prepare_run if arguments.command == "run" else _prepare_watch)(
            arguments
        )
    except UsageError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("afterdesk").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = command(spark)
        if arguments.show:
            result.show(arguments.show, truncate=40)
    finally:
        scratch.cleanup_scratch(spark)
