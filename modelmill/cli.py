"""Command-line interface to run stages, refresh tables, set a model's default version and publish views."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict

from modelmill.config import PRESETS, Config, load_config, preset
from modelmill.functions.dates import as_utc
from modelmill.plans import daily, promotion, publishing
from modelmill.plans.project import DONE, StageResult, Project
from modelmill.plans.refresh import REFRESH_JOBS
from modelmill.plans.runner import STAGES, run_stages, stage_range
from modelmill.session import build_session
from modelmill.sources.files import Folder
from modelmill.sources.store import Store


def run(project: Project, options: argparse.Namespace) -> dict[str, StageResult]:
    return run_stages(project, options.stages[0], options.stages[-1])


def follow(project: Project, options: argparse.Namespace) -> dict[str, StageResult]:
    job_kwargs = {"changes": options.changes} if options.table == "view" else {}
    REFRESH_JOBS[options.table](
        project, options.landing, options.once, **job_kwargs
    ).awaitTermination()
    return {"follow": StageResult(DONE, {"table": options.table})}


def promote(project: Project, options: argparse.Namespace) -> dict[str, StageResult]:
    return {"promote": promotion.promote_by_name(project, options.version)}


def publish(project: Project, options: argparse.Namespace) -> dict[str, StageResult]:
    return {"publish": publishing.publish_views(project, options.database)}


def expire(project: Project, _: argparse.Namespace) -> dict[str, StageResult]:
    return {"expiry": publishing.expire_replaced(project)}


def run_daily(project: Project, _: argparse.Namespace) -> dict[str, StageResult]:
    return daily.run(project)


COMMANDS = {
    "run": run,
    "daily": run_daily,
    "follow": follow,
    "promote": promote,
    "publish": publish,
    "expired": expire,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Execute a command (``run`` by default) and print each stage result as a line of JSON."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in (*COMMANDS, "-h", "--help"):
        argv.insert(0, "run")
    options = _build_parser().parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("modelmill").setLevel(logging.INFO)
    store = Store(Folder(build_session(options.master), options.store))
    project = Project(options.config, options.sources, store, options.run_at)
    for stage, result in COMMANDS[options.command](project, options).items():
        print(json.dumps({"stage": stage, **asdict(result)}, default=str))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--sources",
        required=True,
        help="a folder of <table>.parquet, or catalog:<database>",
    )
    common.add_argument(
        "--store", required=True, help="the folder for all results, on shared storage"
    )
    common.add_argument(
        "--config",
        type=_parse_config_arg,
        default=PRESETS[0],
        help=f"a YAML file, {' or '.join(PRESETS)}",
    )
    common.add_argument(
        "--run-at",
        type=as_utc,
        help="the scheduled time of this run, in ISO format; by default now",
    )
    common.add_argument(
        "--master",
        help="the Spark master, such as local[8]; leave it out under spark-submit",
    )

    parser = argparse.ArgumentParser(
        prog="modelmill", description="From source tables to monitored predictions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparser = subparsers.add_parser(
        "run", parents=[common], help="run stages in order; this is the default command"
    )
    subparser.add_argument(
        "stages",
        nargs="?",
        type=_parse_stages_arg,
        default=":",
        help=f"STAGE, or FIRST:LAST with either end optional; by default all of {', '.join(STAGES)}",
    )

    subparsers.add_parser(
        "daily",
        parents=[common],
        help="bring features, predictions and metrics up to the run's time",
    )
    subparsers.add_parser(
        "expired",
        parents=[common],
        help="list the replaced data that is beyond its retention",
    )

    subparser = subparsers.add_parser(
        "follow", parents=[common], help="keep a table current as new rows land"
    )
    subparser.add_argument(
        "table",
        choices=REFRESH_JOBS,
        help="view and scores follow activity; the others, predictions",
    )
    subparser.add_argument(
        "--landing", required=True, help="the folder in which new Parquet files appear"
    )
    subparser.add_argument(
        "--changes",
        help="for the view, the folder in which a feed of profile changes lands",
    )
    subparser.add_argument(
        "--once",
        action="store_true",
        help="take what has landed and stop, as under a scheduler",
    )

    subparser = subparsers.add_parser(
        "promote", parents=[common], help="make a version the default, as in a rollback"
    )
    subparser.add_argument(
        "version", help="the name of a stored version of the configured model"
    )

    subparser = subparsers.add_parser(
        "publish",
        parents=[common],
        help="give the results catalog views that stay current",
    )
    subparser.add_argument(
        "database", help="an existing database of the session's catalog"
    )
    return parser


def _parse_stages_arg(text: str) -> list[str]:
    first, separator, last = text.partition(":")
    try:
        return stage_range(first, last if separator else first)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_config_arg(text: str) -> Config:
    try:
        return preset(text) if text in PRESETS else load_config(text)
    except (ValueError, OSError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
