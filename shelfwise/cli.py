"""Command-line interface: ``python -m shelfwise JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable
from pathlib import Path

from shelfwise.catalog import jobs
from shelfwise.session import start_session
from shelfwise.settings import Settings
from shelfwise.sources.outputs import VersionedTable

OPTION_HELP = {
    "settings": 'JSON file that overrides defaults, such as {"periods": {"train_end": "2020-08-01"}}',
    "model_dir": "folder of the trained model",
    "output": "folder for the job's tables, reports and checkpoint; give the same one to resume or rerun",
}


def _load_settings(path: str) -> Settings:
    return Settings.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a command-line option for each keyword-only job parameter that has a default."""
    for name, default in (job.__kwdefaults__ or {}).items():
        if isinstance(default, bool):
            arg_spec = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            arg_spec = {"type": type(default[0]), "nargs": "+"}
        else:
            arg_spec = {
                "type": (
                    _load_settings
                    if name == "settings"
                    else str if default is None else type(default)
                )
            }
        help_text = OPTION_HELP.get(name, f"default: {default}")
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, help=help_text, **arg_spec
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "shelfwise", description="Run a recommendation job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--master", help="Spark master; by default that of spark-submit, else local"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="Spark setting",
        )
        command.add_argument(
            "--result",
            help="write the returned rows to this table folder instead of printing some",
        )
        _add_job_options(command, job)
        command.set_defaults(job=job)
    return parser


def main(argv: list[str] | None = None) -> None:
    """Run the selected job and show or write the resulting DataFrame."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    spark = start_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    options = {name: getattr(args, name) for name in args.job.__kwdefaults__ or {}}
    result_df = args.job(spark, args.data_dir, **options)
    if args.result:
        VersionedTable(spark, args.result).publish(result_df)
    else:
        result_df.show(truncate=40)
