"""Command-line interface: `python -m coursemart JOB --source ... [--target ...]`."""

import argparse
import inspect
import logging
import tomllib
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from coursemart.jobs import JOBS, Job
from coursemart.session import build_session
from coursemart.sources.database import Database
from coursemart.sources.store import Store

_LOCATION_HELP = "a folder, or a .toml file with a database's settings"


def _place(text: str) -> str | Database:
    if not text.endswith(".toml"):
        return text
    return Database(**tomllib.loads(Path(text).read_text(encoding="utf-8")))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose a job's keyword-only parameter as a CLI option with the same name and type."""
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    kwargs: dict[str, typing.Any] = {
        "type": date.fromisoformat if arg_type is date else arg_type
    }
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        default = date.today() if parameter.name == "as_of" else parameter.default
        kwargs |= {"default": default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, generated from its signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="coursemart", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = inspect.signature(job).parameters
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--source", type=_place, required=True, help=_LOCATION_HELP
        )
        subparser.add_argument(
            "--target",
            type=_place,
            required="target" in parameters,
            help=_LOCATION_HELP,
        )
        subparser.add_argument(
            "--save-as", help="also store the result in the target, by this name"
        )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a job. If a target is given, reports are saved there, under the job name by default."""
    options = vars(arguments).copy()
    name, source, target, save_as = map(
        options.pop, ("job", "source", "target", "save_as")
    )
    job = options.pop("function")
    if "target" in inspect.signature(job).parameters:
        result = job(spark, source, target, **options)
    else:
        result = job(spark, source, **options)
        save_as = save_as or name
    return (
        Store(spark, target).publish(save_as, result) if target and save_as else result
    )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the arguments, run the selected job and show the first rows of its result."""
    arguments = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("coursemart").setLevel(logging.INFO)
    run(build_session(), arguments).show(truncate=40)
