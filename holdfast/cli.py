"""Command-line interface: ``python -m holdfast <module>.<job> <source> [options]``.

Every job in ``holdfast.plans`` is a subcommand, and its keyword arguments are the options.
"""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from holdfast import plans
from holdfast.errors import BadDataError, MissingInputError, NotConvergedError
from holdfast.operators.campaigns import Campaign
from holdfast.session import configure_shuffle_partitions

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions that take ``spark`` first and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        is_public = function.__module__ == module.__name__ and not name.startswith("_")
        takes_session = list(signature.parameters)[:1] == ["spark"]
        if is_public and takes_session and signature.return_annotation is DataFrame:
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in all ``holdfast.plans`` modules, keyed by command name."""
    return {
        f"{module.name}.{name}": job
        for module in pkgutil.iter_modules(plans.__path__)
        for name, job in get_module_jobs(
            importlib.import_module(f"{plans.__name__}.{module.name}")
        ).items()
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    option = "--" + name.replace("_", "-")
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    if default is inspect.Parameter.empty:
        parser.add_argument(option, required=True)
    elif isinstance(default, Campaign):
        for setting, value in dataclasses.asdict(default).items():
            _add_option(parser, setting, value)
    elif isinstance(default, bool):
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif isinstance(default, tuple):
        parser.add_argument(option, type=float, nargs="+", **common_kwargs)
    else:
        arg_type = type(default) if isinstance(default, int | float) else str
        parser.add_argument(option, type=arg_type, **common_kwargs)


def build_parser(jobs: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, source, *options = inspect.signature(job).parameters.values()
        subparser.add_argument("input_path", metavar=source.name)
        for option in options:
            _add_option(subparser, option.name, option.default)
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the selected job. Write the result to ``--output`` if set, or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, input_path, output = map(options.pop, ("job", "input_path", "output"))
    if "campaign" in inspect.signature(job).parameters:
        settings = {
            field.name: options.pop(field.name)
            for field in dataclasses.fields(Campaign)
        }
        options["campaign"] = Campaign(**settings)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"holdfast {job.__name__}").getOrCreate()
    configure_shuffle_partitions(spark, input_path)
    try:
        result = job(spark, input_path, **options)
    except (BadDataError, MissingInputError, NotConvergedError) as error:
        raise SystemExit(f"{job.__name__} failed: {error}") from error
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
