"""Command-line interface: `uptake JOB SOURCE [options]`.

Each job function is exposed as a subcommand of the same name, with its parameters as options.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from uptake.errors import ChecksFailed
from uptake.plans import (
    dashboard,
    end_to_end,
    evaluation,
    funnel,
    loading,
    modelling,
    offers,
    preparation,
    publishing,
    quality,
    rescoring,
    staging,
    targeting,
    training,
    upkeep,
)
from uptake.session import build_session
from uptake.streaming import accounts, monitoring, postings

# Exit code for failed checks or gates, which, unlike a crash, should not be retried.
EXIT_CHECKS_FAILED = 3

_JOB_MODULES = (
    end_to_end,
    loading,
    staging,
    modelling,
    quality,
    funnel,
    preparation,
    training,
    rescoring,
    offers,
    evaluation,
    publishing,
    targeting,
    dashboard,
    upkeep,
    postings,
    accounts,
    monitoring,
)


def discover_jobs(
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first two parameters are `spark` and `source`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> int:
    """Run the selected job from `modules`, preview or save its result, and return the exit code."""
    jobs = discover_jobs(modules)
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    job = jobs[args.job]
    job_kwargs = {
        parameter.name: _get_option_value(parameter, args)
        for parameter in _get_job_options(job)
    }
    try:
        result_df = job(spark, args.source, **job_kwargs)
    except ChecksFailed as error:
        print(error, file=sys.stderr)
        return EXIT_CHECKS_FAILED
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=40)
    return 0


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="uptake")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("source", help="the folder that holds the job's input")
        for parameter in _get_job_options(job):
            # Schedulers see only the exit code, so the CLI defaults to strict mode.
            default = True if parameter.name == "strict" else parameter.default
            _add_option(subparser, parameter.name, parameter.annotation, default)
        group = subparser.add_argument_group("session and result")
        group.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        group.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        group.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        group.add_argument(
            "--save", metavar="PATH", help="write the whole result as new Parquet"
        )
    return parser


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    common_kwargs = {"default": default, "help": f"default: {default}"}
    if isinstance(option_type, types.UnionType):
        option_type = typing.get_args(option_type)[0]
    if dataclasses.is_dataclass(option_type):
        for field in dataclasses.fields(option_type):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif option_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif typing.get_origin(option_type) is Sequence:
        parser.add_argument(flag, nargs="*", **common_kwargs)
    else:
        parser.add_argument(flag, type=option_type, **common_kwargs)


def _get_option_value(parameter: inspect.Parameter, args: argparse.Namespace) -> object:
    option_type = parameter.annotation
    if dataclasses.is_dataclass(option_type):
        return option_type(
            *[getattr(args, field.name) for field in dataclasses.fields(option_type)]
        )
    return getattr(args, parameter.name)
