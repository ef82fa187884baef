"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import fields, is_dataclass, replace
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from trailsift.plans import (
    chain,
    course,
    coursework,
    covisitation,
    customers,
    estimates,
    impact,
    ingest,
    learning,
    publishing,
    similarity,
    streams,
    updates,
)
from trailsift.session import build_session

_JOB_MODULES = (
    ingest,
    customers,
    covisitation,
    similarity,
    course,
    chain,
    coursework,
    impact,
    publishing,
    estimates,
    learning,
    updates,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame | str]]:
    """Map command names to the job modules' public functions that take a ``spark`` parameter."""
    return {
        name.replace("_", "-"): function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="trailsift", description="Run one Spark job.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _flatten_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and save or display its result."""
    options = vars(build_parser().parse_args(argv))
    command, save_path, show_rows = (
        options.pop(name) for name in ("command", "save", "show")
    )
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trailsift").setLevel(logging.INFO)

    job = jobs()[command]
    result = job(
        build_session(f"trailsift {command}", spark_conf),
        **_group_options(job, options),
    )
    if not isinstance(result, DataFrame):
        print(result)
    elif save_path:
        result.write.parquet(save_path)
    elif show_rows:
        result.show(show_rows, truncate=60)


def _flatten_parameters(job: Callable) -> Iterator[inspect.Parameter]:
    """Yield a job's parameters after ``spark``, expanding config dataclasses into their fields."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if is_dataclass(parameter.default):
            for field in fields(parameter.default):
                default = getattr(parameter.default, field.name)
                yield parameter.replace(
                    name=field.name, annotation=field.type, default=default
                )
        else:
            yield parameter


def _group_options(job: Callable, options: dict[str, object]) -> dict[str, object]:
    """Group the supplied options into config dataclasses, reversing :func:`_flatten_parameters`."""
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(parameter.default):
            supplied_fields = [
                field.name
                for field in fields(parameter.default)
                if field.name in options
            ]
            options[name] = replace(
                parameter.default, **{key: options.pop(key) for key in supplied_fields}
            )
    return options


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = parameter.annotation
    required = parameter.default is parameter.empty
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    is_sequence = get_origin(arg_type) is Sequence
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=get_args(arg_type)[0] if is_sequence else arg_type,
        nargs="*" if is_sequence else None,
        required=required,
        default=argparse.SUPPRESS,
        help=(
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        ),
    )
