"""CLI for `python -m boxtally JOB [options]`. Options are generated from each job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from boxtally.registry import all_jobs
from boxtally.session import build_session
from boxtally.workspace import working_folders


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boxtally", description="Run one Spark job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_func in all_jobs().items():
        description = inspect.getdoc(job_func)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, job_func)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show its first rows, or write it to Parquet if `--save` is set."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("boxtally").setLevel(logging.INFO)
    job_func = all_jobs()[args.job]
    spark = build_session()
    with working_folders(spark):
        result_df = job_func(spark, **_build_arguments(job_func, args))
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show()


def name_and_path(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


_PARSERS = {date: date.fromisoformat, tuple[str, str]: name_and_path}


def _iter_parameters(target: Callable) -> Iterator[tuple[inspect.Parameter, Any]]:
    """Yield each non-SparkSession parameter of a job or dataclass with its non-optional type."""
    hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        param_type = hints[name]
        if isinstance(param_type, UnionType):
            (param_type,) = set(get_args(param_type)) - {NoneType}
        if param_type is not SparkSession:
            yield parameter, param_type


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter, hint in _iter_parameters(target):
        if dataclasses.is_dataclass(hint):
            _add_options(parser, hint)
            continue
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if get_origin(hint) is Sequence:
            kwargs["nargs"], (hint,) = "*", get_args(hint)
        kwargs |= (
            {"action": "store_true"}
            if hint is bool
            else {"type": _PARSERS.get(hint, hint)}
        )
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _build_arguments(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    return {
        parameter.name: (
            param_type(**_build_arguments(param_type, args))
            if dataclasses.is_dataclass(param_type)
            else getattr(args, parameter.name)
        )
        for parameter, param_type in _iter_parameters(target)
    }
