"""Command-line interface that exposes each job as a subcommand and its keyword arguments as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

import foldsmith.jobs
from foldsmith.session import build_session
from foldsmith.sources.filesystem import Location

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` that take ``spark`` and ``data_dir`` first, keyed by name."""
    jobs = {}
    for name, func in vars(module).items():
        is_public_func = (
            inspect.isfunction(func)
            and func.__module__ == module.__name__
            and not name.startswith("_")
        )
        if is_public_func and list(inspect.signature(func).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = func
    return jobs


def discover_jobs() -> dict[str, Job]:
    """Import every module in ``foldsmith.jobs`` and return their jobs, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(foldsmith.jobs.__path__, "foldsmith.jobs."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _get_parameters(func: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(func, eval_str=True).parameters.values())


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if annotation is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    else:
        nargs = "+" if get_origin(annotation) is Sequence else None
        parser.add_argument(
            flag, type=(get_args(annotation) or [annotation])[0], nargs=nargs, **kwargs
        )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("foldsmith", description=foldsmith.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="the folder with the job's input")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the returned rows to this new Parquet table",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="print this many of them (default: 20)",
        )
        for parameter in _get_parameters(job)[2:]:
            if parameter.kind is parameter.VAR_KEYWORD:
                options_cls = get_args(parameter.annotation)[1]
                group = subparser.add_argument_group(
                    "shared options", inspect.getdoc(options_cls).replace("``", "")
                )
                for field in _get_parameters(options_cls):
                    _add_option(group, field)
            else:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    """Run one job. Return exit code 0 on success, or 2 if its options, inputs or output directory are invalid."""
    jobs = jobs or discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save")
    show_limit = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldsmith").setLevel(logging.INFO)
    spark = build_session()
    try:
        if save_path and Location(spark, save_path).exists():
            raise FileExistsError(f"{save_path} exists already")
        result_df = job(spark, **options)
    except (ValueError, FileExistsError, FileNotFoundError) as exc:
        print(f"foldsmith: {exc}", file=sys.stderr)
        return 2
    if save_path:
        result_df = Location(spark, save_path).write_table(result_df)
    if show_limit:
        result_df.show(show_limit, truncate=False)
    return 0
