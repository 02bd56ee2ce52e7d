"""Command-line interface for listing and running the built-in jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from statlens import plans
from statlens.session import build_session
from statlens.sources.outputs import Outputs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs by name. Jobs are the public functions of the modules in :mod:`statlens.plans`."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if not module_info.name.startswith("_"):
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            functions = inspect.getmembers(module, inspect.isfunction)
            jobs |= {
                name: job
                for name, job in functions
                if job.__module__ == module.__name__ and not name.startswith("_")
            }
    return jobs


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="statlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="folder for the result and the job's reports; without it, rows are printed",
    )
    run_parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run_parser.add_argument(
        "--master", help="Spark master, if not started by spark-submit"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for ``python -m statlens``."""
    parser, jobs = _build_parser(), discover_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return

    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'statlens list'")
    job, options = jobs[args.job], dict(args.set)
    signature = inspect.signature(job)
    if "output_dir" in signature.parameters:
        options.setdefault("output_dir", args.output)
    try:
        signature.bind(None, args.data, **options)
    except TypeError as error:
        parser.error(f"{args.job} {error}")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("statlens").setLevel(logging.INFO)
    spark = build_session(args.master)
    result = job(spark, args.data, **options)
    if args.output:
        Outputs(spark, args.output).write_table("result", result)
    else:
        result.show(truncate=40)
