"""Command-line interface: ``python -m tillhouse JOB DATA_DIR [options]``.

Every entry point that takes ``(spark, data_dir, ...)`` is a job, and its other parameters are
that job's options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from tillhouse.migration.strict import MigrationRefused
from tillhouse.reports.dashboard import Between
from tillhouse.session import build_session
from tillhouse.sources.delimited import Dialect, export_csv

EXIT_REFUSED = 3

_JOB_MODULES = (
    "migration.jobs",
    "sources.jobs",
    "plans.jobs",
    "quality.jobs",
    "maintenance.jobs",
    "reports.jobs",
    "access.jobs",
    "streaming.jobs",
    "models.jobs",
    "recipes.tables",
    "recipes.selections",
    "recipes.lookups",
    "recipes.expressions",
    "recipes.changes",
    "recipes.checks",
)


def jobs(modules: Sequence[str] = _JOB_MODULES) -> dict[str, Callable[..., DataFrame]]:
    """Return the job entry points in the given ``tillhouse`` modules, keyed by name."""
    return {
        name: job
        for module in (import_module(f"tillhouse.{name}") for name in modules)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
        if "data_dir" in inspect.signature(job).parameters
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = _JOB_MODULES
) -> int:
    options = vars(_build_parser(modules).parse_args(argv))
    job, master, num_rows, parquet_dir, csv_dir = map(
        options.pop, ("job", "master", "rows", "parquet", "csv")
    )
    if "where" in options:
        options["where"] = dict(options["where"])
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    try:
        result = job(build_session(master), **options)
    except MigrationRefused as error:
        error.report.show(truncate=False)
        print(error, file=sys.stderr)
        return EXIT_REFUSED
    if parquet_dir:
        result.write.parquet(parquet_dir)
    elif csv_dir:
        export_csv(result, csv_dir)
    else:
        result.show(num_rows, truncate=False)
    return 0


def _build_parser(modules: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="the Spark master, if not spark-submit's"
        )
        output = subparser.add_mutually_exclusive_group()
        output.add_argument(
            "--rows", type=int, default=20, help="print this many result rows"
        )
        output.add_argument(
            "--parquet", metavar="NEW_DIR", help="save the result as Parquet"
        )
        output.add_argument(
            "--csv", metavar="NEW_DIR", help="save the result for a spreadsheet"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "raise_on_refusal":
        parser.set_defaults(raise_on_refusal=True)
        return
    required = parameter.default is parameter.empty
    flag = f"--{parameter.name.replace('_', '-')}"
    kwargs = _OPTIONS.get(parameter.name, {})
    parser.add_argument(flag, required=required, default=argparse.SUPPRESS, **kwargs)


def _condition(text: str) -> tuple[str, Between | list[str]]:
    column, separator, values = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return column, (
        Between(*values.split("..", 1)) if ".." in values else values.split(",")
    )


def _dialect(name: str) -> Dialect:
    if name not in ("plain", "spreadsheet"):
        raise argparse.ArgumentTypeError(f"{name!r} is neither plain nor spreadsheet")
    return Dialect(quoted=name == "spreadsheet")


_OPTIONS = {
    "out_dir": {"help": "where the job keeps its tables"},
    "warehouse_dir": {
        "help": "the published warehouse; if there is none, it is migrated first"
    },
    "lookups_dir": {
        "help": "where the job's other input tables are, if not in data_dir"
    },
    "exports_dir": {"help": "where the branches' CSV files are, if not in data_dir"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every so often",
    },
    "dialect": {
        "type": _dialect,
        "help": "plain (every comma splits) or spreadsheet (quoted)",
    },
    "by": {"nargs": "*", "metavar": "COLUMN", "help": "the columns to group by"},
    "where": {
        "nargs": "*",
        "type": _condition,
        "help": "COLUMN=A,B or COLUMN=LOW..HIGH",
    },
}
