"""Command-line interface to list jobs, run a job, query tables with SQL, or compact a store."""

import argparse
import dataclasses
import inspect
import json
import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from tallyglass.catalog import JOBS, Jobs
from tallyglass.functions.times import DAY, HOUR, MINUTE, SECOND
from tallyglass.session import build_session
from tallyglass.sources.store import Store
from tallyglass.sources.tables import run_sql

_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse `argv` (the process arguments by default) and run the requested command."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        try:
            options = parse_job_options(jobs[args.job], args.settings)
        except TypeError as error:
            parser.error(f"{args.job}: {error}")
        _write_or_show(jobs[args.job](build_session(), args.source, **options), args)
    elif args.command == "sql":
        parameters = dict(args.settings)
        _write_or_show(
            run_sql(build_session(), args.source, args.statement, parameters), args
        )
    else:
        store = Store(build_session(), args.store)
        for table in args.tables or store.tables:
            store.compact(table)


def parse_setting(text: str) -> tuple[str, Any]:
    """Parse `name=value`, where the value is JSON, a duration (`30s`), an ISO time, or a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    if duration_match := re.fullmatch(r"(\d+)([smhd])", value):
        return name, int(duration_match[1]) * _UNITS[duration_match[2]]
    for parse in (json.loads, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def parse_job_options(
    job: Callable, settings: Sequence[tuple[str, Any]]
) -> dict[str, Any]:
    """Convert settings to job kwargs. A dotted name like `pace.every` sets one dataclass field."""
    signature = inspect.signature(job)
    defaults = {
        name: parameter.default for name, parameter in signature.parameters.items()
    }
    options: dict[str, Any] = {}
    for path, value in settings:
        name, _, field = path.partition(".")
        if field:
            current_option = options.get(name, defaults.get(name))
            if not dataclasses.is_dataclass(current_option):
                raise TypeError(f"there is no option {name} with fields")
            value = dataclasses.replace(current_option, **{field: value})
        options[name] = _coerce_to_default_type(defaults.get(name), value)
    signature.bind_partial(**options)
    return options


def _coerce_to_default_type(default: Any, value: Any) -> Any:
    """Recursively convert parsed JSON to the dataclasses (e.g. alert rules) used in `default`."""
    if dataclasses.is_dataclass(default) and isinstance(value, dict):
        fields = {
            name: _coerce_to_default_type(getattr(default, name, None), value[name])
            for name in value
        }
        return type(default)(**fields)
    if default and isinstance(default, tuple) and isinstance(value, list):
        return tuple(_coerce_to_default_type(default[0], item) for item in value)
    if default and isinstance(default, dict) and isinstance(value, dict):
        example = next(iter(default.values()))
        return {
            name: _coerce_to_default_type(example, item) for name, item in value.items()
        }
    return value


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.show, truncate=60)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyglass", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=jobs, metavar="job")
    sql_parser = subparsers.add_parser("sql", help="run Spark SQL over the tables")
    for subparser in (run_parser, sql_parser):
        subparser.add_argument("source", help="a folder of exports, or a store")
        subparser.add_argument(
            "--set",
            dest="settings",
            action="append",
            default=[],
            type=parse_setting,
            metavar="NAME=VALUE",
            help="an option of the job, or a parameter of the statement",
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "json", "csv")
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    sql_parser.add_argument("statement")
    run_parser.add_argument(
        "--target",
        dest="settings",
        action="append",
        type=lambda root: ("target", root),
        metavar="STORE",
        help="the store that the job writes to",
    )

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite stored tables as one part each"
    )
    compact_parser.add_argument("store")
    compact_parser.add_argument("tables", nargs="*")
    return parser
