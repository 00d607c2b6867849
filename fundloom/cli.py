"""CLI entry point: ``python -m fundloom <job> --data <folder>``, with job options as flags."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from fundloom.plans import (
    attribution,
    directory,
    factors,
    fund_loads,
    maintenance,
    market_loads,
    nav_history,
    portfolios,
    returns,
    risk,
    schemes,
    trading_days,
    uploads,
    valuation,
)
from fundloom.session import build_session
from fundloom.streaming import jobs as streams

_MODULES = (
    fund_loads,
    uploads,
    nav_history,
    market_loads,
    trading_days,
    valuation,
    returns,
    portfolios,
    directory,
    factors,
    attribution,
    risk,
    schemes,
    streams,
    maintenance,
)


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all job and report functions, keyed by name."""
    return {
        name: func
        for module in _MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in ``get_commands``."""
    parser = argparse.ArgumentParser(
        prog="fundloom", description="Fund analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, func in get_commands().items():
        description = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(run=func)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--warehouse", dest="warehouse_dir", help="folder of the written tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; without it, a sample is shown"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        _add_options(subparser, func)
    return parser


def _add_options(subparser: argparse.ArgumentParser, func: Callable) -> None:
    type_hints = typing.get_type_hints(func)
    for param in inspect.signature(func).parameters.values():
        if param.kind is not param.KEYWORD_ONLY:
            continue
        flag = "--" + param.name.replace("_", "-")
        arg_type, *other_types = typing.get_args(type_hints[param.name]) or [
            type_hints[param.name]
        ]
        if arg_type is date:
            arg_type = _date_or_open if other_types else date.fromisoformat
        if arg_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif typing.get_origin(arg_type) is Sequence:
            (item_type,) = typing.get_args(arg_type)
            subparser.add_argument(flag, type=item_type, nargs="+", help="default: all")
        elif param.default is param.empty:
            subparser.add_argument(flag, type=arg_type, required=True)
        else:
            subparser.add_argument(
                flag, type=arg_type, default=param.default, help="default: %(default)s"
            )


def _date_or_open(text: str) -> date | None:
    return None if text == "open" else date.fromisoformat(text)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show or write its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fundloom").setLevel(logging.INFO)
    run_job = options.pop("run")
    output_path = options.pop("output")
    result_df = run_job(build_session(options.pop("master")), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
