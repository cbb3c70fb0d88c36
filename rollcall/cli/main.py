"""CLI argument parsing and dispatch. Each command is a function whose parameters define its options.

A command prints its report as a single line of JSON. On failure, the process exits with a non-zero status.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollcall.cli import analysis, loading, maintenance, streams
from rollcall.cli.options import OPTIONS
from rollcall.plans.catalog import public_functions
from rollcall.session import build_session

COMMANDS = public_functions(loading, streams, maintenance, analysis)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollcall",
        description="Move person records from an API into three stores.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=handler.__doc__, description=handler.__doc__
        )
        for parameter in inspect.signature(handler).parameters.values():
            if parameter.name != "spark":
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    help_text = OPTIONS[parameter.name].help
    if parameter.default is False:
        parser.add_argument(flag, help=help_text, action="store_true")
    else:
        parser.add_argument(
            flag, help=help_text, required=parameter.default is parameter.empty
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command using the given Spark session, creating one if needed."""
    parsed_args = {
        name: value
        for name, value in vars(build_parser().parse_args(argv)).items()
        if value is not None
    }
    name = parsed_args.pop("command")
    handler = COMMANDS[name.replace("-", "_")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)

    if parsed_args:
        spark = spark or build_session(f"rollcall {name}")
    kwargs = {
        option: OPTIONS[option].open(spark, value)
        for option, value in parsed_args.items()
    }
    if "spark" in inspect.signature(handler).parameters:
        kwargs["spark"] = spark
    report = handler(**kwargs)
    if report is not None:
        print(json.dumps(report, default=str))
