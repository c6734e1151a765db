"""CLI entry point: parse arguments and run the selected job until it terminates."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from tillstream.cli.batch_commands import BATCH_COMMANDS
from tillstream.cli.options import STREAM_OPTIONS, Command, Option
from tillstream.cli.stream_commands import STREAM_COMMANDS
from tillstream.streaming.runner import StreamSettings

COMMANDS = STREAM_COMMANDS | BATCH_COMMANDS


def _accepts_parameter(command: Command, parameter: str) -> bool:
    return parameter in inspect.signature(command.run).parameters


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream",
        description="Analytics for a mobile recharge platform and its shop.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.summary, description=command.summary
        )
        stream_options = (
            STREAM_OPTIONS if _accepts_parameter(command, "settings") else ()
        )
        for option in (*command.options, *stream_options):
            subparser.add_argument(option.flag, **option.parsing)
    return parser


def _resolve_options(
    spark: SparkSession, options: Sequence[Option], args: dict
) -> dict[str, Any]:
    """Resolve the supplied options, omitting unset ones so the job's defaults apply."""
    return {
        o.name: o.resolve(spark, args[o.name])
        for o in options
        if args[o.name] is not None
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master, memory and other Spark settings come from ``spark-submit``."""
    args = vars(build_parser().parse_args(argv))
    command = COMMANDS[args["command"]]
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"tillstream {args['command']}").getOrCreate()

    job_kwargs = _resolve_options(spark, command.options, args)
    if _accepts_parameter(command, "spark"):
        job_kwargs["spark"] = spark
    if _accepts_parameter(command, "settings"):
        job_kwargs["settings"] = StreamSettings(
            **_resolve_options(spark, STREAM_OPTIONS, args)
        )
    query = command.run(**job_kwargs)
    if query is not None:
        query.awaitTermination()
