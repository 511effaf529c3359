"""Command-line interface with one subcommand per job.

Spark configuration, including the master URL, comes from ``spark-submit`` or ``--conf``.
"""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptide.cli import batch, realtime, serving
from shoptide.session import build_session
from shoptide.streaming.progress import ProgressLogger


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptide", description=__doc__)
    parser.add_argument(
        "--app-name", default="shoptide", help="the name that the cluster lists"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command_module in (realtime, serving, batch):
        command_module.add_commands(subparsers.add_parser)
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command, and return its exit status."""
    return args.run(spark, args) or 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session, and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", stream=sys.stderr
    )
    logging.getLogger("shoptide").setLevel(logging.INFO)
    # Stopping the session flushes pending listener events while Python can still receive them.
    with build_session(args.app_name, dict(args.conf)) as spark:
        spark.streams.addListener(ProgressLogger())
        return run_command(spark, args)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value
