"""Options and helpers shared by the CLI commands."""

import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptide.events.counts import ALLOWED_LATENESS
from shoptide.sources.published import ParquetTable
from shoptide.sources.topic import open_topic
from shoptide.streaming.runtime import (
    TRIGGER_INTERVAL,
    StartJob,
    StreamRunConfig,
    run_until,
)

AddParser = Callable[..., ArgumentParser]
Command = Callable[[SparkSession, Namespace], int | None]

TOPIC_HELP = (
    "kafka://host:port/name[?option=value], or a folder that stands in for a topic"
)


def add_command(
    add_parser: AddParser, name: str, handler: Command, **positionals: str
) -> ArgumentParser:
    """Add a subcommand with the given positional arguments, using the handler's docstring as its help."""
    parser = add_parser(name, help=handler.__doc__, description=handler.__doc__)
    parser.set_defaults(run=handler)
    for arg_name, help_text in positionals.items():
        parser.add_argument(arg_name, help=help_text)
    return parser


def add_duration_option(
    parser: ArgumentParser,
    flag: str,
    unit: str,
    default: timedelta | None,
    help_text: str,
) -> None:
    """Add an option that parses a number as a duration in the given ``unit``."""

    def parse_duration(text: str) -> timedelta:
        return timedelta(**{unit: float(text)})

    if default is not None:
        help_text += f"; default: {default / parse_duration('1'):g}"
    parser.add_argument(
        flag, type=parse_duration, default=default, metavar=unit.upper(), help=help_text
    )


def add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("--checkpoint", required=True, help="where progress is saved")
    add_duration_option(
        parser, "--every", "seconds", TRIGGER_INTERVAL, "the time between batches"
    )
    parser.add_argument(
        "--once", action="store_true", help="take what is waiting, then stop"
    )


def add_topic_stream_options(parser: ArgumentParser) -> None:
    add_stream_options(parser)
    parser.add_argument(
        "--starting",
        choices=["latest", "earliest"],
        default="latest",
        help="where a new checkpoint starts reading; default: latest",
    )
    lateness_help = (
        "how long a window waits for stragglers, and how far a clock may be ahead"
    )
    add_duration_option(
        parser, "--lateness", "seconds", ALLOWED_LATENESS, lateness_help
    )
    parser.add_argument(
        "--trust-clocks",
        action="store_true",
        help="accept events dated long after their arrival",
    )


def max_clock_lead(args: Namespace) -> timedelta | None:
    return None if args.trust_clocks else args.lateness


def read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args.topic).stream(args.starting, args.checkpoint)


def run_stream(spark: SparkSession, args: Namespace, start_job: StartJob) -> None:
    """Run a streaming job with the parsed options. On a stop signal, finish the current micro-batch."""
    run_config = StreamRunConfig(
        spark, args.checkpoint, every=None if args.once else args.every
    )
    with _trap_stop_signals() as stop_event:
        run_until(start_job(run_config), stop_event.is_set)


@contextmanager
def _trap_stop_signals() -> Iterator[threading.Event]:
    """Temporarily make SIGINT and SIGTERM set the yielded event instead of stopping the process."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write whole tables in this folder instead of printing"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )


def output_result(name: str, df: DataFrame, args: Namespace) -> None:
    """Write the result to a Parquet table if ``--output`` is set, otherwise print it."""
    if args.output:
        ParquetTable(df.sparkSession, args.output, name).replace(df)
    else:
        print(name)
        df.show(args.show)
