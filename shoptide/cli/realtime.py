"""Real-time commands for publishing to the topic and running the streaming jobs that consume it."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from shoptide.cli import options
from shoptide.cli.options import TOPIC_HELP, AddParser, add_command, add_duration_option
from shoptide.events.cleaning import NULL_TOKENS
from shoptide.events.counts import WINDOW_SIZE
from shoptide.events.messages import DEFAULT_KEY_FIELD
from shoptide.functions.times import to_utc
from shoptide.jobs.curate import read_curated
from shoptide.jobs.ingest import ROWS_PER_BATCH, ingest_csv
from shoptide.sources.endpoint import Endpoint
from shoptide.sources.topic import open_topic
from shoptide.streaming import landing, live_views
from shoptide.streaming.carts import CartOutcomes
from shoptide.streaming.kpi_job import build_late_event_report, start_kpi_stream
from shoptide.streaming.visits import UserVisits

LIVE_VIEWS = {
    "deduped-counts": live_views.DedupedCounts,
    "sliding-revenue": live_views.SlidingRevenue,
    "hourly-visitors": live_views.HourlyVisitors,
    "trending-products": live_views.TrendingProducts,
    "brand-activity": live_views.BrandActivity,
    "user-profiles": live_views.UserProfiles,
    "user-visits": UserVisits,
    "cart-outcomes": CartOutcomes,
}


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish rows from CSV files with headers to the topic as keyed JSON messages."""
    report = ingest_csv(
        args.source,
        open_topic(spark, args.topic),
        key_field=args.key_field,
        skip=args.skip,
        limit=args.limit,
        missing_tokens=NULL_TOKENS if args.null_tokens else (),
        rows_per_wave=args.rows_per_wave,
    )
    print(report)


def _count(spark: SparkSession, args: Namespace) -> None:
    """Stream event counts per window and type from the topic to a changelog until stopped."""
    start_job = partial(
        start_kpi_stream,
        open_topic(spark, args.topic),
        args.changelog,
        starting=args.starting,
        endpoint=Endpoint(args.push_url) if args.push_url else None,
        window=args.window,
        lateness=args.lateness,
        max_clock_lead=options.max_clock_lead(args),
        cutover=args.cutover,
        tally_arrivals=args.tally_arrivals,
    )
    options.run_stream(spark, args, start_job)


def _report_late_events(spark: SparkSession, args: Namespace) -> None:
    """Report the events that a count with --tally-arrivals has dropped as late."""
    options.output_result(
        "late",
        build_late_event_report(spark, args.changelog).filter("late_count > 0"),
        args,
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic's valid events, or its dead letters, to Parquet until stopped."""
    start_job = landing.start_event_landing
    if args.dead_letters:
        start_job = partial(
            landing.start_dead_letters, max_clock_lead=options.max_clock_lead(args)
        )
    options.run_stream(
        spark,
        args,
        partial(start_job, options.read_topic_stream(spark, args), args.output),
    )


def _track(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live view of the topic until stopped."""
    view_class = LIVE_VIEWS[args.view]
    view_kwargs = {}
    if view_class is not CartOutcomes:
        view_kwargs |= {
            "lateness": args.lateness,
            "max_clock_lead": options.max_clock_lead(args),
        }
    if view_class is live_views.BrandActivity:
        if not args.curated:
            raise ValueError("This view needs --curated, to fill in missing brands")
        curated_events = read_curated(spark, args.curated).withColumnRenamed(
            "line_no", "seq"
        )
        view_kwargs["brands"] = live_views.get_latest_brands(curated_events)
    view = view_class(spark, args.table, **view_kwargs)
    options.run_stream(
        spark, args, partial(view.start, options.read_topic_stream(spark, args))
    )


def _read(spark: SparkSession, args: Namespace) -> None:
    """Read a live view as of its last completed micro-batch."""
    options.output_result(
        args.view, LIVE_VIEWS[args.view](spark, args.table).read(), args
    )


def add_commands(add_parser: AddParser) -> None:
    source_help = "a CSV file, a folder of them or a pattern"
    ingest_parser = add_command(
        add_parser, "ingest", _ingest, source=source_help, topic=TOPIC_HELP
    )
    ingest_parser.add_argument(
        "--key-field", default=DEFAULT_KEY_FIELD, help="default: %(default)s"
    )
    ingest_parser.add_argument(
        "--skip", type=int, default=0, help="the next_offset of an earlier run"
    )
    ingest_parser.add_argument(
        "--limit", type=int, default=0, help="rows to take; default: all"
    )
    ingest_parser.add_argument(
        "--null-tokens", action="store_true", help="send NA and the like as null"
    )
    ingest_parser.add_argument(
        "--rows-per-wave", type=int, default=ROWS_PER_BATCH, help="sent at a time"
    )

    count_parser = add_command(
        add_parser,
        "count",
        _count,
        topic=TOPIC_HELP,
        changelog="the folder to append to",
    )
    options.add_topic_stream_options(count_parser)
    count_parser.add_argument(
        "--push-url", help="also post each batch's counts to this address"
    )
    count_parser.add_argument(
        "--cutover", type=to_utc, help="leave earlier events to a backfill"
    )
    add_duration_option(
        count_parser, "--window", "seconds", WINDOW_SIZE, "the width of a window"
    )
    count_parser.add_argument(
        "--tally-arrivals", action="store_true", help="for the command late"
    )
    options.add_output_options(
        add_command(
            add_parser, "late", _report_late_events, changelog="the count's changelog"
        )
    )

    land_parser = add_command(
        add_parser, "land", _land, topic=TOPIC_HELP, output="the table to append to"
    )
    options.add_topic_stream_options(land_parser)
    land_parser.add_argument(
        "--dead-letters", action="store_true", help="keep the invalid messages"
    )

    track_parser = add_command(
        add_parser, "track", _track, topic=TOPIC_HELP, table="the view's folder"
    )
    track_parser.add_argument("--view", required=True, choices=LIVE_VIEWS)
    options.add_topic_stream_options(track_parser)
    track_parser.add_argument(
        "--curated", help="where brand-activity looks up missing brands"
    )

    read_parser = add_command(add_parser, "read", _read, table="the view's folder")
    read_parser.add_argument("--view", required=True, choices=LIVE_VIEWS)
    options.add_output_options(read_parser)
