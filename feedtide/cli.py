"""Command-line interface for streaming jobs, file loads, maintenance tasks and named queries."""

import argparse
import inspect
import signal
import threading
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.times import epoch_ms
from feedtide.loads.feeds import FeedStore
from feedtide.loads.notices import NoticeStore
from feedtide.operators.activity import EVENT_TYPE_PATTERN
from feedtide.plans import catalog
from feedtide.session import build_session, remove_scratch
from feedtide.sinks.payloads import OUTPUTS
from feedtide.sinks.tables import superseded_paths
from feedtide.sinks.targets import WebTarget, open_sender
from feedtide.sources.tables import stream_landed, stream_notices
from feedtide.streaming.catch_up import start_catch_up
from feedtide.streaming.clock import wall_clock
from feedtide.streaming.edit_monitor import MonitorSettings, start_edit_monitor
from feedtide.streaming.leaderboard import start_leaderboard
from feedtide.streaming.queries import REFRESH_TRIGGER, AVAILABLE_NOW_TRIGGER
from feedtide.streaming.roster_follow import start_roster_follower
from feedtide.streaming.standings import LeaderboardSettings

# Shutdown grace period for a running micro-batch. An interrupted batch is reprocessed on restart.
_GRACE_S = 20

# Maps each time parameter of the named queries to its CLI option and description.
_QUERY_TIMES = {
    "as_of_ms": ("--as-of", "time of a snapshot"),
    "split_ms": ("--split", "time before which a model learns"),
    "stop_ms": ("--stop", "time at which a drill stops the job or the service"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:27} {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "query":
        query_params = inspect.signature(catalog()[args.name]).parameters
        for name, (option, description) in _QUERY_TIMES.items():
            if (name in query_params) != (getattr(args, name) is not None):
                parser.error(
                    f"{args.name} {'needs' if name in query_params else 'takes no'} {option}, the {description}"
                )
    spark = build_session(f"feedtide {args.command}")
    args.run(spark, args)
    remove_scratch(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedtide", description="Analytics over edit notices and activity feeds."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    monitor = commands.add_parser(
        "edit-monitor", help="publish the six outputs of the edit stream"
    )
    monitor.add_argument(
        "--only",
        nargs="+",
        choices=[output.name for output in OUTPUTS],
        help="outputs to publish",
    )
    monitor.set_defaults(run=_run_edit_monitor)
    catch_up = commands.add_parser(
        "catch-up", help="publish every channel ranking and profile of a backlog"
    )
    catch_up.set_defaults(run=_run_catch_up)
    for job in (monitor, catch_up):
        job.add_argument("--input", required=True, help="where raw notices land")
        job.add_argument(
            "--output",
            required=True,
            help="http(s) address of the web service, or a folder",
        )
        job.add_argument(
            "--channels",
            help="text file with one channel per line; six defaults without it",
        )
        job.add_argument(
            "--max-bytes-per-batch",
            type=int,
            help="cut a backlog into batches of this size",
        )

    leaderboard = commands.add_parser(
        "leaderboard", help="keep each org's report of its most active members current"
    )
    leaderboard.add_argument(
        "--roster", required=True, help="raw roster pages, in Parquet"
    )
    leaderboard.add_argument(
        "--feed", required=True, help="where raw feed responses land"
    )
    leaderboard.add_argument(
        "--reports", required=True, help="folder for one text report per org"
    )
    leaderboard.add_argument(
        "--org",
        nargs="+",
        action="extend",
        default=[],
        help="follow and print only these orgs",
    )
    leaderboard.add_argument(
        "--follow-rosters",
        action="store_true",
        help="apply each new roster fetch while running",
    )
    leaderboard.set_defaults(run=_run_leaderboard)

    for job in (monitor, catch_up, leaderboard):
        job.add_argument(
            "--checkpoint", required=True, help="folder for progress and state"
        )
        job.add_argument(
            "--format",
            default="parquet",
            choices=["parquet", "json", "orc"],
            help="of the input",
        )
    for job in (monitor, leaderboard):
        job.add_argument(
            "--replay",
            action="store_true",
            help="take time from the rows, not the clock, and stop when caught up",
        )

    resend = commands.add_parser(
        "resend", help="send the bodies that the web service has not accepted yet"
    )
    resend.add_argument("--checkpoint", required=True, help="that of the edit monitor")
    resend.add_argument(
        "--output",
        required=True,
        help="http(s) address of the web service, or a folder",
    )
    resend.set_defaults(run=_run_resend)

    replay = commands.add_parser(
        "replay-quarantine",
        help="add the feed events that were rejected for their type",
    )
    replay.add_argument("--store", required=True, help="that of load-polls")
    replay.add_argument(
        "--types",
        default=EVENT_TYPE_PATTERN,
        help="regular expression for the types to allow",
    )
    replay.set_defaults(run=_run_replay_quarantine)

    superseded = commands.add_parser(
        "superseded", help="list the folders that earlier runs left and no job reads"
    )
    superseded.add_argument("folder", help="a store or a checkpoint")
    superseded.set_defaults(run=_print_superseded_paths)

    for name, store_type, help_text in (
        (
            "load-notices",
            NoticeStore,
            "load new files of raw notices into an edit table and a quarantine",
        ),
        (
            "load-polls",
            FeedStore,
            "load new files of feed responses into an event table and a quarantine",
        ),
    ):
        load = commands.add_parser(name, help=help_text)
        load.add_argument("--input", required=True, help="where the files land")
        load.add_argument("--store", required=True, help="folder for the tables")
        load.set_defaults(run=_run_load, store_type=store_type)

    query = commands.add_parser(
        "query", help="run a named query over a folder of landed tables"
    )
    query.add_argument(
        "name", choices=catalog(), metavar="NAME", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder holding the landed tables")
    for name, (option, description) in _QUERY_TIMES.items():
        query.add_argument(
            option,
            dest=name,
            type=_parse_iso_time,
            metavar="TIME",
            help=f"{description}, in ISO 8601",
        )
    query.add_argument(
        "--output",
        help="new folder for the result, in Parquet; without it the first rows are shown",
    )
    query.set_defaults(run=_run_query)

    commands.add_parser("list", help="list the named queries")
    return parser


def _parse_iso_time(text: str) -> int:
    try:
        return epoch_ms(text)
    except ValueError:
        raise argparse.ArgumentTypeError(f"{text!r} is not an ISO 8601 time") from None


def _get_trigger_options(args: argparse.Namespace) -> dict:
    return (
        {"trigger": AVAILABLE_NOW_TRIGGER}
        if args.replay
        else {"trigger": REFRESH_TRIGGER, "clock": wall_clock}
    )


def _run_edit_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    notices = stream_notices(spark, args.input, args.format, args.max_bytes_per_batch)
    settings = MonitorSettings(
        outputs=[
            output for output in OUTPUTS if not args.only or output.name in args.only
        ]
    )
    _run_until_stopped(
        start_edit_monitor(
            spark,
            notices,
            args.output,
            args.checkpoint,
            args.channels,
            settings=settings,
            **_get_trigger_options(args),
        )
    )


def _run_catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    notices = stream_notices(spark, args.input, args.format, args.max_bytes_per_batch)
    _run_until_stopped(
        start_catch_up(spark, notices, args.output, args.checkpoint, args.channels)
    )


def _run_leaderboard(spark: SparkSession, args: argparse.Namespace) -> None:
    start_job = start_roster_follower if args.follow_rosters else start_leaderboard
    polls = stream_landed(spark, args.feed, "polls", args.format)
    settings = LeaderboardSettings(orgs=args.org)
    query = start_job(
        spark,
        args.roster,
        polls,
        args.reports,
        args.checkpoint,
        settings=settings,
        **_get_trigger_options(args),
    )
    _run_until_stopped(query)


def _run_until_stopped(query: StreamingQuery) -> None:
    """Wait for the query to terminate. On SIGINT or SIGTERM, stop it after the current batch or the grace period."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                deadline = time.monotonic() + _GRACE_S
                while query.status["isTriggerActive"] and time.monotonic() < deadline:
                    time.sleep(0.1)
                query.stop()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    args.store_type(spark, args.store).load_new_files(args.input)


def _run_resend(spark: SparkSession, args: argparse.Namespace) -> None:
    target = WebTarget(
        spark, open_sender(spark, args.output), f"{args.checkpoint}/receipts"
    )
    for route in filter(target.is_used, (output.route for output in OUTPUTS)):
        target.resend(route)
        print(f"{route}: {target.pending(route).count()} still pending")


def _run_replay_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    store = FeedStore(spark, args.store)
    recovered_count = store.replay_quarantine(args.types).filter("added").count()
    print(
        f"{recovered_count} events recovered so far, {store.still_rejected().count()} rejects left"
    )


def _print_superseded_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in superseded_paths(spark, args.folder):
        print(path)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        name: getattr(args, name)
        for name in _QUERY_TIMES
        if getattr(args, name) is not None
    }
    result = catalog()[args.name](spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=100)
