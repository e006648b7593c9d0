"""Command-line interface. See `python -m searoom --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from searoom import catalog
from searoom.errors import EmptyResultError, MissingInputError, OutOfOrderError
from searoom.ingest import loading
from searoom.plans import compaction, corrections, search, store
from searoom.plans.daily import DailyDetection
from searoom.session import build_session
from searoom.settings import DEFAULTS, Settings
from searoom.sources.archive import HEADER, read_archive, read_archive_stream
from searoom.sources.inputs import SCHEMAS
from searoom.sources.tables import read_parquet
from searoom.streaming import alerts, feed, jobs
from searoom.streaming.output import StreamOutput, await_queries
from searoom.vessels import register

STAGES = ("preprocess", "detect", "rank", "trajectory", "report", "plot")
STREAMS = (
    "preprocess",
    "deduplicate",
    "close-pairs",
    "area-traffic",
    "sessions",
    "latest-positions",
    "jump-alerts",
    "collision-alerts",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with an error message and status 1 if the job cannot proceed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    if usage_error := _get_usage_error(args):
        parser.error(usage_error)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("searoom").setLevel(logging.INFO)
    try:
        settings = (
            Settings.from_toml(args.settings.read_text()) if args.settings else DEFAULTS
        )
    except (OSError, ValueError) as error:
        parser.error(f"cannot use {args.settings}: {error}")
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args, settings)
    except (MissingInputError, EmptyResultError, OutOfOrderError) as error:
        parser.exit(1, f"searoom: {error}\n")


def _get_usage_error(args: argparse.Namespace) -> str | None:
    """Return an error message if the combination of options is invalid, otherwise None."""
    if args.command == "search" and args.csv and args.positions:
        return "give either --csv or --positions"
    if (
        args.command == "search"
        and "preprocess" in args.stages
        and not (args.csv or args.positions)
    ):
        return "a search starts from --csv or from --positions"
    if args.command == "stream" and args.job == "area-traffic" and not args.areas:
        return "area-traffic needs --areas"
    return None


def _run_search(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Find the likeliest collision in a folder of CSV files or in a table of typed reports."""
    outputs, selected_stages = store.Outputs.inside(args.output), set(args.stages)
    if args.positions:
        outputs, selected_stages = replace(
            outputs, positions=args.positions
        ), selected_stages - {"preprocess"}
    stages = {
        "preprocess": lambda: search.preprocess(
            spark, args.csv, outputs, settings, args.multiline
        ),
        "detect": lambda: search.detect(spark, outputs, settings),
        "rank": lambda: search.rank(spark, outputs, settings),
        "trajectory": lambda: search.extract_trajectory(
            spark, outputs, settings, args.strict
        ),
        "report": lambda: search.export_report(spark, outputs, args.strict).show(
            vertical=True, truncate=False
        ),
        "plot": lambda: search.plot(spark, outputs, settings),
    }
    for name in STAGES:
        if name in selected_stages:
            stages[name]()


def _run_daily(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Incrementally detect close pairs for days that are not yet complete."""
    detection = DailyDetection(
        store.read_reports(spark, args.positions),
        store.pair_table(spark, args.pairs),
        settings,
    )
    detection.run(days_per_step=args.days_per_step)
    detection.summary().orderBy("event_date").show(len(settings.period.days()))


def _run_correct(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Merge delivered corrections into the stored positions and refresh the stored pairs."""
    positions = store.corrected_table(spark, f"{args.folder}/corrected_positions")
    if args.start_from:
        corrections.initialize_table(
            store.read_reports(spark, args.start_from), positions, settings.speeds
        )
    changes = read_parquet(spark, args.changes, SCHEMAS["position_changes"])
    affected_days = corrections.merge_changes(
        changes, positions, f"{args.folder}/rejected_changes", settings.speeds
    )
    outputs = store.Outputs.inside(args.folder)
    search.invalidate_ranking(spark, outputs)
    pairs = store.pair_table(spark, outputs.pairs)
    corrections.refresh_pairs(positions, pairs, affected_days, settings).groupBy(
        "change_kind"
    ).count().show()


def _run_compact(
    spark: SparkSession, args: argparse.Namespace, _settings: Settings
) -> None:
    """Compact the daily partitions of a position table that contain many small files."""
    file_stats = compaction.compact(compaction.open_table(spark, args.positions))
    file_stats.groupBy("is_compact").sum("n_files").toDF(
        "was_compact", "n_files"
    ).show()


def _run_quarantine(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Store the CSV records that a search would reject, each with the reason, and count them."""
    counts = loading.quarantine(
        read_archive(spark, args.csv, args.multiline), args.output, settings
    )
    counts.groupBy("verdict").sum("n_rows").toDF("verdict", "n_rows").orderBy(
        "verdict"
    ).show()


def _run_register(
    spark: SparkSession, args: argparse.Namespace, _settings: Settings
) -> None:
    """Upsert static messages into the vessel register."""
    messages = read_parquet(spark, args.messages, SCHEMAS["vessel_statics"])
    register.upsert_messages(messages, register.register_table(spark, args.register))


def _run_stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Run a streaming job on the files that land in a folder."""
    output = StreamOutput(args.output, args.interval, args.state_partitions)
    if args.job == "preprocess":
        source = read_archive_stream(spark, args.source, header=args.header.split(","))
    else:
        source = feed.read_feed(spark, args.source, args.max_batch_bytes)
    job_launchers = {
        "preprocess": lambda: jobs.preprocess(source, output, settings),
        "deduplicate": lambda: jobs.deduplicate(source, output, settings),
        "close-pairs": lambda: jobs.close_pairs(source, output, settings),
        "area-traffic": lambda: jobs.area_traffic(
            source,
            output,
            read_parquet(spark, args.areas, SCHEMAS["watch_areas"]),
            settings,
        ),
        "sessions": lambda: jobs.track_sessions(source, output, settings),
        "latest-positions": lambda: jobs.latest_positions(source, output),
        "jump-alerts": lambda: alerts.raise_alerts(
            source, output, alerts.jump_rule(settings), settings
        ),
        "collision-alerts": lambda: alerts.raise_alerts(
            source, output, alerts.collision_rule(settings), settings
        ),
    }
    await_queries(job_launchers[args.job]())


def _run_close_feed(
    spark: SparkSession, args: argparse.Namespace, _settings: Settings
) -> None:
    """Mark a feed as ended so that its streaming jobs flush their pending state."""
    feed.close_feed(spark, args.source)


def _run_query(
    spark: SparkSession, args: argparse.Namespace, _settings: Settings
) -> None:
    """Run a built-in query on a folder of input tables."""
    result = catalog.queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="searoom", description="Find and explain close encounters between ships."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, takes_settings: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, settings=None)
        if takes_settings:
            command.add_argument(
                "--settings",
                type=Path,
                help="TOML file of settings that differ from the defaults",
            )
        return command

    command = add_command("search", _run_search)
    command.add_argument("output", help="folder for the results of all stages")
    command.add_argument("--csv", help="folder of raw CSV files")
    command.add_argument(
        "--positions", help="Parquet table of typed reports to search instead"
    )
    command.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        help="run only these stages",
    )
    command.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    command.add_argument(
        "--strict", action="store_true", help="fail if there is no encounter to report"
    )

    command = add_command("daily", _run_daily)
    command.add_argument("positions", help="Parquet table of typed reports")
    command.add_argument("pairs", help="pair table to build or continue")
    command.add_argument(
        "--days-per-step", type=int, default=1, help="days that share one Spark job"
    )

    command = add_command("correct", _run_correct)
    command.add_argument("folder", help="output folder of a search")
    command.add_argument("changes", help="Parquet table of delivered changes")
    command.add_argument(
        "--start-from",
        help="first fill the corrected table from this table of typed reports",
    )

    command = add_command("compact", _run_compact, takes_settings=False)
    command.add_argument(
        "positions", help="Parquet table with `ts`, partitioned by `event_date`"
    )

    command = add_command("quarantine", _run_quarantine)
    command.add_argument("csv", help="folder of raw CSV files")
    command.add_argument("output", help="table for the rejected records")
    command.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )

    command = add_command("register", _run_register, takes_settings=False)
    command.add_argument("messages", help="Parquet table of static messages")
    command.add_argument("register", help="register to build or update")

    command = add_command("stream", _run_stream)
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "source", help="folder in which files land: CSV for preprocess, else Parquet"
    )
    command.add_argument("output", help="folder for the job's tables and checkpoints")
    command.add_argument(
        "--interval",
        help="keep running, with a batch every interval such as '30 seconds'",
    )
    command.add_argument(
        "--state-partitions",
        type=int,
        help="about one per core; fixed at the first start",
    )
    command.add_argument(
        "--max-batch-bytes",
        type=int,
        help="limit on a batch, if no two files overlap in time",
    )
    command.add_argument(
        "--header",
        default=",".join(HEADER),
        help="first line of the CSV files, if unusual",
    )
    command.add_argument("--areas", help="Parquet table of watched areas")

    command = add_command("close-feed", _run_close_feed, takes_settings=False)
    command.add_argument("source", help="folder of the feed")

    command = add_command("query", _run_query, takes_settings=False)
    command.add_argument(
        "name",
        choices=catalog.queries(),
        metavar="name",
        help="one of those shown by `list`",
    )
    command.add_argument("data", help="folder of input tables")
    command.add_argument(
        "--output",
        help="new Parquet folder for the result; else its first rows are shown",
    )
    return parser
