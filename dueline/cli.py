"""Command-line interface for individual jobs, the full pipeline and named queries."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dueline.catalog import discover_queries
from dueline.incremental import editions, rescore
from dueline.incremental.arrivals import DEFAULT_BATCH_COUNT, load_new_files
from dueline.incremental.current import CurrentIssues, ScoredIssues, union_changes
from dueline.incremental.history import IssueHistory
from dueline.incremental.star import StarSchema
from dueline.operators.scoring import silver_rows
from dueline.plans import bronze, gold, holidays, refresh, reports, silver
from dueline.plans.lake import Lake, StageResult
from dueline.policy import STANDARD_POLICY, SlaPolicy
from dueline.quality import quarantine
from dueline.session import build_session, configure
from dueline.sources.batched import BatchedTable
from dueline.sources.exports import list_export_folder, read_export_folder
from dueline.sources.filesystem import list_child_names
from dueline.sources.holidays import read_payload_files
from dueline.sources.tables import write_table
from dueline.streaming.alerts import BreachAlerts
from dueline.streaming.boards import ComplianceBoard, DailyResolutions, OpenQueues
from dueline.streaming.feed_health import FeedHealth
from dueline.streaming.job import DEFAULT_FILES_PER_BATCH
from dueline.streaming.layers import ExportSilver, LiveGold
from dueline.tracker import Tracker

type Command = Callable[[SparkSession, Namespace], StageResult]

_SCORING_STREAMS = {
    "silver": ExportSilver,
    "gold": LiveGold,
    "compliance": ComplianceBoard,
    "resolutions": DailyResolutions,
    "queues": OpenQueues,
    "alerts": BreachAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its results. Exit with a non-zero code on failure."""
    args = _build_parser().parse_args(argv)
    if getattr(args, "positions", False):
        args.lake = Lake(args.lake.root, keeps_positions=True)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("dueline").setLevel(logging.INFO)
    spark = configure(SparkSession.getActiveSession() or build_session(args.master))
    for name, view in args.command(spark, args).views.items():
        print(name)
        view.show(args.show, truncate=60)


def _refresh(spark: SparkSession, args: Namespace) -> StageResult:
    """Run Bronze, holidays, Silver, Gold and the reports in order."""
    results = refresh.run(
        spark,
        args.lake,
        deliveries=(
            _read_export_files(spark, args) if args.start_at == "bronze" else None
        ),
        holiday_feed=(
            _read_holiday_feed(spark, args) if args.payload or args.tables else None
        ),
        holiday_seed=_create_tracker(spark, args).holidays if args.tables else None,
        policy=args.policy,
        start_at=args.start_at,
        strict=args.strict,
    )
    return StageResult(
        {
            f"{stage}: {name}": view
            for stage, result in results.items()
            for name, view in result.views.items()
        }
    )


def _bronze(spark: SparkSession, args: Namespace) -> StageResult:
    """Land the raw exports and store their records."""
    if args.line_files:
        return bronze.run_on_line_files(spark, args.lake, args.line_files)
    return bronze.run(spark, args.lake, _read_export_files(spark, args))


def _inspect(spark: SparkSession, args: Namespace) -> StageResult:
    """Show the columns, first rows and statistics of the stored Bronze records."""
    return bronze.inspect(spark, args.lake)


def _holidays(spark: SparkSession, args: Namespace) -> StageResult:
    """Load one country's holidays for one year into the calendar."""
    feed = _read_holiday_feed(spark, args)
    if args.all:
        return holidays.run(spark, args.lake, feed)
    return holidays.run_for_year(
        spark, args.lake, feed, _resolve_country_code(args), args.year
    )


def _silver(spark: SparkSession, args: Namespace) -> StageResult:
    """Rebuild Silver from stored Bronze, or from the issues table if --tables is given."""
    if not args.tables:
        return silver.run(spark, args.lake, args.policy)
    tracker = _create_tracker(spark, args)
    return silver.build(
        tracker.issues, tracker.holidays, args.lake, ["record_no"], args.policy
    )


def _gold(spark: SparkSession, args: Namespace) -> StageResult:
    """Rebuild Gold from stored Silver."""
    return gold.run(spark, args.lake, args.policy)


def _reports(spark: SparkSession, args: Namespace) -> StageResult:
    """Rebuild both CSV reports from stored Gold."""
    return reports.run(spark, args.lake, args.policy)


def _quarantine(spark: SparkSession, args: Namespace) -> StageResult:
    """Quarantine invalid lines from rejected exports, or rows dropped before Gold."""
    if args.kind == "lines":
        quarantined = quarantine.store_bad_lines(
            _read_export_files(spark, args, with_bodies=True), args.lake
        )
    else:
        quarantined = quarantine.store_dropped_rows(
            _create_tracker(spark, args).issues, args.lake, args.policy
        )
    return StageResult({args.kind: quarantined})


def _merge(spark: SparkSession, args: Namespace) -> StageResult:
    """Merge updates received since the last run into a stored table."""
    tracker = _create_tracker(spark, args)
    if args.table == "history":
        job = IssueHistory(spark, args.store)
    elif args.table == "issues":
        job = CurrentIssues(spark, args.store)
        job.seed(tracker.issues)
    else:
        score = partial(silver_rows, clock=tracker.clock, policy=args.policy)
        job = ScoredIssues(spark, args.store, score)
        job.seed(tracker.issues)
    load_new_files(spark, job, tracker.feed_path, args.batches)
    return StageResult({args.table: job.read()})


def _editions(spark: SparkSession, args: Namespace) -> StageResult:
    """Write daily snapshots of the issue-type report, or overwrite one day's snapshot."""
    tracker = _create_tracker(spark, args)
    snapshots = editions.compute(
        tracker.issues, tracker.issue_updates, tracker.clock, args.policy
    )
    if args.date:
        editions.overwrite_daily_snapshot(snapshots, args.store, args.date)
    else:
        editions.store(snapshots, args.store)
    return StageResult({"editions": editions.read(spark, args.store)})


def _rescore(spark: SparkSession, args: Namespace) -> StageResult:
    """Rescore a stored Silver table for holidays added or removed by the feed."""
    return StageResult(
        {"changes": rescore.run(_create_tracker(spark, args), args.store)}
    )


def _star(spark: SparkSession, args: Namespace) -> StageResult:
    """Load the current issues into a star schema with stable keys."""
    tracker = _create_tracker(spark, args)
    star = StarSchema(spark, args.store)
    star.load(
        union_changes(tracker.issues, tracker.issue_updates), tracker.clock, args.policy
    )
    return StageResult({"facts": star.read()})


def _superseded(spark: SparkSession, args: Namespace) -> StageResult:
    """List obsolete table folders from a job's earlier runs."""
    for name in sorted(list_child_names(spark, args.store)):
        for folder in BatchedTable(
            spark, f"{args.store}/{name}", {}
        ).superseded_folders():
            print(folder)
    return StageResult({})


def _stream(spark: SparkSession, args: Namespace) -> StageResult:
    """Stream new files from a folder into a table, resuming from the previous run."""
    if args.job == "health":
        job = FeedHealth(spark, args.store)
    else:
        clock = _create_tracker(spark, args).clock
        job = _SCORING_STREAMS[args.job](spark, args.store, clock, args.policy)
    if isinstance(job, LiveGold | OpenQueues):
        job.seed(_create_tracker(spark, args).issues)
    if isinstance(job, ExportSilver):
        job.follow_folder(args.inbox, args.files_per_batch, args.every)
    else:
        job.start(
            job.watch(args.inbox, args.files_per_batch), args.every
        ).awaitTermination()
    return StageResult({args.job: job.read()})


def _query(spark: SparkSession, args: Namespace) -> StageResult:
    """Run a named query under the standard policy."""
    result = discover_queries()[args.name](spark, args.tables)
    return StageResult(
        {args.name: write_table(result, args.output) if args.output else result}
    )


def _create_tracker(spark: SparkSession, args: Namespace) -> Tracker:
    if not args.tables:
        raise SystemExit(
            "This command needs its input: give --tables or a path to raw files"
        )
    return Tracker(spark, args.tables, args.policy)


def _read_export_files(
    spark: SparkSession, args: Namespace, with_bodies: bool = False
) -> DataFrame:
    if args.exports:
        return (read_export_folder if with_bodies else list_export_folder)(
            spark, args.exports
        )
    return _create_tracker(spark, args).export_files


def _read_holiday_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.payload:
        return read_payload_files(
            spark, args.payload, _resolve_country_code(args), args.year
        )
    return _create_tracker(spark, args).holiday_feed


def _resolve_country_code(args: Namespace) -> str:
    return args.country or args.policy.country_code


def _read_policy(path: str) -> SlaPolicy:
    return SlaPolicy(**json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> ArgumentParser:
    shared_options = {
        "lake": {
            "type": Lake,
            "required": True,
            "help": "root folder of the layer tables",
        },
        "store": {"required": True, "help": "folder of the job's tables and progress"},
        "tables": {"help": "folder of tracker tables in Parquet"},
        "exports": {"help": "a raw JSON export, or a folder of them"},
        "positions": {
            "action": "store_true",
            "help": "keep each row's place in its export",
        },
        "payload": {"help": "a downloaded JSON answer of the holiday service"},
        "country": {"help": "country of the holidays (default: that of the policy)"},
        "year": {
            "type": int,
            "default": holidays.current_year(),
            "help": "year of the holidays",
        },
        "policy": {
            "type": _read_policy,
            "default": STANDARD_POLICY,
            "help": "JSON policy file",
        },
        "master": {"help": "Spark master (default: that of spark-submit, or local)"},
        "show": {"type": int, "default": 30, "help": "rows to print of each result"},
    }
    parser = ArgumentParser(
        prog="dueline", description="Service-level analytics for issues."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*options, "master", "show"):
            subparser.add_argument(f"--{option}", **shared_options[option])
        return subparser

    holiday_options = ("payload", "country", "year")
    refresh_parser = add_command(
        "refresh",
        _refresh,
        "lake",
        "tables",
        "exports",
        *holiday_options,
        "policy",
        "positions",
    )
    refresh_parser.add_argument(
        "--start-at", choices=refresh.STAGES, default=refresh.STAGES[0]
    )
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop before Silver if an export is rejected",
    )
    bronze_parser = add_command(
        "bronze", _bronze, "lake", "tables", "exports", "policy"
    )
    bronze_parser.add_argument(
        "--line-files", help="large exports with a record per line, read in place"
    )
    add_command("inspect", _inspect, "lake")
    holidays_parser = add_command(
        "holidays", _holidays, "lake", "tables", *holiday_options, "policy"
    )
    holidays_parser.add_argument(
        "--all", action="store_true", help="load every country and year"
    )
    add_command("silver", _silver, "lake", "tables", "policy")
    add_command("gold", _gold, "lake", "policy")
    add_command("reports", _reports, "lake", "policy")
    quarantine_parser = add_command(
        "quarantine", _quarantine, "lake", "tables", "exports", "policy"
    )
    quarantine_parser.add_argument("kind", choices=("lines", "rows"))

    merge_parser = add_command("merge", _merge, "store", "tables", "policy")
    merge_parser.add_argument("table", choices=("issues", "silver", "history"))
    merge_parser.add_argument("--batches", type=int, default=DEFAULT_BATCH_COUNT)
    editions_parser = add_command("editions", _editions, "store", "tables", "policy")
    editions_parser.add_argument(
        "--date", type=date.fromisoformat, help="replace only this day's edition"
    )
    add_command("rescore", _rescore, "store", "tables", "policy")
    add_command("star", _star, "store", "tables", "policy")
    add_command("superseded", _superseded, "store")

    stream_parser = add_command("stream", _stream, "store", "tables", "policy")
    stream_parser.add_argument("job", choices=(*_SCORING_STREAMS, "health"))
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder of raw exports for silver, else of Parquet updates",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH
    )
    stream_parser.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("--tables", required=True, **shared_options["tables"])
    query_parser.add_argument("--output", help="also store the result here, as Parquet")
    return parser
