"""Command-line interface. Run `python -m moundwork COMMAND --help` for details on each job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwork.catalog import QUERIES
from moundwork.errors import MoundworkError
from moundwork.functions.markup import Field
from moundwork.functions.times import PERIOD_WIDTHS, local_time
from moundwork.operators.frames import alias_columns
from moundwork.plans.betting.forecast import forecast_strikeouts
from moundwork.plans.boards.display import serve_boards
from moundwork.plans.boards.history import LineHistory
from moundwork.plans.boards.refresh import (
    BoardCaches,
    export_caches,
    read_exported_caches,
)
from moundwork.plans.model import scoring, training
from moundwork.plans.model.forest import DEFAULT_SETTINGS, Settings, StrikeoutModel
from moundwork.plans.pages import discovery, report, structure, triage
from moundwork.plans.pitches.feed import PitchStore
from moundwork.plans.pitches.rollup import RollupStore, build_pitcher_profiles
from moundwork.plans.seasons import files
from moundwork.plans.seasons.folder import TrainingFolder
from moundwork.plans.seasons.queries import pitcher_season_totals
from moundwork.plans.seasons.training import DEFAULT_SEASONS
from moundwork.session import build_session
from moundwork.sources.csv_files import CsvFolder
from moundwork.sources.saved_files import read_page_files, read_snapshot_files
from moundwork.sources.scratch import materialise
from moundwork.sources.stored import DEFAULT_BUCKETS, Load, list_superseded_folders
from moundwork.sources.tables import (
    read_optional_table,
    read_table,
    read_tables,
    stream_table,
)
from moundwork.streaming.freshness import FreshPeriods, RequestFreshness
from moundwork.streaming.lines import LatestLines, LineAlerts
from moundwork.streaming.pages import NewestPageCache, ScrapeHealth
from moundwork.streaming.pitches import DailyPitchTotals
from moundwork.streaming.scoring import RequestScoring

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

# Maps each streaming job name to its class and source tables.
STREAM_JOBS = {
    "latest-lines": (LatestLines, ["prop_snapshots"]),
    "line-alerts": (LineAlerts, ["prop_snapshots"]),
    "fresh-periods": (FreshPeriods, ["prop_snapshots"]),
    "request-freshness": (RequestFreshness, ["board_requests", "prop_snapshots"]),
    "board-cache": (NewestPageCache, ["prop_pages"]),
    "scrape-health": (ScrapeHealth, ["prop_pages"]),
    "daily-pitch-totals": (DailyPitchTotals, ["pitch_events"]),
}

OPTIONS = {
    "query": dict(choices=QUERIES, metavar="QUERY", help="one of: %(choices)s"),
    "job": dict(choices=STREAM_JOBS),
    "--data": dict(required=True, help="folder of the input tables"),
    "--files": dict(required=True, help="folder of files"),
    "--board": dict(type=int, default=1, help="id of the board"),
    "--csv": dict(
        action="store_true",
        help="--data holds raw basic_*.csv and advanced_*.csv files instead of tables",
    ),
    "--folder": dict(required=True, help="folder in which the job keeps its output"),
    "--model": dict(required=True, help="folder of the saved model"),
    "--seasons": dict(type=int, nargs="+", default=DEFAULT_SEASONS),
    "--run-name": dict(
        help="after a stop, a run of the same name skips the seasons that were finished"
    ),
    "--load-name": dict(required=True, help="a load of this name is applied only once"),
    "--test-share": dict(type=float, default=DEFAULT_SETTINGS.test_share),
    "--seed": dict(type=int, default=DEFAULT_SETTINGS.seed),
    "--age": dict(default="", help="default: the mean of the training samples"),
    "--era": dict(default="", help="default: the mean of the training samples"),
    "--whip": dict(default="", help="default: the mean of the training samples"),
    "--start": dict(
        type=date.fromisoformat, required=True, help="first day, YYYY-MM-DD"
    ),
    "--end": dict(type=date.fromisoformat, required=True, help="last day, YYYY-MM-DD"),
    "--period": dict(
        choices=PERIOD_WIDTHS, default="day", help="how the stored table is divided"
    ),
    "--buckets": dict(
        type=int,
        default=DEFAULT_BUCKETS,
        help="parts of a table kept by key; fixed by its first write",
    ),
    "--single-files": dict(
        action="store_true", help="write each season as one file, however large it is"
    ),
    "--stored-selectors": dict(
        action="store_true",
        help="extract with the selectors in --folder instead of learning",
    ),
    "--tables": dict(nargs="+", default=["prop_pages"], help="tables of pages"),
    "--now": dict(type=datetime.fromisoformat, help="local time; default: the present"),
    "--max-age-hours": dict(type=float, default=1.0),
    "--names": dict(
        nargs="+", required=True, help="parts of pitcher names to look for"
    ),
    "--table": dict(default="pages", help="table with page_id and html"),
    "--selectors": dict(nargs="+", required=True, help="row selectors, best first"),
    "--fields": dict(nargs="+", required=True, metavar="NAME=[SELECTOR][@ATTRIBUTE]"),
    "--every": dict(
        help="keep running at this interval, such as '1 minute'; default: catch up and end"
    ),
    "--files-per-batch": dict(
        type=int,
        help="work off a backlog in batches of this many files; default: all at once",
    ),
}

_commands: list[tuple[Command, Sequence[str]]] = []


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(function: Command) -> Command:
        _commands.append((function, options))
        return function

    return register


def _load_season_sources(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame | None]:
    if not args.csv:
        return [
            read_table(spark, args.data, "season_basic"),
            read_optional_table(spark, args.data, "season_advanced"),
        ]
    folder = CsvFolder(spark, args.data)
    return [
        materialise(files.load_basic_files(folder)),
        materialise(files.load_advanced_files(folder)),
    ]


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(seed=args.seed, test_share=args.test_share)


@_register_command("query", "--data")
def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query."""
    return QUERIES[args.query](spark, args.data)


@_register_command("--files")
def check_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check a directory of CSV files for missing columns and malformed lines."""
    return files.validate_files(CsvFolder(spark, args.files))


@_register_command(
    "--data", "--csv", "--folder", "--seasons", "--run-name", "--single-files"
)
def build_training(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one training CSV output per season and report its row count and path."""
    folder = TrainingFolder(spark, args.folder, args.single_files)
    counts = folder.build(
        *_load_season_sources(spark, args), args.seasons, args.run_name
    )
    paths = folder.season_paths()
    summary_rows = [(season, count, paths[season]) for season, count in counts.items()]
    return spark.createDataFrame(
        summary_rows, "season int, row_count bigint, path string"
    )


@_register_command("--folder", "--model", "--test-share", "--seed")
def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train on all pitcher_training_data_*.csv files in a directory, such as the output of build-training."""
    return training.train_from_files(
        CsvFolder(spark, args.folder), args.model, _build_settings(args)
    ).quality


@_register_command(
    "--data", "--csv", "--folder", "--model", "--seasons", "--test-share", "--seed"
)
def build_and_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the training tables, train on them, and return a prediction for each row."""
    folder = TrainingFolder(spark, args.folder)
    run = training.build_and_train(
        *_load_season_sources(spark, args),
        folder,
        args.model,
        args.seasons,
        _build_settings(args),
    )
    return run.predictions()


@_register_command("--data", "--model")
def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict strikeouts per game for every user-entered scoring request."""
    return scoring.score(
        read_table(spark, args.data, "score_requests"),
        StrikeoutModel.load(spark, args.model),
    )


@_register_command("--model", "--age", "--era", "--whip")
def predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict strikeouts per game for one pitcher."""
    request = spark.createDataFrame(
        [(args.age, args.era, args.whip)], "age string, era string, whip string"
    )
    return scoring.score(request, StrikeoutModel.load(spark, args.model))


@_register_command("--data", "--start", "--end")
def pitch_rollup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Aggregate the pitch events in a date range into one profile per pitcher."""
    return build_pitcher_profiles(
        read_table(spark, args.data, "pitch_events"), args.start, args.end
    )


@_register_command("--data", "--folder", "--load-name", "--period")
def merge_pitches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a batch of pitch events into the stored table of current pitches."""
    store = PitchStore(spark, args.folder, args.period)
    store.merge(read_table(spark, args.data, "pitch_events"), Load(args.load_name))
    return store.read()


@_register_command("--data", "--folder", "--load-name", "--period", "--buckets")
def merge_rollup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a batch of pitch events into the stored rollup."""
    store = RollupStore(spark, args.folder, args.period, args.buckets)
    store.merge(read_table(spark, args.data, "pitch_events"), Load(args.load_name))
    return store.profiles()


@_register_command("--data", "--folder", "--period", "--buckets")
def merge_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a batch of snapshots into the stored line history."""
    history = LineHistory(spark, args.folder, args.period, args.buckets)
    history.merge(read_table(spark, args.data, "prop_snapshots"))
    return history.read()


@_register_command("--files", "--board")
def import_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import saved *.html files as a prop_pages table."""
    return read_page_files(spark, args.files, args.board)


@_register_command("--files", "--board")
def import_snapshots(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import saved *.json cache files as a prop_snapshots table."""
    return read_snapshot_files(spark, args.files, args.board)


@_register_command("--data", "--folder", "--buckets")
def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Parse new pages into snapshots, replace the board caches and their exported files, and report the counts."""
    caches = BoardCaches(spark, args.folder, buckets=args.buckets)
    summary = caches.refresh(read_table(spark, args.data, "prop_pages"))
    caches.export()
    return summary


@_register_command("--data", "--folder", "--board", "--now", "--buckets")
def refresh_board(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh one board from its latest page, replace its cache file, and report the counts."""
    columns = alias_columns(
        board_id=F.lit(args.board).cast("bigint"),
        requested_at=local_time(args.now or datetime.now()),
    )
    request = spark.range(1).select(F.col("id").alias("request_id"), *columns)
    caches = BoardCaches(spark, args.folder, buckets=args.buckets)
    return caches.answer(request, read_table(spark, args.data, "prop_pages"))


@_register_command("--data", "--folder")
def restore_caches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each board's last valid snapshot to BOARD_ID/strikeout_props.json."""
    export_caches(read_table(spark, args.data, "prop_snapshots"), args.folder)
    return read_exported_caches(spark, args.folder)


@_register_command("--data", "--folder", "--now", "--max-age-hours", "--buckets")
def board(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Return each board's pitcher cards from its cache if fresh, otherwise from its latest page."""
    snapshot_files = read_optional_table(spark, args.data, "prop_snapshots")
    pages = read_table(spark, args.data, "prop_pages")
    caches = BoardCaches(spark, args.folder, buckets=args.buckets)
    return serve_boards(
        snapshot_files,
        pages,
        caches,
        args.now or datetime.now(),
        timedelta(hours=args.max_age_hours),
    )


@_register_command("--data", "--folder")
def scrape_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one JSON report per page and separately save pages that yield no rows."""
    return report.flatten_reports(
        report.write_reports(read_table(spark, args.data, "prop_pages"), args.folder)
    )


@_register_command("--data", "--folder", "--tables")
def triage_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Diagnose scrape failures for each page and quarantine the bad pages."""
    crawls = {name: read_table(spark, args.data, name) for name in args.tables}
    return triage.triage(crawls, triage.Quarantine(spark, args.folder))


@_register_command("--data", "--folder", "--stored-selectors")
def recover_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Learn and save selectors for each redesigned layout, then extract rows from its pages."""
    pages = read_tables(spark, args.data, "redesigned_pages", "prop_pages")
    return discovery.RecoveryStore(spark, args.folder).recover(
        *pages, learn=not args.stored_selectors
    )


@_register_command("--data", "--folder", "--start")
def forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast strikeouts for each game from the start date onward and save the model to a new directory."""
    events, players = read_tables(spark, args.data, "pitch_events", "player_register")
    return forecast_strikeouts(
        events,
        players,
        pitcher_season_totals(spark, args.data),
        args.start,
        args.folder,
    )


@_register_command("--folder")
def superseded(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List directories no longer referenced by a job's stored tables, for retention cleanup. Nothing is deleted."""
    return spark.createDataFrame(
        [(folder,) for folder in list_superseded_folders(spark, args.folder)],
        "folder string",
    )


@_register_command("--data", "--folder", "--names")
def profile_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile the markup of every page, and save its HTML for inspection."""
    return structure.profile_pages(
        read_table(spark, args.data, "prop_pages"), args.names, args.folder
    )


@_register_command("--data", "--table", "--selectors", "--fields")
def extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract records from any site's pages using custom selectors."""
    fields = {}
    for field_spec in args.fields:
        name, _, source = field_spec.partition("=")
        selector, _, attribute = source.partition("@")
        fields[name] = Field(selector or None, attribute or None)
    return report.extract_custom_records(
        read_table(spark, args.data, args.table), args.selectors, fields
    )


@_register_command(
    "job", "--data", "--folder", "--every", "--files-per-batch", "--period", "--buckets"
)
def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job, resuming from its checkpoint."""
    job_class, tables = STREAM_JOBS[args.job]
    partition_params = {"period", "buckets"} & set(
        inspect.signature(job_class).parameters
    )
    job = job_class(
        spark, args.folder, **{name: getattr(args, name) for name in partition_params}
    )
    streams = [
        stream_table(spark, args.data, table, args.files_per_batch) for table in tables
    ]
    job.start(*streams, every=args.every).awaitTermination()
    return job.result()


@_register_command("--data", "--folder", "--model", "--every", "--files-per-batch")
def stream_scores(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score user-entered requests as they arrive, resuming from the job's checkpoint."""
    job = RequestScoring(spark, args.folder, args.model)
    requests = stream_table(spark, args.data, "score_requests", args.files_per_batch)
    job.start(requests, every=args.every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moundwork")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, options in _commands:
        name = function.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for option in options:
            command.add_argument(option, **OPTIONS[option])
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        command.set_defaults(run=function)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("moundwork").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=False)
    except MoundworkError as error:
        print(f"moundwork: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        path = error.getMessageParameters()["outputPath"]
        print(f"moundwork: {path} exists already; name a new folder.", file=sys.stderr)
        return 1
    return 0
