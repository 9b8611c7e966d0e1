"""Command-line interface. See ``python -m laurelmart --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from laurelmart import filesystem, schemas
from laurelmart.catalog import discover_jobs
from laurelmart.functions.times import utc_now
from laurelmart.plans.facts.daily import DailyLoad
from laurelmart.plans.facts.default_team import load_with_default_team
from laurelmart.plans.facts.first_load import first_load
from laurelmart.plans.facts.merge import merge_facts
from laurelmart.plans.facts.rebuild import rebuild_occurrences
from laurelmart.plans.facts.recovery import recover_awards
from laurelmart.plans.facts.refresh import refresh_player_teams
from laurelmart.plans.facts.sql_warehouse import DATABASE_URL_KEY, append_facts
from laurelmart.plans.facts.tables import FACTS
from laurelmart.plans.facts.targets import DatabaseTarget, FileTarget
from laurelmart.plans.harvest.download import download, download_until_done
from laurelmart.plans.harvest.limits import DOWNLOAD_LIMITS, NO_LIMITS, Limits
from laurelmart.plans.harvest.store import CACHE_AS_CSV, HarvestStore
from laurelmart.plans.ingest.export import export_awards
from laurelmart.plans.ingest.landing import land_source
from laurelmart.plans.monitoring.events import TIMEOUT_SECONDS
from laurelmart.plans.monitoring.runs import summarize_runs
from laurelmart.plans.monitoring.step_log import RETRY_DELAY_SECONDS, read_run_log
from laurelmart.plans.prices.history import load_history
from laurelmart.plans.quality.readings import find_cast_violations
from laurelmart.plans.upkeep import layout, repairs
from laurelmart.reporting import logger
from laurelmart.session import create_literal_df, create_spark_session
from laurelmart.sources.csv import stage_if_csv, read_awards_csv, read_csv
from laurelmart.sources.database import Database
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.service import (
    AwardsService,
    LiveService,
    RecordedService,
    http_get,
)
from laurelmart.sources.warehouse import Warehouse
from laurelmart.streaming import calls, facts, prices, run_log
from laurelmart.streaming.runner import read_parquet_stream


class CommandContext:
    """Parsed options, Spark session, inputs, target and run time for a warehouse command."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.spark = create_spark_session()
        self.inputs = Inputs(self.spark, options.inputs)
        self.target = Warehouse(self.spark, options.target)
        self.time = options.run_time or utc_now()

    def service(self) -> AwardsService:
        """Return the live service if a URL was given, otherwise one that replays the recorded API responses."""
        options = self.options
        if not options.service_url:
            return RecordedService(self.inputs.api_responses)
        concurrency = (options.tasks, options.threads, options.players_per_task)
        return LiveService(
            http_get(options.service_url), options.request_timeout, *concurrency
        )

    def database(self) -> Database:
        """Return the SQL database at ``--database-url``, falling back to the URL in the Spark config."""
        url = self.options.database_url or self.spark.conf.get(DATABASE_URL_KEY)
        return Database(
            self.spark,
            url,
            {"driver": self.options.driver} if self.options.driver else {},
        )

    def earlier_downloads(self) -> tuple[DataFrame, DataFrame]:
        """Read the initial award store and cache from the given CSVs, falling back to the inputs, then empty data."""

        def input_exists(name: str) -> bool:
            stem = f"{self.inputs.folder}/{name}"
            return filesystem.exists(
                self.spark, f"{stem}.parquet"
            ) or filesystem.exists(self.spark, f"{stem}.csv")

        awards_df, cache_df = (
            create_literal_df(self.spark, [], schema)
            for schema in (schemas.RAW_AWARDS, CACHE_AS_CSV.schema)
        )
        if self.options.store:
            awards_df = read_awards_csv(self.spark, self.options.store)
        elif input_exists("raw_awards"):
            awards_df = self.inputs.raw_awards
        if self.options.cache:
            cache_df = read_csv(
                self.spark,
                self.options.cache,
                CACHE_AS_CSV.schema,
                CACHE_AS_CSV.csv_header,
            )
        elif input_exists("no_award_players"):
            cache_df = self.inputs.no_award_players
        return awards_df, cache_df


# Streaming jobs replace rows in these tables, so they accumulate deletes and small files.
STREAM_STATE_TABLES = (
    facts.APPLIED_CALLS,
    calls.HARVEST_STATES,
    run_log.UNANSWERED_DELETES,
    prices.CURRENT_BARS,
)


def _compact_stream_states(run: CommandContext) -> None:
    with run.target.change() as txn:
        for table in filter(txn.has, STREAM_STATE_TABLES):
            txn.compact(table)


MAINTENANCE_TASKS: dict[str, Callable[[CommandContext], object]] = {
    "merge": lambda run: merge_facts(
        run.target, run.inputs.raw_awards, run.inputs.members, run.time
    ),
    "members": lambda run: repairs.resync_dimensions(
        run.target, run.inputs.members, run.time
    ),
    "ranks": lambda run: repairs.repair_ranks(run.target, run.time),
    "duplicates": lambda run: repairs.deduplicate_facts(run.target),
    "ids": lambda run: repairs.repair_ids(run.target),
    "recover": lambda run: recover_awards(
        run.target, run.inputs.raw_awards, run.inputs.members, run.time
    ),
    "layout": lambda run: layout.partition_by_season(run.target),
    "streams": _compact_stream_states,
}

# Maps each streaming job name to its function and input schema.
STREAMS = {
    "fact-refresh": (facts.refresh_from_stream, schemas.API_RESPONSES),
    "fact-append": (facts.append_from_stream, schemas.RAW_AWARDS),
    "landing": (calls.land_responses, schemas.API_RESPONSES),
    "harvest-states": (calls.track_harvest, schemas.API_RESPONSES),
    "alert-digest": (run_log.digest_alerts, schemas.RUN_EVENTS),
    "incidents": (run_log.group_failures, schemas.RUN_EVENTS),
    "deadlines": (run_log.watch_deadlines, schemas.RUN_EVENTS),
    "prices": (prices.upsert_bars, schemas.PRICE_BARS),
}


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:<29}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    result_df = discover_jobs()[options.job](create_spark_session(), options.inputs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _make_response_extractor(
    run: CommandContext, player_ids: set[int]
) -> Callable[[], DataFrame]:
    """Return a callable that extracts API responses for a refresh. A missing input raises before any step runs."""
    service = run.service()
    if not player_ids:
        return lambda: run.inputs.api_responses
    players_df = create_literal_df(
        run.spark,
        [{"player_id": player_id} for player_id in player_ids],
        schemas.PLAYER_IDS,
    )
    return lambda: service.responses_for(players_df)


def _read_raw_awards(run: CommandContext) -> DataFrame:
    """Read the raw awards for a rebuild, validating them if ``--strict`` is set."""
    options = run.options
    if options.from_store:
        awards_df = HarvestStore.as_csv(run.target).saved_awards()
    elif options.awards:
        awards_df = read_awards_csv(run.spark, options.awards, options.single_line)
    else:
        awards_df = run.inputs.raw_awards
    if options.strict:
        find_cast_violations(awards_df := stage_if_csv(awards_df), strict=True)
    return awards_df


def _load(options: argparse.Namespace) -> None:
    run = CommandContext(options)
    player_ids = set(options.players or [])
    target_factory = (
        partial(DatabaseTarget, run.database(), options.table)
        if options.table
        else FileTarget
    )
    timing_args = (run.time, options.slow_after, options.retry_after)
    daily_load = DailyLoad(
        run.target,
        run.inputs.members,
        run.inputs.alert_subscriptions,
        *timing_args,
        target_factory,
    )
    if options.mode == "refresh":
        daily_load.refresh(
            _make_response_extractor(run, player_ids),
            player_id=min(player_ids) if len(player_ids) == 1 else None,
        )
    else:
        daily_load.rebuild(_read_raw_awards(run))


def _load_occurrences(options: argparse.Namespace) -> None:
    run = CommandContext(options)
    if options.mode == "refresh":
        refresh_player_teams(
            run.target,
            _make_response_extractor(run, set(options.players or []))(),
            run.inputs.members,
        )
    else:
        rebuild_occurrences(run.target, _read_raw_awards(run), run.inputs.members)


def _load_default_team(options: argparse.Namespace) -> None:
    run = CommandContext(options)
    limits = Limits(options.player_limit, options.error_limit)
    load_with_default_team(run.target, run.service(), run.inputs.members, limits)


def _initial_load(options: argparse.Namespace) -> None:
    run = CommandContext(options)
    first_load(
        HarvestStore.as_csv(run.target),
        *run.earlier_downloads(),
        run.service(),
        run.inputs.members,
        run.time,
    )


def _download(options: argparse.Namespace) -> None:
    run = CommandContext(options)
    limits = Limits(options.player_limit, options.error_limit)
    store = HarvestStore.as_csv(run.target)
    service = run.service()
    players_df = run.inputs.players
    store.take_over(*run.earlier_downloads())
    if options.until_done:
        download_until_done(store, service, players_df)
    else:
        download(store, service, players_df, limits)


def _land_source(options: argparse.Namespace) -> None:
    run = CommandContext(options)
    land_source(
        run.target,
        run.service(),
        run.inputs.members,
        [run.database()] if options.mirror_teams else [],
    )


def _load_prices(options: argparse.Namespace) -> None:
    run = CommandContext(options)
    as_of = options.as_of or run.time
    load_history(
        run.target,
        run.inputs.price_bars,
        as_of,
        run.time,
        options.months,
        options.symbols,
    )


def _export(options: argparse.Namespace) -> None:
    run = CommandContext(options)
    store = HarvestStore.as_csv(run.target)
    export_awards(
        store.saved_awards() if options.from_store else run.inputs.raw_awards,
        options.folder,
    )


def _show_runs(options: argparse.Namespace) -> None:
    runs_df = summarize_runs(
        read_run_log(Warehouse(create_spark_session(), options.target))
    )
    runs_df.orderBy("run_id", ascending=False).show(truncate=False)


def _import_fact_table(options: argparse.Namespace) -> None:
    run = CommandContext(options)
    with run.target.change() as txn:
        if txn.has(FACTS):
            raise FileExistsError(f"{options.target} already has a fact table")
        txn.adopt(FACTS, run.inputs.path("stored_facts"))


def _run_maintenance(options: argparse.Namespace) -> None:
    run = CommandContext(options)
    if options.tasks != ["streams"] and not run.target.change().has(FACTS):
        raise FileNotFoundError(f"{options.target} has no fact table")
    for task in options.tasks:
        MAINTENANCE_TASKS[task](run)


def _write_to_database(options: argparse.Namespace) -> None:
    run = CommandContext(options)
    append_facts(
        run.database(),
        options.table,
        run.target.read(FACTS),
        run.target,
        options.action == "replace",
    )


def _run_stream(options: argparse.Namespace) -> None:
    run, (job, schema) = CommandContext(options), STREAMS[options.job]
    fact_args = (
        (run.inputs.members, run.time) if options.job.startswith("fact-") else ()
    )
    job(run.target, read_parquet_stream(run.spark, options.inbox, schema), *fact_args)


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    """Build the parent parsers for the warehouse, service, database, seed data and load mode options."""
    warehouse_args, service_args, database_args, seed_args, mode_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument(
        "--target", required=True, help="folder of the warehouse"
    )
    warehouse_args.add_argument(
        "--inputs", required=True, help="folder of the input tables"
    )
    warehouse_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="load time of new rows (default: now, UTC)",
    )

    service_args.add_argument(
        "--service-url",
        help="ask this URL, with {player_id} in it, instead of api_responses",
    )
    service_args.add_argument(
        "--request-timeout", type=float, default=LiveService.timeout, help="in seconds"
    )
    service_args.add_argument(
        "--tasks",
        type=int,
        default=LiveService.tasks,
        help="tasks that ask at the same time",
    )
    service_args.add_argument(
        "--threads",
        type=int,
        default=LiveService.threads,
        help="open requests per task",
    )
    service_args.add_argument(
        "--players-per-task",
        type=int,
        default=LiveService.players_per_task,
        help="most in one task",
    )

    database_args.add_argument(
        "--database-url",
        help=f"JDBC URL; one with a password belongs in {DATABASE_URL_KEY}",
    )
    database_args.add_argument(
        "--driver", help="class of the JDBC client, if the URL alone does not find it"
    )

    seed_args.add_argument(
        "--store",
        help="header CSV of awards to start from (default: the input raw_awards)",
    )
    seed_args.add_argument(
        "--cache",
        help="CSV with the column ID to start from (default: the input no_award_players)",
    )

    mode_args.add_argument("--mode", required=True, choices=["rebuild", "refresh"])
    source_group = mode_args.add_mutually_exclusive_group()
    source_group.add_argument(
        "--awards",
        help="rebuild: header CSV files of awards (default: the input raw_awards)",
    )
    source_group.add_argument(
        "--from-store",
        action="store_true",
        help="rebuild: the awards that 'download' has saved",
    )
    mode_args.add_argument(
        "--single-line",
        action="store_true",
        help="rebuild: no field of --awards has a line break",
    )
    mode_args.add_argument(
        "--strict",
        action="store_true",
        help="rebuild: stop if any id, rank or date is unreadable",
    )
    mode_args.add_argument(
        "--players",
        type=int,
        nargs="+",
        help="refresh: the ids (default: all in api_responses)",
    )
    return warehouse_args, service_args, database_args, seed_args, mode_args


def _add_limit_arguments(parser: argparse.ArgumentParser, defaults: Limits) -> None:
    parser.add_argument(
        "--player-limit", type=int, default=defaults.players, help="-1 for none"
    )
    parser.add_argument(
        "--error-limit", type=int, default=defaults.errors, help="-1 for none"
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args, service_args, database_args, seed_args, mode_args = (
        _build_parent_parsers()
    )
    parser = argparse.ArgumentParser(
        prog="laurelmart", description="Load and check a warehouse of sports awards."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs, "name the jobs that 'run' can start")

    run_parser = add_command(
        "run", _run_job, "run one job on its own copy of the input tables"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--inputs", required=True, help="folder of the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, a few rows are shown",
    )

    load_parser = add_command(
        "load",
        _load,
        "the scheduled load of the fact table",
        warehouse_args,
        mode_args,
        service_args,
        database_args,
    )
    load_parser.add_argument(
        "--table",
        help="load this table of the SQL database; logs and refused rows stay in the target",
    )
    load_parser.add_argument(
        "--slow-after",
        type=float,
        default=TIMEOUT_SECONDS,
        help="seconds that raise a TIMEOUT alert",
    )
    load_parser.add_argument(
        "--retry-after",
        type=float,
        default=RETRY_DELAY_SECONDS,
        help="seconds before a step's retry",
    )

    runs_parser = add_command(
        "runs", _show_runs, "show how the latest scheduled loads ended"
    )
    runs_parser.add_argument("--target", required=True, help="folder of the warehouse")

    add_command(
        "load-occurrences",
        _load_occurrences,
        "load one row per award occurrence",
        warehouse_args,
        mode_args,
        service_args,
    )
    default_team_parser = add_command(
        "load-default-team",
        _load_default_team,
        "load straight from the service",
        warehouse_args,
        service_args,
    )
    _add_limit_arguments(default_team_parser, NO_LIMITS)

    add_command(
        "first-load",
        _initial_load,
        "complete earlier downloads and load the facts",
        warehouse_args,
        service_args,
        seed_args,
    )
    download_parser = add_command(
        "download",
        _download,
        "download the awards of unsettled players",
        warehouse_args,
        service_args,
        seed_args,
    )
    download_parser.add_argument(
        "--until-done",
        action="store_true",
        help="no limits; repeat while anybody gets settled",
    )
    _add_limit_arguments(download_parser, DOWNLOAD_LIMITS)

    land_parser = add_command(
        "land",
        _land_source,
        "land teams, players and raw awards as they are",
        warehouse_args,
        service_args,
        database_args,
    )
    land_parser.add_argument(
        "--mirror-teams",
        action="store_true",
        help="also replace the table teams in the SQL database",
    )

    prices_parser = add_command(
        "prices",
        _load_prices,
        "replace the price history from the input price_bars",
        warehouse_args,
    )
    prices_parser.add_argument("--symbols", nargs="+", help="default: all")
    prices_parser.add_argument(
        "--months", type=int, default=12, help="length of the history"
    )
    prices_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="its last day (default: the run time)",
    )

    export_parser = add_command(
        "export", _export, "write the awards as header CSV", warehouse_args
    )
    export_parser.add_argument(
        "--folder", required=True, help="an earlier export there is set aside"
    )
    export_parser.add_argument(
        "--from-store", action="store_true", help="the awards that 'download' has saved"
    )

    add_command(
        "adopt",
        _import_fact_table,
        "start the fact table as the input stored_facts, without copying it",
        warehouse_args,
    )

    maintenance_parser = add_command(
        "upkeep",
        _run_maintenance,
        "repair or lay out the facts, or compact the streams' tables",
        warehouse_args,
    )
    maintenance_parser.add_argument(
        "tasks", nargs="+", choices=MAINTENANCE_TASKS, help="run in the order given"
    )

    database_parser = add_command(
        "database",
        _write_to_database,
        "copy the target's facts to the SQL database",
        warehouse_args,
        database_args,
    )
    database_parser.add_argument(
        "action",
        choices=["replace", "append"],
        help="only 'replace' can safely be repeated",
    )
    database_parser.add_argument(
        "--table",
        required=True,
        help="name of the fact table; refused rows stay in the target",
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        "work off the files that have arrived for a streaming job",
        warehouse_args,
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    return parser


def _find_option_conflict(options: argparse.Namespace) -> str | None:
    """Return an error message if the combination of options is invalid, otherwise None."""
    url = getattr(options, "service_url", None)
    mode = getattr(options, "mode", None)
    if url and "{player_id}" not in url:
        return "--service-url needs {player_id} in the URL"
    if mode == "rebuild" and (options.players or url):
        return "--players and --service-url belong to a refresh"
    if mode == "refresh" and (options.awards or options.from_store or options.strict):
        return "--awards, --from-store and --strict belong to a rebuild"
    if mode and options.single_line and not options.awards:
        return "--single-line describes the files of --awards"
    if mode == "refresh" and url and not options.players:
        return "a refresh from --service-url needs --players"
    return None


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 0 on success, 1 if the job failed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if conflict := _find_option_conflict(options):
        parser.error(conflict)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.command(options)
    except Exception:
        logger.exception("the job failed")
        return 1
    return 0
