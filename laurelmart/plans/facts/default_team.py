"""Load facts directly from API responses, assigning a default team to awards with no matching team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.numbers import strict_rank
from laurelmart.functions.text import overlong_columns
from laurelmart.operators.joins import lookup_join
from laurelmart.operators.ordering import with_preceding_aggregates, with_row_numbers
from laurelmart.operators.rows import first_per_key
from laurelmart.plans.facts import build
from laurelmart.plans.facts.tables import (
    DEFAULT_TEAM_FACTS,
    UNKNOWN_TEAM_ID,
    PLAYER_COLUMN_MAPPING,
)
from laurelmart.plans.harvest.limits import NO_LIMITS, Limits, fetch_within_limits
from laurelmart.reporting import Report, report_metrics
from laurelmart.session import run_concurrently
from laurelmart.sources.answers import explode_awards
from laurelmart.sources.inputs import Inputs, Dimensions
from laurelmart.sources.service import AwardsService, RecordedService
from laurelmart.sources.warehouse import Warehouse

# Fallback dimension values for awards whose team is missing or unknown.
DEFAULT_TEAM = {
    "team_id": UNKNOWN_TEAM_ID,
    "team": "-",
    "team_abb": "-",
    "team_city": "-",
    "team_state": "-",
    "team_year_founded": 0,
}


def with_team_or_default(awards: DataFrame, teams: DataFrame) -> DataFrame:
    """Look up each award's team by case-insensitive name, breaking ties by lowest id.

    Unmatched awards get the default team and are flagged as ``defaulted``.
    """
    keyed_teams = build.build_team_dimension(teams, upper_case=False).withColumn(
        "_name", F.lower("team")
    )
    lookup = first_per_key(keyed_teams, ["_name"], ["team_id"]).select(
        "_name", F.struct(*DEFAULT_TEAM).alias("_found")
    )
    defaulted = F.col("_found").isNull()
    columns = {
        name: F.when(defaulted, value).otherwise(F.col("_found")[name])
        for name, value in DEFAULT_TEAM.items()
    }
    return (
        lookup_join(
            awards.withColumn("_name", F.lower("team")), lookup, ["_name"], "left"
        )
        .withColumns({**columns, "defaulted": defaulted})
        .drop("_name", "_found")
    )


def _get_listed_player_ids(members: Dimensions) -> DataFrame:
    return members.players.select(F.col("id").alias("player_id")).distinct()


def _build_candidate_facts(responses: DataFrame, members: Dimensions) -> DataFrame:
    """Build one fact row, without an id, per award in ``responses``. Players are joined before the explode."""
    players = members.players.distinct().select(
        F.col("id").alias("player_id"), F.struct("*").alias("_player")
    )
    with_awards = responses.filter(F.col("award_rows") > 0)
    awards = explode_awards(
        lookup_join(with_awards, players, ["player_id"]), keep=["player_id", "_player"]
    )
    return (
        with_team_or_default(awards, members.teams)
        .withColumns(
            {name: F.col("_player")[name] for name in PLAYER_COLUMN_MAPPING.values()}
        )
        .withColumn("all_nba_team_number", strict_rank(F.col("all_nba_team_number")))
        .withColumnsRenamed(
            {"subtype1": "award_subtype1", "subtype2": "award_subtype2"}
        )
        .select(*DEFAULT_TEAM_FACTS.schema.names[1:], "entry_no", "defaulted")
    )


def with_error_counts(responses: DataFrame, members: Dimensions) -> DataFrame:
    """Add per-response counts of failed requests, defaulted teams and rejected rows, and their sum as ``errors``."""
    is_rejected = overlong_columns(DEFAULT_TEAM_FACTS.byte_limits).isNotNull()
    player_counts = (
        _build_candidate_facts(responses, members)
        .groupBy("player_id")
        .agg(
            F.count_if("defaulted").alias("default_teams"),
            F.count_if(is_rejected).alias("refused_rows"),
        )
    )
    return (
        responses.withColumn("failed_requests", F.col("failed").cast("bigint"))
        .join(player_counts, "player_id", "left")
        .fillna(0, ["default_teams", "refused_rows"])
        .withColumn(
            "errors",
            F.col("failed_requests") + F.col("default_teams") + F.col("refused_rows"),
        )
    )


def load_with_default_team(
    warehouse: Warehouse,
    service: AwardsService,
    members: Dimensions,
    limits: Limits = NO_LIMITS,
) -> Report:
    """Request each listed player's awards once and overwrite the table with them, keeping duplicates.

    Ids are ordered by player, then by position in the response. Each failed request, award
    assigned to the default team and rejected row counts as one error towards ``limits``.
    """
    responses, stop_reason = fetch_within_limits(
        service,
        _get_listed_player_ids(members),
        limits,
        count_errors=lambda batch: with_error_counts(batch, members),
    )
    facts = with_row_numbers(
        _build_candidate_facts(responses, members),
        "id",
        order=["player_id", "entry_no"],
    )
    with warehouse.change() as txn:
        load_metrics, (players_processed, failed_requests), default_teams = (
            run_concurrently(
                warehouse.spark,
                lambda: build.overwrite_with_rejects(txn, DEFAULT_TEAM_FACTS, facts),
                responses.agg(F.count("*"), F.count_if("failed")).first,
                facts.filter("defaulted").count,
            )
        )
    return report_metrics(
        "load with default team",
        **load_metrics,
        players_processed=players_processed,
        failed_requests=failed_requests,
        default_teams=default_teams,
        errors=failed_requests + default_teams + load_metrics["rows_refused"],
        stop_reason=stop_reason,
    )


def compute_cumulative_errors(service: AwardsService, members: Dimensions) -> DataFrame:
    """Compute each listed player's error counts for a load without limits, with a running total in request order."""
    error_columns = ("failed_requests", "default_teams", "refused_rows")
    error_counts = with_error_counts(
        service.ask(_get_listed_player_ids(members)), members
    ).select(
        "player_id",
        F.zeroifnull("award_rows").alias("awards"),
        *error_columns,
        "errors",
    )
    with_running_counts = with_preceding_aggregates(
        error_counts,
        [],
        ["player_id"],
        sums={"asked_before": F.lit(1), "errors_before": F.col("errors")},
    )
    return with_running_counts.select(
        "player_id",
        "awards",
        *error_columns,
        (F.col("asked_before") + 1).alias("ask_no"),
        (F.col("errors_before") + F.col("errors")).alias("errors_so_far"),
    )


def fact_load_default_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from each listed player's earliest response, using the default team for unmatched awards."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    load_with_default_team(
        warehouse, RecordedService(inputs.api_responses), inputs.members
    )
    return warehouse.read(DEFAULT_TEAM_FACTS)


def default_team_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default-team load's cumulative errors by player, showing where any given limit would stop it."""
    inputs = Inputs(spark, data_dir)
    return compute_cumulative_errors(
        RecordedService(inputs.api_responses), inputs.members
    )
