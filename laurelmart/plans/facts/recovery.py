"""Use fuzzy matching to recover awards that loads drop because of a misspelled team name."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.functions.aggregates import total
from laurelmart.operators.joins import lookup_join, prefilter_by_keys
from laurelmart.operators.ordering import with_row_numbers
from laurelmart.operators.rows import observe_metrics, union_by_name
from laurelmart.plans.facts import build
from laurelmart.plans.facts.tables import FACTS, create_seeded_warehouse
from laurelmart.plans.ingest.cleaning import filter_valid_id_awards, typed_awards
from laurelmart.plans.quality.teams import MAX_EDITS, suggest_teams
from laurelmart.reporting import Report, report_metrics
from laurelmart.schemas import FACT_COLUMNS, GRAIN
from laurelmart.scratch import stage
from laurelmart.sources.csv import stage_if_csv
from laurelmart.sources.inputs import DEFAULT_RUN_TIME, Inputs, Dimensions
from laurelmart.sources.warehouse import Table, Warehouse

# Misspelled team names from the latest recovery run, each with the team it was matched to.
TEAM_SPELLINGS = Table(
    "team_spellings",
    schemas.schema(
        team_text=schemas.STRING,
        suggested_team_id=schemas.BIGINT,
        suggested_name=schemas.STRING,
        award_rows=schemas.BIGINT,
    ),
)


def recover_awards(
    warehouse: Warehouse,
    awards: DataFrame,
    members: Dimensions,
    run_time: datetime,
    max_edits: int = MAX_EDITS,
) -> tuple[DataFrame, Report]:
    """Insert raw ``awards`` whose misspelled team is within ``max_edits`` of a known one, skipping existing grain keys.

    Returns the inserted rows, each with its source row count in ``award_rows``, and the load metrics.
    """
    awards = stage_if_csv(awards)
    has_match = F.col("suggested_team_id").isNotNull()
    suggestions, observation = observe_metrics(
        suggest_teams(filter_valid_id_awards(awards), members.teams, max_edits),
        awards_without_team=total("award_rows", where=~has_match),
    )
    corrections = stage(suggestions).filter(has_match)
    column_mapping = {
        "person_id": "player_id",
        "subtype1": "award_subtype1",
        "subtype2": "award_subtype2",
    }
    typed = typed_awards(awards).withColumnsRenamed(column_mapping)
    normalized = typed.select(
        "player_id", F.upper("team").alias("team_text"), *schemas.AWARD_DETAILS
    )
    team_lookup = corrections.select(
        "team_text", F.col("suggested_team_id").alias("team_id")
    )
    grains = stage(
        lookup_join(normalized, team_lookup, ["team_text"])
        .groupBy(*GRAIN)
        .agg(F.count("*").alias("award_rows"))
    )

    with warehouse.change() as txn:
        txn.replace(TEAM_SPELLINGS, corrections)
        existing = prefilter_by_keys(
            txn.read(FACTS, GRAIN), grains.select("player_id", "team_id")
        )
        compared = (
            union_by_name(grains, existing)
            .groupBy(*GRAIN)
            .agg(
                F.max("award_rows").alias("award_rows"),
                F.bool_or(F.col("award_rows").isNull()).alias("is_stored"),
            )
        )
        numbered_grains = with_row_numbers(compared.filter(~F.col("is_stored")), "id")
        highest_id = build.get_table_stats(txn, FACTS).highest_id
        new_facts = stage(
            build.build_fact_rows(
                numbered_grains, members, run_time, highest_id
            ).select(*FACT_COLUMNS, "award_rows")
        )
        rows_added = build.insert_facts(txn, FACTS, build.by_season(new_facts))
    return new_facts, report_metrics(
        "award recovery", rows_added=rows_added, **observation.get
    )


def fact_recover_dropped_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover awards whose misspelled team name fuzzy-matches a known team, and return the inserted facts."""
    inputs = Inputs(spark, data_dir)
    new_facts, _ = recover_awards(
        create_seeded_warehouse(inputs),
        inputs.raw_awards,
        inputs.members,
        DEFAULT_RUN_TIME,
    )
    return new_facts
