"""Full rebuilds of the fact table from all raw awards.

The awards are a DataFrame of 14 string columns; :func:`laurelmart.sources.csv.read_awards_csv` reads
one from CSV files with headers. Readers see the old table until the rebuild commits.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.operators.grouping import distinct_rows
from laurelmart.operators.joins import lookup_join
from laurelmart.operators.ordering import with_row_numbers
from laurelmart.plans.facts import build
from laurelmart.plans.facts.tables import FACTS, OCCURRENCE_FACTS, get_rejects_table
from laurelmart.plans.ingest.cleaning import filter_valid_id_awards, typed_awards
from laurelmart.reporting import Report, report_metrics
from laurelmart.schemas import BUSINESS_COLUMNS
from laurelmart.session import run_concurrently
from laurelmart.sources.csv import stage_if_csv
from laurelmart.sources.inputs import DEFAULT_RUN_TIME, Inputs, Dimensions
from laurelmart.sources.warehouse import Transaction, Warehouse


def _rebuild(
    warehouse: Warehouse,
    awards: DataFrame,
    members: Dimensions,
    load: Callable[[Transaction, DataFrame], Report],
) -> Report:
    """Run ``load`` on the awards and quarantine the invalid ones in a single transaction."""
    awards = stage_if_csv(awards)
    with warehouse.change() as txn:
        validation_metrics, load_metrics = run_concurrently(
            warehouse.spark,
            lambda: build.validate_awards(txn, awards, members.teams),
            lambda: load(txn, awards),
        )
    return validation_metrics | load_metrics


def _build_distinct_facts(
    awards: DataFrame, members: Dimensions, run_time: datetime
) -> DataFrame:
    numbered_grains, _ = build.build_numbered_grains(
        filter_valid_id_awards(awards), members.teams
    )
    return build.build_fact_rows(numbered_grains, members, run_time, clustered=True)


def rebuild_facts(
    warehouse: Warehouse, awards: DataFrame, members: Dimensions, run_time: datetime
) -> Report:
    """Overwrite the facts with one row per distinct award that has a known team. Ids start at 1."""

    def load(txn: Transaction, raw_awards: DataFrame) -> Report:
        txn.recreate(FACTS)
        return {
            "rows_loaded": build.insert_facts(
                txn, FACTS, _build_distinct_facts(raw_awards, members, run_time)
            )
        }

    metrics = _rebuild(warehouse, awards, members, load)
    return report_metrics(
        "rebuild",
        **metrics,
        duplicates_removed=metrics["candidates"] - metrics["rows_loaded"],
    )


def rebuild_with_rejects(
    warehouse: Warehouse, awards: DataFrame, members: Dimensions, run_time: datetime
) -> Report:
    """Rebuild like :func:`rebuild_facts`, but reject rows over the column byte limits, as a SQL warehouse would.

    Ids are assigned before validation, so every id missing from the fact table is in the rejects table.
    """

    def load(txn: Transaction, raw_awards: DataFrame) -> Report:
        return build.overwrite_with_rejects(
            txn, FACTS, _build_distinct_facts(raw_awards, members, run_time)
        )

    return report_metrics(
        "rebuild within limits", **_rebuild(warehouse, awards, members, load)
    )


def build_numbered_occurrences(awards: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one staged grain row per distinct typed award and matching team, with an ``id`` starting at 1.

    Awards that differ only in week, month or display name share a grain key and are all retained.
    Awards with no matching team are filtered out before casting and shuffling.
    """
    team_names = teams.select(F.upper("full_name").alias("_team"))
    matched_awards = lookup_join(
        awards.withColumn("_team", F.upper("team")), team_names, ["_team"], "left_semi"
    )
    occurrences = distinct_rows(typed_awards(matched_awards)).withColumnRenamed(
        "person_id", "player_id"
    )
    return with_row_numbers(build.match_teams(occurrences, teams), "id")


def rebuild_occurrences(
    warehouse: Warehouse, awards: DataFrame, members: Dimensions
) -> Report:
    """Overwrite the occurrence facts, rejecting rows over the column byte limits, as a SQL warehouse would."""

    def load(txn: Transaction, raw_awards: DataFrame) -> Report:
        facts = build.join_dimensions(
            build_numbered_occurrences(raw_awards, members.teams),
            members,
            clustered=True,
        )
        return build.overwrite_with_rejects(txn, OCCURRENCE_FACTS, facts)

    return report_metrics(
        "rebuild per occurrence", **_rebuild(warehouse, awards, members, load)
    )


def fact_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from all raw awards, players and teams, and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    rebuild_facts(warehouse, inputs.raw_awards, inputs.members, DEFAULT_RUN_TIME)
    return warehouse.read(FACTS)


def fact_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the facts and return the rows rejected for exceeding column byte limits, with the reasons."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    rebuild_with_rejects(warehouse, inputs.raw_awards, inputs.members, DEFAULT_RUN_TIME)
    return warehouse.read(get_rejects_table(FACTS)).select(*BUSINESS_COLUMNS, "reasons")


def fact_rebuild_per_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with one row per award occurrence, so that weekly awards can be counted."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    rebuild_occurrences(warehouse, inputs.raw_awards, inputs.members)
    return warehouse.read(OCCURRENCE_FACTS)
