"""Repair jobs for fact table errors caused by incomplete, retried and faulty loads.

Each repair is atomic and idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.functions.aggregates import total
from laurelmart.functions.times import timestamp_ntz_literal
from laurelmart.operators.joins import lookup_join
from laurelmart.operators.ordering import with_row_numbers
from laurelmart.operators.rows import observe_metrics
from laurelmart.plans.facts import build
from laurelmart.plans.facts.tables import (
    FACTS,
    UNKNOWN_TEAM_ID,
    create_seeded_warehouse,
)
from laurelmart.reporting import Report, report_metrics
from laurelmart.schemas import BUSINESS_COLUMNS, FACT_COLUMNS
from laurelmart.scratch import stage
from laurelmart.session import run_concurrently
from laurelmart.sources.inputs import DEFAULT_RUN_TIME, Inputs, Dimensions
from laurelmart.sources.warehouse import Table, Transform, Warehouse

# First-, second- and third-team ranks that a faulty loader stored multiplied by ten.
INFLATED_RANKS = (10, 20, 30)

# Audit table of every row renumbered by an id repair, with its previous id.
RENUMBERED_FACTS = Table(
    "renumbered_facts", schemas.schema(schemas.STORED_FACTS, previous_id=schemas.BIGINT)
)


def _update_load_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set the load time to ``run_time`` on rows flagged as ``changed``."""
    return df.withColumn(
        "fh_proceso",
        F.when(F.col("changed"), timestamp_ntz_literal(run_time)).otherwise(
            F.col("fh_proceso")
        ),
    )


def _apply_corrections(warehouse: Warehouse, transform: Transform) -> int:
    """Rewrite the facts of players with rows that ``transform`` flags as ``changed``; return the flagged row count."""
    with warehouse.change() as transaction:
        changed_counts_df = (
            transform(transaction.read(FACTS))
            .filter("changed")
            .groupBy("player_id")
            .count()
        )
        changed_counts_df, metrics = observe_metrics(
            changed_counts_df, rows=total("count")
        )
        player_ids_df = stage(changed_counts_df).select("player_id")
        if metrics.get["rows"]:
            transaction.merge(
                FACTS, player_ids_df, lambda df: build.by_season(transform(df))
            )
    return metrics.get["rows"]


def repair_ranks(warehouse: Warehouse, run_time: datetime) -> Report:
    """Correct ranks 10, 20 and 30 to 1, 2 and 3. Any resulting duplicates are kept."""
    rank = F.col("all_nba_team_number")
    is_inflated = rank.isin(*INFLATED_RANKS)
    corrections = {
        "all_nba_team_number": F.when(is_inflated, (rank / 10).cast("int")).otherwise(
            rank
        ),
        "changed": is_inflated,
    }
    corrected_count = _apply_corrections(
        warehouse, lambda df: _update_load_time(df.withColumns(corrections), run_time)
    )
    return report_metrics("rank repair", rows_corrected=corrected_count)


def _update_from_dimension(
    df: DataFrame, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Update ``df`` with the attributes of ``dimension_df``, joined on ``key``; flag rows that differ as ``changed``."""
    attr_cols = [name for name in dimension_df.columns if name != key]
    stored_attrs = F.struct(*attr_cols)
    current_attrs = F.coalesce("_listed", stored_attrs)
    return (
        lookup_join(
            df,
            dimension_df.select(key, F.struct(*attr_cols).alias("_listed")),
            [key],
            "left",
        )
        .withColumns(
            {
                "changed": F.col("changed") | (current_attrs != stored_attrs),
                **{name: current_attrs[name] for name in attr_cols},
            }
        )
        .drop("_listed")
    )


def resync_dimensions(
    warehouse: Warehouse, members: Dimensions, run_time: datetime
) -> Report:
    """Update the facts with current player and team attributes. Unmatched ids keep their stored values."""
    players_df = build.build_player_dimension(members.players)
    teams_df = build.build_team_dimension(members.teams).filter(
        F.col("team_id") != UNKNOWN_TEAM_ID
    )

    def resync(df: DataFrame) -> DataFrame:
        with_players_df = _update_from_dimension(
            df.withColumn("changed", F.lit(False)), players_df, "player_id"
        )
        return _update_load_time(
            _update_from_dimension(with_players_df, teams_df, "team_id"), run_time
        )

    return report_metrics(
        "member resync", rows_changed=_apply_corrections(warehouse, resync)
    )


def deduplicate_facts(warehouse: Warehouse) -> tuple[DataFrame, Report]:
    """Deduplicate the facts on the business columns, keeping the lowest id, then the earliest load time.

    Returns the deduplicated rows, each with its original row count in ``copies``, and the metrics report.
    """
    with warehouse.change() as transaction:
        deduplicated_df, metrics = observe_metrics(
            transaction.read(FACTS)
            .groupBy(*BUSINESS_COLUMNS)
            .agg(
                F.min(F.struct("id", "fh_proceso")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select("first.id", *BUSINESS_COLUMNS, "first.fh_proceso", "copies"),
            rows_removed=total(F.col("copies") - 1),
        )
        deduplicated_df = stage(deduplicated_df)
        if metrics.get["rows_removed"]:
            transaction.replace(FACTS, build.by_season(deduplicated_df))
    return deduplicated_df, report_metrics("duplicate compaction", **metrics.get)


def repair_ids(warehouse: Warehouse) -> tuple[DataFrame, Report]:
    """Drop exact duplicates and resolve id collisions.

    When rows share an id, the first by load time and then by business columns keeps it. The others
    get new ids after the current maximum, in that same order. Returns all rows, each with its
    ``previous_id``, and the metrics report.
    """
    tie_breakers = ("fh_proceso", *BUSINESS_COLUMNS)
    sort_key = F.struct(*tie_breakers)
    with warehouse.change() as transaction:
        stored_df = transaction.read(FACTS).withColumnRenamed("id", "previous_id")
        first_per_id_df, metrics = observe_metrics(
            stored_df.groupBy("previous_id").agg(
                F.min(sort_key).alias("keeper"),
                (F.min(sort_key) != F.max(sort_key)).alias("contested"),
            ),
            highest_id=F.zeroifnull(F.max("previous_id")),
        )
        first_per_id_df = stage(first_per_id_df)
        collisions_df = (
            lookup_join(stored_df, first_per_id_df.filter("contested"), ["previous_id"])
            .filter(sort_key != F.col("keeper"))
            .select(*stored_df.columns)
            .distinct()
        )
        renumbered_df = with_row_numbers(
            collisions_df,
            "id",
            ["previous_id", *tie_breakers],
            after=metrics.get["highest_id"],
        )
        unchanged_df = first_per_id_df.select(
            F.col("previous_id").alias("id"), "keeper.*", "previous_id"
        )
        repaired_df = unchanged_df.unionByName(renumbered_df).select(
            *FACT_COLUMNS, "previous_id"
        )
        remaining_count, renumbered_count = run_concurrently(
            warehouse.spark,
            lambda: transaction.replace(FACTS, build.by_season(repaired_df)),
            lambda: transaction.append(RENUMBERED_FACTS, renumbered_df),
        )
    return repaired_df, report_metrics(
        "id repair", rows_left=remaining_count, rows_renumbered=renumbered_count
    )


def fact_rank_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts with ranks 10, 20 and 30 corrected to 1, 2 and 3."""
    warehouse = create_seeded_warehouse(Inputs(spark, data_dir))
    repair_ranks(warehouse, DEFAULT_RUN_TIME)
    return warehouse.read(FACTS)


def fact_dimension_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts with current player and team attributes, without reloading any awards."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    resync_dimensions(warehouse, inputs.members, DEFAULT_RUN_TIME)
    return warehouse.read(FACTS)


def fact_compact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts without the duplicates appended by retried loads."""
    deduplicated_df, _ = deduplicate_facts(
        create_seeded_warehouse(Inputs(spark, data_dir))
    )
    return deduplicated_df


def fact_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts with unique ids, fixing collisions from loads that restarted the id sequence."""
    repaired_df, _ = repair_ids(create_seeded_warehouse(Inputs(spark, data_dir)))
    return repaired_df
