"""Reconcile the stored facts against the current source data and merge the differences."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.aggregates import total
from laurelmart.functions.times import timestamp_ntz_literal
from laurelmart.operators.grouping import aggregate_in_partitions
from laurelmart.operators.joins import lookup_join
from laurelmart.operators.ordering import with_row_numbers
from laurelmart.operators.rows import observe_metrics, union_by_name
from laurelmart.plans.facts import build
from laurelmart.plans.facts.tables import (
    FACTS,
    PLAYER_COLUMN_MAPPING,
    create_seeded_warehouse,
)
from laurelmart.plans.ingest.cleaning import filter_valid_id_awards
from laurelmart.reporting import Report, report_metrics
from laurelmart.schemas import FACT_COLUMNS, GRAIN, DIMENSION_COLUMNS
from laurelmart.scratch import stage
from laurelmart.sources.inputs import DEFAULT_RUN_TIME, Inputs, Dimensions
from laurelmart.sources.warehouse import Warehouse


def _compare_by_grain(
    stored_facts: DataFrame,
    awards: DataFrame,
    members: Dimensions,
    *aggregates: Column,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Return one row per grain key in the source or target, with ``expected``, ``stored_rows`` and ``aggregates``.

    Aggregates can reference ``id``, ``fh_proceso`` and ``current`` (whether a stored row's player and team
    attributes are up to date); all three are null for source rows. A single shuffle by player co-locates
    both sides with the player dimension. Current player columns listed in ``keep`` are retained.
    """
    player_struct = F.struct(*PLAYER_COLUMN_MAPPING)
    team_struct = F.struct(
        *(name for name in DIMENSION_COLUMNS if name not in PLAYER_COLUMN_MAPPING)
    )
    projected = stored_facts.select(
        *GRAIN,
        "id",
        "fh_proceso",
        player_struct.alias("_player"),
        team_struct.alias("_team"),
    )
    with_teams = lookup_join(
        projected, build.build_team_dimension(members.teams), ["team_id"], "left"
    )
    target = with_teams.select(
        *GRAIN,
        "id",
        "fh_proceso",
        "_player",
        (F.col("_team") == team_struct).alias("current"),
    )

    def aggregate_by_grain(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "current", F.col("current") & (F.col("_player") == player_struct)
            )
            .groupBy(*GRAIN, *keep)
            .agg(
                F.bool_or(F.col("id").isNull()).alias("expected"),
                F.count("id").alias("stored_rows"),
                *aggregates,
            )
        )

    combined = union_by_name(
        target, build.extract_grains(filter_valid_id_awards(awards), members.teams)
    )
    players = build.select_player_columns(members.players)
    return aggregate_in_partitions(
        combined,
        ["player_id"],
        aggregate_by_grain,
        players,
        made_from=[stored_facts, awards],
    )


def reconcile_facts(
    stored_facts: DataFrame, awards: DataFrame, members: Dimensions
) -> DataFrame:
    """Return the player and team pairs whose stored facts are missing, obsolete, duplicated or outdated."""
    is_expected = F.col("expected")
    is_stored = F.col("stored_rows") > 0
    return (
        _compare_by_grain(
            stored_facts, awards, members, F.bool_or("current").alias("any_current")
        )
        .groupBy("player_id", "team_id")
        .agg(
            F.count_if(is_expected).alias("expected_rows"),
            total("stored_rows").alias("stored_rows"),
            F.count_if(is_expected & ~is_stored).alias("missing_rows"),
            F.count_if(~is_expected).alias("obsolete_rows"),
            total(F.col("stored_rows") - 1, where=is_stored).alias("surplus_rows"),
            F.count_if(is_expected & ~F.col("any_current")).alias("outdated_rows"),
        )
        .filter(
            F.greatest("missing_rows", "obsolete_rows", "surplus_rows", "outdated_rows")
            > 0
        )
    )


def merge_facts(
    warehouse: Warehouse, awards: DataFrame, members: Dimensions, run_time: datetime
) -> tuple[DataFrame, Report]:
    """Upsert and delete facts to match a full rebuild, except that each existing award keeps its lowest id.

    Returns the merged rows, each with its ``previous_id`` and ``merge_action``, and the merge metrics.
    Only unchanged (``kept``) rows retain their load time. The write is skipped if nothing changed.
    """
    txn = warehouse.change()
    # Deduplicate by lowest id, breaking ties by up-to-date attributes, then by latest load time.
    priority = F.struct(
        F.bitwise_not("id").alias("lowness"), "current", "fh_proceso", "id"
    )
    preferred_row = F.max(priority).alias("best")
    max_id = F.max("id").alias("top")
    grains = _compare_by_grain(
        txn.read(FACTS),
        awards,
        members,
        preferred_row,
        max_id,
        keep=PLAYER_COLUMN_MAPPING,
    )
    action = (
        F.when(F.col("stored_rows") == 0, "inserted")
        .when(F.col("best.current"), "kept")
        .otherwise("updated")
    )
    grains, observation = observe_metrics(
        grains.withColumn("merge_action", F.when(F.col("expected"), action)),
        highest_id=F.zeroifnull(F.max("top")),
        rows_before=total("stored_rows"),
        **{
            name: F.count_if(F.col("merge_action") == name)
            for name in ("inserted", "updated", "kept")
        },
    )
    load_time = F.when(
        F.col("merge_action") == "kept", F.col("best.fh_proceso")
    ).otherwise(timestamp_ntz_literal(run_time))
    merge_columns = [
        load_time.alias("fh_proceso"),
        F.col("best.id").alias("previous_id"),
        "merge_action",
    ]
    staged = stage(
        grains.filter("expected").select(*GRAIN, *PLAYER_COLUMN_MAPPING, *merge_columns)
    )
    metrics = observation.get
    highest_id = metrics.pop("highest_id")
    metrics["deleted"] = (
        metrics.pop("rows_before") - metrics["updated"] - metrics["kept"]
    )

    inserted = with_row_numbers(
        staged.filter(F.col("previous_id").isNull()), "id", after=highest_id
    )
    matched = staged.filter(F.col("previous_id").isNotNull()).withColumn(
        "id", F.col("previous_id")
    )
    merged = matched.unionByName(inserted)
    if metrics["inserted"] or metrics["updated"] or metrics["deleted"]:
        txn.replace(FACTS, build.join_dimensions(merged, members, clustered=True))
        txn.publish()
    enriched = build.join_dimensions(merged, members).select(
        *FACT_COLUMNS, "previous_id", "merge_action"
    )
    return enriched, report_metrics("merge", **metrics)


def fact_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the player and team pairs whose stored facts are out of sync with the current source data."""
    inputs = Inputs(spark, data_dir)
    return reconcile_facts(inputs.stored_facts, inputs.raw_awards, inputs.members)


def fact_merge_keep_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current source data into the stored facts, preserving the ids of existing awards."""
    inputs = Inputs(spark, data_dir)
    merged, _ = merge_facts(
        create_seeded_warehouse(inputs),
        inputs.raw_awards,
        inputs.members,
        DEFAULT_RUN_TIME,
    )
    return merged
