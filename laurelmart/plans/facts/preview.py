"""Dry-run a refresh to catch responses that would delete all of a player's awards before they are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.operators.joins import prefilter_by_keys
from laurelmart.operators.rows import union_by_name
from laurelmart.plans.facts.build import extract_grains
from laurelmart.schemas import GRAIN
from laurelmart.scratch import stage
from laurelmart.sources.answers import (
    explode_awards,
    get_successful_calls,
    get_latest_per_player,
)
from laurelmart.sources.inputs import Inputs


def preview_refresh(
    stored_facts: DataFrame, responses: DataFrame, teams: DataFrame
) -> DataFrame:
    """Count the distinct awards that each player's latest successful call would keep, add and remove."""
    snapshots = stage(get_latest_per_player(get_successful_calls(responses)))
    existing = prefilter_by_keys(stored_facts, snapshots.select("player_id")).select(
        *GRAIN, F.lit(True).alias("held")
    )
    incoming = extract_grains(explode_awards(snapshots), teams).withColumn(
        "held", F.lit(False)
    )
    exists_before = F.col("before")
    exists_after = F.col("after")
    conditions = {
        "awards_kept": exists_before & exists_after,
        "awards_gained": ~exists_before,
        "awards_lost": ~exists_after,
    }
    player_counts = (
        union_by_name(existing, incoming)
        .groupBy(*GRAIN)
        .agg(
            F.bool_or("held").alias("before"), F.bool_or(~F.col("held")).alias("after")
        )
        .groupBy("player_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return (
        snapshots.select("player_id", "response_id")
        .join(player_counts, "player_id", "left")
        .fillna(0, list(conditions))
        .withColumn(
            "loses_all",
            (F.col("awards_lost") > 0)
            & (F.col("awards_kept") + F.col("awards_gained") == 0),
        )
    )


def fact_refresh_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how a per-player refresh would affect each player's stored awards, without modifying them."""
    inputs = Inputs(spark, data_dir)
    return preview_refresh(inputs.stored_facts, inputs.api_responses, inputs.teams)
