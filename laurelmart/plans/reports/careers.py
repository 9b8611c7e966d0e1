"""Per-player career summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.numbers import start_year
from laurelmart.plans.facts.tables import UNKNOWN_TEAM_ID
from laurelmart.schemas import GRAIN
from laurelmart.sources.inputs import Inputs


def longest_streak(values: Column) -> Column:
    """Return the length of the longest consecutive sequence in an array of distinct integers, or 0 if empty."""
    starts = F.sort_array(F.array_except(values, F.transform(values, lambda x: x + 1)))
    ends = F.sort_array(F.array_except(values, F.transform(values, lambda x: x - 1)))
    return F.zeroifnull(
        F.array_max(F.zip_with(starts, ends, lambda start, end: end - start + 1))
    )


def summarize_careers(facts: DataFrame) -> DataFrame:
    """Compute each player's distinct award count, team count, main team, year range and longest award streak."""
    # Years have four digits, so the collected set stays small regardless of a player's award count.
    per_team = (
        facts.select(*GRAIN)
        .distinct()
        .groupBy("player_id", "team_id")
        .agg(
            F.count("*").alias("awards"),
            F.collect_set(start_year(F.col("season"))).alias("years"),
        )
    )
    # After exploding years, use only the first row per player and team to avoid double counting.
    is_first_row = F.zeroifnull("nth_year") == 0
    is_first_known_team_row = is_first_row & (F.col("team_id") != UNKNOWN_TEAM_ID)
    team_sort_key = F.struct((-F.col("awards")).alias("fewness"), "team_id")
    years = F.col("years")
    return (
        per_team.select(
            "player_id",
            "team_id",
            "awards",
            F.posexplode_outer("years").alias("nth_year", "year"),
        )
        .groupBy("player_id")
        .agg(
            F.sum(F.when(is_first_row, F.col("awards"))).alias("awards"),
            F.count_if(is_first_known_team_row).alias("teams"),
            F.min(F.when(is_first_known_team_row, team_sort_key))["team_id"].alias(
                "main_team_id"
            ),
            F.collect_set("year").alias("years"),
        )
        .select(
            "player_id",
            "awards",
            "teams",
            "main_team_id",
            F.array_min(years).alias("first_year"),
            F.array_max(years).alias("last_year"),
            F.size(years).cast("bigint").alias("honoured_years"),
            longest_streak(years).cast("bigint").alias("longest_streak"),
        )
    )


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's awards, teams, year range and longest streak of award seasons from the fact table."""
    return summarize_careers(Inputs(spark, data_dir).stored_facts)
