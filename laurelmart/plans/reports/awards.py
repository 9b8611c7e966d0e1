"""Award counts by player, team and season. In the fact table, each distinct grain key counts as one award."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laurelmart.functions.aggregates import total
from laurelmart.operators.grouping import distinct_rows
from laurelmart.operators.ordering import with_row_numbers
from laurelmart.operators.rows import union_by_name
from laurelmart.plans.facts.build import with_player_columns
from laurelmart.plans.facts.tables import UNKNOWN_TEAM_ID, PLAYER_COLUMN_MAPPING
from laurelmart.plans.ingest.cleaning import filter_valid_id_awards
from laurelmart.schemas import GRAIN
from laurelmart.scratch import stage
from laurelmart.sources.inputs import Inputs


def rank_players(awards: DataFrame) -> DataFrame:
    """Count distinct raw awards per player id and name, and rank by descending count starting at 1."""
    player_cols = ["player_id", "first_name", "last_name"]
    counts = (
        filter_valid_id_awards(
            distinct_rows(awards.dropna(subset=["first_name", "last_name"]))
        )
        .groupBy(*player_cols)
        .agg(F.count("*").alias("award_count"))
    )
    return with_row_numbers(
        counts, "frequency_rank", order=[F.desc("award_count"), *player_cols]
    )


def roll_up_awards(facts: DataFrame) -> DataFrame:
    """Count awards, ranked awards and players per team and season, with team subtotals and a grand total."""
    level = F.lit(["team_season", "team", "all"])[
        (F.grouping("team_id") + F.grouping("season")).cast("int")
    ]
    rollup_counts = (
        facts.select(*GRAIN)
        .distinct()
        .rollup("team_id", "season")
        .agg(
            level.alias("total_level"),
            F.count("*").alias("awards"),
            F.count_if(F.col("all_nba_team_number") > 0).alias("ranked_awards"),
            F.count_distinct("player_id").alias("players"),
        )
    )
    # A rollup over empty input has no grand total row, so union a placeholder to guarantee one.
    placeholder_total = facts.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("total_level")
    )
    return (
        union_by_name(rollup_counts, placeholder_total)
        .groupBy("total_level", "team_id", "season")
        .agg(
            *(
                total(name).alias(name)
                for name in ("awards", "ranked_awards", "players")
            )
        )
    )


def get_top_players(facts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` player ids by award count per team and season, breaking ties by lowest id.

    Spark also applies the rank limit before the shuffle, so each task emits at most ``top_n`` rows per group.
    """
    rank_window = Window.partitionBy("team_id", "season").orderBy(
        F.desc("awards"), "player_id"
    )
    return (
        facts.filter(
            (F.col("team_id") != UNKNOWN_TEAM_ID) & F.col("season").isNotNull()
        )
        .select(*GRAIN)
        .distinct()
        .groupBy("team_id", "season", "player_id")
        .agg(F.count("*").alias("awards"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )


def get_top_players_with_names(
    facts: DataFrame, players: DataFrame, top_n: int = 3
) -> DataFrame:
    """Join player names onto the result of :func:`get_top_players`; names are null for unknown players."""
    return (
        with_player_columns(stage(get_top_players(facts, top_n)), players)
        .withColumnsRenamed(PLAYER_COLUMN_MAPPING)
        .select(
            "team_id",
            "season",
            "place",
            "player_id",
            "first_name",
            "last_name",
            "awards",
        )
    )


def awards_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report award counts per player id and name, ranked in descending order."""
    return rank_players(Inputs(spark, data_dir).raw_awards)


def awards_team_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report award and distinct player counts by team and season, with team subtotals and a grand total."""
    return roll_up_awards(Inputs(spark, data_dir).stored_facts)


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three players by award count for each team and season."""
    inputs = Inputs(spark, data_dir)
    return get_top_players_with_names(inputs.stored_facts, inputs.players)
