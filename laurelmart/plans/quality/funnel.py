"""Row count reconciliation from the raw awards to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.aggregates import total
from laurelmart.functions.numbers import cleaned_rank, integer_or_null
from laurelmart.operators.grouping import count_by_row
from laurelmart.operators.joins import lookup_join
from laurelmart.plans.facts.build import group_teams_by_name
from laurelmart.scratch import stage
from laurelmart.sources.inputs import Inputs, Dimensions


def compute_load_funnel(awards: DataFrame, members: Dimensions) -> DataFrame:
    """Count duplicate, quarantined, unmatched, fanned-out, merged and loaded rows per season.

    Counts are aggregated at progressively coarser grains: distinct raw row, distinct award, player, season.
    """
    distinct_awards = (
        count_by_row(awards, "count")
        .groupBy(
            "season",
            integer_or_null(F.col("person_id")).alias("player_id"),
            F.upper("team").alias("team"),
            "description",
            cleaned_rank(F.col("all_nba_team_number")).alias("rank"),
            "award_type",
            "subtype1",
            "subtype2",
        )
        .agg(F.sum("count").alias("copies"), F.count("*").alias("spellings"))
    )
    # Each distinct award yields one fact row per matching team, regardless of how many raw variants it has.
    has_valid_id = F.col("player_id").isNotNull()
    team_count = F.col("team_count")
    variant_count = F.col("spellings")
    agg_exprs = {
        "raw_rows": total("copies"),
        "repeated_rows": total(F.col("copies") - variant_count),
        "bad_id_rows": total(variant_count, where=~has_valid_id),
        "no_team_rows": total(variant_count, where=has_valid_id & team_count.isNull()),
        "extra_team_rows": total(variant_count * (team_count - 1), where=has_valid_id),
        "merged_rows": total((variant_count - 1) * team_count, where=has_valid_id),
        "fact_rows": total(team_count, where=has_valid_id),
    }
    player_counts = stage(
        lookup_join(
            distinct_awards, group_teams_by_name(members.teams), ["team"], "left"
        )
        .groupBy("season", "player_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    known_players = members.players.select(
        F.col("id").alias("player_id"), F.lit(True).alias("listed")
    ).distinct()
    return (
        lookup_join(player_counts, known_players, ["player_id"], "left")
        .groupBy("season")
        .agg(
            *(total(name).alias(name) for name in agg_exprs),
            total("fact_rows", where=F.col("listed").isNull()).alias(
                "unknown_player_rows"
            ),
        )
    )


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each season's raw award count with the fact rows a full rebuild would produce."""
    inputs = Inputs(spark, data_dir)
    return compute_load_funnel(inputs.raw_awards, inputs.members)
