"""Player identity checks: potentially misattributed awards and players with multiple ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.operators.clusters import label_clusters, link_by_shared_key
from laurelmart.operators.joins import lookup_join
from laurelmart.plans.ingest.cleaning import filter_valid_id_awards
from laurelmart.scratch import stage
from laurelmart.sources.inputs import Inputs

# Two ids resolve to the same person if they have awards that match on all of these columns.
PERSON_MATCH_KEY = ("first_name", "last_name", "team", "season")


def _names_differ(left_col: str, right_col: str) -> Column:
    """Return whether two names differ, ignoring case and surrounding spaces; null if either is blank."""
    left, right = (
        F.nullif(F.upper(F.trim(name)), F.lit("")) for name in (left_col, right_col)
    )
    return left != right


def find_name_conflicts(awards: DataFrame, players: DataFrame) -> DataFrame:
    """Find player names on awards that differ from the player dimension's name for the same id."""
    award_renames = {"first_name": "award_first_name", "last_name": "award_last_name"}
    dim_renames = {"first_name": "listed_first_name", "last_name": "listed_last_name"}
    award_names = stage(
        filter_valid_id_awards(awards)
        .withColumnsRenamed(award_renames)
        .groupBy("player_id", *award_renames.values())
        .agg(F.count("*").alias("award_rows"))
    )
    dim_names = (
        players.select(F.col("id").alias("player_id"), *dim_renames)
        .withColumnsRenamed(dim_renames)
        .distinct()
    )
    return (
        lookup_join(award_names, dim_names, ["player_id"])
        .filter(
            _names_differ("award_first_name", "listed_first_name")
            | _names_differ("award_last_name", "listed_last_name")
        )
        .select(
            "player_id", *award_renames.values(), *dim_renames.values(), "award_rows"
        )
    )


def cluster_player_ids(awards: DataFrame) -> DataFrame:
    """Cluster ids that resolve to the same person, labelling each with its cluster's lowest id and size."""
    match_cols = [
        F.upper(F.nullif(F.col(name), F.lit(""))).alias(name)
        for name in PERSON_MATCH_KEY
    ]
    player_keys = stage(
        filter_valid_id_awards(awards).select("player_id", *match_cols).distinct()
    )
    edges = link_by_shared_key(player_keys.dropna(), "player_id", PERSON_MATCH_KEY)
    return label_clusters(
        player_keys.select("player_id").distinct(), "player_id", edges
    )


def player_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report name mismatches between the awards and the player dimension, which supplies the fact table's names."""
    inputs = Inputs(spark, data_dir)
    return find_name_conflicts(inputs.raw_awards, inputs.players)


def player_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster source ids that belong to the same person, so their awards can be counted together."""
    return cluster_player_ids(Inputs(spark, data_dir).raw_awards)
