"""Checks for unmatched or ambiguous team names, which cause a load to drop or duplicate awards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.numbers import integer_or_null
from laurelmart.operators.clusters import label_clusters
from laurelmart.operators.joins import lookup_join
from laurelmart.operators.ordering import with_row_numbers
from laurelmart.operators.rows import first_per_key
from laurelmart.operators.spelling import fuzzy_join, build_single_edit_edges
from laurelmart.plans.facts.build import group_teams_by_name
from laurelmart.scratch import stage
from laurelmart.sources.inputs import Inputs

# Maximum edit distance between an unmatched name and a suggested team name.
MAX_EDITS = 3


def _count_awards_by_team_name(awards: DataFrame, name: str) -> DataFrame:
    return awards.groupBy(F.upper("team").alias(name)).agg(
        F.count("*").alias("award_rows")
    )


def find_ambiguous_team_names(teams: DataFrame, awards: DataFrame) -> DataFrame:
    """Find names shared by multiple teams and count the extra fact rows caused by the join fan-out."""
    ambiguous = (
        group_teams_by_name(teams)
        .filter(F.col("team_count") > 1)
        .withColumnRenamed("team", "team_text")
    )
    award_rows = F.zeroifnull("award_rows")
    return ambiguous.join(
        _count_awards_by_team_name(awards, "team_text"), "team_text", "left"
    ).withColumns(
        {"award_rows": award_rows, "extra_rows": award_rows * (F.col("team_count") - 1)}
    )


def suggest_teams(
    awards: DataFrame, teams: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Suggest the closest team by edit distance for each unmatched team name, breaking ties by lowest id."""
    team_names = teams.select(
        F.upper("full_name").alias("name"),
        F.col("id").alias("suggested_team_id"),
        F.col("full_name").alias("suggested_name"),
    ).distinct()
    award_teams = awards.select(F.upper("team").alias("team_text"), "person_id")
    unmatched = stage(
        lookup_join(
            award_teams,
            team_names.select(F.col("name").alias("team_text")),
            ["team_text"],
            "left_anti",
        )
        .groupBy("team_text")
        .agg(
            F.count("*").alias("award_rows"),
            F.count_distinct(integer_or_null(F.col("person_id"))).alias("players"),
        )
    )
    candidates = fuzzy_join(
        unmatched.select("team_text"), "team_text", team_names, "name", max_edits
    ).drop("name")
    best_matches = first_per_key(
        candidates, ["team_text"], ["edit_distance", "suggested_team_id"]
    )
    return unmatched.join(best_matches, "team_text", "left")


def cluster_team_spellings(awards: DataFrame) -> DataFrame:
    """Cluster team name spellings transitively linked by single edits, using the most frequent as canonical."""
    # Assign node ids by descending frequency, so each cluster's lowest id is its canonical spelling.
    spellings = with_row_numbers(
        _count_awards_by_team_name(awards.filter(F.col("team") != ""), "spelling"),
        "node",
        order=[F.desc("award_rows"), "spelling"],
    )
    clustered = stage(
        label_clusters(
            spellings, "node", build_single_edit_edges(spellings, "node", "spelling")
        )
    )
    canonical = spellings.select(
        F.col("node").alias("cluster_id"), F.col("spelling").alias("main_spelling")
    )
    return lookup_join(clustered, canonical, ["cluster_id"]).select(
        "spelling",
        "award_rows",
        "main_spelling",
        F.col("cluster_size").alias("family_size"),
    )


def ambiguous_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report team names that map to multiple ids and silently fan out fact rows."""
    inputs = Inputs(spark, data_dir)
    return find_ambiguous_team_names(inputs.teams, inputs.raw_awards)


def unmatched_team_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched team names that cause the load to drop awards, each with its best fuzzy match."""
    inputs = Inputs(spark, data_dir)
    return suggest_teams(inputs.raw_awards, inputs.teams)


def team_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team name spellings as the basis for an alias table."""
    return cluster_team_spellings(Inputs(spark, data_dir).raw_awards)
