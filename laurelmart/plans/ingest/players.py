"""Load the player table from source records and infer missing players from the awards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.operators.joins import anti_join
from laurelmart.plans.ingest.cleaning import filter_valid_id_awards
from laurelmart.reporting import Report, report_metrics
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.records import read_records_inferred
from laurelmart.sources.warehouse import Table, Warehouse

# Deduplicated player records, each with its number of occurrences in the source.
PLAYER_RECORDS = Table(
    "player_records", schemas.schema(schemas.PLAYERS, copies=schemas.BIGINT)
)

# The listed players, plus an inferred record for each unlisted award recipient.
COMPLETED_PLAYERS = Table(
    "completed_players", schemas.schema(schemas.PLAYERS, inferred=schemas.BOOLEAN)
)


def ingest_player_records(warehouse: Warehouse, path: str) -> Report:
    """Overwrite the player table with the deduplicated JSON records at ``path``, after validating their types."""
    records = read_records_inferred(warehouse.spark, path, schemas.PLAYERS)
    deduplicated = records.groupBy(*records.columns).agg(F.count("*").alias("copies"))
    return report_metrics(
        "player ingest", players=warehouse.replace(PLAYER_RECORDS, deduplicated)
    )


def infer_missing_players(awards: DataFrame, players: DataFrame) -> DataFrame:
    """Infer a record for each ID that has awards but is not in ``players``, using its most frequent full name."""
    has_full_name = F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    name_sort_key = F.struct(
        (-F.col("count")).alias("rarity"), "last_name", "first_name"
    )
    most_frequent_names = (
        filter_valid_id_awards(awards)
        .groupBy(F.col("player_id").alias("id"), "first_name", "last_name")
        .count()
        .groupBy("id")
        .agg(F.min(F.when(has_full_name, name_sort_key)).alias("name"))
    )
    return anti_join(most_frequent_names, players.select("id").distinct()).select(
        "id",
        "name.first_name",
        "name.last_name",
        F.lit(None).cast("boolean").alias("is_active"),
    )


def complete_players(
    warehouse: Warehouse, players: DataFrame, awards: DataFrame
) -> Report:
    """Overwrite the completed table with the listed players and inferred records for the missing ones."""
    listed_players = players.distinct().withColumn("inferred", F.lit(False))
    all_players = listed_players.unionByName(
        infer_missing_players(awards, players).withColumn("inferred", F.lit(True))
    )
    return report_metrics(
        "player completion", players=warehouse.replace(COMPLETED_PLAYERS, all_players)
    )


def players_add_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player table with inferred records for award recipients missing from the source list."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    complete_players(warehouse, inputs.players, inputs.raw_awards)
    return warehouse.read(COMPLETED_PLAYERS)
