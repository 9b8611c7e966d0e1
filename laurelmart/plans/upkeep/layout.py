"""Partition the fact table by season. The rewrite also compacts the deletes and small files left by refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laurelmart.plans.facts import build
from laurelmart.plans.facts.tables import FACTS, create_seeded_warehouse, season_folder
from laurelmart.reporting import Report, report_metrics
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.warehouse import Warehouse


def partition_by_season(warehouse: Warehouse) -> Report:
    """Rewrite the fact table partitioned by season and sorted by player; later writes keep this layout.

    Large seasons are split across multiple files.
    """
    with warehouse.change() as txn:
        txn.lay_out(FACTS)
        rows_written = txn.replace(FACTS, build.by_season(txn.read(FACTS)))
    return report_metrics("season layout", rows_written=rows_written)


def read_season(warehouse: Warehouse, season: str | None) -> DataFrame:
    """Read one season's facts, pruning the files in other season partitions."""
    target_season = F.lit(season).cast("string")
    partition = F.regexp_extract("_metadata.file_path", r"/part=([^/]+)/[^/]+\z", 1)
    pruned_facts = warehouse.change().read(
        FACTS, where=partition.isin(season_folder(target_season), "")
    )
    return pruned_facts.filter(F.col("season").eqNullSafe(target_season))


def compute_season_distribution(facts: DataFrame, total_rows: int) -> DataFrame:
    """Compute each season's share of a stored table's ``total_rows``, its file count and whether its files are sorted."""
    row_locations = facts.select(
        "season",
        "player_id",
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index"),
    )
    prev_player_id = F.lag("player_id").over(
        Window.partitionBy("file", "season").orderBy("row_index")
    )
    return (
        row_locations.withColumn("previous", prev_player_id)
        .groupBy("season")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("player_id").alias("players"),
            F.min("player_id").alias("min_player_id"),
            F.max("player_id").alias("max_player_id"),
            (F.count("*") / total_rows).alias("row_share"),
            F.count_if(F.col("previous").isNull()).alias("file_count"),
            (F.count_if(F.col("previous") > F.col("player_id")) == 0).alias(
                "files_sorted"
            ),
        )
    )


def fact_season_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table's row distribution after partitioning by season and sorting by player."""
    warehouse = create_seeded_warehouse(Inputs(spark, data_dir))
    rows_written = partition_by_season(warehouse)["rows_written"]
    return compute_season_distribution(warehouse.read(FACTS), rows_written)
