"""Audit of past loads, each identified by its load timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.aggregates import total
from laurelmart.operators.ordering import with_preceding_aggregates
from laurelmart.operators.rows import union_by_name
from laurelmart.sources.inputs import Inputs


def audit_loads(facts: DataFrame) -> DataFrame:
    """Count each load's rows, players, id gaps and rows whose id collides with another load."""
    id_counts = facts.groupBy("fh_proceso", "id").agg(F.count("*").alias("rows"))
    gaps = with_preceding_aggregates(
        id_counts, ["fh_proceso"], ["id"], latest={"previous": F.col("id")}
    ).select(
        "fh_proceso",
        "id",
        "rows",
        (F.col("id") - (F.col("previous") + 1)).alias("skipped"),
    )
    # Derive collisions by subtracting rows whose id is in only one load. This avoids a join on id, which may be skewed.
    non_colliding = (
        id_counts.groupBy("id")
        .agg(
            F.count("*").alias("loads"),
            F.max("fh_proceso").alias("fh_proceso"),
            F.sum("rows").alias("unshared_rows"),
        )
        .filter(F.col("loads") == 1)
        .select("fh_proceso", "unshared_rows")
    )
    return (
        union_by_name(
            gaps, non_colliding, facts.select("fh_proceso", "player_id").distinct()
        )
        .groupBy("fh_proceso")
        .agg(
            total("rows").alias("row_count"),
            F.count("player_id").alias("players"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.count_if(F.col("skipped") > 0).alias("id_gaps"),
            F.zeroifnull(F.max("skipped")).alias("longest_gap"),
            (total("rows") - total("unshared_rows")).alias("colliding_rows"),
        )
    )


def fact_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, id gaps and id collisions for each past load in the fact table."""
    return audit_loads(Inputs(spark, data_dir).stored_facts)
