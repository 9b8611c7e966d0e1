"""Approximate aggregations over the raw awards. Only fixed-size sketches are shuffled, not the raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.aggregates import total
from laurelmart.functions.numbers import integer_or_null
from laurelmart.operators.rows import union_by_name
from laurelmart.sources.inputs import Inputs

# 2**14 buckets give a standard error of 0.8 percent.
HLL_BITS = 14

# Tracking this many values keeps the count error below 0.1 percent of the total row count.
MAX_TRACKED_VALUES = 4096

# Minimum estimated fraction of rows for a value to be reported as a hot key.
HOT_KEY_THRESHOLD = 0.015


def estimate_players_per_season(awards: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct player counts, per season and overall."""
    per_season = awards.groupBy("season").agg(
        F.count("*").alias("award_rows"),
        F.hll_sketch_agg(integer_or_null(F.col("person_id")), HLL_BITS).alias("sketch"),
    )
    overall = per_season.agg(
        total("award_rows").alias("award_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return union_by_name(
        per_season.withColumn("is_total", F.lit(False)),
        overall.withColumn("is_total", F.lit(True)),
    ).select(
        "is_total",
        "season",
        "award_rows",
        F.hll_sketch_estimate("sketch").alias("approx_players"),
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find values of the string ``columns``, including null, estimated to occur in at least ``min_fraction`` of rows."""
    k = min(int(1 / min_fraction) + 1, MAX_TRACKED_VALUES)
    top_k_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function(
                "approx_top_k", F.col(name), F.lit(k), F.lit(MAX_TRACKED_VALUES)
            ).alias("top"),
        )
        for name in columns
    ]
    return (
        df.agg(F.count("*").alias("total_rows"), F.array(*top_k_exprs).alias("tops"))
        .select("total_rows", F.inline("tops"))
        .select(
            "column_name",
            F.inline("top").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= min_fraction * F.col("total_rows"))
    )


def approx_players_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players in the raw awards, per season and overall."""
    return estimate_players_per_season(Inputs(spark, data_dir).raw_awards)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report players, teams and seasons frequent enough to skew a join or distribution key."""
    return find_hot_keys(
        Inputs(spark, data_dir).raw_awards, ["person_id", "team", "season"]
    )
