"""Pre-load profiling of the three source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.operators.profiling import compute_column_profile, profile_table
from laurelmart.operators.rows import union_by_name
from laurelmart.sources.inputs import Inputs


def _union_profiles(**profiles: DataFrame) -> DataFrame:
    return union_by_name(
        *(
            profile.select(F.lit(name).alias("table_name"), "*")
            for name, profile in profiles.items()
        )
    )


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, duplicates, distinct keys and all-null columns for teams, players and raw awards."""
    inputs = Inputs(spark, data_dir)
    return _union_profiles(
        teams=profile_table(inputs.teams, key="id"),
        players=profile_table(inputs.players, key="id"),
        raw_awards=profile_table(inputs.raw_awards, key="person_id"),
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type, null count, distinct count and max length for each column of teams, players and raw awards."""
    inputs = Inputs(spark, data_dir)
    return _union_profiles(
        teams=compute_column_profile(inputs.teams),
        players=compute_column_profile(inputs.players),
        raw_awards=compute_column_profile(inputs.raw_awards),
    )
