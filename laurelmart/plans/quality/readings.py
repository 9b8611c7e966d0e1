"""Parsing checks on the raw awards: rank parser comparison and strict cast violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.numbers import (
    cleaned_rank,
    integer_or_null,
    strict_rank,
    whole_number_or_null,
)
from laurelmart.functions.text import replace_bracketed, without_literal
from laurelmart.plans.ingest.cleaning import is_unparsable_date
from laurelmart.sources.inputs import Inputs


class CastViolation(ValueError):
    """Raised when a raw value cannot be cast to its column's target type."""


def compare_rank_parsers(awards: DataFrame) -> DataFrame:
    """Return each distinct rank string with the output of each cleaning step and integer parser."""
    rank_text = F.col("rank_text")
    without_point_zero = without_literal(rank_text, ".0")
    return (
        awards.groupBy(F.col("all_nba_team_number").alias("rank_text"))
        .agg(F.count("*").alias("award_rows"))
        .withColumns(
            {
                "without_point_zero": without_point_zero,
                "without_brackets": replace_bracketed(without_point_zero, "0"),
                "strict_rank": strict_rank(rank_text),
                "cleaned_rank": cleaned_rank(rank_text),
            }
        )
    )


def find_cast_violations(awards: DataFrame, strict: bool = False) -> DataFrame:
    """Return the id, rank and date values that cannot be cast, with their row counts.

    Only the id is required, and the source uses a parenthesized rank to indicate a missing value.
    If ``strict`` is set, any violation raises :class:`CastViolation`.
    """
    rank = F.col("all_nba_team_number")
    violation_conditions = {
        "person_id": integer_or_null(F.col("person_id")).isNull(),
        "all_nba_team_number": (
            (rank != "")
            & ~(rank.startswith("(") & rank.endswith(")"))
            & whole_number_or_null(rank).isNull()
        ),
        "award_month": is_unparsable_date(F.col("award_month")),
        "award_week": is_unparsable_date(F.col("award_week")),
    }
    violation_structs = [
        F.when(
            condition,
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("bad_value")),
        )
        for name, condition in violation_conditions.items()
    ]
    violations = (
        awards.select(F.inline(F.array(*violation_structs)))
        .filter(F.col("column_name").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("award_rows"))
    )
    if strict and (
        most_common := violations.orderBy(
            F.desc("award_rows"), "column_name", "bad_value"
        ).first()
    ):
        raise CastViolation(
            f"{most_common.column_name} holds {most_common.bad_value!r} in {most_common.award_rows} rows"
        )
    return violations


def rank_text_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each cleaning step and integer parser handles every distinct rank string."""
    return compare_rank_parsers(Inputs(spark, data_dir).raw_awards)


def strict_cast_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every raw value that would abort a strictly typed load."""
    return find_cast_violations(Inputs(spark, data_dir).raw_awards)
