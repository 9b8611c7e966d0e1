"""A change feed derived from API responses, each of which is a full snapshot of one player."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.numbers import cleaned_rank
from laurelmart.operators.ordering import with_preceding_aggregates
from laurelmart.scratch import stage
from laurelmart.sources.answers import CALL_ORDER, explode_awards, get_successful_calls
from laurelmart.sources.inputs import Inputs

# The natural key of an award within a snapshot.
AWARD_KEY = (
    "team",
    "description",
    "all_nba_team_number",
    "season",
    "award_type",
    "subtype1",
    "subtype2",
)


def detect_award_changes(responses: DataFrame) -> DataFrame:
    """Return the awards added or removed in each successful call, relative to the player's previous snapshot."""
    call_cols = ["player_id", "response_id", "requested_at"]
    snapshots = stage(
        get_successful_calls(responses)
        .drop("award_rows")
        .dropDuplicates(["response_id"])
    )
    calls_with_previous = with_preceding_aggregates(
        snapshots.select(*call_cols),
        ["player_id"],
        CALL_ORDER,
        latest={"previous": F.col("response_id")},
    )
    # Pair each call with both snapshots to compare: its own and the previous one.
    snapshot_refs = calls_with_previous.filter(F.col("previous").isNotNull()).select(
        *call_cols, F.explode(F.array("previous", "response_id")).alias("snapshot_id")
    )
    payloads = snapshots.select(
        F.col("response_id").alias("snapshot_id"), "headers", "entries"
    )
    is_current = F.col("snapshot_id") == F.col("response_id")
    return (
        explode_awards(
            payloads.join(snapshot_refs, "snapshot_id"),
            keep=[*call_cols, "snapshot_id"],
        )
        .withColumns(
            {
                "team": F.upper("team"),
                "all_nba_team_number": cleaned_rank(F.col("all_nba_team_number")),
            }
        )
        .groupBy(*call_cols, *AWARD_KEY)
        .agg(
            F.bool_or(is_current).alias("in_later"),
            F.bool_or(~is_current).alias("in_earlier"),
        )
        .filter(F.col("in_later") != F.col("in_earlier"))
        .select(
            *call_cols,
            F.when(F.col("in_later"), "added")
            .otherwise("removed")
            .alias("change_type"),
            *AWARD_KEY,
        )
    )


def award_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the awards added or removed between consecutive snapshots of each player."""
    return detect_award_changes(Inputs(spark, data_dir).api_responses)
