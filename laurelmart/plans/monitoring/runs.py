"""Summarize runs from the event log and find players left without facts by an incomplete refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.aggregates import total
from laurelmart.operators.joins import lookup_join
from laurelmart.plans.monitoring.events import failed, killed, succeeded
from laurelmart.sources.inputs import Inputs


def summarize_runs(events: DataFrame) -> DataFrame:
    """Return each run's event, retry and error counts, time range, last step, outcome and rows loaded."""
    status = (
        F.when(failed(), "failed")
        .when(killed(), "killed")
        .otherwise("succeeded")
        .alias("ending")
    )
    is_loaded = (F.col("step") == "load") & (F.col("ending") == "succeeded")
    last_event = F.max(F.struct("started", "event_id", "step", "ending"))
    outcome = (
        F.when(F.bool_or(is_loaded), "loaded")
        .when(last_event.ending == "succeeded", "incomplete")
        .otherwise(last_event.ending)
    )
    return (
        events.select(
            "event_id",
            "run_id",
            "step",
            "attempt",
            "started",
            "ended",
            "rows_handled",
            status,
        )
        .distinct()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(F.col("ending") == "failed").alias("errors"),
            F.min("started").alias("began_at"),
            F.max("ended").alias("ended_at"),
            last_event.step.alias("last_step"),
            outcome.alias("outcome"),
            total("rows_handled", where=is_loaded).alias("rows_loaded"),
        )
    )


def find_lost_players(events: DataFrame) -> DataFrame:
    """Find players whose facts were deleted by a refresh and not reloaded by one since."""
    refreshes = events.filter(
        succeeded() & (F.col("run_mode") == "refresh") & F.col("player_id").isNotNull()
    )
    loads = refreshes.filter(F.col("step") == "load")
    last_loads = loads.groupBy("player_id").agg(F.max("started").alias("last_load_at"))
    deletes = refreshes.filter(F.col("step") == "delete").select(
        "player_id", "started", "event_id", "run_id"
    )
    first_delete = F.min(F.struct("started", "event_id", "run_id"))
    return (
        lookup_join(deletes, last_loads, ["player_id"], "left")
        .filter(
            F.col("last_load_at").isNull() | (F.col("started") > F.col("last_load_at"))
        )
        .distinct()
        .groupBy("player_id")
        .agg(
            first_delete.started.alias("lost_since"),
            first_delete.run_id.alias("lost_in_run"),
            F.count("*").alias("open_deletes"),
            F.max("last_load_at").alias("last_load_at"),
        )
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load run's outcome, last step, retry and error counts, and rows loaded."""
    return summarize_runs(Inputs(spark, data_dir).run_events)


def lost_player_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players whose facts were deleted by a refresh and not reloaded by a later one."""
    return find_lost_players(Inputs(spark, data_dir).run_events)
