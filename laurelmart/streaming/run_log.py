"""Streaming jobs that monitor the event log of load runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.functions.times import hour_start, time_bucket
from laurelmart.operators.joins import lookup_join, prefilter_by_keys
from laurelmart.operators.rows import union_by_name
from laurelmart.plans.monitoring.alerts import raised_alerts
from laurelmart.plans.monitoring.events import TIMEOUT_SECONDS, failed, succeeded
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.warehouse import Transaction, Table, Warehouse
from laurelmart.streaming.replay import replay_as_stream
from laurelmart.streaming.runner import deduplicate_stream, process_available_batches

# Maximum gap between consecutive failures of a step within one incident.
BURST_GAP = timedelta(minutes=30)

# Maximum time allowed between a delete and a completed load in the same run.
LOAD_DEADLINE = timedelta(minutes=10)

ALERT_DIGEST = Table(
    "alert_digest",
    schemas.schema(
        hour_start=schemas.TIMESTAMP,
        alert_type=schemas.STRING,
        title=schemas.STRING,
        alerts=schemas.BIGINT,
        first_at=schemas.TIMESTAMP,
        last_at=schemas.TIMESTAMP,
        max_elapsed_s=schemas.SECONDS,
    ),
)

INCIDENTS = Table(
    "incidents",
    schemas.schema(
        step=schemas.STRING,
        began_at=schemas.TIMESTAMP,
        last_at=schemas.TIMESTAMP,
        failures=schemas.BIGINT,
        failed_retries=schemas.BIGINT,
    ),
)

FINISHED_LOADS = Table(
    "finished_loads", schemas.select_fields(schemas.RUN_EVENTS, ["run_id", "ended"])
)

# Deletes with no matching load yet. A delete is overdue once its deadline has passed.
UNANSWERED_DELETES = Table(
    "unanswered_deletes",
    schemas.schema(
        schemas.select_fields(
            schemas.RUN_EVENTS, ["event_id", "run_id", "run_mode", "player_id"]
        ),
        deleted_at=schemas.TIMESTAMP,
        deadline=schemas.TIMESTAMP,
    ),
)


def digest_alerts(
    warehouse: Warehouse, events: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS
) -> None:
    """Incrementally aggregate alerts by clock hour, type and title."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_alerts = batch_df.select(
            hour_start(F.col("started")).alias("hour_start"),
            "alert_type",
            "title",
            F.lit(1).alias("alerts"),
            F.col("started").alias("first_at"),
            F.col("started").alias("last_at"),
            F.col("elapsed_s").alias("max_elapsed_s"),
        )
        digest = (
            union_by_name(new_alerts, txn.read(ALERT_DIGEST))
            .groupBy("hour_start", "alert_type", "title")
            .agg(
                F.sum("alerts").alias("alerts"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.max("max_elapsed_s").alias("max_elapsed_s"),
            )
        )
        txn.replace(ALERT_DIGEST, digest)

    alerts = raised_alerts(events, timeout_seconds).select(
        "event_id", "alert_type", "title", "started", "elapsed_s"
    )
    process_available_batches(
        warehouse, "alert_digest", deduplicate_stream(alerts), process_batch
    )


def merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each step's ``bursts`` by merging those that overlap or are at most ``gap`` apart.

    Bursts that start in the same time bucket of width ``gap`` always belong together and are
    pre-aggregated. The window then processes one row per bucket, regardless of the number of failures.
    """
    agg_exprs = [
        F.min("began_at").alias("began_at"),
        F.max("last_at").alias("last_at"),
        F.sum("failures").alias("failures"),
        F.sum("failed_retries").alias("failed_retries"),
    ]
    step_window = Window.partitionBy("step").orderBy("slot")
    session_end = F.max("last_at").over(
        step_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    return (
        bursts.groupBy("step", time_bucket(F.col("began_at"), gap).alias("slot"))
        .agg(*agg_exprs)
        .withColumn("opens", F.col("began_at") > session_end)
        .withColumn("burst", F.count_if("opens").over(step_window))
        .groupBy("step", "burst")
        .agg(*agg_exprs)
        .drop("burst")
    )


def group_failures(
    warehouse: Warehouse, events: DataFrame, gap: timedelta = BURST_GAP
) -> None:
    """Incrementally group each step's failures into incidents. A late-arriving failure may merge two incidents."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_bursts = batch_df.select(
            "step",
            F.col("started").alias("began_at"),
            F.col("started").alias("last_at"),
            F.lit(1).alias("failures"),
            (F.col("attempt") > 1).cast("int").alias("failed_retries"),
        )
        txn.replace(
            INCIDENTS, merge_bursts(union_by_name(new_bursts, txn.read(INCIDENTS)), gap)
        )

    failures = events.filter(failed()).select("event_id", "step", "started", "attempt")
    process_available_batches(
        warehouse, "incidents", deduplicate_stream(failures), process_batch
    )


def find_unmatched_deletes(
    deletes: DataFrame, loads: DataFrame, patience: timedelta
) -> DataFrame:
    """Return the ``deletes`` whose run has no load that ended between ``deleted_at`` and ``deadline``.

    Timestamps are grouped into buckets of width ``patience``. A delete is matched if and only if the last
    load in its bucket or the first in the next falls within that interval, so only those two are checked.
    """
    bucket = time_bucket(F.col("ended"), patience)
    boundary_loads = (
        union_by_name(
            loads.select("run_id", bucket.alias("slot"), F.col("ended").alias("own")),
            loads.select(
                "run_id", (bucket - 1).alias("slot"), F.col("ended").alias("next")
            ),
        )
        .groupBy("run_id", "slot")
        .agg(F.max("own").alias("last_of_own"), F.min("next").alias("first_of_next"))
    )
    is_matched = (F.col("last_of_own") >= F.col("deleted_at")) | (
        F.col("first_of_next") <= F.col("deadline")
    )
    bucketed_deletes = deletes.withColumn(
        "slot", time_bucket(F.col("deleted_at"), patience)
    )
    return (
        lookup_join(bucketed_deletes, boundary_loads, ["run_id", "slot"], "left")
        .filter(~F.coalesce(is_matched, F.lit(False)))
        .select(*deletes.columns)
        .distinct()
    )


def watch_deadlines(
    warehouse: Warehouse, events: DataFrame, patience: timedelta = LOAD_DEADLINE
) -> None:
    """Track deletes with no matching load by their deadline. A late-arriving load event still clears its delete."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(FINISHED_LOADS, batch_df.filter(F.col("step") == "load"))
        new_deletes = batch_df.filter(F.col("step") == "delete").withColumns(
            {"deleted_at": F.col("ended"), "deadline": F.col("ended") + F.lit(patience)}
        )
        run_ids = batch_df.select("run_id").distinct()
        loads = prefilter_by_keys(txn.read(FINISHED_LOADS), run_ids)
        txn.merge(
            UNANSWERED_DELETES,
            run_ids,
            lambda existing_df: find_unmatched_deletes(
                union_by_name(existing_df, new_deletes.select(*existing_df.columns)),
                loads,
                patience,
            ),
        )

    process_available_batches(
        warehouse,
        "load_deadlines",
        events.filter(succeeded() & F.col("step").isin("delete", "load")),
        process_batch,
    )


def alert_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full run log as a stream and return the hourly alert digest."""
    warehouse = Warehouse.fresh(spark)
    replay_as_stream(
        Inputs(spark, data_dir),
        "run_events",
        lambda stream: digest_alerts(warehouse, stream),
    )
    return warehouse.read(ALERT_DIGEST)


def error_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full run log as a stream and return each step's failures grouped into incidents."""
    warehouse = Warehouse.fresh(spark)
    replay_as_stream(
        Inputs(spark, data_dir),
        "run_events",
        lambda stream: group_failures(warehouse, stream),
    )
    return warehouse.read(INCIDENTS)


def refresh_deadline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full run log as a stream and return the deletes not followed by a load within ten minutes."""
    warehouse = Warehouse.fresh(spark)
    replay_as_stream(
        Inputs(spark, data_dir),
        "run_events",
        lambda stream: watch_deadlines(warehouse, stream),
    )
    return warehouse.read(UNANSWERED_DELETES)
