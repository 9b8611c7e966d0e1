"""Streaming ingestion and state tracking for awards API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.operators.joins import lookup_join, prefilter_by_keys, anti_join
from laurelmart.plans.calls.outcomes import (
    ANSWERED_AWARDS,
    FAILED_CALLS,
    answered_awards,
    classify_calls,
)
from laurelmart.plans.harvest.store import harvest_state
from laurelmart.scratch import stage
from laurelmart.session import run_concurrently
from laurelmart.sources.answers import (
    CALL_ORDER,
    summarize_calls,
    get_latest_per_player,
)
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.warehouse import Transaction, Table, Warehouse
from laurelmart.streaming.replay import replay_as_stream
from laurelmart.streaming.runner import process_available_batches

# IDs of all ingested calls, regardless of outcome.
LANDED_CALLS = Table("landed_calls", schemas.schema(response_id=schemas.BIGINT))

# All calls reflected in the download states, without their payloads.
CALL_LEDGER = Table(
    "call_ledger",
    schemas.schema(
        schemas.select_fields(schemas.API_RESPONSES, ["player_id", *CALL_ORDER]),
        failed=schemas.BOOLEAN,
        award_rows=schemas.BIGINT,
    ),
)

HARVEST_STATES = Table(
    "harvest_states",
    schemas.schema(
        player_id=schemas.BIGINT,
        calls=schemas.BIGINT,
        failures=schemas.BIGINT,
        last_good_at=schemas.TIMESTAMP,
        award_rows=schemas.BIGINT,
        harvest_state=schemas.STRING,
        failures_since=schemas.BIGINT,
    ),
)


def _stage_new_calls(
    calls: DataFrame, batch_df: DataFrame, processed_calls: DataFrame
) -> DataFrame:
    """Stage the distinct ``calls`` from ``batch_df`` that are not in ``processed_calls``."""
    processed_ids = prefilter_by_keys(
        processed_calls.select("response_id"), batch_df.select("response_id").distinct()
    )
    return stage(anti_join(calls, processed_ids))


def land_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Append each call's awards exactly once, and quarantine failed calls with their payloads."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_calls = _stage_new_calls(
            classify_calls(batch_df), batch_df, txn.read(LANDED_CALLS)
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(ANSWERED_AWARDS, answered_awards(new_calls)),
            lambda: txn.append(FAILED_CALLS, new_calls.filter("failed")),
            lambda: txn.append(LANDED_CALLS, new_calls),
        )

    process_available_batches(warehouse, "land_responses", responses, process_batch)


def compute_player_states(calls: DataFrame) -> DataFrame:
    """Compute each player's download state from their full, deduplicated call history."""
    latest_success = get_latest_per_player(calls.filter(~F.col("failed"))).select(
        "player_id", F.struct(*CALL_ORDER).alias("last_good"), "award_rows"
    )
    is_after_last_success = F.col("last_good").isNull() | (
        F.struct(*CALL_ORDER) > F.col("last_good")
    )
    return (
        lookup_join(calls.drop("award_rows"), latest_success, ["player_id"], "left")
        .groupBy("player_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_if("failed").alias("failures"),
            F.max("last_good.requested_at").alias("last_good_at"),
            F.max("award_rows").alias("award_rows"),
            harvest_state(F.max("award_rows")).alias("harvest_state"),
            F.count_if(is_after_last_success).alias("failures_since"),
        )
    )


def track_harvest(warehouse: Warehouse, responses: DataFrame) -> None:
    """Incrementally update each player's download state.

    A late-arriving successful call can change the failure count since the last success, so the state
    of each player in a batch is recomputed from the call ledger. The ledger is a table rather than
    an array per player, so it supports any number of calls for one player.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_calls = _stage_new_calls(
            summarize_calls(batch_df), batch_df, txn.read(CALL_LEDGER)
        )
        txn.append(CALL_LEDGER, new_calls)
        player_ids = new_calls.select("player_id").distinct()
        call_history = stage(txn.matching(CALL_LEDGER, player_ids))
        txn.upsert(HARVEST_STATES, compute_player_states(call_history), player_ids)

    process_available_batches(warehouse, "harvest_states", responses, process_batch)


def land_responses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded responses as a stream, ingesting each once, and return the parsed award rows."""
    warehouse = Warehouse.fresh(spark)
    replay_as_stream(
        Inputs(spark, data_dir),
        "api_responses",
        lambda stream: land_responses(warehouse, stream),
    )
    return warehouse.read(ANSWERED_AWARDS)


def harvest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded calls as a stream and return each player's download state."""
    warehouse = Warehouse.fresh(spark)
    replay_as_stream(
        Inputs(spark, data_dir),
        "api_responses",
        lambda stream: track_harvest(warehouse, stream),
    )
    return warehouse.read(HARVEST_STATES)
