"""Incremental fact table updates from streams of API responses or raw awards."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.operators.grouping import scan_partitions_separately
from laurelmart.operators.joins import prefilter_by_keys
from laurelmart.operators.ordering import with_row_numbers
from laurelmart.operators.rows import distinct_except
from laurelmart.plans.facts import build
from laurelmart.plans.facts.refresh import replace_players
from laurelmart.plans.facts.tables import FACTS, create_seeded_warehouse
from laurelmart.plans.ingest.cleaning import (
    QUARANTINED_AWARDS,
    filter_valid_id_awards,
    filter_invalid_id_awards,
)
from laurelmart.scratch import stage
from laurelmart.session import run_concurrently
from laurelmart.sources.answers import (
    CALL_ORDER,
    get_successful_calls,
    get_latest_per_player,
)
from laurelmart.sources.inputs import DEFAULT_RUN_TIME, Inputs, Dimensions
from laurelmart.sources.warehouse import Transaction, Table, Warehouse
from laurelmart.streaming.replay import replay_as_stream
from laurelmart.streaming.runner import process_available_batches

# The latest call applied to each player's facts. Retained even if an empty response deleted those facts.
APPLIED_CALLS = Table(
    "applied_calls",
    schemas.select_fields(schemas.API_RESPONSES, ["player_id", *CALL_ORDER]),
)


def refresh_from_stream(
    warehouse: Warehouse, responses: DataFrame, members: Dimensions, run_time: datetime
) -> None:
    """Replace a player's facts whenever a successful call is newer than the last one applied."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        applied_calls = prefilter_by_keys(
            txn.read(APPLIED_CALLS), batch_df.select("player_id").distinct()
        )
        newer_calls = stage(
            get_latest_per_player(get_successful_calls(batch_df))
            .join(
                applied_calls.select(
                    "player_id", F.struct(*CALL_ORDER).alias("applied")
                ),
                "player_id",
                "left",
            )
            .filter(
                F.col("applied").isNull() | (F.struct(*CALL_ORDER) > F.col("applied"))
            )
        )
        run_concurrently(
            txn.spark,
            lambda: replace_players(txn, newer_calls, members, run_time),
            lambda: txn.upsert(
                APPLIED_CALLS, newer_calls, newer_calls.select("player_id")
            ),
        )

    process_available_batches(warehouse, "fact_refresh", responses, process_batch)


def append_from_stream(
    warehouse: Warehouse, awards: DataFrame, members: Dimensions, run_time: datetime
) -> None:
    """Append new awards to the fact table, deduplicating across batches.

    The fact table itself serves as the deduplication state. Only its rows that match the batch are
    shuffled, and its maximum ID is cached between batches. A single shuffle by player deduplicates
    the batch, excludes existing awards, and joins the player names.
    """

    def append_new_facts(txn: Transaction, batch_df: DataFrame) -> None:
        grains = stage(
            build.extract_grains(filter_valid_id_awards(batch_df), members.teams)
        )
        grain_hash = F.xxhash64(*schemas.GRAIN).alias("digest")
        keys_df = grains.select("player_id", grain_hash).distinct()
        existing_df = stage(
            prefilter_by_keys(
                txn.read(FACTS, schemas.GRAIN).select("*", grain_hash), keys_df
            ).drop("digest")
        )
        players = build.select_player_columns(
            build.prune_players_for_join(grains, members.players)
        )
        numbered_df = with_row_numbers(
            distinct_except(grains, existing_df, players, on=["player_id"]), "id"
        )
        facts = build.build_fact_rows(
            numbered_df, members, run_time, build.get_table_stats(txn, FACTS).highest_id
        )
        with scan_partitions_separately(facts.sparkSession):
            build.insert_facts(txn, FACTS, facts)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        run_concurrently(
            txn.spark,
            lambda: append_new_facts(txn, batch_df),
            lambda: txn.append(QUARANTINED_AWARDS, filter_invalid_id_awards(batch_df)),
        )

    process_available_batches(warehouse, "fact_append", awards, process_batch)


def fact_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded responses as a stream, with restarts, and return the refreshed fact table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    job = partial(
        refresh_from_stream,
        warehouse,
        members=inputs.members,
        run_time=DEFAULT_RUN_TIME,
    )
    replay_as_stream(inputs, "api_responses", job)
    return warehouse.read(FACTS)


def fact_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw awards as a stream and return the fact table, deduplicated by business key."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    job = partial(
        append_from_stream, warehouse, members=inputs.members, run_time=DEFAULT_RUN_TIME
    )
    replay_as_stream(inputs, "raw_awards", job)
    return warehouse.read(FACTS)
