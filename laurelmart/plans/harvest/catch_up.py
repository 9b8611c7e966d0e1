"""Sync the award store with newer API responses.

Downloads never refetch a resolved player, and a refresh only updates the facts. Without
this job, the next rebuild would revert to each player's first response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.numbers import integer_or_null
from laurelmart.operators.joins import lookup_join
from laurelmart.plans.harvest.store import (
    HarvestStore,
    awards_to_store,
    players_to_cache,
)
from laurelmart.reporting import Report, report_metrics
from laurelmart.scratch import stage
from laurelmart.session import run_concurrently
from laurelmart.sources.answers import get_successful_calls, get_latest_per_player
from laurelmart.sources.inputs import Inputs


def sync_award_store(store: HarvestStore, responses: DataFrame) -> Report:
    """Update the store and the cache to match each player's latest successful response, if there is one."""
    snapshots = stage(get_latest_per_player(get_successful_calls(responses)))

    def replace_awards() -> Report:
        raw_ids = txn.read(store.awards, ["person_id"]).distinct()
        id_mapping = stage(
            raw_ids.withColumn("player_id", integer_or_null(F.col("person_id")))
        )
        stale_ids = lookup_join(
            id_mapping, snapshots.select("player_id"), ["player_id"], "left_semi"
        )
        deleted_count = txn.delete(store.awards, stage(stale_ids.select("person_id")))
        return {
            "awards_removed": deleted_count,
            "awards_added": txn.append(store.awards, awards_to_store(snapshots)),
        }

    snapshot_ids = snapshots.select(F.col("player_id").alias("id"))
    with store.warehouse.change() as txn:
        counts, _ = run_concurrently(
            txn.spark,
            replace_awards,
            lambda: txn.upsert(store.cache, players_to_cache(snapshots), snapshot_ids),
        )
    return report_metrics("store catch-up", **counts)


def award_store_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw awards with each player's rows replaced by their latest snapshot, if there is one."""
    inputs = Inputs(spark, data_dir)
    store = HarvestStore.copy_of(inputs)
    sync_award_store(store, inputs.api_responses)
    return store.saved_awards()
