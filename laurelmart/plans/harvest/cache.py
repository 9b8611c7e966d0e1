"""Evict players who have awards from the no-awards cache; otherwise downloads would skip them forever."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.operators.joins import prefilter_by_keys
from laurelmart.operators.rows import observe_metrics
from laurelmart.plans.harvest.store import HarvestStore
from laurelmart.plans.ingest.cleaning import filter_valid_id_awards
from laurelmart.reporting import Report, report_metrics
from laurelmart.scratch import stage
from laurelmart.sources.answers import get_successful_calls, get_latest_per_player
from laurelmart.sources.inputs import Inputs


def evict_stale_players(
    store: HarvestStore, responses: DataFrame
) -> tuple[DataFrame, Report]:
    """Evict cached players who have awards in the store or in their latest successful response.

    Returns the evicted players with their award counts from both sources, and the eviction metrics.
    """
    with store.warehouse.change() as txn:
        cached_ids = (
            txn.read(store.cache).select(F.col("id").alias("player_id")).distinct()
        )
        stored_counts = (
            filter_valid_id_awards(txn.read(store.awards)).groupBy("player_id").count()
        )
        latest_responses = get_latest_per_player(
            get_successful_calls(prefilter_by_keys(responses, cached_ids)).drop(
                "headers", "entries"
            )
        )
        award_counts = (
            cached_ids.join(stored_counts, "player_id", "left")
            .join(latest_responses, "player_id", "left")
            .select(
                "player_id",
                F.zeroifnull("count").alias("store_rows"),
                F.zeroifnull("award_rows").alias("answer_rows"),
                F.col("requested_at").alias("answered_at"),
            )
        )
        is_stale = (F.col("store_rows") > 0) | (F.col("answer_rows") > 0)
        award_counts, observation = observe_metrics(
            award_counts, players_evicted=F.count_if(is_stale)
        )
        award_counts = stage(award_counts)
        retained_count = txn.replace(
            store.cache,
            award_counts.filter(~is_stale).select(F.col("player_id").alias("id")),
        )
    return award_counts.filter(is_stale), report_metrics(
        "cache eviction", **observation.get, players_kept=retained_count
    )


def stale_no_award_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evict players who have awards from the no-awards cache and return them."""
    inputs = Inputs(spark, data_dir)
    evicted, _ = evict_stale_players(HarvestStore.copy_of(inputs), inputs.api_responses)
    return evicted
