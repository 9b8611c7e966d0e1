"""Initial load from existing downloads: import them, fetch the remaining players and load the facts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.operators.joins import lookup_join
from laurelmart.plans.facts.rebuild import rebuild_facts
from laurelmart.plans.facts.tables import FACTS
from laurelmart.plans.harvest.download import download_until_done
from laurelmart.plans.harvest.store import HarvestStore
from laurelmart.reporting import Report, report_metrics
from laurelmart.scratch import stage
from laurelmart.sources.inputs import DEFAULT_RUN_TIME, Inputs, Dimensions
from laurelmart.sources.service import AwardsService, RecordedService
from laurelmart.sources.warehouse import Warehouse


def first_load(
    store: HarvestStore,
    awards: DataFrame,
    cache: DataFrame,
    service: AwardsService,
    members: Dimensions,
    run_time: datetime,
) -> tuple[DataFrame, Report]:
    """Seed ``store`` with the existing ``awards`` and ``cache``, download the rest, and rebuild its warehouse's facts.

    An interrupted or repeated run resumes from the saved store. Returns the download outcome
    for each player who was pending, and the load metrics.
    """
    store.take_over(awards, cache)
    outcomes, download_metrics = download_until_done(store, service, members.players)
    load_metrics = rebuild_facts(
        store.warehouse, store.saved_awards(), members, run_time
    )
    completed_count = sum(
        download_pass.settled for download_pass in download_metrics["sweeps"]
    )
    return outcomes, report_metrics(
        "first load",
        players_taken_over=download_metrics["settled_before"],
        players_settled=completed_count,
        players_pending=download_metrics["pending_before"] - completed_count,
        **load_metrics,
    )


def first_load_from_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from an existing award store, flagging facts of newly fetched players as ``downloaded``."""
    inputs = Inputs(spark, data_dir)
    store = HarvestStore(Warehouse.fresh(spark))
    awards = inputs.raw_awards
    cache = inputs.no_award_players
    service = RecordedService(inputs.api_responses)
    outcomes, _ = first_load(
        store, awards, cache, service, inputs.members, DEFAULT_RUN_TIME
    )
    downloaded = stage(outcomes.select("player_id", F.lit(True).alias("downloaded")))
    facts = lookup_join(store.warehouse.read(FACTS), downloaded, ["player_id"], "left")
    return facts.select(
        *FACTS.schema.names, F.col("downloaded").isNotNull().alias("downloaded")
    )
