"""Resumable downloads that skip resolved players: those with stored awards or a no-awards cache entry."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.operators.rows import last_per_key, observe_metrics, union_by_name
from laurelmart.plans.harvest.limits import (
    DOWNLOAD_LIMITS,
    NO_LIMITS,
    Limits,
    fetch_within_limits,
)
from laurelmart.plans.harvest.store import (
    HarvestStore,
    harvest_state,
    get_pending_players,
)
from laurelmart.reporting import Report, report_metrics
from laurelmart.scratch import stage
from laurelmart.session import run_concurrently
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.service import AwardsService, RecordedService
from laurelmart.sources.warehouse import Warehouse


class SweepStats(NamedTuple):
    """Request counts for each sweep from ``first`` to ``last``. Sweep k is every pending player's k-th attempt."""

    first: int
    last: int
    asked: int
    settled: int
    failed: int


def _stage_player_status(
    store: HarvestStore, players: DataFrame
) -> tuple[DataFrame, Report]:
    """Return the staged player status and counts of players who have awards, are resolved and are pending."""
    has_awards = F.col("award_rows") > 0
    is_resolved = has_awards | F.col("cached")
    player_status, observation = observe_metrics(
        store.standings(players),
        with_awards=F.count_if(has_awards),
        settled=F.count_if(is_resolved),
        pending=F.count_if(~is_resolved),
    )
    return stage(player_status), observation.get


def download(
    store: HarvestStore,
    service: AwardsService,
    players: DataFrame,
    limits: Limits = NO_LIMITS,
) -> tuple[DataFrame, Report]:
    """Request each pending player once, within ``limits``, and save the results after each batch.

    Returns each pending player's ``outcome``, ``ask_no`` and ``award_rows``, and the run metrics.
    Players whose request failed or was not attempted stay pending for the next run.
    """
    return _download(store, service, *_stage_player_status(store, players), limits)


def _download(
    store: HarvestStore,
    service: AwardsService,
    player_status: DataFrame,
    before: Report,
    limits: Limits,
) -> tuple[DataFrame, Report]:
    def save_batch(batch: DataFrame) -> None:
        batch_stats = batch.agg(
            F.count("*").alias("players_asked"),
            F.count_if("failed").alias("failed_requests"),
            F.count_if(F.col("award_rows") > 0).alias("players_in_store"),
        )
        write_counts, request_counts = run_concurrently(
            batch.sparkSession, lambda: store.save(batch), batch_stats.first
        )
        counts.update(write_counts | request_counts.asDict())

    pending = get_pending_players(player_status)
    counts = Counter(players_in_store=before["with_awards"])
    responses, stop_reason = fetch_within_limits(
        service, pending, limits, save=save_batch
    )
    outcome = (
        F.when(F.col("award_rows") > 0, "awards")
        .when(F.col("award_rows") == 0, "empty")
        .when(F.col("failed"), "failed")
        .otherwise("not_reached")
    )
    outcomes = pending.join(responses, "player_id", "left").select(
        "player_id",
        outcome.alias("outcome"),
        "ask_no",
        F.zeroifnull("award_rows").alias("award_rows"),
    )
    return outcomes, report_metrics("download", **counts, stop_reason=stop_reason)


def download_until_done(
    store: HarvestStore, service: AwardsService, players: DataFrame
) -> tuple[DataFrame, Report]:
    """Request pending players repeatedly until each is resolved or the service stops retrying.

    Responses are saved as soon as the service yields them, so stopping between sweeps loses no data.
    Returns the outcome for each initially pending player, and the per-sweep metrics.
    """
    player_status, initial_counts = _stage_player_status(store, players)
    batch_results = []
    for responses in service.keep_asking(get_pending_players(player_status)):
        store.save(responses)
        batch_results.append(
            responses.select("player_id", "attempts", "response_id", "award_rows")
        )
    outcomes = last_per_key(
        union_by_name(*batch_results), ["player_id"], ["attempts"]
    ).select(
        "player_id",
        "attempts",
        harvest_state(F.col("award_rows")).alias("harvest_state"),
        F.when(F.col("award_rows").isNotNull(), F.col("response_id")).alias(
            "response_id"
        ),
        F.zeroifnull("award_rows").alias("award_rows"),
    )
    counts = {
        "settled_before": initial_counts["settled"],
        "pending_before": initial_counts["pending"],
    }
    return outcomes, report_metrics(
        "download until done", **counts, sweeps=_summarize_sweeps(outcomes)
    )


def _summarize_sweeps(outcomes: DataFrame) -> list[SweepStats]:
    """Derive per-sweep counts from a histogram of attempts per player, which has under sqrt(2n) rows for n calls."""
    histogram = (
        outcomes.filter(F.col("attempts") > 0)
        .groupBy("attempts")
        .agg(F.count("*"), F.count("response_id"))
    )
    histogram = sorted(histogram.collect())
    request_counts = reversed(
        list(accumulate(player_count for _, player_count, _ in reversed(histogram)))
    )
    sweeps, prev_attempt = [], 0
    for (attempt, _, resolved), requested in zip(
        histogram, request_counts, strict=True
    ):
        if attempt > prev_attempt + 1:
            sweeps.append(
                SweepStats(prev_attempt + 1, attempt - 1, requested, 0, requested)
            )
        sweeps.append(
            SweepStats(attempt, attempt, requested, resolved, requested - resolved)
        )
        prev_attempt = attempt
    return sweeps


def harvest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request all pending players once using a CSV-backed store, and return each player's saved download state."""
    inputs = Inputs(spark, data_dir)
    store = HarvestStore.as_csv(Warehouse.fresh(spark))
    store.take_over(inputs.raw_awards, inputs.no_award_players)
    base_snapshot, (player_status, initial_counts) = (
        store.warehouse.change(),
        _stage_player_status(store, inputs.players),
    )
    _download(
        store,
        RecordedService(inputs.api_responses),
        player_status,
        initial_counts,
        NO_LIMITS,
    )
    known_award_count = F.when(
        (F.col("award_rows") > 0) | F.col("cached"), F.col("award_rows")
    )
    return (
        store.standings_since(base_snapshot, player_status)
        .filter("listed")
        .join(
            get_pending_players(player_status).withColumn("asked", F.lit(True)),
            "player_id",
            "left",
        )
        .select(
            "player_id",
            F.col("asked").isNotNull().alias("asked"),
            "award_rows",
            harvest_state(known_award_count).alias("harvest_state"),
        )
    )


def harvest_limited_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending player's outcome from one download that stops at 500 players or 10 failures."""
    inputs = Inputs(spark, data_dir)
    service = RecordedService(inputs.api_responses)
    outcomes, _ = download(
        HarvestStore.copy_of(inputs), service, inputs.players, DOWNLOAD_LIMITS
    )
    return outcomes.withColumn("ask_no", F.col("ask_no").cast("int"))


def harvest_until_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending player's outcome after retrying failed requests until no more can be resolved."""
    inputs = Inputs(spark, data_dir)
    service = RecordedService(inputs.api_responses)
    outcomes, _ = download_until_done(
        HarvestStore.copy_of(inputs), service, inputs.players
    )
    return outcomes
