"""Fetch awards in player ID order until a player limit or an error limit is reached."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelmart.functions.aggregates import total
from laurelmart.operators.ordering import (
    with_preceding_aggregates,
    with_row_numbers_and_count,
)
from laurelmart.operators.rows import union_by_name
from laurelmart.scratch import stage
from laurelmart.sources.service import AwardsService

UNLIMITED = -1


@dataclass(frozen=True)
class Limits:
    """Maximum requested ``players`` and ``errors`` per run, applied before the next player; -1 means unlimited."""

    players: int = UNLIMITED
    errors: int = UNLIMITED

    def __post_init__(self) -> None:
        if min(self.players, self.errors) < UNLIMITED:
            raise ValueError(f"a limit is a count, or {UNLIMITED} for none: {self}")


NO_LIMITS = Limits()

# Limits for a routine download.
DOWNLOAD_LIMITS = Limits(players=500, errors=10)


def failed_requests(answers: DataFrame) -> DataFrame:
    """Count one error per failed request, returning ``ask_no`` and ``errors`` columns."""
    return answers.filter("failed").select("ask_no", F.lit(1).alias("errors"))


def fetch_within_limits(
    service: AwardsService,
    players: DataFrame,
    limits: Limits,
    count_errors: Callable[[DataFrame], DataFrame] = failed_requests,
    save: Callable[[DataFrame], object] = lambda answers: None,
) -> tuple[DataFrame, str]:
    """Fetch responses within ``limits`` and return them, each with a 1-based ``ask_no``, and the stop reason.

    The result matches sequential fetching, but requests run in parallel, in batches sized by the
    service. Each batch is passed to ``save`` before the next starts. If one response can count as
    several errors, responses past the cutoff are discarded. Without limits, the order is unspecified
    and ``ask_no`` is null. The stop reason is ``finished``, ``player_limit`` or ``error_limit``.
    """
    batches: list[DataFrame] = []
    if limits == NO_LIMITS:
        batch_count = players.count() // service.wave_size(None) + 1
        for batch_index in range(batch_count):
            batch = players.filter(
                F.pmod(F.xxhash64("player_id"), F.lit(batch_count)) == batch_index
            )
            batches.append(
                service.ask(batch).withColumn("ask_no", F.lit(None).cast("bigint"))
            )
            save(batches[-1])
        return union_by_name(*batches), "finished"

    queue, queue_size = with_row_numbers_and_count(
        players, "ask_no", order=["player_id"]
    )
    cutoff = (
        queue_size if limits.players == UNLIMITED else min(queue_size, limits.players)
    )
    batch_end = 0
    error_budget = None if limits.errors == UNLIMITED else limits.errors
    cutoff = 0 if error_budget == 0 else cutoff
    while not batches or batch_end < cutoff:
        batch_start = batch_end + 1
        batch_end = min(batch_end + service.wave_size(error_budget), cutoff)
        # Stage the batch so its size estimate is small, regardless of the queue size.
        batch = stage(queue.filter(F.col("ask_no").between(batch_start, batch_end)))
        responses = service.ask(batch).join(batch, "player_id")
        if error_budget:
            error_count, exhausted_at = _consume_error_budget(
                count_errors(responses), error_budget
            )
            error_budget = error_budget - error_count
            cutoff = exhausted_at or cutoff
        batches.append(responses.filter(F.col("ask_no") <= cutoff))
        save(batches[-1])

    stop_reason = (
        "finished"
        if cutoff == queue_size
        else "player_limit" if cutoff == limits.players else "error_limit"
    )
    return union_by_name(*batches), stop_reason


def _consume_error_budget(errors: DataFrame, budget: int) -> tuple[int, int | None]:
    """Return the total error count and the ``ask_no`` that exhausts ``budget``, or None if it is not exhausted."""
    player_errors = (
        errors.filter(F.col("errors") > 0)
        .groupBy("ask_no")
        .agg(F.sum("errors").alias("errors"))
    )
    if (error_count := player_errors.agg(total("errors")).first()[0]) < budget:
        return error_count, None
    running_totals = with_preceding_aggregates(
        player_errors, [], ["ask_no"], sums={"earlier": F.col("errors")}
    )
    is_exhausted = F.col("earlier") + F.col("errors") >= budget
    return (
        error_count,
        running_totals.filter(is_exhausted).agg(F.min("ask_no")).first()[0],
    )
