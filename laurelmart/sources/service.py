"""Live and replay clients for the awards service, which serves one player per request."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from laurelmart import schemas
from laurelmart.operators.joins import lookup_join, prefilter_by_keys
from laurelmart.operators.ordering import with_row_numbers_and_count
from laurelmart.operators.rows import first_per_key, union_by_name
from laurelmart.scratch import stage, stage_partitions, stage_sequentially
from laurelmart.sources.answers import CALL_ORDER, get_successful_calls, parse_calls

# Takes a player's id and a timeout in seconds; returns the HTTP status and the body, or raises.
RequestFn = Callable[[int, float], tuple[int, str]]

REQUEST_TIMEOUT_SECONDS = 50.0

_RESPONSE_COLUMNS = (
    "player_id",
    "response_id",
    "failed",
    "headers",
    "entries",
    "award_rows",
)


class AwardsService(Protocol):
    """Service interface used by the download jobs. ``players`` must be unique on ``player_id``."""

    def wave_size(self, remaining_errors: int | None) -> int:
        """Return how many players to fetch per batch before saving, so no request is sent past the error limit."""

    def responses_for(self, players: DataFrame) -> DataFrame:
        """Return the raw responses for ``players`` in the ``api_responses`` schema."""

    def ask(self, players: DataFrame) -> DataFrame:
        """Fetch one parsed response per player, staged so that rereading the result sends no requests."""

    def keep_asking(self, players: DataFrame) -> Iterator[DataFrame]:
        """Retry each player until a call succeeds or further retries are not expected to help.

        Each step yields responses as :meth:`ask` does, with each player's cumulative ``attempts``.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded calls: a player's k-th attempt returns their k-th call, or fails if there is none."""

    responses: DataFrame
    players_per_wave: int = 50_000_000

    def wave_size(self, remaining_errors: int | None) -> int:
        """Return the configured batch size. Replay sends no requests, so the error limit does not reduce it."""
        return self.players_per_wave

    def responses_for(self, players: DataFrame) -> DataFrame:
        return lookup_join(
            self.responses, players.select("player_id"), ["player_id"], "left_semi"
        )

    def ask(self, players: DataFrame) -> DataFrame:
        """Replay each player's earliest call, selected on key columns so only its payload is parsed and shuffled."""
        players = players.select("player_id")
        calls_df = prefilter_by_keys(
            self.responses.select("player_id", *CALL_ORDER), players
        )
        earliest_df = calls_df.groupBy("player_id").agg(
            F.min(F.struct(*CALL_ORDER)).response_id.alias("response_id")
        )
        keys_df = stage(players.join(earliest_df, "player_id", "left"))
        payloads_df = prefilter_by_keys(
            self.responses.select(*keys_df.columns, "http_status", "payload"), keys_df
        )
        parsed_df = (
            parse_calls(payloads_df).drop("payload").dropDuplicates(keys_df.columns)
        )
        return stage(
            keys_df.join(parsed_df, keys_df.columns, "left")
            .fillna({"failed": True})
            .select(*_RESPONSE_COLUMNS)
        )

    def keep_asking(self, players: DataFrame) -> Iterator[DataFrame]:
        """Yield the first attempts, which resolve most players, then the outcome of all retries in one step."""
        was_called = F.col("response_id").isNotNull()
        first_attempts_df = self.ask(players)
        yield first_attempts_df.withColumn("attempts", was_called.cast("bigint"))
        yield self._until_answered(
            stage(
                first_attempts_df.where(F.col("failed") & was_called).select(
                    "player_id"
                )
            )
        )

    def _until_answered(self, players: DataFrame) -> DataFrame:
        """Return each player's first successful call and attempt count, without an extra pass per failed call."""
        responses_df = prefilter_by_keys(self.responses, players)
        first_success_df = stage(
            first_per_key(get_successful_calls(responses_df), ["player_id"], CALL_ORDER)
        )
        last_attempt_df = first_success_df.select(
            "player_id", F.struct(*CALL_ORDER).alias("last")
        )
        attempt_counts_df = (
            lookup_join(
                responses_df.select("player_id", *CALL_ORDER).distinct(),
                last_attempt_df,
                ["player_id"],
                "left",
            )
            .where(F.col("last").isNull() | (F.struct(*CALL_ORDER) <= F.col("last")))
            .groupBy("player_id")
            .agg(F.count("*").alias("attempts"))
        )
        return stage(
            players.join(first_success_df, "player_id", "left")
            .join(attempt_counts_df, "player_id", "left")
            .withColumn("failed", F.col("response_id").isNull())
            .select(*_RESPONSE_COLUMNS, F.zeroifnull("attempts").alias("attempts"))
        )


@dataclass(frozen=True)
class LiveService:
    """Calls ``request`` on the executors, with at most ``tasks * threads`` concurrent requests.

    Each task fetches at most ``players_per_task`` players, which bounds the requests repeated after executor loss.
    """

    request: RequestFn
    timeout: float = REQUEST_TIMEOUT_SECONDS
    tasks: int = 8
    threads: int = 4
    players_per_task: int = 2_000

    def wave_size(self, remaining_errors: int | None) -> int:
        """Return the batch size, capped at ``remaining_errors`` because every request in a batch may fail."""
        max_size = self.tasks * self.players_per_task
        return max_size if remaining_errors is None else min(max_size, remaining_errors)

    def responses_for(self, players: DataFrame) -> DataFrame:
        """Send one request per player and stage the responses. An error fails only the call that raised it."""
        request = self.request
        timeout = self.timeout
        threads = self.threads
        output_schema = schemas.select_fields(
            schemas.API_RESPONSES, schemas.API_RESPONSES.names[2:]
        )
        arrow_schema = to_arrow_schema(output_schema)

        def fetch_response(player_id: int) -> dict:
            record = {
                "player_id": player_id,
                "requested_at": datetime.now(UTC).replace(tzinfo=None),
            }
            try:
                record["http_status"], record["payload"] = request(player_id, timeout)
                record["finished_at"] = datetime.now(UTC).replace(tzinfo=None)
            except Exception as error:
                record["error_text"] = repr(error)
            return record

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            max_buffered_responses = 64 * threads
            with ThreadPoolExecutor(threads) as pool:
                map_fn = pool.map if threads > 1 else map
                for batch in batches:
                    for start in range(0, batch.num_rows, max_buffered_responses):
                        player_ids = (
                            batch["player_id"]
                            .slice(start, max_buffered_responses)
                            .to_pylist()
                        )
                        yield pa.RecordBatch.from_pylist(
                            list(map_fn(fetch_response, player_ids)), arrow_schema
                        )

        id_columns = {
            "response_id": F.xxhash64("player_id", "requested_at"),
            "session_id": F.lit(time.time_ns()),
        }
        response_dfs = (
            batch_df.mapInArrow(fetch_partition, output_schema).withColumns(id_columns)
            for batch_df in self._waves(players)
        )
        return stage_sequentially(response_dfs, schemas.API_RESPONSES)

    def ask(self, players: DataFrame) -> DataFrame:
        return stage(
            parse_calls(self.responses_for(players)).select(*_RESPONSE_COLUMNS)
        )

    def keep_asking(self, players: DataFrame) -> Iterator[DataFrame]:
        """Fetch all players, retrying failures until none remain or a round has no successes."""
        for attempt in count(1):
            response_dfs = []
            for batch_df in self._waves(players):
                response_dfs.append(self.ask(batch_df))
                yield response_dfs[-1].withColumn(
                    "attempts", F.lit(attempt).cast("bigint")
                )
            if union_by_name(*response_dfs).select("failed").distinct().count() < 2:
                return
            players = union_by_name(*response_dfs).where("failed")

    def _waves(self, players: DataFrame) -> Iterator[DataFrame]:
        """Yield batches of ``players`` in ascending id order, each split into equal contiguous ranges per task.

        The staged queue is partitioned by batch, so the cost of a batch does not grow with the queue length.
        """
        queue_df, player_count = with_row_numbers_and_count(
            players.select("player_id"), "place", order=["player_id"], after=-1
        )
        batch_size = self.wave_size(None)
        batch_id = F.floor(F.col("place") / batch_size)
        task_id = (
            F.col("place")
            % batch_size
            * self.tasks
            / F.least(F.lit(batch_size), player_count - batch_id * batch_size)
        ).cast("int")
        assignments_df = queue_df.select(
            "player_id", task_id.alias("task"), batch_id.alias("wave")
        )
        for batch_df in (
            stage_partitions(assignments_df, "wave", -(-player_count // batch_size))
            if player_count > batch_size
            else [assignments_df]
        ):
            yield batch_df.repartitionById(self.tasks, F.col("task")).select(
                "player_id"
            ).sortWithinPartitions("player_id")


def http_get(url_template: str) -> RequestFn:
    """Return a request function that fetches ``url_template`` with ``{player_id}`` substituted."""

    def request(player_id: int, timeout: float) -> tuple[int, str]:
        try:
            with urlopen(
                url_template.format(player_id=player_id), timeout=timeout
            ) as response:
                # file: URLs, such as a mirror of the service on a shared disk, have no status code.
                return response.status or 200, response.read().decode()
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")

    return request
