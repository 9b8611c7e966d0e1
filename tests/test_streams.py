"""Tests for streaming jobs across micro-batches and after failures around commit."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from laurelmart import schemas, scratch
from laurelmart.operators import sizes
from laurelmart.plans.calls.outcomes import ANSWERED_AWARDS, FAILED_CALLS
from laurelmart.plans.facts.tables import FACTS
from laurelmart.plans.ingest.cleaning import QUARANTINED_AWARDS
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.warehouse import Transaction, Warehouse
from laurelmart.streaming import calls, facts, prices, run_log
from laurelmart.streaming.replay import replay_as_stream
from laurelmart.streaming.runner import read_parquet_stream, process_available_batches
from tests.support import (
    NOON,
    build_response_body,
    call,
    rows,
    count_shuffled_rows,
    treated_as_large,
    values,
    write_inputs,
    write_parquet,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes any given records to a new input file and runs a streaming job on the directory."""

    def write_and_run(job, schema, *records):
        input_dir = tmp_path / "inbox"
        if records:
            write_parquet(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet", schema, records
            )
        job(
            warehouse,
            read_parquet_stream(spark, str(input_dir), schema, files_per_batch=1),
        )

    return write_and_run


def make_event(
    event_id: int,
    step: str,
    offset_minutes: float,
    error: str | None = None,
    run_id: int = 1,
) -> tuple:
    event_time = NOON + timedelta(minutes=offset_minutes)
    return event_id, run_id, step, "refresh", 7, 1, event_time, event_time, None, error


def fail_next_batch(monkeypatch, after_publish: bool) -> None:
    """Make the next micro-batch fail just before or just after its transaction is published."""
    original_publish = Transaction.publish

    def failing_publish(txn):
        monkeypatch.undo()
        if after_publish:
            original_publish(txn)
        raise OSError("stopped")

    monkeypatch.setattr(Transaction, "publish", failing_publish)


@pytest.mark.parametrize("published", [False, True])
def test_replayed_batch_does_not_double_count_alerts(
    warehouse, deliver, monkeypatch, published
):
    run_batch = partial(deliver, run_log.digest_alerts, schemas.RUN_EVENTS)
    fail_next_batch(monkeypatch, published)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_batch(make_event(1, "load", 0, ""), make_event(1, "load", 0, ""))
    assert values(warehouse.read(run_log.ALERT_DIGEST), "alerts") == (
        [1] if published else []
    )
    run_batch(make_event(1, "load", 0, ""), make_event(2, "load", 59, ""))
    assert rows(warehouse.read(run_log.ALERT_DIGEST), "hour_start", "alerts") == [
        (NOON, 2)
    ]


@pytest.mark.parametrize("published", [False, True])
def test_replayed_batch_does_not_duplicate_facts_or_skip_ids(
    warehouse, deliver, members, monkeypatch, published
):
    run_batch = partial(
        deliver,
        partial(facts.append_from_stream, members=members, run_time=NOON),
        schemas.RAW_AWARDS,
    )
    fail_next_batch(monkeypatch, published)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_batch({"person_id": "7", "team": "Owls"}, {"person_id": "n/a"})
    run_batch({"person_id": "07", "team": "OWLS"}, {"person_id": "8", "team": "Owls"})
    assert rows(warehouse.read(FACTS), "id", "player_id") == [(1, 7), (2, 8)]
    assert values(warehouse.read(QUARANTINED_AWARDS), "person_id") == ["n/a"]


def test_stream_raises_when_checkpoint_is_missing(warehouse, deliver):
    with warehouse.change() as txn:
        txn.bookmarks["incidents"] = 0
    with pytest.raises(FileNotFoundError, match="_streams/incidents"):
        deliver(
            run_log.group_failures, schemas.RUN_EVENTS, make_event(1, "load", 0, "")
        )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_stops_and_resumes_regardless_of_file_count(
    spark, warehouse, tmp_path, files
):
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "inputs", {"no_award_players": list(zip(range(60)))}, files
        ),
    )
    streams, batches = [], []

    def collect_batches(stream_df):
        streams.append(stream_df)
        process_available_batches(
            warehouse,
            "ids",
            stream_df,
            lambda txn, batch_df: batches.append(values(batch_df, "id")),
        )

    replay_as_stream(inputs, "no_award_players", collect_batches)
    assert (len(streams), len(batches)) == (3, 3)
    assert sorted(player_id for batch in batches for player_id in batch) == list(
        range(60)
    )


def test_stale_response_does_not_restore_facts_deleted_by_empty_response(
    warehouse, deliver, members
):
    run_batch = partial(
        deliver,
        partial(facts.refresh_from_stream, members=members, run_time=NOON),
        schemas.API_RESPONSES,
    )
    run_batch(call(1, 7, build_response_body(("Owls", "first"))))
    assert values(warehouse.read(FACTS), "description") == ["first"]
    run_batch(call(3, 7, build_response_body(), days=2))
    run_batch(call(2, 7, build_response_body(("Owls", "late")), days=1))
    assert warehouse.read(FACTS).isEmpty()


def test_redelivered_response_is_landed_or_quarantined_once(warehouse, deliver):
    for _ in range(2):
        deliver(
            calls.land_responses,
            schemas.API_RESPONSES,
            call(1, 7, build_response_body(("Owls", "a"))),
            call(2, 8, "<html>"),
        )
    assert values(warehouse.read(ANSWERED_AWARDS), "response_id") == [1]
    assert rows(warehouse.read(FAILED_CALLS), "response_id", "payload") == [
        (2, "<html>")
    ]


def test_late_successful_call_clears_only_earlier_failures(warehouse, deliver):
    run_batch = partial(deliver, calls.track_harvest, schemas.API_RESPONSES)
    columns = ("harvest_state", "calls", "failures_since")
    run_batch(call(1, 7, None), call(3, 7, None, days=2))
    assert rows(warehouse.read(calls.HARVEST_STATES), *columns) == [("pending", 2, 2)]
    run_batch(call(2, 7, build_response_body(), days=1), call(1, 7, None))
    assert rows(warehouse.read(calls.HARVEST_STATES), *columns) == [("no_awards", 3, 1)]


def test_late_failure_merges_adjacent_incidents(warehouse, deliver):
    run_batch = partial(deliver, run_log.group_failures, schemas.RUN_EVENTS)
    run_batch(
        make_event(1, "load", 0, ""),
        make_event(2, "load", 60, ""),
        make_event(3, "load", 90.001, ""),
    )
    assert values(warehouse.read(run_log.INCIDENTS), "failures") == [1, 1, 1]
    run_batch(make_event(4, "load", 30, ""))
    assert values(warehouse.read(run_log.INCIDENTS), "failures") == [1, 3]


def test_events_are_counted_regardless_of_lateness(warehouse, deliver):
    run_batch = partial(deliver, run_log.digest_alerts, schemas.RUN_EVENTS)
    run_batch(make_event(1, "load", 600_000, ""))
    run_batch(make_event(1, "load", 600_000, ""), make_event(2, "load", 0, ""))
    expected = [(NOON + timedelta(hours=hours), 1) for hours in (0, 10_000)]
    assert (
        rows(warehouse.read(run_log.ALERT_DIGEST), "hour_start", "alerts") == expected
    )


@pytest.mark.parametrize("stream", ["awards", "calls"])
def test_batch_shuffle_does_not_grow_with_history_and_temp_files_are_removed(
    spark, tmp_path, members, stream
):
    job, schema = calls.track_harvest, schemas.API_RESPONSES
    if stream == "awards":
        job, schema = (
            partial(facts.append_from_stream, members=members, run_time=NOON),
            schemas.RAW_AWARDS,
        )

    def make_record(record_id: int) -> dict:
        return {
            "person_id": str(record_id),
            "team": "Owls",
            **call(record_id, record_id, None),
        }

    def measure_batch_shuffle(history_size: int) -> int:
        input_dir = tmp_path / f"inbox {history_size}"
        warehouse = Warehouse(spark, str(tmp_path / f"tables {history_size}"))
        write_parquet(
            input_dir / "0.parquet", schema, map(make_record, range(history_size))
        )
        job(warehouse, read_parquet_stream(spark, str(input_dir), schema))
        write_parquet(
            input_dir / "1.parquet", schema, map(make_record, [-1, 5, 50, 10**6])
        )
        with treated_as_large(spark):
            return count_shuffled_rows(
                spark,
                lambda: job(
                    warehouse, read_parquet_stream(spark, str(input_dir), schema)
                ),
            )

    scratch_dir = Path(scratch.create_temp_folder(spark)).parent
    paths_before = set(scratch_dir.iterdir())
    assert 0 < measure_batch_shuffle(10_000) <= measure_batch_shuffle(1_000) < 500
    assert set(scratch_dir.iterdir()) == paths_before


def test_incoming_awards_are_shuffled_once_plus_bloom_filter_overhead(
    spark, warehouse, members, deliver
):
    job = partial(facts.append_from_stream, members=members, run_time=NOON)
    records = [
        {"person_id": str(player_id), "team": "Owls"} for player_id in range(3_000)
    ]
    # Mock the size estimates so that only the teams table can be broadcast.
    size_patch = patch.object(
        sizes, "estimated_bytes", lambda df: -1 if "team" in df.columns[:2] else 10**6
    )
    with treated_as_large(spark), size_patch:
        assert (
            count_shuffled_rows(
                spark, lambda: deliver(job, schemas.RAW_AWARDS, *records)
            )
            < 2.2 * 3_000
        )
    expected = [
        (player_id, {7: "Ann", 8: "Bo", 9: "Cy"}.get(player_id))
        for player_id in range(3_000)
    ]
    assert rows(warehouse.read(FACTS), "player_id", "player_fst_name") == expected


def test_load_matches_delete_regardless_of_arrival_order(warehouse, deliver):
    run_batch = partial(deliver, run_log.watch_deadlines, schemas.RUN_EVENTS)
    run_batch(
        make_event(1, "delete", 3),
        make_event(2, "load", 3, run_id=2),
        make_event(3, "delete", 3, run_id=3),
    )
    assert values(warehouse.read(run_log.UNANSWERED_DELETES), "event_id") == [1, 3]
    too_early = make_event(4, "load", 2.999, run_id=3)
    too_late = make_event(5, "load", 13.001, run_id=3)
    run_batch(
        make_event(6, "load", 13),
        make_event(7, "delete", 3, run_id=2),
        too_early,
        too_late,
    )
    assert values(warehouse.read(run_log.UNANSWERED_DELETES), "event_id") == [3]


def test_bar_upsert_keeps_latest_fetch_including_nulls(warehouse, deliver):
    for days, volume in [(0, 5), (2, None), (1, 6)]:
        bar = {
            "symbol": "AA",
            "bar_date": NOON,
            "volume": volume,
            "fetched_at": NOON + timedelta(days),
        }
        deliver(prices.upsert_bars, schemas.PRICE_BARS, bar)
    assert rows(warehouse.read(prices.CURRENT_BARS), "volume", "fetched_at") == [
        (None, NOON + timedelta(2))
    ]
