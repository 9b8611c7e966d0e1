"""Tests for live service downloads. Services are faked with functions and local files, so no network is used."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError

import pytest

from laurelmart import schemas
from laurelmart.plans.calls import outcomes
from laurelmart.plans.harvest.cache import evict_stale_players
from laurelmart.plans.harvest.catch_up import sync_award_store
from laurelmart.plans.harvest.download import SweepStats, download, download_until_done
from laurelmart.plans.harvest.limits import Limits
from laurelmart.plans.harvest.store import HarvestStore
from laurelmart.sources import service as service_module
from laurelmart.sources.service import LiveService, RecordedService, http_get
from tests.support import (
    build_response_body,
    awards,
    call,
    calls,
    create_df,
    plan_of,
    rows,
    collect_stage_metrics,
    values,
)

MVP = build_response_body(("Owls", "MVP"))


class ScriptedService:
    """Fake service that logs requests and returns each player's responses in order. None simulates a timeout."""

    def __init__(self, folder: Path, responses: dict[int, list[str | None]]):
        self.folder = folder

        def request(player_id: int, timeout: float) -> tuple[int, str]:
            attempt = len(list(folder.glob(f"{player_id}.*.asked")))
            (folder / f"{player_id}.{attempt}.asked").touch()
            body = next(iter(responses.get(player_id, [])[attempt:]), None)
            if body is None:
                raise TimeoutError(f"nothing in {timeout} s")
            return 200, body

        self.service = LiveService(request, timeout=3, tasks=2, players_per_task=2)

    def requests(self) -> Counter:
        return Counter(
            int(path.name.split(".")[0]) for path in self.folder.glob("*.asked")
        )


@pytest.fixture
def players(spark):
    return create_df(
        spark,
        schemas.PLAYERS,
        [{"id": player_id} for player_id in (1, 2, 3, 3, 4, 5, 6, 7, 8, 9)],
    )


@pytest.fixture
def store(spark, warehouse):
    """A CSV store in which player 1 has an award and player 2 is cached as having none."""
    store = HarvestStore.as_csv(warehouse)
    store.add(
        awards(spark, ("01", "Owls", "old")), create_df(spark, "id bigint", [(2,)])
    )
    return store


def read_saved_ids(store) -> tuple[list, list]:
    return values(store.warehouse.read(store.awards), "person_id"), values(
        store.warehouse.read(store.cache), "id"
    )


def test_resumed_download_skips_completed_players(store, players, tmp_path):
    fake_api = ScriptedService(
        tmp_path, {3: [MVP], 4: [build_response_body()], 5: [None, MVP], 6: [MVP]}
    )
    outcomes_df, report = download(store, fake_api.service, players, Limits(players=3))
    not_reached = [(player_id, "not_reached", None, 0) for player_id in (6, 7, 8, 9)]
    assert rows(outcomes_df) == [
        (3, "awards", 1, 1),
        (4, "empty", 2, 0),
        (5, "failed", 3, 0),
        *not_reached,
    ]
    assert (report["stop_reason"], report["players_in_store"]) == ("player_limit", 2)
    assert read_saved_ids(store) == (["01", "3"], [2, 4])

    _, report = download(store, fake_api.service, players)
    assert (
        report["stop_reason"],
        report["players_in_store"],
        report["failed_requests"],
    ) == ("finished", 4, 3)
    assert read_saved_ids(store) == (["01", "3", "5", "6"], [2, 4])
    assert fake_api.requests() == {3: 1, 4: 1, 5: 2, 6: 1, 7: 1, 8: 1, 9: 1}


def test_download_sends_no_requests_after_error_limit(store, players, tmp_path):
    fake_api = ScriptedService(
        tmp_path, {4: [MVP], 6: [MVP], 7: [build_response_body()], 9: [MVP]}
    )
    outcomes_df, report = download(store, fake_api.service, players, Limits(errors=2))
    assert rows(outcomes_df.dropna(), "player_id", "outcome") == [
        (3, "failed"),
        (4, "awards"),
        (5, "failed"),
    ]
    assert report["stop_reason"] == "error_limit" and read_saved_ids(store) == (
        ["01", "4"],
        [2],
    )
    assert fake_api.requests() == {3: 1, 4: 1, 5: 1}


def test_error_limit_caps_requests_to_unavailable_service(spark, store, tmp_path):
    fake_api = ScriptedService(tmp_path, {})
    download(
        store,
        replace(fake_api.service, players_per_task=500),
        spark.range(3, 200),
        Limits(errors=10),
    )
    assert fake_api.requests() == dict.fromkeys(range(3, 13), 1)


@pytest.mark.parametrize("limits", [Limits(), Limits(players=50)])
def test_restart_does_not_refetch_saved_batch(
    store, players, tmp_path, monkeypatch, limits
):
    fake_api = ScriptedService(tmp_path, dict.fromkeys(range(3, 10), [MVP]))
    original_save = HarvestStore.save

    def save_then_fail(self, responses):
        monkeypatch.undo()
        original_save(self, responses)
        raise OSError("stopped")

    monkeypatch.setattr(HarvestStore, "save", save_then_fail)
    with pytest.raises(OSError, match="stopped"):
        download(store, fake_api.service, players, limits)
    assert 1 < len(read_saved_ids(store)[0]) == 1 + len(fake_api.requests()) < 8
    download(store, fake_api.service, players, limits)
    assert len(read_saved_ids(store)[0]) == 8 and fake_api.requests() == dict.fromkeys(
        range(3, 10), 1
    )


@pytest.mark.parametrize(
    ("limits", "reason"),
    [(Limits(players=0), "player_limit"), (Limits(errors=0), "error_limit")],
)
def test_zero_limit_sends_no_requests(store, players, tmp_path, limits, reason):
    fake_api = ScriptedService(tmp_path, {3: [MVP]})
    assert (
        download(store, fake_api.service, players, limits)[1]["stop_reason"] == reason
    )
    assert not fake_api.requests()


def test_negative_limit_is_rejected():
    with pytest.raises(ValueError, match="limit"):
        Limits(players=-2)


def test_failed_players_are_retried_until_sweep_makes_no_progress(
    store, players, tmp_path
):
    fake_api = ScriptedService(
        tmp_path,
        {
            player_id: [None] * (player_id - 3) + [build_response_body()]
            for player_id in range(3, 9)
        },
    )
    outcomes_df, report = download_until_done(
        store, replace(fake_api.service, players_per_task=4), players
    )
    completed = [(player_id, player_id - 2, "no_awards") for player_id in range(3, 9)]
    assert rows(outcomes_df, "player_id", "attempts", "harvest_state") == [
        *completed,
        (9, 7, "pending"),
    ]
    assert report["sweeps"] == [
        *(SweepStats(n, n, 8 - n, 1, 7 - n) for n in range(1, 7)),
        SweepStats(7, 7, 1, 0, 1),
    ]
    assert fake_api.requests() == {
        player_id: player_id - 2 for player_id in range(3, 10)
    }


def test_interruption_between_sweeps_preserves_progress(store, players, tmp_path):
    fake_api = ScriptedService(tmp_path, {3: [MVP], 4: [None, MVP]})

    class InterruptedService:
        def keep_asking(self, pending):
            yield next(fake_api.service.keep_asking(pending))
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        download_until_done(store, InterruptedService(), players.filter("id <= 4"))
    assert read_saved_ids(store) == (["01", "3"], [2])
    download_until_done(store, fake_api.service, players.filter("id <= 4"))
    assert read_saved_ids(store) == (["01", "3", "4"], [2]) and fake_api.requests() == {
        3: 1,
        4: 2,
    }


def test_repeated_recorded_failures_collapse_into_one_sweep_range(
    spark, store, players
):
    responses = calls(
        spark,
        *(call(response_id, 3, None) for response_id in range(5000)),
        call(5000, 3, MVP),
        call(5001, 4, MVP),
    )
    _, report = download_until_done(store, RecordedService(responses), players)
    assert report["sweeps"] == [
        SweepStats(1, 1, 2, 1, 1),
        SweepStats(2, 5000, 1, 0, 1),
        SweepStats(5001, 5001, 1, 1, 0),
    ]
    assert read_saved_ids(store) == (["01", "3", "4"], [2])


def test_eviction_deduplicates_remaining_ids(spark, store):
    store.add(awards(spark), create_df(spark, "id bigint", zip([1, 2, 3])))
    evicted_df, report = evict_stale_players(
        store,
        calls(
            spark, call(1, 2, MVP), call(2, 2, build_response_body()), call(3, 3, MVP)
        ),
    )
    assert values(evicted_df, "player_id") == [1, 3] and read_saved_ids(store)[1] == [2]
    assert report == {"players_evicted": 2, "players_kept": 1}


def test_sync_moves_players_between_store_and_cache(spark, store):
    store.add(awards(spark, ("n/a", "Owls", "kept")), create_df(spark, "id bigint", []))
    for _ in range(2):
        report = sync_award_store(
            store, calls(spark, call(1, 1, build_response_body()), call(2, 2, MVP))
        )
        assert read_saved_ids(store) == (["2", "n/a"], [1]) and report == {
            "awards_removed": 1,
            "awards_added": 1,
        }


def test_each_response_is_routed_to_exactly_one_output(spark, warehouse, tmp_path):
    for player_id, body in {1: MVP, 2: build_response_body(), 3: "<html>"}.items():
        (tmp_path / f"{player_id}.json").write_text(body)
    service = LiveService(http_get(f"{tmp_path.as_uri()}/{{player_id}}.json"), tasks=2)
    outcomes.route_calls(
        warehouse, service.responses_for(spark.range(1, 5).toDF("player_id"))
    )
    assert rows(
        warehouse.read(outcomes.ANSWERED_AWARDS), "player_id", "description"
    ) == [(1, "MVP")]
    assert values(warehouse.read(outcomes.EMPTY_CALLS), "player_id") == [2]
    assert rows(
        warehouse.read(outcomes.FAILED_CALLS), "player_id", "failure", "payload"
    ) == [
        (3, "bad_payload", "<html>"),
        (4, "no_answer", None),
    ]


def test_batches_read_only_their_own_players_and_form_one_table(spark):
    service = LiveService(
        lambda player_id, timeout: (200, "{}"), tasks=2, threads=1, players_per_task=10
    )
    response_dfs = []
    stages = collect_stage_metrics(
        spark,
        lambda: response_dfs.append(
            service.responses_for(spark.range(170).toDF("player_id"))
        ),
    )
    assert sum(stage.inputRecords() for stage in stages) <= 5 * 170
    assert (
        values(response_dfs[0], "player_id") == list(range(170))
        and plan_of(response_dfs[0]).count("FileScan") == 1
    )
    assert (
        values(response_dfs[0].groupBy("_metadata.file_path").count(), "count")
        == [5] * 2 + [10] * 16
    )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "busy", {}, BytesIO(f"{url} {timeout}".encode()))

    monkeypatch.setattr(service_module, "urlopen", raise_http_error)
    assert http_get("https://awards.invalid/{player_id}")(7, 50) == (
        429,
        "https://awards.invalid/7 50",
    )
