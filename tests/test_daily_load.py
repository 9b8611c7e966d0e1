"""End-to-end CLI tests for the scheduled load and the other commands."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from laurelmart import schemas
from laurelmart.cli import main
from laurelmart.plans.facts.tables import DEFAULT_TEAM_FACTS, FACTS, OCCURRENCE_FACTS
from laurelmart.plans.harvest.store import HarvestStore
from laurelmart.plans.ingest.landing import LANDED_AWARDS
from laurelmart.plans.prices.history import PRICE_HISTORY
from laurelmart.sources.csv import write_csv
from laurelmart.sources.inputs import Inputs
from tests.support import (
    NOON,
    build_response_body,
    awards,
    call,
    rows,
    values,
    write_inputs,
)


@pytest.fixture
def inputs(spark, tmp_path):
    stored_fact = {"id": 1, "player_id": 7, "team_id": 1, "all_nba_team_number": 20}
    tables = {
        "teams": [{"id": 1, "full_name": "Owls"}],
        "players": [{"id": 7, "first_name": "Ann"}, {"id": 8}],
        "raw_awards": [{"person_id": "7", "team": "Owls", "description": "listed"}],
        "api_responses": [
            call(1, 7, build_response_body(("Owls", "recorded"))),
            call(2, 8, None),
        ],
        "stored_facts": [stored_fact, stored_fact, {**stored_fact, "player_id": 8}],
        "price_bars": [
            {"symbol": symbol, "bar_date": NOON, "fetched_at": NOON}
            for symbol in ("AA", "BB")
        ],
        # Dummy email address.
        "alert_subscriptions": [(1, "ERROR AVISO", "ops@example.invalid")],
    }
    return Inputs(spark, write_inputs(tmp_path / "inputs", tables, files=1))


@pytest.fixture
def run(inputs, warehouse):
    return lambda *args: main(
        [
            *args,
            "--target",
            warehouse.root,
            "--inputs",
            inputs.folder,
            "--run-time",
            str(NOON),
        ]
    )


def test_invalid_arguments_and_missing_inputs_leave_target_untouched(
    spark, run, warehouse, tmp_path
):
    for args in (
        ["--mode", "rebuild", "--players", "7"],
        ["--mode", "refresh", "--service-url", "x/{player_id}"],
    ):
        with pytest.raises(SystemExit, match="2"):
            run("load", *args)
    assert run("load", "--mode", "rebuild", "--awards", str(tmp_path / "missing")) == 1
    assert run("load", "--mode", "rebuild", "--from-store") == 1
    write_csv(
        awards(spark, ("7.0", "Owls", "MVP")),
        str(tmp_path / "csv"),
        schemas.STANDARD_HEADER,
    )
    assert (
        run("load", "--mode", "rebuild", "--awards", str(tmp_path / "csv"), "--strict")
        == 1
    )
    assert run("upkeep", "ranks") == 1
    assert not Path(warehouse.root.removeprefix("file:")).exists()


def test_download_bootstraps_from_existing_awards_and_feeds_rebuild(
    run, warehouse, tmp_path
):
    assert (
        run("download")
        == run("export", "--from-store", "--folder", str(tmp_path / "export"))
        == 0
    )
    for source_args in (
        ["--from-store"],
        ["--awards", str(tmp_path / "export"), "--single-line"],
    ):
        assert run("load", "--mode", "rebuild", *source_args) == 0
        assert rows(warehouse.read(FACTS), "player_fst_name", "description") == [
            ("Ann", "listed")
        ]


def test_first_load_imports_csv_files_and_is_idempotent(
    spark, run, warehouse, tmp_path
):
    write_csv(
        awards(spark, ("9", "Owls", "earlier")),
        str(tmp_path / "store"),
        schemas.STANDARD_HEADER,
    )
    (tmp_path / "cache.csv").write_text("ID\n8\n")
    for _ in range(2):
        assert (
            run(
                "first-load",
                "--store",
                str(tmp_path / "store"),
                "--cache",
                str(tmp_path / "cache.csv"),
            )
            == 0
        )
        assert rows(warehouse.read(FACTS), "player_id", "description") == [
            (7, "recorded"),
            (9, "earlier"),
        ]
    assert HarvestStore.as_csv(warehouse).saved_awards().count() == 2


def test_other_load_commands_write_to_target(run, warehouse):
    assert (
        run("load-occurrences", "--mode", "rebuild")
        == run("load-occurrences", "--mode", "refresh")
        == 0
    )
    assert (
        run("load-default-team")
        == run("land")
        == run("prices", "--symbols", "BB")
        == run("upkeep", "streams")
        == 0
    )
    for table in (OCCURRENCE_FACTS, DEFAULT_TEAM_FACTS, LANDED_AWARDS):
        assert rows(warehouse.read(table), "player_id", "description") == [
            (7, "recorded")
        ]
    assert values(warehouse.read(PRICE_HISTORY), "symbol") == ["BB", "BB"]


def test_imported_table_is_repaired_and_refreshed(run, warehouse, inputs):
    assert (run("adopt"), run("adopt")) == (0, 1)
    assert run("upkeep", "ranks", "members", "duplicates", "ids", "layout") == 0
    assert rows(
        warehouse.read(FACTS), "id", "player_fst_name", "all_nba_team_number"
    ) == [(1, "Ann", 2), (2, None, 2)]
    assert run("stream", "fact-refresh", "--inbox", inputs.path("api_responses")) == 0
    assert rows(warehouse.read(FACTS), "id", "description") == [
        (2, None),
        (3, "recorded"),
    ]


def test_jobs_can_be_listed_and_run(spark, inputs, tmp_path, capsys):
    assert main(["list"]) == 0 and "rank_text_readings" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "rank_text_readings",
                "--inputs",
                inputs.folder,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "award_rows") == [1]
