"""Tests for fact load side outputs, metrics, idempotency and recovery after interruption."""

from __future__ import annotations

from datetime import date, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from laurelmart import schemas
from laurelmart.operators import sizes
from laurelmart.plans.facts import backlog, rebuild
from laurelmart.plans.facts.default_team import load_with_default_team
from laurelmart.plans.facts.merge import merge_facts, reconcile_facts
from laurelmart.plans.facts.recovery import TEAM_SPELLINGS, recover_awards
from laurelmart.plans.facts.tables import (
    DEFAULT_TEAM_FACTS,
    FACTS,
    OCCURRENCE_FACTS,
    get_rejects_table,
)
from laurelmart.plans.harvest.limits import Limits
from laurelmart.plans.ingest.cleaning import QUARANTINED_AWARDS
from laurelmart.sources.csv import write_csv
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.service import RecordedService
from laurelmart.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    build_response_body,
    awards,
    to_row_multiset,
    fail_on_read,
    call,
    calls,
    facts,
    plan_of,
    recorded_writes,
    rows,
    count_shuffled_rows,
    values,
)

OVERSIZED_STRING = "é" * 129


@pytest.fixture
def stored(spark):
    """Existing facts: one row per team for player 7, with a row for player 8 between them."""
    return facts(spark, (1, 7, 1), (2, 8, 1), (3, 7, 2))


def layout(warehouse, table=FACTS):
    return rows(warehouse.read(table), "id", "player_id", "team_id")


def test_rebuild_report_accounts_for_every_award(spark, warehouse, members, stored):
    warehouse.replace(FACTS, stored)
    raw_rows = [
        ("7", "owls", "MVP"),
        ("07", "OWLS", "MVP"),
        ("7", "Owls ", "MVP"),
        ("x", "Owls", "MVP"),
        ("5", "Foxes", ""),
    ]
    assert rebuild.rebuild_facts(
        warehouse, awards(spark, *raw_rows), members, NOON
    ) == {
        "awards_read": 5,
        "awards_quarantined": 1,
        "awards_without_team": 1,
        "candidates": 3,
        "duplicates_removed": 1,
        "rows_loaded": 2,
    }
    assert values(warehouse.read(QUARANTINED_AWARDS), "person_id") == ["x"]
    assert rows(
        warehouse.read(FACTS),
        "player_id",
        "player_fst_name",
        "team",
        "team_year_founded",
        "fh_proceso",
    ) == [
        (5, None, "FOXES", 0, NOON),
        (7, "Ann", "OWLS", 1950, NOON),
    ]


def test_rebuild_with_empty_input_empties_table(spark, warehouse, members, stored):
    warehouse.replace(FACTS, stored)
    assert set(
        rebuild.rebuild_facts(warehouse, awards(spark), members, NOON).values()
    ) == {0}
    assert layout(warehouse) == []


def test_failed_rebuild_preserves_existing_table(spark, warehouse, members, stored):
    warehouse.replace(FACTS, stored)
    with pytest.raises(Exception, match="broken on purpose"):
        rebuild.rebuild_facts(
            warehouse, fail_on_read(awards(spark, ("7", "Owls", "MVP"))), members, NOON
        )
    assert to_row_multiset(warehouse.read(FACTS)) == to_row_multiset(stored)


def test_rebuild_range_partitions_files_by_season_and_player(
    spark, folders, as_if_large
):
    files = sorted(rebuild.fact_full_rebuild(spark, folders["sample"]).inputFiles())
    sort_keys = [
        row
        for file in files
        for row in pq.read_table(file, columns=["season", "player_id"]).to_pylist()
    ]
    assert len(files) > 1
    assert sort_keys == sorted(
        sort_keys,
        key=lambda row: (row["season"] is not None, row["season"], row["player_id"]),
    )


def test_rebuild_reads_csv_and_fails_on_missing_input(spark, members, tmp_path):
    write_csv(
        awards(spark, ("7", "Owls", "a\nb")),
        str(tmp_path / "raw_awards.csv"),
        schemas.STANDARD_HEADER,
    )
    members.teams.write.parquet(str(tmp_path / "teams.parquet"))
    with pytest.raises(AnalysisException, match="players"):
        rebuild.fact_full_rebuild(spark, str(tmp_path))
    members.players.write.parquet(str(tmp_path / "players.parquet"))
    with recorded_writes() as written_dfs:
        assert rows(
            rebuild.fact_full_rebuild(spark, str(tmp_path)), "id", "description"
        ) == [(1, "a\nb")]
    assert sum("FileScan csv" in plan_of(df) for df in written_dfs) == 1


def test_accepted_and_rejected_rows_share_id_sequence(spark, warehouse, folders):
    inputs = Inputs(spark, folders["awkward"])
    reports = {
        FACTS: rebuild.rebuild_with_rejects(
            warehouse, inputs.raw_awards, inputs.members, NOON
        ),
        OCCURRENCE_FACTS: rebuild.rebuild_occurrences(
            warehouse, inputs.raw_awards, inputs.members
        ),
    }
    for table, report in reports.items():
        accepted_ids = values(warehouse.read(table), "id")
        rejected_ids = values(warehouse.read(get_rejects_table(table)), "id")
        assert rejected_ids and sorted(accepted_ids + rejected_ids) == list(
            range(1, len(accepted_ids + rejected_ids) + 1)
        )
        assert (report["rows_stored"], report["rows_refused"]) == (
            len(accepted_ids),
            len(rejected_ids),
        )
        assert report["highest_id"] == accepted_ids[-1]


def test_interrupted_backlog_exposes_only_published_batches_and_resumes(
    spark, warehouse, members, stored
):
    warehouse.replace(FACTS, stored)
    march_call = call(3, 8, build_response_body(("Foxes", "MVP")), days=62)
    responses = calls(
        spark, call(1, 7, build_response_body()), call(2, 8, None, days=31), march_call
    )
    backlog.process_backlog(
        warehouse,
        responses,
        members,
        NOON,
        should_stop=lambda remaining: remaining == 1,
    )
    assert (
        layout(warehouse) == [(2, 8, 1)]
        and warehouse.read(backlog.LOAD_LOG).count() == 2
    )

    for expected_batches in (1, 0):
        report = backlog.process_backlog(
            Warehouse(spark, warehouse.root), responses, members, NOON
        )
        assert report == {"batches_published": expected_batches, "batches_left": 0}
    assert layout(warehouse) == [(1, 8, 2)]
    assert rows(warehouse.read(backlog.LOAD_LOG)) == [
        (date(2024, 1, 1), 1, 2, 0, 1),
        (date(2024, 2, 1), 0, 0, 0, 1),
        (date(2024, 3, 1), 1, 1, 1, 1),
    ]


def test_late_arriving_call_for_published_month_is_applied_unless_superseded(
    spark, warehouse, members
):
    on_time_calls = [
        call(1, 7, build_response_body(("Owls", "january"))),
        call(2, 7, build_response_body(("Owls", "february")), days=31),
    ]
    late_calls = [
        call(3, 8, build_response_body(("Owls", "late")), days=16),
        call(4, 7, build_response_body(("Owls", "outdated")), days=16),
    ]
    backlog.process_backlog(warehouse, calls(spark, *on_time_calls), members, NOON)
    for expected_batches in (1, 0):
        report = backlog.process_backlog(
            warehouse, calls(spark, *on_time_calls, *late_calls), members, NOON
        )
        assert report["batches_published"] == expected_batches
    assert rows(warehouse.read(FACTS), "player_id", "description") == [
        (7, "february"),
        (8, "late"),
    ]


def test_recovered_awards_are_inserted_once_with_closest_matching_team(
    spark, warehouse, members, stored
):
    warehouse.replace(FACTS, stored)
    misspelled = [
        ("7", "Owlz", "MVP"),
        ("07", "owl", "MVP"),
        ("8", "Owlz", None),
        ("x", "Foxe", "MVP"),
    ]
    raw_df = awards(
        spark,
        *misspelled,
        ("7", "Owls", "listed"),
        ("7", "Somebody else", "MVP"),
        ("7", None, "MVP"),
    )
    inserted_df, report = recover_awards(warehouse, raw_df, members, NOON)
    assert rows(inserted_df, "player_id", "team_id", "description", "award_rows") == [
        (7, 1, "MVP", 2),
        (8, 1, None, 1),
    ]
    assert report == {"rows_added": 2, "awards_without_team": 2}
    assert rows(warehouse.read(TEAM_SPELLINGS), "team_text", "suggested_name") == [
        ("OWL", "Owls"),
        ("OWLZ", "Owls"),
    ]
    assert recover_awards(warehouse, raw_df, members, NOON)[1]["rows_added"] == 0
    assert values(warehouse.read(FACTS), "id") == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("limits", "processed", "errors", "ids", "reason"),
    [
        (Limits(), 3, 3, [1, 3], "finished"),
        (Limits(players=2), 2, 3, [1], "player_limit"),
        (Limits(errors=2), 1, 2, [1], "error_limit"),
        (Limits(errors=3), 2, 3, [1], "error_limit"),
    ],
)
def test_default_teams_and_rejected_rows_count_as_errors(
    spark, warehouse, members, limits, processed, errors, ids, reason
):
    body_with_two_errors = build_response_body(
        ("Nobody", "MVP"), ("owls", OVERSIZED_STRING)
    )
    responses = calls(
        spark,
        call(1, 7, body_with_two_errors),
        call(2, 9, build_response_body(("owls", "MVP"))),
    )
    report = load_with_default_team(
        warehouse, RecordedService(responses), members, limits
    )
    assert (report["players_processed"], report["errors"], report["stop_reason"]) == (
        processed,
        errors,
        reason,
    )
    assert rows(warehouse.read(DEFAULT_TEAM_FACTS), "id", "team") == list(
        zip(ids, ["-", "Owls"])
    )
    assert values(warehouse.read(get_rejects_table(DEFAULT_TEAM_FACTS)), "id") == [2]


def test_merge_reconciles_with_source_and_is_idempotent(spark, warehouse, folders):
    inputs = Inputs(spark, folders["awkward"])
    initial_count = warehouse.replace(FACTS, inputs.stored_facts)
    merged_df, counts = merge_facts(warehouse, inputs.raw_awards, inputs.members, NOON)
    stored_rows = to_row_multiset(warehouse.read(FACTS))
    assert stored_rows == to_row_multiset(merged_df, *schemas.FACT_COLUMNS)
    assert (
        all(counts.values())
        and counts["kept"] + counts["updated"] + counts["deleted"] == initial_count
    )
    assert reconcile_facts(
        warehouse.read(FACTS), inputs.raw_awards, inputs.members
    ).isEmpty()

    _, counts = merge_facts(
        warehouse, inputs.raw_awards, inputs.members, NOON + timedelta(days=1)
    )
    assert counts == {
        "inserted": 0,
        "updated": 0,
        "deleted": 0,
        "kept": stored_rows.total(),
    }
    assert to_row_multiset(warehouse.read(FACTS)) == stored_rows


def test_merge_shuffles_each_award_once_to_match_and_once_to_write(
    spark, warehouse, members, as_if_large
):
    source_df = awards(
        spark, *((str(player_id), "Owls", "MVP") for player_id in range(3_000))
    )
    merged_rows = []

    def run_merge() -> None:
        merged_rows.extend(
            rows(
                merge_facts(warehouse, source_df, members, NOON)[0],
                "player_id",
                "player_fst_name",
            )
        )

    # Patch the size estimates so that only the teams table can be broadcast.
    with patch.object(
        sizes, "estimated_bytes", lambda df: -1 if "team" in df.columns[:2] else 10**6
    ):
        assert count_shuffled_rows(spark, run_merge) < 2.2 * 3_000
    assert merged_rows == [
        (player_id, {7: "Ann", 8: "Bo", 9: "Cy"}.get(player_id))
        for player_id in range(3_000)
    ]
