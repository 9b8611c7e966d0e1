"""Tests for CSV and JSON record file I/O. The malformed files are synthetic test data."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest

from laurelmart import schemas
from laurelmart.plans.ingest import deliveries
from laurelmart.plans.ingest.cleaning import TYPED_AWARDS, clean_awards
from laurelmart.plans.ingest.export import export_awards
from laurelmart.plans.ingest.players import (
    COMPLETED_PLAYERS,
    PLAYER_RECORDS,
    complete_players,
    ingest_player_records,
)
from laurelmart.sources.csv import read_awards_csv, read_csv_inferred
from laurelmart.sources.records import SchemaMismatch, read_records
from tests.support import awards, to_row_multiset, create_df, rows, settings

HEADER = ",".join(schemas.STANDARD_HEADER)


def write_text_file(tmp_path: Path, content: str) -> str:
    (tmp_path / "delivered").write_bytes(content.encode())
    return str(tmp_path / "delivered")


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = Random(5)
    tokens = [
        *",\"\\\n\r\t #'a0é😀\0\x85",
        "\r\n",
        '""',
        "NULL",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
    ]
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(1500)),
    ]
    data = [(text,) * 14 for text in texts] + [
        rng.choices(texts[:30], k=14) for _ in range(500)
    ]
    data += [schemas.STANDARD_HEADER, ("x" * 3_000_000, *[None] * 13)]
    source_df = create_df(spark, schemas.RAW_AWARDS, data)
    assert to_row_multiset(
        read_awards_csv(
            spark, export_awards(source_df, str(tmp_path / "export"))["folder"]
        )
    ) == to_row_multiset(source_df)


def test_export_overwrites_only_previous_export(spark, tmp_path):
    export_awards(awards(spark, ("1", "Owls", "old")), str(tmp_path / "export"))
    report = export_awards(awards(spark, ("2", "", 'a "b"')), str(tmp_path / "export"))
    (file,) = (tmp_path / "export").glob("*.csv")
    assert file.read_text() == f'{HEADER}\n2,,,"","a ""b""",,,,,,,,,\n'
    assert rows(read_awards_csv(spark, report["earlier"]), "description") == [("old",)]
    with pytest.raises(FileExistsError, match="not an earlier export"):
        export_awards(awards(spark), str(tmp_path))


def test_single_line_mode_splits_csv_across_partitions(spark, tmp_path):
    path = write_text_file(
        tmp_path,
        HEADER
        + "".join(f'\n{person_id},"a,""b""",""{"," * 11}' for person_id in range(5000)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        single_line_df = read_awards_csv(spark, path, single_line=True)
        multiline_df = read_awards_csv(spark, path)
        assert single_line_df.selectExpr(
            "spark_partition_id()"
        ).distinct().count() > 4 and to_row_multiset(single_line_df) == to_row_multiset(
            multiline_df
        )


@pytest.mark.parametrize(
    "opening", [HEADER, HEADER.lower(), "\N{BYTE ORDER MARK}" + HEADER]
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_accepts_header_and_line_ending_variants(
    spark, tmp_path, opening, line_end
):
    path = write_text_file(tmp_path, f"{opening}{line_end}007{',' * 13}last{line_end}")
    assert rows(read_awards_csv(spark, path)) == [("007", *[None] * 12, "last")]


@pytest.mark.parametrize(
    "content",
    [
        f"{','.join(reversed(schemas.STANDARD_HEADER))}\n{',' * 13}\n",
        f"{HEADER.rpartition(',')[0]}\n{',' * 12}\n",
        f"{HEADER}\n1,too,few\n",
    ],
    ids=["reordered", "short header", "short record"],
)
def test_csv_reader_fails_on_schema_mismatch(spark, tmp_path, content):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_awards_csv(spark, write_text_file(tmp_path, content)).collect()


def test_infers_column_types_from_csv(spark, tmp_path):
    inferred_df = read_csv_inferred(
        spark, write_text_file(tmp_path, 'ID,RANK,TEAM\n1,2.0,"a,b"\n5000000000,,c\n')
    )
    assert inferred_df.dtypes == [
        ("ID", "bigint"),
        ("RANK", "double"),
        ("TEAM", "string"),
    ]


def test_delivery_ingestion_accounts_for_every_line(spark, warehouse):
    good_file_lines = [
        HEADER,
        "1" + "," * 13,
        '"unclosed' + "," * 13,
        "",
        HEADER.lower(),
        '2,""' + "," * 12,
        "too,few",
    ]
    lines = [
        ("good", line_no, line) for line_no, line in enumerate(good_file_lines, 1)
    ] + [("headless", 1, "3" + "," * 13)]
    deliveries.ingest_deliveries(
        warehouse, create_df(spark, schemas.AWARD_CSV_LINES, lines)
    )
    assert rows(
        warehouse.read(deliveries.DELIVERED_AWARDS), "line_no", "first_name"
    ) == [(2, None), (6, "")]
    assert rows(warehouse.read(deliveries.DELIVERY_REPORT)) == [
        ("good", 7, 2, 3, 2),
        ("headless", 1, 0, 0, 1),
    ]
    assert rows(
        warehouse.read(deliveries.QUARANTINED_LINES), "file_name", "line_no", "reason"
    ) == [
        ("good", 3, "malformed_line"),
        ("good", 7, "malformed_line"),
        ("headless", 1, "file_without_header"),
    ]


def test_cleaning_reports_data_quality_metrics(spark, warehouse):
    raw_rows = [
        {"person_id": "7", "all_nba_team_number": "2.0", "award_month": "2/1/2011"},
        {"person_id": " 07", "all_nba_team_number": "2", "award_month": "2011-02-01"},
        {"person_id": "8", "award_month": "", "award_week": "week 14"},
        {"person_id": "n/a", "award_week": "week 14"},
    ]
    assert clean_awards(warehouse, create_df(spark, schemas.RAW_AWARDS, raw_rows)) == {
        "awards_read": 4,
        "unparsable_months": 0,
        "unparsable_weeks": 1,
        "awards_quarantined": 1,
        "duplicates_removed": 1,
        "rows_written": 2,
    }
    assert rows(warehouse.read(TYPED_AWARDS), "person_id", "all_nba_team_number") == [
        (7, 2),
        (8, 0),
    ]


def test_unpopulated_fields_are_ingested_as_null(warehouse, tmp_path):
    record = '{"id": 9223372036854775807, "first_name": "", "is_active": null, "height": 2.01}\n'
    ingest_player_records(warehouse, write_text_file(tmp_path, record * 2))
    assert rows(warehouse.read(PLAYER_RECORDS)) == [(2**63 - 1, "", None, None, 2)]


@pytest.mark.parametrize(
    "odd", ['{"id": "n/a"}', '{"id": 1.5}', '{"id": 2, "is_active": 1}']
)
def test_single_type_mismatch_fails_ingestion(warehouse, tmp_path, odd):
    with pytest.raises(SchemaMismatch):
        ingest_player_records(
            warehouse, write_text_file(tmp_path, '{"id": 1}\n' * 500 + odd)
        )
    assert warehouse.read(PLAYER_RECORDS).isEmpty()


def test_string_schema_reads_json_numbers_as_strings(spark, tmp_path):
    path = write_text_file(tmp_path, '{"person_id": 7, "all_nba_team_number": 2.0}\n')
    assert rows(
        read_records(spark, path, schemas.RAW_AWARDS),
        "person_id",
        "all_nba_team_number",
    ) == [("7", "2.0")]


def test_complete_players_is_idempotent(spark, warehouse, members):
    for _ in range(2):
        complete_players(
            warehouse,
            members.players,
            awards(spark, ("7", "Owls", "MVP"), ("011", "Owls", "MVP")),
        )
    assert rows(warehouse.read(COMPLETED_PLAYERS), "id", "inferred") == [
        (7, False),
        (8, False),
        (9, False),
        (11, True),
    ]
