from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from laurelmart.plans.facts.tables import FACTS, create_seeded_warehouse
from laurelmart.plans.upkeep import layout, repairs
from laurelmart.schemas import FACT_COLUMNS
from laurelmart.sources.inputs import Inputs
from tests.support import NOON, to_row_multiset, facts, rows, values

LATER = NOON + timedelta(days=1)


@pytest.fixture
def inputs(spark, folders):
    return Inputs(spark, folders["awkward"])


@pytest.fixture
def warehouse(inputs):
    return create_seeded_warehouse(inputs)


def count_facts_processed_at(warehouse, run_time) -> int:
    return to_row_multiset(warehouse.read(FACTS), "fh_proceso")[run_time,]


def test_rank_repair_timestamps_corrected_rows_and_is_idempotent(warehouse):
    assert (
        repairs.repair_ranks(warehouse, NOON)["rows_corrected"]
        == count_facts_processed_at(warehouse, NOON)
        > 0
    )
    assert (
        repairs.repair_ranks(warehouse, LATER)["rows_corrected"]
        == count_facts_processed_at(warehouse, LATER)
        == 0
    )


def test_dimension_resync_timestamps_changed_rows_and_is_idempotent(warehouse, inputs):
    assert (
        repairs.resync_dimensions(warehouse, inputs.members, NOON)["rows_changed"]
        == count_facts_processed_at(warehouse, NOON)
        > 0
    )
    assert (
        repairs.resync_dimensions(warehouse, inputs.members, LATER)["rows_changed"]
        == count_facts_processed_at(warehouse, LATER)
        == 0
    )


def test_deduplication_publishes_returned_rows_and_is_idempotent(warehouse, inputs):
    deduplicated_df, report = repairs.deduplicate_facts(warehouse)
    assert to_row_multiset(warehouse.read(FACTS)) == to_row_multiset(
        deduplicated_df, *FACT_COLUMNS
    )
    assert (
        report["rows_removed"]
        == inputs.stored_facts.count() - deduplicated_df.count()
        > 0
    )
    assert repairs.deduplicate_facts(warehouse)[1] == {"rows_removed": 0}


def test_id_repair_records_renumbered_rows_and_is_idempotent(warehouse):
    repaired_df, report = repairs.repair_ids(warehouse)
    renumbered_rows = to_row_multiset(repaired_df.filter("id <> previous_id"))
    assert to_row_multiset(warehouse.read(FACTS)) == to_row_multiset(
        repaired_df, *FACT_COLUMNS
    )
    assert report["rows_renumbered"] == renumbered_rows.total() > 0
    assert repairs.repair_ids(warehouse)[1]["rows_renumbered"] == 0
    assert to_row_multiset(warehouse.read(repairs.RENUMBERED_FACTS)) == renumbered_rows


def test_partition_by_season_preserves_all_rows(warehouse, inputs):
    layout.partition_by_season(warehouse)
    assert to_row_multiset(warehouse.read(FACTS)) == to_row_multiset(
        inputs.stored_facts
    )
    for season in (None, "", "1997", "1997/98", "__HIVE_DEFAULT_PARTITION__"):
        expected = to_row_multiset(
            inputs.stored_facts.filter(F.col("season").eqNullSafe(season))
        )
        assert (
            expected
            and to_row_multiset(layout.read_season(warehouse, season)) == expected
        )


def test_read_season_prunes_other_partitions_and_includes_appended_rows(
    spark, warehouse, inputs
):
    layout.partition_by_season(warehouse)
    # Corrupt the other seasons' files so the read fails unless their partitions are pruned.
    for file_uri in warehouse.read(FACTS).inputFiles():
        if "/part=unknown/" not in file_uri:
            Path(unquote(urlsplit(file_uri).path)).write_bytes(b"not parquet")
    with warehouse.change() as txn:
        txn.append(FACTS, facts(spark, (1, 7, 1)))
    assert (
        layout.read_season(warehouse, None).count()
        == inputs.stored_facts.filter("season IS NULL").count() + 1
    )


def test_repairs_preserve_season_partitioning(warehouse):
    layout.partition_by_season(warehouse)
    repairs.deduplicate_facts(warehouse)
    assert all("/part=" in file_uri for file_uri in warehouse.read(FACTS).inputFiles())


def test_season_distribution_detects_unsorted_files(inputs):
    assert not all(
        row.files_sorted
        for row in layout.compute_season_distribution(inputs.stored_facts, 1).collect()
    )
