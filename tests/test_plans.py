"""Tests for scans and shuffles in Spark query plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from laurelmart.catalog import discover_jobs
from laurelmart.operators.joins import prefilter_by_keys
from laurelmart.operators.sizes import repartition_for_parsing
from laurelmart.plans.facts import build
from laurelmart.plans.ingest.cleaning import filter_valid_id_awards
from laurelmart.plans.reports.awards import get_top_players
from laurelmart.sources.answers import summarize_calls, get_successful_calls
from laurelmart.sources.inputs import Inputs
from tests.support import create_df, plan_of, recorded_writes, settings, values


@pytest.fixture
def inputs(spark, folders):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield Inputs(spark, folders["sample"])


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", fields)
    }


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("rank_text_readings", {"all_nba_team_number"}),
        ("approx_players_per_season", {"person_id", "season"}),
        (
            "strict_cast_violations",
            {"person_id", "all_nba_team_number", "award_month", "award_week"},
        ),
        (
            "response_schema_drift",
            {"response_id", "requested_at", "http_status", "payload"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, inputs, job, columns):
    assert (
        get_scanned_columns(plan_of(discover_jobs()[job](spark, inputs.folder)))
        == columns
    )


@pytest.mark.parametrize(
    "job",
    """unmatched_team_suggestions api_failure_streaks fact_source_reconcile price_bar_checks refresh_queue
    fact_refresh_by_player fact_rebuild_per_occurrence harvest_resume""".split(),
)
def test_staged_and_final_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, inputs, job
):
    with recorded_writes() as written_dfs:
        result_df = discover_jobs()[job](spark, inputs.folder)
    for plan in map(plan_of, [*written_dfs, result_df]):
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
        )


@pytest.mark.parametrize("job", ["fact_rebuild_per_occurrence", "fact_load_rejects"])
def test_large_player_join_is_not_recomputed_for_range_partition_sampling(
    spark, folders, as_if_large, job
):
    with recorded_writes() as written_dfs:
        discover_jobs()[job](spark, folders["awkward"])
    (join_plan,) = [
        plan
        for plan in map(plan_of, written_dfs)
        if re.search(r"FileScan.*\bis_active", plan)
    ]
    assert "rangepartitioning" not in join_plan


def test_payload_is_parsed_once_before_shuffle(inputs):
    filtered_plan = plan_of(
        get_successful_calls(inputs.api_responses).filter(F.col("award_rows") > 0)
    )
    assert sum("from_json" in line for line in filtered_plan.splitlines()) == 1
    post_parse_plan = plan_of(summarize_calls(inputs.api_responses)).partition(
        "Generate"
    )[0]
    assert "Exchange" in post_parse_plan and "payload" not in post_parse_plan


@pytest.mark.parametrize(
    ("size", "split", "spread"),
    [(100, "128m", False), (10**6, "128m", True), (10**6, "1m", False)],
)
def test_repartition_for_parsing_shuffles_only_large_single_split_inputs(
    spark, size, split, spread
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split}):
        assert (
            "Exchange" in plan_of(repartition_for_parsing(spark.range(size)))
        ) == spread


def test_awards_are_deduplicated_before_joining_names(inputs):
    plan = plan_of(
        build.extract_grains(
            filter_valid_id_awards(inputs.raw_awards), inputs.teams
        ).distinct()
    )
    assert not get_scanned_columns(plan) & {
        "first_name",
        "last_name",
        "award_month",
        "award_week",
    }
    assert "SortMergeJoin" not in plan


def test_top_players_applies_partial_limit_before_shuffle(inputs):
    pre_shuffle_plan = plan_of(get_top_players(inputs.stored_facts, 3)).partition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* 3, Partial", pre_shuffle_plan)


def test_batch_key_range_is_pushed_down_to_large_table_scan(spark, inputs, as_if_large):
    plan = plan_of(
        prefilter_by_keys(
            inputs.stored_facts, create_df(spark, "player_id bigint", [(7,), (9,)])
        )
    )
    assert "GreaterThanOrEqual(player_id,7), LessThanOrEqual(player_id,9)" in plan


def test_prefilter_prunes_rows_when_key_set_is_too_large_to_broadcast(
    spark, as_if_large
):
    filtered_ids = values(
        prefilter_by_keys(
            spark.range(200_000), spark.range(0, 200_000, 100).selectExpr("int(id) id")
        ),
        "id",
    )
    assert (
        set(filtered_ids) >= set(range(0, 200_000, 100)) and len(filtered_ids) < 2_010
    )
