"""Tests that wide rows are aggregated in size-bounded partitions, never a whole input split at a time."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from laurelmart.catalog import discover_jobs
from laurelmart.operators import grouping
from tests.support import (
    to_row_multiset,
    plan_of,
    recorded_writes,
    count_shuffled_rows,
    values,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_first_ops_after_award_scans(spark, job: str, input_dir: str) -> set[str]:
    """Return the first Exchange or Aggregate operator, if any, after each full-width scan of raw awards."""
    with recorded_writes() as written_dfs:
        result_df = discover_jobs()[job](spark, input_dir)
    plans = map(plan_of, [*written_dfs, result_df])
    plan_prefixes = (
        plan[: scan.start()]
        for plan in plans
        for scan in re.finditer("FileScan.*subtype3", plan)
    )
    return {
        op
        for prefix in plan_prefixes
        for op in re.findall("Exchange|Aggregate", prefix)[-1:]
    }


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(grouping, "BYTES_PER_PART", 8_000)
    for num_rows in (10_000, 40_000):
        distinct_df = grouping.distinct_rows(
            spark.range(num_rows, numPartitions=1).selectExpr("-id AS number")
        )
        partition_sizes = values(
            distinct_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert sum(partition_sizes) == num_rows and max(partition_sizes) < 1_200


def test_heavily_duplicated_rows_are_pre_aggregated_before_shuffle(spark):
    df = spark.range(60_000).selectExpr(
        "CASE WHEN id < 1000 THEN id WHEN id % 2 = 0 THEN 7 END AS number"
    )
    counts_df = grouping.count_by_row(df, "count")
    assert count_shuffled_rows(spark, counts_df.collect) < 1_100
    assert to_row_multiset(counts_df) == to_row_multiset(df.groupBy("number").count())


def test_hot_and_regular_keys_are_enriched_from_deduplicated_lookup(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id % 5 AS kind"
    )
    lookup_df = spark.range(200).selectExpr(
        "int(nullif(id % 100, 0)) AS key", "string(id % 100) AS name"
    )

    def aggregate(df):
        return df.groupBy("key", "kind", "name").count()

    expected_df = aggregate(skewed_df.join(lookup_df.distinct(), "key", "left"))
    assert to_row_multiset(
        grouping.aggregate_in_partitions(skewed_df, ["key"], aggregate, lookup_df)
    ) == to_row_multiset(expected_df)


def test_quality_report_shuffles_awards_before_aggregating(spark, folders):
    assert get_first_ops_after_award_scans(
        spark, "source_quality_report", folders["awkward"]
    ) == {"Exchange"}


def test_cleaning_shuffles_awards_before_aggregating(spark, folders):
    assert get_first_ops_after_award_scans(
        spark, "clean_raw_awards", folders["awkward"]
    ) == {"Exchange"}


def test_load_funnel_shuffles_awards_before_aggregating(spark, folders):
    assert get_first_ops_after_award_scans(
        spark, "load_funnel", folders["awkward"]
    ) == {"Exchange"}


def test_player_ranking_shuffles_awards_before_aggregating(spark, folders):
    assert get_first_ops_after_award_scans(
        spark, "awards_per_player", folders["awkward"]
    ) == {"Exchange"}
