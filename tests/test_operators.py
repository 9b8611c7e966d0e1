from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from laurelmart.operators import rates, spelling
from laurelmart.operators.clusters import label_clusters, link_by_shared_key
from laurelmart.operators.joins import (
    FILTER_WORDS,
    lookup_join,
    prefilter_by_keys,
    anti_join,
)
from laurelmart.operators.ordering import with_preceding_aggregates, with_row_numbers
from laurelmart.operators.profiling import profile_table
from laurelmart.operators.rates import OutcomeCounts, RateModel
from laurelmart.operators.rows import distinct_except, first_per_key, last_per_key
from laurelmart.operators.spelling import fuzzy_join, build_single_edit_edges
from tests.support import (
    to_row_multiset,
    clusters,
    edit_distance,
    create_df,
    plan_of,
    rows,
    settings,
    values,
)


def create_skewed_df(spark, num_rows=6000):
    """Create a DataFrame where a third of the rows have key 7, a sixth have a null key and the rest are unique."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id"))
    return spark.range(num_rows, numPartitions=16).select("id", key.alias("key"))


def max_partition_fraction(df) -> float:
    partition_sizes = to_row_multiset(df.select(F.spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    lookup_df = create_df(
        spark,
        "key int, label string",
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (-1, "e")],
    )
    assert to_row_multiset(
        lookup_join(create_skewed_df(spark), lookup_df, ["key"], how)
    ) == to_row_multiset(create_skewed_df(spark).join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_with_duplicate_rows(spark, as_if_large):
    duplicates_df = create_skewed_df(spark).select("key")
    lookup_df = spark.range(6000).toDF("key")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert (
            max_partition_fraction(duplicates_df.join(lookup_df, "key", "left")) > 0.33
        )
        assert (
            max_partition_fraction(
                lookup_join(duplicates_df, lookup_df, ["key"], "left")
            )
            < 0.15
        )


def test_salted_join_supports_map_columns(spark, as_if_large):
    map_df = create_skewed_df(spark).withColumn(
        "notes", F.struct(F.create_map("id", "id"))
    )
    assert (
        lookup_join(map_df, spark.range(10).toDF("key"), ["key"], "left").count()
        == 6000
    )


def test_lookup_is_broadcast_only_when_small(spark):
    def get_join_plan(num_lookup_rows):
        return plan_of(
            lookup_join(
                create_skewed_df(spark),
                spark.range(num_lookup_rows).toDF("key"),
                ["key"],
                "left",
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(10**9)
    _, broadcast_plan = plan_of(
        prefilter_by_keys(create_skewed_df(spark), spark.range(10**9).toDF("key"))
    ).split("BroadcastExchange")
    assert (
        "functions=[bit_or(" in broadcast_plan
        and f", {FILTER_WORDS})" in broadcast_plan
    )


def test_rejects_join_types_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(create_skewed_df(spark), create_skewed_df(spark), ["key"], "full")


def test_anti_join_runs_after_aggregation(spark):
    unmatched_df = anti_join(
        create_skewed_df(spark, 9).groupBy("key").count(), spark.range(6).toDF("key")
    )
    plan = plan_of(unmatched_df)
    assert plan.index("Join") < plan.index("HashAggregate")
    assert rows(unmatched_df) == [(None, 2), (7, 3), (8, 1)]


def test_distinct_except_is_null_safe(spark):
    source_df = create_df(
        spark, "a int, b string", [(1, None), (1, None), (1, ""), (1, ""), (None, None)]
    )
    assert rows(
        distinct_except(source_df, create_df(spark, "b string, a int", [(None, 1)]))
    ) == [(None, None), (1, "")]


def test_first_and_last_per_key_preserve_entire_row(spark):
    versions_df = create_df(
        spark,
        "note string, key int, at int",
        [("old", 1, 1), (None, 1, 2), ("undated", 1, None)],
    )
    assert rows(last_per_key(versions_df, ["key"], ["at"])) == [(None, 1, 2)]
    assert rows(first_per_key(versions_df, ["key"], ["at"])) == [("undated", 1, None)]


def test_row_numbers_are_consecutive_across_empty_partitions(spark):
    sparse_df = spark.range(1000, numPartitions=10).filter(
        ~F.col("id").between(0, 99) & ~F.col("id").between(300, 649)
    )
    assert values(with_row_numbers(sparse_df, "n", after=2**40), "n") == list(
        range(2**40 + 1, 2**40 + 551)
    )


def test_row_numbers_follow_sort_order(spark, as_if_large):
    order_by = [F.desc("key"), "id"]
    numbered_df = with_row_numbers(create_skewed_df(spark), "n", order_by)
    assert "Exchange" not in plan_of(numbered_df)
    assert to_row_multiset(numbered_df) == to_row_multiset(
        create_skewed_df(spark).withColumn(
            "n", F.row_number().over(Window.orderBy(*order_by))
        )
    )


def test_row_numbers_are_stable_across_reads(spark):
    numbered_df = with_row_numbers(
        spark.range(200).select(
            F.expr("reflect('java.util.UUID', 'randomUUID')").alias("x")
        ),
        "n",
    )
    assert to_row_multiset(numbered_df) == to_row_multiset(numbered_df.select("x", "n"))


@pytest.mark.parametrize("group", [["key"], []])
def test_preceding_aggregates_match_window_and_split_large_groups(
    spark, as_if_large, group
):
    sparse_col = F.when(F.col("id") % 2500 == 0, F.col("id"))
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = create_skewed_df(spark).select(
        "*",
        F.zeroifnull(F.sum(sparse_col).over(preceding_window)),
        F.last(sparse_col, True).over(preceding_window),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        actual_df = with_preceding_aggregates(
            create_skewed_df(spark),
            group,
            ["id"],
            sums={"sum": sparse_col},
            latest={"seen": sparse_col},
        )
        assert to_row_multiset(actual_df) == to_row_multiset(expected_df)
        assert max_partition_fraction(actual_df.filter(F.col("sum") >= 0)) < 0.2


@pytest.mark.parametrize("portion", [50, 10**6])
def test_clustering_handles_long_chains_and_high_degree_nodes(
    spark, as_if_large, monkeypatch, portion
):
    monkeypatch.setattr("laurelmart.operators.clusters.LINKS_AT_ONCE", portion)
    rng = Random(3)
    nodes = rng.sample(range(-(2**62), 2**61), 3000)
    chain_edges = list(pairwise(nodes[:1500]))
    hub_edges = [(max(nodes[1500:2400]), node) for node in nodes[1500:2400]]
    edges = (
        chain_edges
        + hub_edges
        + [tuple(rng.sample(nodes[2400:], 2)) for _ in range(300)]
    )
    edges_df = create_df(
        spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual_df = label_clusters(
            create_df(spark, "node bigint", zip(nodes)), "node", edges_df
        )
    assert to_row_multiset(actual_df) == Counter(
        (node, min(cluster), len(cluster))
        for node, cluster in clusters(nodes, edges).items()
    )


def test_shared_key_produces_linear_number_of_edges(spark):
    assert link_by_shared_key(create_skewed_df(spark), "id", ["key"]).count() == 1999


def generate_short_texts(count: int, max_length: int, seed: int) -> list[str]:
    rng = Random(seed)
    return sorted(
        {
            "".join(rng.choices("a1:é😀", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("block_length", [2, spelling.BLOCK_LENGTH])
def test_single_edit_edges_produce_same_clusters_as_brute_force(
    spark, monkeypatch, block_length
):
    monkeypatch.setattr(spelling, "BLOCK_LENGTH", block_length)
    texts = generate_short_texts(170, 6, seed=1)
    edges = rows(
        build_single_edit_edges(
            create_df(spark, "node bigint, text string", enumerate(texts)),
            "node",
            "text",
        )
    )
    brute_force_edges = {
        (b, a)
        for a, b in combinations(range(len(texts)), 2)
        if edit_distance(texts[a], texts[b]) == 1
    }
    assert set(edges) <= brute_force_edges
    assert clusters(range(len(texts)), edges) == clusters(
        range(len(texts)), brute_force_edges
    )


def test_long_strings_are_compared_without_truncation(spark):
    long_text = "".join(Random(6).choices("abé", k=60_000))
    texts = [
        long_text,
        long_text[:-1],
        long_text[:30_000] + "x" + long_text[30_000:],
        long_text[:-2] + "xx",
    ]
    edges_df = build_single_edit_edges(
        create_df(spark, "node bigint, text string", enumerate(texts)), "node", "text"
    )
    assert set(rows(edges_df)) == {(1, 0), (2, 0)}


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, max_edits):
    texts = generate_short_texts(250, 12, seed=2)
    names = generate_short_texts(80, 12, seed=3)
    dfs = create_df(spark, "text string", zip([None, *texts])), create_df(
        spark, "name string", zip([None, *names])
    )
    actual_df = fuzzy_join(dfs[0], "text", dfs[1], "name", max_edits)
    distances = {(*pair, edit_distance(*pair)) for pair in product(texts, names)}
    assert set(to_row_multiset(actual_df)) == {
        match for match in distances if match[2] <= max_edits
    }


@pytest.mark.parametrize(
    ("size", "mib"), [(131_072, "0.12"), (131_073, "0.13"), (393_216, "0.38")]
)
def test_table_size_rounds_half_to_even(spark, size, mib):
    assert (
        str(
            profile_table(create_df(spark, "text string", [("x" * size,)]), "text")
            .first()
            .size_mib
        )
        == mib
    )


def test_reloaded_rate_model_backs_off_to_coarser_cells(spark, warehouse):
    schema = "kind string, size int, hit boolean"
    train_df = create_df(
        spark,
        schema,
        [("a", 1, True)] * 30 + [("a", 2, False)] * 10 + [(None, 1, False)] * 10,
    )
    OutcomeCounts.of(train_df, "hit", ["kind", "size"]).model(pull=10).save(
        warehouse, "model"
    )
    test_df = create_df(
        spark,
        schema,
        [
            ("a", 1, None),
            ("a", 2, None),
            ("a", 3, None),
            (None, 1, None),
            ("b", 1, None),
        ],
    )
    scored_df = test_df.select(RateModel.load(warehouse, "model").probability())
    assert [row[0] for row in scored_df.collect()] == [
        37.5 / 40,
        7.5 / 20,
        0.75,
        0.0,
        0.6,
    ]


def test_rate_model_predicts_one_half_without_training_data(spark):
    model = OutcomeCounts.of(
        create_df(spark, "kind string, hit boolean", []), "hit", ["kind"]
    ).model()
    assert (
        create_df(spark, "kind string", [("a",)]).select(model.probability()).first()[0]
        == 0.5
    )


def test_rate_model_rejects_high_cardinality_features(spark):
    with pytest.raises(ValueError, match="combinations"):
        OutcomeCounts.of(
            spark.range(rates.MAX_CELLS + 1).withColumn("hit", F.lit(True)),
            "hit",
            ["id"],
        )
