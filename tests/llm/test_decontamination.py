from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laurelmart.llm import jobs
from laurelmart.llm.decontamination import (
    drop_contaminated,
    find_longest_matches,
    with_contamination,
)
from laurelmart.llm.suffix_arrays import build_suffix_array
from tests.llm.corpora import (
    collect_and_check_passthrough,
    collect_by_id,
    documents,
    prose,
    collect_records,
)
from tests.llm.plain_versions import benchmark_words, find_contamination
from tests.llm.statements import assert_matches_reference_sql
from tests.support import to_row_multiset, create_df

RESULT_COLUMNS = ("n_words", "hit_words", "item_ids", "longest_match", "contaminated")


def benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def common_prefix_length(left: tuple, right: tuple) -> int:
    return next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


@pytest.fixture(scope="module")
def tangled() -> tuple[list[str], list[tuple]]:
    """Generate documents and benchmark items from a three-word vocabulary, so that matches overlap heavily."""
    rng = Random(3)
    texts = [
        " ".join(rng.choices(["a", "B,", "c"], k=rng.randint(0, 25))) for _ in range(72)
    ]
    return texts[:60], [
        *enumerate(texts[60:]),
        (20, "c a b"),
        (20, "b b b b"),
        (21, None),
        (22, "?!"),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(symbols):
    symbols = [*symbols, 3]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_sample_output_matches_reference_sql(spark, sample_dir):
    result = jobs.benchmark_contamination(spark, sample_dir).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_matches_reference_sql(result, "benchmark_contamination", sample_dir)


@pytest.mark.parametrize("block_bytes", [10_000, 300])
def test_hits_and_longest_matches_are_independent_of_block_size(
    spark, tangled, block_bytes
):
    texts, items = tangled
    actual = collect_by_id(
        with_contamination(
            documents(spark, texts), benchmark(spark, items), 5, block_bytes=block_bytes
        )
    )
    for doc_id, expected in enumerate(find_contamination(texts, items, window=5)):
        row, tokens = actual[doc_id], benchmark_words(texts[doc_id])
        assert (row["n_words"], row["hit_words"], row["item_ids"]) == expected
        matches = {
            (length, start, item_id, item_start)
            for item_id, item in (
                (item_id, benchmark_words(text)) for item_id, text in items
            )
            for start in range(len(tokens))
            for item_start in range(len(item))
            if (length := common_prefix_length(tokens[start:], item[item_start:]))
            >= min(5, len(item))
        }
        longest = row["longest_match"] and tuple(row["longest_match"].values())
        assert (
            longest in matches and longest[0] == max(matches)[0]
            if matches
            else longest is None
        )


def test_finds_longest_match_per_suffix_across_shards(spark, tangled):
    texts = list(map(benchmark_words, tangled[0]))
    items = tangled[1][:12]
    actual = collect_records(
        find_longest_matches(documents(spark, tangled[0]), benchmark(spark, items))
    )
    assert len(actual) == sum(len(benchmark_words(text)) for _, text in items)
    for row in actual:
        suffix = benchmark_words(dict(items)[row["item_id"]])[row["item_start"] :]
        max_len = max(
            common_prefix_length(suffix, tokens[start:])
            for tokens in texts
            for start in range(len(tokens))
        )
        assert (
            row["words"]
            == max_len
            == common_prefix_length(suffix, texts[row["doc_id"]][row["start"] :])
        )


def test_five_percent_threshold_is_inclusive_and_matches_do_not_span_documents(spark):
    item = [f"w{i}" for i in range(13)]
    texts = [
        " ".join(words)
        for words in (item + ["x"] * 247, item + ["x"] * 248, item[:6], item[6:])
    ]
    assert set(
        collect_by_id(
            drop_contaminated(
                documents(spark, texts), benchmark(spark, [(1, " ".join(item))])
            )
        )
    ) == {1, 2, 3}


def test_handles_edge_case_rows_and_benchmark_items(spark, odd_docs):
    items = [
        (1, prose(1, 30)),
        (1, prose(1, 30)),
        (None, "two WORDS"),
        (2, "àé"),
        (3, "a " * 5),
        (4, ""),
    ]
    actual = collect_and_check_passthrough(
        with_contamination(odd_docs, benchmark(spark, items)), odd_docs, *RESULT_COLUMNS
    )
    expected = find_contamination([row["text"] for row in actual], items)
    assert [
        (row["n_words"], row["hit_words"], row["item_ids"]) for row in actual
    ] == expected
    clean_df = drop_contaminated(odd_docs, benchmark(spark, items))
    assert not to_row_multiset(clean_df) - to_row_multiset(
        odd_docs
    ) and clean_df.count() == sum(not row["contaminated"] for row in actual) < len(
        actual
    )


def test_handles_empty_inputs(spark, odd_docs):
    assert to_row_multiset(
        drop_contaminated(odd_docs, benchmark(spark, []))
    ) == to_row_multiset(odd_docs)
    assert with_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert (
        collect_records(
            with_contamination(documents(spark, [None]), benchmark(spark, [(1, "a")]))
        )[0]["n_words"]
        == 0
    )


def test_supports_string_item_ids(spark):
    items_df = create_df(
        spark,
        "item_id string, text string",
        [("quiz/9", "b c"), ("quiz/10", "A b c"), (None, "z")],
    )
    docs_df = documents(spark, ["a b c d", "z", "nothing", None])
    actual = collect_by_id(with_contamination(docs_df, items_df, block_bytes=30))
    assert [actual[doc_id]["item_ids"] for doc_id in range(4)] == [
        ["quiz/10", "quiz/9"],
        [],
        [],
        [],
    ]
    assert actual[0]["longest_match"] == {
        "words": 3,
        "start": 0,
        "item_id": "quiz/10",
        "item_start": 0,
    }
    assert find_longest_matches(docs_df, items_df).filter(
        "item_id = 'quiz/9' AND item_start = 0"
    ).first()[2:] == (2, 0, 1)
