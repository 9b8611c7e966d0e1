from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from laurelmart.llm import jobs
from laurelmart.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    collect_by_id,
    documents,
    prose,
)
from tests.llm.plain_versions import connected_components, fingerprint
from tests.support import to_row_multiset, create_df


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_exactly_once(spark, distance):
    rng, fingerprints = Random(distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        bits = [0, 63, *rng.sample(range(64), 8)]
        fingerprints |= {
            centre ^ sum({1 << bit for bit in rng.sample(bits, rng.randint(0, 3))})
            for _ in range(25)
        }
    fingerprints |= {1 << bit for bit in range(64)}
    expected_pairs = (
        sorted([signed(a), signed(b)])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    )
    pairs_df = find_near_duplicate_pairs(
        create_df(spark, "fingerprint bigint", zip(map(signed, fingerprints))), distance
    )
    assert to_row_multiset(pairs_df, "low", "high") == Counter(
        map(tuple, expected_pairs)
    )


def test_sample_groups_match_brute_force_connected_components(
    spark, sample_dir, sample_docs
):
    result = collect_by_id(jobs.simhash_groups(spark, sample_dir))
    assert result.keys() == sample_docs.keys()
    for doc_id in list(result)[::5]:
        assert (
            result[doc_id]["fingerprint"]
            == f"{fingerprint(sample_docs[doc_id]['text']):016x}"
        )
    expected = connected_components(
        {doc_id: int(row["fingerprint"], 16) for doc_id, row in result.items()}
    )
    assert {doc_id: row["component_id"] for doc_id, row in result.items()} == expected


def test_groups_near_duplicates_transitively_alongside_many_exact_duplicates(
    spark, as_if_large
):
    words = prose(9, 2_000).split()
    texts = [" ".join(words[offset:]) for offset in range(60)]
    fingerprints = dict(
        enumerate([*map(fingerprint, texts), *[fingerprint("a copy")] * 400])
    )
    expected = connected_components(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in expected.items()
    )
    assert collect_by_id(
        drop_near_duplicates(documents(spark, texts + ["a copy"] * 400))
    ).keys() == set(expected.values())


def test_handles_edge_case_rows(odd_docs):
    result = collect_and_check_passthrough(
        with_fingerprints(odd_docs), odd_docs, "fingerprint"
    )
    fingerprints = {row["text"]: row["fingerprint"] for row in result}
    assert fingerprints == {text: signed(fingerprint(text)) for text in fingerprints}

    ids_by_fingerprint = {
        value: [
            doc_id for doc_id, text in EDGE_CASE_ROWS if fingerprints[text] == value
        ]
        for value in fingerprints.values()
    }
    expected = Counter(
        (doc_id, fingerprints[text], min(ids_by_fingerprint[fingerprints[text]]))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_row_multiset(near_duplicate_groups(odd_docs)) == expected
    deduplicated = drop_near_duplicates(odd_docs).toArrow()
    assert not to_row_multiset(deduplicated) - to_row_multiset(
        odd_docs
    ) and to_row_multiset(deduplicated, "doc_id") == Counter(
        zip(map(min, ids_by_fingerprint.values()))
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
