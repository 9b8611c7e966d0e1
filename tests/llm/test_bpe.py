from __future__ import annotations

import hashlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from laurelmart.llm import jobs
from laurelmart.llm.bpe import Tokenizer, decoded, apply_merges, with_token_ids
from tests.llm.corpora import (
    collect_and_check_passthrough,
    collect_by_id,
    documents,
    collect_records,
)
from tests.llm.plain_versions import load_tiktoken_encoding
from tests.support import create_df


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(jobs.RANK_FILE)


def test_overlapping_pairs_merge_left_to_right_in_rank_order():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"ab": 257,
        b"aaaa": 258,
        b"aab": 259,
    }
    merged = apply_merges(
        pa.array(["aaa", "aaaaaaa", "aaab", "baab", "a"]), Tokenizer.from_ranks(ranks)
    )
    assert merged.to_pylist() == [
        [256, 97],
        [258, 256, 97],
        [256, 257],
        [98, 259],
        [97],
    ]


def test_sample_encoding_matches_tiktoken_and_round_trips(
    spark, sample_dir, sample_docs
):
    reference = load_tiktoken_encoding(jobs.RANK_FILE)
    actual = collect_by_id(jobs.bpe_round_trip(spark, sample_dir))
    for doc_id, doc in sample_docs.items():
        ids = np.array(reference.encode_ordinary(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        assert tuple(actual[doc_id].values()) == (doc_id, len(ids), *digests)


@pytest.mark.parametrize("name", [jobs.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_on_random_tokens_and_whitespace(spark, name):
    rng = Random(4)
    reference = load_tiktoken_encoding(name)
    vocab = [token.decode(errors="ignore") for token in reference.token_byte_values()]
    edge_cases = [*" \n\t\r\x1c\x85\xa0 ​'=-.0é😀", "  ", "'s", "'LL", "<|endoftext|>"]
    texts = [
        "".join(rng.choice(rng.choice([vocab, edge_cases])) for _ in range(40))
        for _ in range(1_500)
    ]
    texts += [
        fragment * rng.randint(2, 70)
        for fragment in edge_cases + rng.sample(vocab, 300)
    ]
    for row in collect_records(
        with_token_ids(documents(spark, texts), Tokenizer.from_file(name))
    ):
        assert row["token_ids"] == reference.encode_ordinary(row["text"]), row["text"]


def test_edge_case_rows_round_trip(odd_docs, tokenizer):
    reference = load_tiktoken_encoding(jobs.RANK_FILE)
    encoded_df = with_token_ids(odd_docs, tokenizer).withColumn(
        "bytes", decoded("token_ids", tokenizer)
    )
    for row in collect_and_check_passthrough(
        encoded_df, odd_docs, "token_ids", "bytes"
    ):
        text = row["text"] or ""
        assert (
            row["token_ids"] == reference.encode_ordinary(text)
            and row["bytes"] == text.encode()
        )


def test_empty_input_and_null_text_produce_no_tokens(spark, tokenizer):
    assert with_token_ids(documents(spark, []), tokenizer).isEmpty()
    assert (
        collect_records(with_token_ids(documents(spark, [None]), tokenizer))[0][
            "token_ids"
        ]
        == []
    )


@pytest.mark.parametrize("unknown", [None, -1, 50_256])
def test_decoding_unknown_token_id_raises(spark, tokenizer, unknown):
    with pytest.raises(Exception, match="vocabulary|out of bounds"):
        create_df(spark, "ids array<int>", [([5, unknown],)]).select(
            decoded("ids", tokenizer)
        ).collect()
