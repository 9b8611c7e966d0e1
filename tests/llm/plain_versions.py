"""Simple, unoptimized reference implementations of the operators, used to compute expected results."""

from __future__ import annotations

import base64
import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import tiktoken
import xxhash

from laurelmart.llm.bpe import SPLIT_PATTERN


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = [
        tokens[start : start + 3]
        for start in range(max(len(tokens) - 2, 1 if tokens else 0))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    hashes: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, using all-pairs Hamming distance."""
    labels = {doc_id: doc_id for doc_id in hashes}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    ]
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def benchmark_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def find_contamination(
    texts: list[str | None], items: list[tuple], window: int = 13
) -> list[tuple[int, list, list]]:
    """Return the word count, matched word positions and matched benchmark item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = benchmark_words(text)
        for start in range(max(len(tokens) - window + 1, 1 if tokens else 0)):
            ngram_index[tokens[start : start + window]].add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for tokens in map(benchmark_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if ids := ngram_index.get(tokens[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        results.append((len(tokens), sorted(matched_positions), sorted(matched_ids)))
    return results


def compute_text_metrics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens),
    }


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length of ``text`` in bits, byte by byte, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in (
        b"\n" * order + training_text.encode() for training_text in training_texts
    ):
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    bits, data = 0.0, b"\n" * order + text.encode()
    for pos in range(order, len(data)):
        excluded: set[int] = set()
        for length in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in context_counts[data[pos - length : pos]].items()
                if byte not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(data[pos], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if data[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits
