"""Pseudonymization of personal data (PII) with surrogates that are consistent and unique across a corpus.

Detected entities are email addresses, telephone, card, bank account and social security numbers, IP
addresses, and names that follow a title, an introduction or a common given name. An entity's surrogate is
a keyed function of its value and an attempt number. For each distinct entity, Spark finds the first
collision-free attempt. That is nearly always attempt 0, so only the exceptions are joined back to the
documents, and the full original-to-surrogate mapping is never sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurelmart.llm.entities import (
    FEMALE,
    MALE,
    IDENTIFIER_PREFILTER,
    NAME_PREFILTER,
    Mention,
    find_mentions,
)
from laurelmart.llm.frames import (
    with_lookup_value,
    row_key,
    unused_column_name,
    with_arrow_columns,
)
from laurelmart.llm.surrogates import match_mention_format, generate_surrogate
from laurelmart.llm.texts import matching, iter_strings
from laurelmart.operators.joins import lookup_join
from laurelmart.scratch import stage

MAX_ATTEMPTS = 100


def with_surrogates(
    docs: DataFrame, key: bytes, spans: str | None = "replaced"
) -> DataFrame:
    """Replace the PII in ``text`` with surrogates.

    If ``spans`` is set, add a column of that name with each surrogate's kind and code point offsets.
    An entity gets the same surrogate in every row, formatted to match each mention. Null texts and
    texts without PII are unchanged. An existing integer ``n_chars`` column is updated.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    texts = docs.select(row_key().alias("key"), "text")
    extracted = with_arrow_columns(
        texts,
        _extract_entities,
        "entities array<struct<kind: string, value: string>>",
        "text",
    )
    mentions = stage(extracted.select("key", F.inline("entities")))
    exceptions = stage(
        assign_surrogates(mentions, key).filter("attempt > 0").drop("surrogate")
    )
    attempts = lookup_join(mentions, exceptions, ["kind", "value"])
    attempts_by_row = stage(
        attempts.groupBy("key").agg(
            F.collect_set(F.struct("kind", "value", "attempt")).alias("value")
        )
    )

    temp_col = unused_column_name(docs)
    schema = f"text string, {temp_col} array<struct<kind: string, start: bigint, end: bigint>>"
    docs_with_attempts = with_lookup_value(docs, row_key(), attempts_by_row, temp_col)
    rewritten = with_arrow_columns(
        docs_with_attempts,
        partial(_replace_mentions, key=key, name=temp_col),
        schema,
        "text",
        temp_col,
    )
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        length = F.when(F.size(temp_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        rewritten = rewritten.withColumn("n_chars", length)
    return (rewritten.withColumn(spans, F.col(temp_col)) if spans else rewritten).drop(
        temp_col
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return each distinct ``kind`` and ``value`` with its ``surrogate`` and the ``attempt`` that generated it.

    Within a kind, surrogates are unique and never equal an original value in the corpus. Given names
    may map to other given names in the corpus, since one alone identifies nobody. When candidates
    collide, the lowest value gets the surrogate and the others are retried.
    """

    def generate_candidates(
        values: pa.Array, kinds: pa.Array, attempt: int
    ) -> dict[str, list[str]]:
        pairs = zip(kinds.to_pylist(), values.to_pylist())
        return {
            "surrogate": [
                generate_surrogate(kind, value, attempt, key) for kind, value in pairs
            ]
        }

    pending = stage(entities.select("kind", "value").distinct())
    reserved = pending.filter(~F.col("kind").isin(FEMALE, MALE)).withColumnRenamed(
        "value", "surrogate"
    )
    rank = F.row_number().over(
        Window.partitionBy("kind", "surrogate").orderBy(F.asc_nulls_first("value"))
    )
    is_available = (rank == 1) & (F.col("surrogate") != F.col("value"))
    assigned = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = with_arrow_columns(
            pending,
            partial(generate_candidates, attempt=attempt),
            "surrogate string",
            "value",
            "kind",
        )
        combined = candidates.unionByName(reserved, allowMissingColumns=True)
        checked = stage(
            combined.withColumn("free", is_available).filter(F.col("value").isNotNull())
        )
        assigned.append(
            checked.filter("free").select(
                "kind", "value", "surrogate", F.lit(attempt).alias("attempt")
            )
        )
        pending = checked.filter(~F.col("free")).select("kind", "value")
        if pending.count() == 0:
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
    raise RuntimeError(
        f"the corpus uses up nearly every value of the kind {pending.first().kind}"
    )


def _iter_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and mentions for each text with at least one mention."""
    identifier_mask = matching(texts, IDENTIFIER_PREFILTER)
    name_mask = matching(texts, NAME_PREFILTER)
    rows = np.flatnonzero(identifier_mask | name_mask)
    for row, text in zip(rows, iter_strings(texts.take(rows))):
        if mentions := find_mentions(text, identifier_mask[row], name_mask[row]):
            yield row, text, mentions


def _extract_entities(texts: pa.Array) -> dict[str, list]:
    entities_by_row = {
        row: sorted({(m.kind, m.value) for m in mentions})
        for row, _, mentions in _iter_mentions(texts)
    }
    return {"entities": [entities_by_row.get(row, []) for row in range(len(texts))]}


def _replace_mentions(
    texts: pa.Array, exceptions: pa.Array, key: bytes, name: str
) -> dict[str, pa.Array | list]:
    new_texts = []
    spans = [[] for _ in range(len(texts))]
    for row, text, mentions in _iter_mentions(texts):
        attempts = {
            (entry["kind"], entry["value"]): entry["attempt"]
            for entry in exceptions[row].as_py() or ()
        }
        parts, cursor, offset_shift = [], 0, 0
        for start, end, kind, value in mentions:
            replacement = match_mention_format(
                text[start:end],
                kind,
                generate_surrogate(kind, value, attempts.get((kind, value), 0), key),
            )
            parts += [text[cursor:start], replacement]
            spans[row].append(
                (kind, start + offset_shift, start + offset_shift + len(replacement))
            )
            cursor = end
            offset_shift = offset_shift + len(replacement) - (end - start)
        new_texts.append("".join([*parts, text[cursor:]]))
    changed_mask = pa.array(map(bool, spans), pa.bool_())
    return {
        "text": pc.replace_with_mask(
            texts, changed_mask, pa.array(new_texts, texts.type)
        ),
        name: spans,
    }
