"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import to_row_multiset, create_df

SYLLABLES = "ba ke li mo nu ra se ti vo zu an el in or".split()
FUNCTION_WORDS = "the of and to a in is that".split()

# Names that collide with the operators' output and temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "key value row count _ _salt n_words kept score fingerprint hit_words token_ids secrets a.b".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences that mix pseudowords with English function words."""
    rng, sentences = Random(seed), []
    while words > 0:
        length = min(rng.randint(6, 14), words)
        pseudowords = (
            "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(length)
        )
        tokens = (
            rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else word
            for word in pseudowords
        )
        sentences.append(" ".join(tokens).capitalize() + "." + rng.choice("   \n"))
        words -= length
    return "".join(sentences).strip()


EDGE_CASE_TEXTS = [
    *(
        None,
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two words",
        "ONE",
        "123 456",
        "a " * 12,
        "\0 \x1c\x1f x\0y",
    ),
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}here \x85 ÀÉ àé İ ẞ",
    "日本語のテキスト 😀😀 👩‍👩‍👧 Привет, мир! 𝒳",
    "same\nsame\r\nsame\n\n \n \nsame",
    "x" * 70_000,
    prose(1),
    prose(1),
    prose(2, 40_000),
]

# One row per edge-case text, plus a duplicate row, a duplicate ID, the min and max bigint IDs and a null ID.
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (5, prose(3))]
EDGE_CASE_ROWS += [(-(2**63), prose(4)), (2**63 - 1, "one"), (None, prose(5))]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(3)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with the full documents schema (including some nulls) and ``CONFLICTING_COLUMNS``."""
    has_lang = F.col("doc_id") % 3 != 0
    metadata = {
        "lang": F.when(has_lang, "en"),
        "source": F.when(~has_lang, "web"),
        "n_chars": F.length("text"),
    }
    df = create_df(spark, "doc_id bigint, text string", EDGE_CASE_ROWS).coalesce(2)
    return df.withColumns(metadata | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = collect_records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def collect_and_check_passthrough(
    result_df: DataFrame, input_df: DataFrame, *output_cols: str
) -> list[dict]:
    """Collect ``result_df``, asserting that it matches ``input_df`` in all columns except ``output_cols``."""
    table = result_df.toArrow()
    passthrough_cols = [name for name in input_df.columns if name not in output_cols]
    assert sorted(table.column_names) == sorted([*passthrough_cols, *output_cols])
    assert to_row_multiset(table, *passthrough_cols) == to_row_multiset(
        input_df, *passthrough_cols
    )
    return table.to_pylist()
