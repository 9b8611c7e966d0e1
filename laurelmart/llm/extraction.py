"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log odds that each node contains main text from its subtree density, attribute
tokens, depth and siblings. Dynamic programming over the DOM tree then finds the highest-scoring
selection in which every node is consistent with its ancestors and descendants.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelmart.llm.boosting import BoostedTrees, fit_boosted_trees
from laurelmart.llm.dom import Page
from laurelmart.llm.frames import bounded_sample, with_arrow_columns
from laurelmart.llm.page_features import Forest
from laurelmart.llm.page_layouts import CONTENT_SECTIONS, PAGE_SECTIONS, SyntheticPage
from laurelmart.llm.texts import iter_chunk_slices, iter_strings
from laurelmart.scratch import stage

CHUNK_BYTES = 2**20

# A token must appear in at least this many training pages to get a weight. Only the most frequent tokens are kept.
MIN_TOKEN_PAGES = 5
MAX_TOKENS = 50_000

_BOILERPLATE_TAGS = ("nav", "aside", "footer", "form")
_BOILERPLATE_TOKENS = {
    name
    for section, (_, names) in PAGE_SECTIONS.items()
    if section not in CONTENT_SECTIONS
    for name in names.split()
}


@dataclass(frozen=True)
class Extractor:
    """Fitted ``trees`` and a weight for each tag and attribute token, from -1 (boilerplate) to 1 (content)."""

    weights: dict[str, float]
    trees: BoostedTrees


def build_training_pages(
    pages: DataFrame, max_sample_pages: int = 300, layouts: int = 1_200
) -> DataFrame:
    """Build training rows of ``html`` and main ``text`` for an unlabelled corpus.

    Combines ``layouts`` synthetic pages with up to ``max_sample_pages`` corpus pages, whose text is null.
    """

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            synthetic_pages = [SyntheticPage(seed) for seed in batch["id"].to_pylist()]
            yield pa.record_batch(
                {
                    "html": [page.html for page in synthetic_pages],
                    "text": [page.text for page in synthetic_pages],
                }
            )

    sampled_df = bounded_sample(
        pages.select("html"), max_sample_pages, pages.count()
    ).withColumn("text", F.lit(None))
    return (
        pages.sparkSession.range(layouts)
        .mapInArrow(generate_pages, "html string, text string")
        .union(sampled_df)
    )


def fit_extractor(training_df: DataFrame, max_sample_nodes: int = 100_000) -> Extractor:
    """Fit an extractor on pages (``html``) and their main ``text``.

    The trees are trained on at most ``max_sample_nodes`` nodes. For pages with null text, labels are
    inferred from the markup where it is unambiguous.
    """
    training_df = stage(training_df.select("html", "text").toDF("html", "text"))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forest, labels in _iter_labelled_forests(batches):
            labelled_nodes = (
                entry
                for entry in zip(forest.roots, forest.nodes, labels)
                if entry[2] >= 0
            )
            occurrences = {
                (token, label, root)
                for root, node, label in labelled_nodes
                for token in (f"<{node.tag}>", *node.tokens)
            }
            if counts := Counter((token, label) for token, label, _ in occurrences):
                tokens, token_labels = zip(*counts)
                yield pa.record_batch(
                    {
                        "token": tokens,
                        "label": token_labels,
                        "pages": list(counts.values()),
                    }
                )

    grouped_by_token = training_df.mapInArrow(
        count_tokens, "token string, label bigint, pages bigint"
    ).groupBy("token")
    token_counts_df = grouped_by_token.agg(
        F.sum("pages").alias("pages"),
        F.sum(F.col("label") * F.col("pages")).alias("good"),
    )
    top_tokens = (
        token_counts_df.filter(F.col("pages") >= MIN_TOKEN_PAGES)
        .orderBy(F.desc("pages"), "token")
        .take(MAX_TOKENS)
    )
    weights = {
        token: (2 * positive_count - page_count) / (page_count + 1)
        for token, page_count, positive_count in top_tokens
    }

    def extract_node_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for forest, labels in _iter_labelled_forests(batches):
            rows = np.vstack([forest.features(weights), labels], dtype=np.float32).T[
                labels >= 0
            ]
            yield pa.record_batch(
                {"node": pa.array(map(np.ndarray.tobytes, rows), pa.binary())}
            )

    nodes_df = stage(training_df.mapInArrow(extract_node_features, "node binary"))
    sample = sorted(
        bounded_sample(nodes_df, max_sample_nodes, nodes_df.count())
        .toArrow()["node"]
        .to_pylist()
    )
    if not sample:
        raise ValueError("no node of the training pages has a label")
    rows = np.frombuffer(b"".join(sample), np.float32).reshape(len(sample), -1)
    return Extractor(weights, fit_boosted_trees(rows.T[:-1].copy(), rows[:, -1]))


def with_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add a ``text`` column with the main content blocks of the full ``html``, one per line in document order.

    The text is empty if the page is null or has no main text. Rows are processed independently.
    """

    def extract_main_text(htmls: pa.Array) -> dict[str, list[str]]:
        forest = Forest([Page(html) for html in iter_strings(htmls)])
        content_mask = forest.best_choice(
            extractor.trees.log_odds(forest.features(extractor.weights))
        )
        blocks = [
            node.text if is_content else ""
            for node, is_content in zip(forest.nodes, content_mask.tolist())
        ]
        return {
            "text": [
                "\n".join(filter(None, blocks[start:end]))
                for start, end in zip(forest.bounds, forest.bounds[1:])
            ]
        }

    return with_arrow_columns(
        pages, extract_main_text, "text string", "html", chunk_bytes=CHUNK_BYTES
    )


def _iter_labelled_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Forest, np.ndarray]]:
    """Yield forests of parsed pages with a label per node: 1 if it contains main text, 0 if not, -1 if unknown."""
    for sub_batch in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["html"], CHUNK_BYTES)
    ):
        forest = Forest([Page(html) for html in iter_strings(sub_batch["html"])])
        is_main, is_boilerplate = _infer_labels_from_markup(forest)
        for page, start, text in zip(
            forest.pages, forest.bounds, sub_batch["text"].to_pylist()
        ):
            if text is not None:
                lines, page_slice = set(text.split("\n")), slice(
                    start, start + len(page.nodes)
                )
                is_main[page_slice] = [node.text in lines for node in page.nodes]
                is_boilerplate[page_slice] = ~is_main[page_slice]
        is_leaf = forest.lengths > 0
        has_main, has_non_boilerplate = (
            forest.below(is_leaf & mask) > 0 for mask in (is_main, ~is_boilerplate)
        )
        yield forest, np.where(has_main, 1, np.where(has_non_boilerplate, -1, 0))


def _infer_labels_from_markup(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return main text and boilerplate masks, labelling only pages with exactly one ``article``.

    Main text is the article's plain, attribute-free children. Boilerplate is any subtree marked as
    such by its tag or attribute tokens, whether inside or outside the article.
    """
    tags = np.array([node.tag for node in forest.nodes])
    article_counts = forest.below(tags == "article")
    has_boilerplate_marker = [
        node.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_TOKENS.isdisjoint(node.tokens)
        for node in forest.nodes
    ]
    is_boilerplate_candidate = (
        (article_counts[forest.roots] == 1)
        & (article_counts == 0)
        & (forest.below(tags == "h1") == 0)
    )
    is_boilerplate = forest.inherited(
        is_boilerplate_candidate & has_boilerplate_marker, np.logical_or
    )
    is_plain = (
        np.array([not node.attributes for node in forest.nodes])
        & (tags != "div")
        & (tags != "header")
    )
    return (
        is_plain
        & ~is_boilerplate
        & (tags[forest.parents] == "article")
        & (article_counts[forest.roots] == 1),
        is_boilerplate,
    )
