"""The pages here are made up, and some are broken on purpose."""

from __future__ import annotations

import html
import re
import time
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from laurelmart.llm import jobs
from laurelmart.llm.boosting import fit_boosted_trees
from laurelmart.llm.dom import Page
from laurelmart.llm.extraction import (
    fit_extractor,
    build_training_pages,
    with_main_text,
)
from laurelmart.llm.page_features import Forest
from laurelmart.llm.page_layouts import SyntheticPage
from tests.llm.corpora import collect_and_check_passthrough, collect_by_id, prose
from tests.support import create_df

NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "About us")
)

# Handwritten, unlike the training layouts. {0} to {3} are the article text, and {4} to {6} are boilerplate.
HTML_TEMPLATES = [
    """<title>{0} - Daily</title><header><a href=/>Daily</a><nav><ul>{links}</ul></nav></header>
    <div id="cookie-consent">We use cookies. {4}<button>Accept</button></div>
    <main><article><h1>{0}</h1><p>{1}<div class="ad-unit">{5}</div><p>{2}<p>{3}
    <section id="comments"><h2>2 comments</h2><div class="comment"><p>{6}</div><div class="comment"><p>{4}</div>
    </section></article><aside><h3>Popular</h3><ul>{links}</ul><p>{5}</aside></main><footer>&copy; {6}</footer>""",
    """<title>{0}</title><div class="x1"><ul>{links}</ul></div><div class="x2"><div class="x3"><h1>{0}</h1>
    <p>{1}</p><p>{2}</p><p>{3}</p></div><div class="x4"><ul>{links}</ul></div></div>
    <div class="x5"><a href=/a>Terms</a> | <a href=/b>Privacy</a> All rights reserved.</div>""",
    """<table><tr><td><ul>{links}</ul><td><h2>{0}</h2>{1}<br><br>{2}<br><br>{3}</table>
    <form><p>Sign up for our letter.<input name=mail></form><div id=footer>{4}</div>""",
    """<div role="navigation"><ul>{links}</ul></div><div id="content"><h1 class="title">{0}</h1>
    <div class="entry-content"><p>{1}</p><blockquote>{2}</blockquote><p>{3}</p></div></div>
    <ol class="commentlist comments"><li><b>Reader</b><p>{4}</p><li><b>Other</b><p>{5}</p></ol>""",
    """<nav><ul>{links}</ul></nav><article><h1>{0}</h1><section><p>{1}</section><section><p>{2}</section>
    <section><p>{3}</section></article><aside><article><h3><a href=/>More</a></h3><p>{4}</article></aside>""",
    "<h1>{0}</h1><p>{1}<p>{2}<p>{3}",
    "<p class=notice>{4}<h1>{0}</h1><p>{1}<p class=sponsored>{5}<p>{2}<p>{3}<p class=copyright>{6}",
    """<div class="topnav"><ul>{links}</ul></div><div class="cookiebar">{4}</div><div class="maincontent">
    <h1 class="headline">{0}</h1><p>{1}</p><div class="adbox">{5}</div><p>{2}</p><div class="advertising">{6}</div>
    <p>{3}</p><div class="usercomments"><p>{6}</p><p>{5}</p></div></div><div class="pagefooter">{4}</div>""",
    """<title>{0}</title><header><h1>Daily</h1></header><div class="post"><div class="title">{0}</div><p>{1}</p>
    <ins class="adsunit"> <div>{4}</div></ins><p>{2}</p><p>{3}</p></div><footer>{5}</footer>""",
]


def pages(spark, html_docs):
    return create_df(spark, "page_id bigint, html string", enumerate(html_docs))


def extract_text_blocks(markup: str) -> list[str]:
    return [node.text for node in Page(markup).nodes if node.text]


@pytest.fixture(scope="module")
def extractor(spark):
    """Fit an extractor on synthetic layouts only, by passing an empty corpus."""
    return fit_extractor(build_training_pages(pages(spark, [])))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p> e &amp;&lt;&#233;&#x41;&copy &nosuch;",
            ["a bc d", "e &<éA© &nosuch;"],
        ),
        (
            '<script>x="</p><p>no"</script><STYLE>p{}</STYLE ><!-- <p>no -->yes<title>no</title>',
            ["yes"],
        ),
        (
            '<div title="a>b">x<br>y<ul><li>1<li>2</ul>z</div></div></b>end',
            ["x", "y", "1", "2", "z", "end"],
        ),
        (
            '<p hidden>no<p>a<span style="display: none">no</span>b<svg><text>no</text></svg><svg/>c',
            ["abc"],
        ),
        (
            "1 < 2 <3 and <![CDATA[x]]> more <a href='never closed",
            ["1 < 2 <3 and more"],
        ),
        ("&#" + "9" * 5_000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_text_blocks_match_browser_rendering(markup, expected):
    assert extract_text_blocks(markup) == expected


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script ",
        "<div>x",
        "</b>",
        "<b>",
        "&#",
        "<p a=' ",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start = time.process_time()
    Page(piece * 100_000)
    assert time.process_time() - start < 10


def test_node_selection_matches_brute_force_over_consistent_labelings():
    forest = Forest([Page("<div><p>a<p>b</div><div><ul><li>c<li>d</ul>e</div>")])
    parents = forest.parents
    internal_nodes = np.flatnonzero(forest.lengths == 0)
    candidates = map(np.array, product([False, True], repeat=len(parents)))
    consistent = [
        c
        for c in candidates
        if all(c[node] == c[1:][parents[1:] == node].any() for node in internal_nodes)
    ]
    for log_odds in np.random.default_rng(3).normal(size=(200, len(parents))):
        assert (
            forest.best_choice(log_odds).tolist()
            == max(consistent, key=log_odds.dot).tolist()
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(4).random((3, 6_000))
    labels = (features[0] > 0.5) ^ (features[1] > 0.25)
    model = fit_boosted_trees(features[:, :4_000], labels[:4_000], trees=40, depth=3)
    assert np.mean((model.log_odds(features[:, 4_000:]) > 0) == labels[4_000:]) > 0.96


def test_removes_boilerplate_from_held_out_layouts(spark, extractor):
    layouts = [SyntheticPage(seed) for seed in range(10**6, 10**6 + 300)]
    actual = collect_by_id(
        with_main_text(pages(spark, [layout.html for layout in layouts]), extractor),
        "page_id",
    )
    expected_lines = {
        (page_id, line)
        for page_id, layout in enumerate(layouts)
        for line in layout.text.split("\n")
    }
    actual_lines = {
        (page_id, line)
        for page_id, row in actual.items()
        for line in row["text"].split("\n")
    }
    assert len(expected_lines & actual_lines) > 0.98 * max(
        len(expected_lines), len(actual_lines)
    )


def test_extracts_exact_article_text_from_handwritten_pages(spark, extractor):
    blocks = [
        "A headline",
        *(" ".join(prose(seed, 25 + 10 * seed).split()) for seed in range(6)),
    ]
    result_df = with_main_text(
        pages(
            spark, [page.format(*blocks, links=NAV_LINKS) for page in HTML_TEMPLATES]
        ),
        extractor,
    )
    assert {
        key: row["text"].split("\n")
        for key, row in collect_by_id(result_df, "page_id").items()
    } == dict.fromkeys(range(len(HTML_TEMPLATES)), blocks[:4])


def test_extracts_article_blocks_from_all_sample_pages(spark, sample_dir):
    actual = collect_by_id(jobs.page_main_texts(spark, sample_dir), "page_id")
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert tuple(actual[page["page_id"]].values()) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, extractor):
    pages_df = odd_docs.withColumn("html", odd_docs["text"])
    edge_case_extractor = fit_extractor(build_training_pages(pages_df, layouts=40))
    actual = collect_and_check_passthrough(
        with_main_text(pages_df, edge_case_extractor), pages_df, "text"
    )
    assert all(row["text"] == "" for row in actual if not (row["html"] or "").strip())
    paragraph = " ".join(prose(1, 9).split())
    nested_df = with_main_text(
        pages(spark, ["<div>" * 3_000 + f"<article><h1>Deep</h1><p>{paragraph}"]),
        extractor,
    )
    assert (
        nested_df.first().text == f"Deep\n{paragraph}"
        and with_main_text(pages(spark, []), extractor).isEmpty()
    )
