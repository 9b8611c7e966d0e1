"""Synthetic pages with known main text, for training the extractor on layouts without informative markup.

Each page surrounds an article of random words with boilerplate: menus, notices, adverts, forms,
sidebars and comments. Sections are marked by semantic tags, descriptive class names, both, or neither.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from random import Random

# Maps each page section to its semantic tag and commonly used class names.
PAGE_SECTIONS = {
    "article": ("article", "article post entry story hentry blog-post"),
    "main": ("main", "main content main-content primary page-content"),
    "body": (
        "div",
        "article-body entry-content post-content story-body text prose articleBody",
    ),
    "headline": ("h1", "title headline heading entry-title post-title topic"),
    "wrapper": (
        "div",
        "container wrapper row page layout inner col site has-sidebar box block wrap",
    ),
    "menu": (
        "nav",
        "nav navbar menu main-menu navigation breadcrumbs breadcrumb pagination toolbar topbar",
    ),
    "header": ("header", "header site-header masthead branding top head"),
    "footer": (
        "footer",
        "footer site-footer colophon copyright legal bottom foot contentinfo",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget widget-area secondary rail aside complementary",
    ),
    "related": (
        "aside",
        "related related-posts recommended more teasers popular trending",
    ),
    "sharing": ("div", "share social share-buttons sharing tags"),
    "notice": (
        "div",
        "cookie cookie-banner cookies consent notice gdpr alert popup modal paywall disclaimer",
    ),
    "advert": (
        "div",
        "ad ads advert advertisement ad-slot sponsored sponsor promo banner",
    ),
    "form": ("form", "newsletter subscribe signup search login comment-form respond"),
    "comments": (
        "section",
        "comments comment-list comments-area discussion replies responses reader-comments",
    ),
    "comment": ("div", "comment reply comment-body user-comment"),
}
CONTENT_SECTIONS = ("article", "main", "body", "headline", "wrapper")

# These sections may be a single paragraph, distinguishable from article text only by its class.
SHORT_SECTIONS = ("advert", "notice", "footer")


class SyntheticPage:
    """A page's ``html`` and ground-truth main ``text``, generated deterministically from ``seed``."""

    def __init__(self, seed: int) -> None:
        self._random = rng = Random(seed)
        self._semantic, self._named = self._chance(0.5), self._chance(0.65)
        self._words = [
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(300)
        ]
        self._classes = {
            section: self._class_name(class_names)
            for section, (_, class_names) in PAGE_SECTIONS.items()
        }
        # A CMS adds a post's categories and statuses to its classes, so any word can appear there.
        self._classes["article"] += self._some(
            0.1, lambda: f" tag-{rng.choice(list(self._classes.values()))}"
        )
        self._paragraph_words = rng.choice((8, 25, 60, 60, 150))
        self._lines: list[str] = []

        headline = self._phrase(2, 12)
        if self._chance(0.84):
            body = self._furnished(self._article(headline))
        elif self._chance(0.4):
            body = self._tabled(self._line("h1 h2", headline) + self._paragraphs())
        elif self._chance(0.8):
            body = self._wrapped(
                self._some(0.6, lambda: self._line("h1", headline)) + self._paragraphs()
            )
        else:
            body = self._line("span", self._prose())
        title = (headline if self._chance(0.8) else "") + self._some(
            0.5, lambda: f" | {self._phrase(1, 3)}"
        )
        self.html = (
            f"<html><head><title>{title}</title></head><body>{body}</body></html>"
        )
        self.text = "\n".join(self._lines)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _several(self, min_count: int, max_count: int, build: Callable[[], str]) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _within(self, tags: str, content: str) -> str:
        tag = self._random.choice(tags.split())
        return f"<{tag}>{content}</{tag}>"

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        ).capitalize()

    def _prose(self, mean_words: int | None = None) -> str:
        n_words = 1 + int(
            self._random.expovariate(1 / (mean_words or self._paragraph_words))
        )
        return self._phrase(n_words, n_words) + "." * self._chance(0.85)

    def _link(self, max_words: int = 2) -> str:
        return self._within("a", self._phrase(1, max_words))

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.65):
            return self._within(
                "ul",
                self._several(1, 8, lambda: self._within("li", self._link(max_words))),
            )
        template = self._random.choice(
            ("{} ", "{} | ", "<div>{}</div>", "<p>{}</p>", "{}<br>")
        )
        return self._several(2, 8, lambda: template.format(self._link(max_words)))

    def _heading(self) -> str:
        return self._some(0.6, lambda: self._within("h2 h3 h4", self._phrase(1, 3)))

    def _class_name(self, class_names: str) -> str:
        if self._named and self._chance(0.9):
            template = self._random.choice(["{0}"] * 8 + ["{0}{1}", "{1}{0}"])
            return template.format(
                self._random.choice(class_names.split()),
                self._random.choice(self._words),
            )
        return self._random.choice(self._words) * self._chance(0.7)

    def _part(self, section: str, content: str) -> str:
        tag = (
            PAGE_SECTIONS[section][0] if self._semantic or section == "form" else "div"
        )
        if (
            section in SHORT_SECTIONS
            and self._classes[section] in PAGE_SECTIONS[section][1].split()
            and self._chance(0.25)
        ):
            tag, content = "p", self._prose(16)
        return f'<{tag} class="{self._classes[section]}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        while self._chance(0.35):
            content = self._part("wrapper", content)
        return content

    def _line(self, tag: str, text: str) -> str:
        """Record ``text`` as main text and render it as an element, randomly adding links or emphasis."""
        self._lines.append(text)
        words = text.split()
        while len(words) > 5 and self._chance(0.3):
            start = self._random.randrange(len(words) - 1)
            words[start : start + 2] = [
                self._within("a a b em", " ".join(words[start : start + 2]))
            ]
        return self._within(tag, " ".join(words)) + "<br><br>" * (tag == "span")

    def _paragraphs(self, furnished: bool = False) -> str:
        def build_table_row() -> str:
            return self._within(
                "tr", self._several(2, 3, lambda: self._line("td", self._prose(3)))
            )

        extras = [
            lambda: self._line("h2 h3", self._phrase(1, 8)),
            lambda: self._line("h2 h3 h4 pre blockquote", self._phrase(2, 12)),
            lambda: self._within("blockquote", self._line("p", self._prose())),
            lambda: self._within(
                "figure", "<img>" + self._line("figcaption", self._prose(8))
            ),
            lambda: self._within(
                "ul ol", self._several(2, 5, lambda: self._line("li", self._prose(9)))
            ),
            lambda: self._within("table", self._several(1, 3, build_table_row)),
        ]
        boilerplate = [
            self._form,
            self._sharing,
            self._related,
            *[self._advert] * 3 * self._named,
        ]
        boilerplate += [self._sidebar] * self._semantic + [self._notice] * self._named
        tag = self._random.choice(("p",) * 8 + ("div", "span"))
        extra_prob = self._random.choice((0, 0.15, 0.4))
        template = self._random.choice(
            ["{}"] * 8
            + ["<section>{}</section>", "<div>{}</div>", self._part("body", "{}")]
        )

        def build_block() -> str:
            paragraph = self._line(tag, self._prose()) + self._some(
                extra_prob, self._random.choice(extras)
            )
            return template.format(paragraph) + self._some(
                0.08 * furnished, self._random.choice(boilerplate)
            )

        return self._several(1, self._random.choice((2, 6, 12, 24)), build_block)

    def _article(self, headline: str) -> str:
        heading = self._some(
            0.92,
            lambda: self._line("h1" if self._chance(0.8) else "h2 h2 div", headline),
        )
        if heading.startswith("<div") or self._chance(0.3):
            heading = heading.replace(">", f' class="{self._classes["headline"]}">', 1)
        if self._chance(0.2):
            header = (
                f'<header class="{self._classes["article"]}-header">{heading}</header>'
            )
            heading = (
                header
                if self._chance(0.4)
                else self._part("header" if self._semantic else "wrapper", heading)
            )
        if self._chance(0.15):
            section_template = (
                "<section>{}</section>" if self._semantic else self._part("body", "{}")
            )
            body = self._several(
                2, 3, lambda: section_template.format(self._paragraphs(furnished=True))
            )
        else:
            body = self._paragraphs(furnished=True)
        if self._chance(0.4):
            body = self._part("body", body)
        body += self._some(0.1 * self._semantic, self._footer)
        body += self._some(0.15, self._sharing, self._related, self._comments)
        return (
            heading + self._part("article", body)
            if self._chance(0.1)
            else self._part("article", heading + body)
        )

    def _furnished(self, article: str) -> str:
        main_column = self._some(0.15, self._menu, self._advert) + article
        main_column += self._some(
            0.35, self._related, self._advert, self._comments, self._form
        )
        if self._chance(0.5):
            main_column = self._part("main", main_column)
        columns = [
            self._some(0.2, self._sidebar),
            main_column,
            self._some(0.5, self._sidebar),
        ]
        if not self._semantic and self._chance(0.2):
            middle = self._within(
                "table",
                self._within(
                    "tr", "".join(self._within("td", cell) for cell in columns)
                ),
            )
        else:
            middle = self._wrapped("".join(columns))
        top = self._some(0.25, self._notice) + self._some(
            0.65, self._header, self._menu
        )
        bottom = self._some(0.85, self._footer) + self._some(0.2, self._notice)
        page = self._wrapped(
            top + self._some(0.2, self._advert, self._notice) + middle + bottom
        )
        return self._within("form", f"<input>{page}") if self._chance(0.03) else page

    def _tabled(self, article: str) -> str:
        """Render a legacy table-based layout whose cells have no semantic tags or class names."""

        def build_cell() -> str:
            return self._within(
                "td", self._links() if self._chance(0.4) else self._prose(14)
            )

        top, bottom = (
            self._some(0.8, lambda: self._within("tr", build_cell())) for _ in range(2)
        )
        middle = self._within(
            "tr",
            self._some(0.7, build_cell)
            + self._within("td", article)
            + self._some(0.6, build_cell),
        )
        return self._within("table", top + middle + bottom)

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        site_name = self._within(
            "h1 div span", self._link() if self._chance(0.6) else self._phrase(1, 3)
        )
        extras = self._some(
            0.4, lambda: self._within("p", self._prose(6)), self._menu, self._form
        )
        return self._part("header", site_name + extras)

    def _footer(self) -> str:
        legal_text = self._several(
            1, 2, lambda: self._within("p span", self._prose(12))
        )
        return self._part(
            "footer", self._wrapped(self._some(0.5, self._links) + legal_text)
        )

    def _notice(self) -> str:
        text = self._within(
            "p span", f"{self._prose(25)} {self._some(0.5, self._link)}"
        )
        return self._part("notice", text + "<button>OK</button>" * self._chance(0.6))

    def _advert(self) -> str:
        return self._part("advert", self._within("span span p a div", self._prose(14)))

    def _form(self) -> str:
        intro = self._some(0.5, lambda: self._within("p", self._prose(14)))
        return self._part(
            "form",
            self._heading()
            + intro
            + self._within("label", self._phrase(1, 3))
            + "<input>",
        )

    def _sharing(self) -> str:
        return self._part(
            "sharing", self._some(0.4, lambda: self._phrase(1, 2)) + self._links(1)
        )

    def _related(self) -> str:
        teasers = self._several(
            2, 4, lambda: f"<div><h3>{self._link(8)}</h3><p>{self._prose(20)}</p></div>"
        )
        return self._part(
            "related",
            self._heading() + (teasers if self._chance(0.4) else self._links(9)),
        )

    def _sidebar(self) -> str:
        def build_about() -> str:
            return self._wrapped(
                self._heading()
                + self._several(1, 2, lambda: self._within("p", self._prose(30)))
            )

        widgets = (
            build_about,
            build_about,
            self._related,
            self._advert,
            self._form,
            lambda: self._heading() + self._links(4),
        )
        return self._part(
            "sidebar", self._several(1, 3, lambda: self._random.choice(widgets)())
        )

    def _comments(self) -> str:
        author_template = self._random.choice(
            ("<div>{}</div>", "<b>{}</b>", "<p><a>{}</a></p>", "<h4>{}</h4>", "")
        )
        templates = (
            [self._part("comment", "{}")] * 3
            + ["<li>{}</li>", "{}"]
            + ["<article>{}</article>"] * self._semantic
        )
        template = self._random.choice(templates)
        reply_link = self._some(0.4, self._link)
        mean_words = self._random.randint(10, 70)

        def build_comment() -> str:
            body = self._several(
                1, 2, lambda: self._within("p", self._prose(mean_words))
            )
            return template.format(
                author_template.format(self._phrase(1, 3)) + body + reply_link
            )

        thread = self._several(1, 7, build_comment)
        comment_list = (
            self._within("ol ul", thread) if template.startswith("<li") else thread
        )
        return self._part(
            "comments", self._heading() + comment_list + self._some(0.3, self._form)
        )
