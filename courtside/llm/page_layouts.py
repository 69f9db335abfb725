"""Generate a small labelled dataset of common page layouts, for callers without their own training data.

The decision tree trained on it uses only block sizes, links and positions, so the text is placeholder
content. Page sections use semantic tags, descriptive class names, a bare ``div`` or no wrapper.
"""

import itertools
import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Semantic HTML tag for each page section that has one.
_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    **{name: name for name in ("article", "footer", "header", "main")},
}


class _SyntheticPage:
    """A synthetic HTML page generated from a random seed."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.block_numbers = itertools.count()
        self.main_blocks = []
        self.markups = self.rng.choice(
            [["tag"], ["class"], ["bare"], ["flat"], ["tag", "class", "bare"]]
        )

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.rng.random())
        return " ".join([f"b{next(self.block_numbers)}"] + ["word"] * (count - 1))

    def some(self, min_count: int, max_count: int, generate: Callable[[], str]) -> str:
        return "".join(
            generate() for _ in range(self.rng.randint(min_count, max_count))
        )

    def maybe(self, probability: float, generate: Callable[[], str]) -> str:
        return generate() if self.rng.random() < probability else ""

    def part(self, name: str, inner_html: str) -> str:
        markup = self.rng.choice(self.markups)
        if markup == "flat":
            return f"{inner_html}<hr>"
        if markup == "tag" and name in _TAGS:
            return f"<{_TAGS[name]}>{inner_html}</{_TAGS[name]}>"
        return (
            f"<div>{inner_html}</div>"
            if markup == "bare"
            else f'<div class="{name}">{inner_html}</div>'
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 3) -> str:
        if self.rng.random() < 0.3:
            return self.some(2, 7, lambda: f"{self.link(max_words)} | ")
        return f"<ul>{self.some(2, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"

    def blurb(self, min_words: int, max_words: int) -> str:
        text = f"{self.words(min_words, max_words)} {self.maybe(0.4, self.link)}"
        return self.rng.choice([text, f"<p>{text}</p>"])

    def advert(self) -> str:
        return self.part("advert", self.blurb(2, 25))

    def notice(self) -> str:
        return self.part(
            "notice",
            self.blurb(10, 50) + self.maybe(0.5, lambda: "<button>word</button>"),
        )

    def form(self) -> str:
        return (
            f"<form>{self.blurb(2, 25)}<label>{self.words(1, 3)}</label><input></form>"
        )

    def related(self) -> str:
        return self.part(
            "related",
            self.maybe(0.6, lambda: f"<h3>{self.words(1, 3)}</h3>") + self.links(10),
        )

    def sidebar(self) -> str:
        about = self.maybe(
            0.5, lambda: f"<h3>{self.words(1, 3)}</h3><p>{self.words(8, 50)}</p>"
        )
        return self.part(
            "sidebar", about + self.related() + self.maybe(0.3, self.advert)
        )

    def comments(self) -> str:
        generate_author = self.rng.choice([self.link, lambda: self.words(2, 6)])
        posts = self.some(
            1,
            5,
            lambda: self.part(
                "comment", f"<div>{generate_author()}</div><p>{self.words(4, 70)}</p>"
            ),
        )
        return self.part(
            "comments",
            f"<h3>{self.words(1, 3)}</h3>{posts}{self.maybe(0.4, self.form)}",
        )

    def main_block(
        self, tag: str, min_words: int, max_words: int, link_probability: float = 0
    ) -> str:
        self.main_blocks.append(self.words(min_words, max_words))
        words = self.main_blocks[-1].split()
        n_linked = self.rng.randint(0, min(len(words) * 2 // 3, 12)) * (
            self.rng.random() < link_probability
        )
        return f'<{tag}><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</{tag}>'

    def passage(self, tag: str) -> str:
        heading = self.maybe(0.2, lambda: self.main_block("h2", 1, 9))
        bullets = self.maybe(
            0.12,
            lambda: f"<ul>{self.some(2, 5, lambda: self.main_block('li', 1, 20, 0.1))}</ul>",
        )
        aside = self.maybe(
            0.3,
            lambda: self.main_block(
                self.rng.choice([tag, tag, "blockquote", "pre"]), 1, 20, 0.1
            ),
        )
        return heading + self.main_block(tag, 8, 250, 0.3) + bullets + aside

    def article(self) -> str:
        tag = self.rng.choice(["p", "p", "p", "div"])
        wrap = self.rng.choice(
            [str, str, str, lambda passage: self.part("section", passage)]
        )
        headline = self.maybe(0.9, lambda: self.main_block("h1", 1, 14))
        generate_boilerplate = self.rng.choice(
            [self.related, self.form, lambda: self.part("advert", self.link(12))]
        )
        body = self.some(
            1,
            7,
            lambda: wrap(self.passage(tag)) + self.maybe(0.08, generate_boilerplate),
        )
        body = self.rng.choice([body, body, self.part("body", body)])
        return self.part(
            "article",
            headline
            + body
            + self.maybe(0.3, lambda: self.part("share", self.links(1))),
        )

    def html(self) -> str:
        if self.rng.random() < 0.1:
            return self.rng.choice(
                [
                    self.article,
                    lambda: self.some(1, 4, lambda: self.main_block("p", 1, 40)),
                ]
            )()
        header = self.part(
            "header",
            f"<div>{self.link()}</div>" + self.maybe(0.4, lambda: self.blurb(2, 12)),
        )
        top = (
            self.maybe(0.3, self.notice)
            + self.maybe(0.7, lambda: header)
            + self.part("menu", self.links())
        )
        # Flat pages (no wrappers) have no sidebar or comment thread.
        extras_probability = 0 if self.markups == ["flat"] else 0.6
        content = (
            self.article()
            + self.maybe(0.3, self.related)
            + self.maybe(extras_probability, self.comments)
        )
        middle = [
            self.rng.choice([content, self.part("main", content)]),
            self.maybe(extras_probability, self.sidebar),
        ]
        self.rng.shuffle(middle)
        footer = self.part("footer", self.maybe(0.5, self.links) + self.blurb(3, 40))
        bottom = self.maybe(0.2, self.form) + footer + self.maybe(0.2, self.notice)
        top, bottom = self.maybe(
            0.8, lambda: top + self.maybe(0.5, self.advert)
        ), self.maybe(0.8, lambda: bottom)
        return f"<html><body>{top}{''.join(middle)}{bottom}</body></html>"


def generate_labelled_pages(
    spark: SparkSession, seeds: range = range(600)
) -> DataFrame:
    """Generate one synthetic page per seed, with columns ``html`` and ``main_blocks``."""
    pages = [_SyntheticPage(seed) for seed in seeds]
    html = [page.html() for page in pages]
    return spark.createDataFrame(
        pa.table({"html": html, "main_blocks": [page.main_blocks for page in pages]})
    )
