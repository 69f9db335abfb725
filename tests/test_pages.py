"""Tests for selecting and parsing stored pages. The HTML is synthetic and often deliberately malformed."""

from datetime import date
from html.parser import HTMLParser
from xml.etree import ElementTree

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from courtside.operators import crawl, pages
from tests.rows import (
    make_commentary_html,
    make_game_page_row,
    make_page_html,
    make_df,
    values,
)

_LEAVES = [
    "가",
    " ",
    "\r\n",
    "&amp;lt;",
    "&nbsp;",
    "a & b",
    "a < b",
    "<br>",
    '<img alt="a > b">',
    "<span/>",
    "<li />",
]
_NON_TEXT_NODES = ["<!-- <li> -->", "<script>'<li>'</script>"]


def _balanced_html_strategy(*tags):
    return st.recursive(
        st.sampled_from(_LEAVES + _NON_TEXT_NODES),
        lambda inner: st.builds(
            lambda tag, attributes, children: f"<{tag}{attributes}>{''.join(children)}</{tag}>",
            st.sampled_from(tags),
            st.sampled_from(
                ["", " hidden", ' class="a b"', " ID=x/", " title='<!-- >'"]
            ),
            st.lists(inner, max_size=4),
        ),
    )


class _ReferenceParser(HTMLParser):
    """Build an element tree from balanced HTML with no implicitly closed tags."""

    def __init__(self):
        super().__init__()
        self.builder = ElementTree.TreeBuilder()

    def handle_starttag(self, tag, attrs):
        if tag not in ("br", "img", "script"):
            self.builder.start(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag):
        if tag != "script":
            self.builder.end(tag)

    def handle_data(self, data):
        if not self.cdata_elem:
            self.builder.data(data.replace("&", "&amp;"))


_MALFORMED_FRAGMENTS = [
    "<",
    "</",
    ">",
    "<![",
    "<![x]>",
    "<!--",
    "<?",
    "<td",
    "<li>",
    "</ul>",
    "<script>",
    "'",
    '"',
    "=",
    "\0",
    "a ",
]


def test_parses_page_with_invalid_utf8(spark):
    html = make_page_html("", home="O?ls").encode().replace(b"O?ls", b"O\xffls")
    pages_df = make_df(
        spark, "game_pages", [make_game_page_row(1, "G1", "1Q", None)]
    ).withColumn("html", lit(html).cast("string"))
    assert values(pages.read_pages(pages_df), "home_team") == [
        "O\N{REPLACEMENT CHARACTER}ls"
    ]


def test_latest_successful_fetch_is_current(spark):
    complete_html = make_commentary_html("a 파울")
    pages_df = make_df(
        spark,
        "game_pages",
        [
            make_game_page_row(1, "G1", "1Q", complete_html, seconds=5),
            make_game_page_row(2, "G1", "1Q", complete_html + "\u3000\n", seconds=5),
            make_game_page_row(3, "G1", "1Q", complete_html, seconds=4),
            make_game_page_row(6, "G1", "1Q", complete_html[:-3]),
            make_game_page_row(7, "G1", "1Q", None),
            make_game_page_row(8, "G1", "5Q", complete_html),
        ],
    )
    assert values(crawl.current_pages(pages_df), "page_id", "fetches") == [(2, 5)]
    assert values(pages.current_fetches(pages.read_pages(pages_df)), "page_id") == [2]


def test_backlog_includes_overtime_only_after_a_fetch_attempt(spark):
    loaded_pages = [
        make_game_page_row(n, "S1", view, make_page_html(""))
        for n, view in enumerate(["boxscore", "1Q", "2Q", "3Q"])
    ]
    pages_df = make_df(
        spark,
        "game_pages",
        [
            *loaded_pages,
            make_game_page_row(7, "S1", "1Q", ""),
            make_game_page_row(8, "S1", "OT", "<html>503</html>"),
        ],
    )
    backlog = crawl.crawl_backlog(
        make_df(spark, "seasons", [("S", 1, "site/")]), pages_df
    )
    assert values(backlog, "view_name", "url", "failed_fetches") == [
        ("4Q", "site/S1", 0),
        ("OT", "site/S1", 1),
    ]


def test_manifest_lists_every_game_of_long_season(spark):
    manifest = crawl.game_manifest(make_df(spark, "seasons", [("S", 20_001, "")]))
    assert values(manifest, "game_no") == list(range(1, 20_002))


def test_headers_are_cleaned_and_entities_decoded_once(spark):
    html = make_page_html(
        "",
        home=" <b>Tide</b>&nbsp;\n&amp;amp; <!-- x -->Ember ",
        away=" ",
        date="2022.10.08 (토)",
    )
    headers = pages.page_headers(
        pages.read_pages(
            make_df(spark, "game_pages", [make_game_page_row(1, "G1", "1Q", html)])
        )
    )
    assert values(headers)[0][3:] == (
        "Tide &amp; Ember",
        None,
        "2022.10.08",
        date(2022, 10, 8),
    )


def test_parses_page_with_custom_layout(spark):
    pages_df = make_df(
        spark,
        "game_pages",
        [
            make_game_page_row(
                1, "G1", "1Q", '<html><p id="container"><b>Owls</b></p></html>'
            )
        ],
    )
    assert values(
        pages.read_pages(pages_df, pages.PageLayout(home_team="b")), "home_team"
    ) == ["Owls"]
