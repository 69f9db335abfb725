"""Tests for parsing well-formed commentary rows without building a DOM tree.

The markup is synthetic, and much of it is deliberately malformed.
"""

import pytest

from courtside.operators import pages
from tests.rows import make_commentary_html, make_game_page_row, make_df, values

ROW_HTML = "<tr><td><ul><li>a</li><li></li></ul></td></tr>"

_HTML_FRAGMENTS = [
    ROW_HTML,
    '<tr class="x">\n <td colspan="6"> <ul>\n<li>&am<b>p;\r\n<img alt="y"></li> </ul></td><td><ul></ul></td></tr>',
    '<tr><td id="container"><ul><li>b</b><br/></li></ul></td></tr>',
    "<tr><td><ul><li>a < b<!-- </td> --><li>c</ul></td></tr>",
    *("<table>", "<table><tbody>", "</table>", "<tr>", "<td>", "<li>", "<p>", "<b>"),
    *("<!--", "-->", "<script>", "</script>", "<a title='", "'>", " ", "&lt;"),
]


@pytest.mark.parametrize(
    ("path", "text"), [("table/tr[2]/td/ul/li", "a"), ("table", "aa")]
)
def test_layout_can_read_header_from_table_rows(path, text):
    html = f'<div id="container"><table>{ROW_HTML * 2}</table></div>'
    assert (
        pages._parse_page(
            html, "commentary", pages.PageLayout(home_team=path)._asdict()
        )["home_team"]
        == text
    )


def test_read_pages_handles_malformed_duplicate_empty_and_null_pages(spark):
    malformed_html = make_commentary_html(
        "a 파울", "b<!-- </li> --> 스틸", ("two", "items"), "c < d"
    ).replace("</li>", "", 1)
    page_rows = [
        *[make_game_page_row(1, "G1", "1Q", malformed_html)] * 2,
        make_game_page_row(2, None, "1Q", make_commentary_html("&lt;e&gt;")),
        make_game_page_row(3, "G1", "2Q", make_commentary_html()),
        make_game_page_row(4, "G1", "3Q", None),
    ]
    assert values(
        pages.read_pages(make_df(spark, "game_pages", page_rows)),
        "page_id",
        "commentary",
    ) == [
        (
            1,
            [
                ["c < d", "05:00", ""],
                ["two", "items"],
                ["b 스틸", "05:00", ""],
                ["a 파울", "05:00", ""],
            ],
        ),
        (2, [["<e>", "05:00", ""]]),
        (3, []),
        (4, None),
    ]
