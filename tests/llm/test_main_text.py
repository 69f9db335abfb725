"""Tests for main text extraction. All pages are synthetic."""

import itertools
import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm.main_text import (
    Split,
    extract_main_text,
    grow_tree,
    is_main,
    extract_labelled_blocks,
    train_block_tree,
)
from courtside.llm.page_layouts import generate_labelled_pages
from courtside.llm.text_blocks import FEATURES, extract_text_blocks
from tests.llm.corpus import collect_by_id, generate_text
from tests.rows import make_df

_rng = random.Random(1)
FIRST, SECOND, OPINION, SMALL_PRINT = (
    generate_text(_rng, n_words) for n_words in (70, 45, 50, 14)
)
ARTICLE_HTML = f"<h1>A late win</h1><p>{FIRST}</p><p>No.</p><h2>After it</h2><p>{SECOND} <a href=/t>the table</a></p>"
ARTICLE_TEXT = f"A late win {FIRST} No. After it {SECOND} the table"
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/s>Sport</a><li><a href=/w>Weather</a></ul>"
)

LAYOUTS = [
    f"<header><h1>The Post</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}<div class=ad>{SMALL_PRINT}</div>"
    f"</article><section id=comments>{f'<article><p>{OPINION}</p></article>' * 30}</section></main>"
    f"<aside><p>{OPINION}</p></aside><footer>{SMALL_PRINT}</footer>",
    f'<body class="has-sidebar"><div class="cookieNotice">{OPINION}</div><div class="with-sidebar">'
    f'<div class="post">{ARTICLE_HTML}</div><div class="sidebar">{OPINION}</div></div>',
    f"<div>{MENU_HTML}</div><div>{SMALL_PRINT}</div><div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>2 replies</h3>{f'<div><div>Kim wrote</div><p>{OPINION}</p></div>' * 2}</div></div><div>{SMALL_PRINT}",
    f"<form><table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}<tr><td>{SMALL_PRINT}</table></form>",
    f"{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<p>{SMALL_PRINT}",
    f"{MENU_HTML}<div class=story>{ARTICLE_HTML}</div><div>{SMALL_PRINT}".replace(
        "<h2>",
        f"</div><div>{SMALL_PRINT}</div><div class=story><h2 class=section-header>",
    ),
    f"<nav>{MENU_HTML}<article>{ARTICLE_HTML}<form><p>{SMALL_PRINT}</p><button>Send</button></form>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(extract_labelled_blocks(generate_labelled_pages(spark)))


def _extract_texts(spark, tree, pages):
    pages_df = make_df(
        spark, "page_id long, html string", list(enumerate(pages))
    ).selectExpr("*", "1 AS text")
    return [
        row["text"]
        for _, row in sorted(
            collect_by_id(extract_main_text(pages_df, tree), "page_id").items()
        )
    ]


def test_blocks_contain_only_visible_text():
    html = (
        "<title>no</title><style>p{}</style><script>'</p>no'</script><!-- no --><![bogus]>"
        "<p>Tom&nbsp;&amp;\n <b>Jer</b>ry&#33;<br>1 &lt; 2<p hidden>no</p>"
        "<div>a<span style='display: none'><span>no</span>no</span>b<select><option>no</select></i></div>end"
    )
    assert extract_text_blocks(html)[0] == ["Tom & Jerry! 1 < 2", "ab", "end"]


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>story</p><div class='si", ["story"]),
        ("<p>story</p><!-- no <b>no</b>", ["story"]),
        ("<p>a<!-->b<!--->c<!-- no --!>d<!-- no -- > no -->e", ["abcde"]),
        ("<div><textarea></div>no</textarea>yes</div>", ["yes"]),
        ("<p>fish &amp", ["fish &"]),
        ("<p>1 <", ["1 <"]),
    ],
)
def test_malformed_html_parsing_matches_browser_behaviour(html, texts):
    assert extract_text_blocks(html)[0] == texts


def test_truncated_page_does_not_leak_markup():
    page = "<nav><a href='/a>b'>Home</a></nav><!-- <p>x</p> --><article id=x><p>Won</p><script>x<1</script></article>"
    for end in range(len(page)):
        assert "HomeWon".startswith(
            "".join(extract_text_blocks(page[:end].rstrip("<"))[0])
        )


def test_decodes_character_references_of_any_length():
    nines, zeros = "9" * 5000, "0" * 5000
    assert extract_text_blocks(
        f"<p title='&#{nines}'>&#{nines};&#{zeros}65;&#{zeros};"
    )[0] == ["\ufffdA\ufffd"]


@pytest.mark.parametrize(
    "opening", ["<a ", "<a b='", "<a b='>' ", "</", "<!--", "<!", "<?"]
)
def test_parses_many_unterminated_tags_quickly(opening):
    start = time.process_time()
    assert extract_text_blocks("<p>story</p>" + opening * 50_000)[0] == ["story"]
    assert time.process_time() - start < 5


def test_features_include_neighbouring_blocks():
    _, features = extract_text_blocks(
        "<p><a href=/>aa</a><p>bb <a href=/>cc</a><p>dd ee ff"
    )
    assert [block[:6] for block in features] == [
        (1, 1, 0, 0, 2, 0.5),
        (2, 0.5, 1, 1, 3, 0),
        (3, 0, 2, 0.5, 0, 0),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <tr> <td> </div> <div> <a href=/> <nav> <h1> <!-- <![ &# < x".split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    texts, features = extract_text_blocks(" ".join(fragments))
    assert all(texts) and [len(block) for block in features] == [len(FEATURES)] * len(
        texts
    )


def test_extracts_article_from_unseen_layouts(spark, tree):
    assert _extract_texts(spark, tree, LAYOUTS) == [ARTICLE_TEXT] * len(LAYOUTS)


def test_classifies_held_out_blocks(spark, tree):
    blocks = extract_labelled_blocks(
        generate_labelled_pages(spark, range(1000, 1200))
    ).collect()
    assert (
        np.mean([is_main(tree, block.features) == block.is_main for block in blocks])
        > 0.95
    )


def test_tree_splits_on_neighbour_features(tree):
    def get_split_features(node):
        return (
            {
                FEATURES[node.feature],
                *get_split_features(node.low),
                *get_split_features(node.high),
            }
            if isinstance(node, Split)
            else set()
        )

    assert "words" in get_split_features(tree) and get_split_features(tree) & set(
        FEATURES[2:6]
    )


def test_handles_edge_case_pages(spark, tree):
    long_page = f"<nav>{MENU_HTML}</nav><article>" + "<div><p>one more line" * 20_000
    pages = [
        None,
        "",
        "<p>",
        f"<nav>{MENU_HTML}</nav><footer>{SMALL_PRINT}</footer>",
        "Plain.",
        "Plain.",
        long_page,
    ]
    assert _extract_texts(spark, tree, pages) == [
        "",
        "",
        "",
        "",
        "Plain.",
        "Plain.",
        " ".join(["one more line"] * 20_000),
    ]
    assert _extract_texts(spark, tree, []) == []


def test_root_split_minimises_impurity():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (80, 3)).astype(float)
    labels = features[:, 1] + rng.normal(size=80) > 2.5

    def compute_impurity(split):
        is_low = features[:, split[0]] <= split[1]
        return sum(labels[mask].var() * mask.sum() for mask in (is_low, ~is_low))

    root = grow_tree(features, labels, np.ones(80), max_depth=1, min_leaf=1)
    assert (root.feature, root.threshold) == min(
        itertools.product(range(3), np.arange(5) + 0.5), key=compute_impurity
    )


def test_training_labels_determine_extracted_blocks(spark):
    schema = "html string, main_blocks array<string>"
    page = f"{MENU_HTML}<p>{FIRST}"
    menu_labels_df = make_df(
        spark, schema, [(page, ["Home", "Sport", "Weather"]), (page, None), (None, [])]
    )
    assert _extract_texts(
        spark,
        train_block_tree(extract_labelled_blocks(menu_labels_df), min_leaf=1),
        [page],
    ) == ["Home Sport Weather"]
    assert train_block_tree(extract_labelled_blocks(make_df(spark, schema, []))) is True
