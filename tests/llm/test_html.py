import html
import re

import pytest

from lendloom.llm import queries
from lendloom.llm.html_blocks import (
    FEATURES,
    extract_block_features,
    extract_text_blocks,
)
from lendloom.llm.html_examples import generate_labelled_pages
from lendloom.llm.html_extraction import extract_main_text, fit_block_classifier
from tests.llm.samples import with_conflicting_columns
from tests.support import data_dir, physical_plan, rows

# Synthetic HTML pages.
PROSE = "The river rose through the night and by morning the lower town stood under water again."
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">Local news</a><li><a href="/s">Sport</a></ul>'
PAGES = [
    f"""<title>Site</title><header><h1>The Site</h1></header><nav>{MENU}</nav>
    <div id="cookieBanner"><p>We use cookies. {PROSE}</p></div>
    <main><article><header><h1>Flood</h1></header><p>{PROSE}<div class="ad">Buy {PROSE}</div>
    <p>{PROSE} {PROSE}</p><section class="comments"><article><p>I agree. {PROSE}</article></section>
    </article><aside><p>About us. {PROSE}</aside></main><form><p>Sign up today</p></form>
    <div>Loose words outside. {PROSE}</div><footer>All rights reserved</footer>""",
    f"""<body class="has-sidebar"><div class="menu">{MENU}</div><div class="story"><h1>Flood</h1>
    <div>{PROSE}</div><div>{PROSE} {PROSE}</div></div><div class="sidebar"><p>{PROSE}</div>""",
    f"<div>{MENU}</div><div><h1>Flood</h1><p>{PROSE}</p><p>{PROSE} {PROSE}</p></div>{MENU}(c) Site",
    f"""<form><div class="layout sidebar-left"><div role="navigation">{MENU}</div><h1>Flood</h1>
    <div class="entry-content"><p>{PROSE}</p><p>{PROSE} {PROSE}</p></div></div></form>""",
]


def test_removes_boilerplate_across_markup_styles(table):
    pages = table("n int, html string", *enumerate(PAGES))
    expected = f"Flood\n\n{PROSE}\n\n{PROSE} {PROSE}"
    assert [row[-1] for row in rows(extract_main_text(pages))] == [expected] * len(
        PAGES
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a&amp;b &lt;p&gt; &#x1F69A;&nbsp;&eacute;\n c<br>d", ["a&b <p> 🚚 é c d"]),
        (
            "<p>un<b>bro</b>ken<p><i>next</p></i></div>tail",
            ["unbroken", "next", "tail"],
        ),
        ('a<script>x="</p>"</script><style>p{}</style><!-- <p>c -->b', ["ab"]),
        ('<p title="a>b">x</p><p hidden>y</p><![if x]>z<![ odd>', ["x", "z"]),
    ],
)
def test_flattens_markup_to_text_blocks(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


def test_block_features_include_adjacent_blocks():
    _, features, _ = extract_block_features(
        extract_text_blocks('<p>a b<p><a href="/">c</a> d e f<p><a href="/">g')
    )
    assert dict(zip(FEATURES[:6], features)) == {
        "words": 4,
        "link_density": 0.25,
        "previous_words": 2,
        "previous_link_density": 0,
        "next_words": 1,
        "next_link_density": 1,
    }


def test_block_classifier_generalizes_to_unseen_pages(table):
    schema = "html string, text string"
    tree = fit_block_classifier(table(schema, *generate_labelled_pages(), (None, None)))
    test_df = table(schema, *generate_labelled_pages(150, seed=9))
    n_correct = n_total = 0
    for _, expected, actual in extract_main_text(
        test_df, tree, output_column="found"
    ).collect():
        expected = set(expected.split("\n\n"))
        actual = set(actual.split("\n\n"))
        n_correct = n_correct + len(expected & actual)
        n_total = n_total + len(expected | actual)
    assert n_correct / n_total > 0.96


def test_extraction_handles_edge_case_pages(table):
    nested_page = "<article>" + f"<div><p>{PROSE}" * 5000
    pages = [(1, None), (2, ""), (2, ""), (None, f"<nav>{MENU}"), (3, nested_page)]
    extracted = extract_main_text(
        with_conflicting_columns(table("i int, html string", *pages)),
        output_column="score",
    )
    expected = [(1, ""), (2, ""), (2, ""), (3, "\n\n".join([PROSE] * 5000)), (None, "")]
    assert rows(extracted.select("i", "score")) == expected
    assert extract_main_text(table("html string")).collect() == []


def test_page_texts_extracts_articles_without_shuffle(spark, stored):
    def parse_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks
        )
        return "\n\n".join(filter(None, texts))

    result = queries.page_texts(spark, data_dir("sf0.01"))
    assert rows(result) == [
        (*key, parse_article(p), len(parse_article(p)))
        for *key, p in rows(stored("pages"))
    ]
    assert "Exchange" not in physical_plan(result)
