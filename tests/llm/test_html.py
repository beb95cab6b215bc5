"""Tests for parsing HTML into blocks and extracting articles from unseen layouts. All pages are synthetic."""

import random

import numpy as np
import pytest

from footfall.llm.html import labeller
from footfall.llm.html.blocks import parse_blocks
from footfall.llm.html.labeller import BlockLabeller
from tests.helpers import collect_rows
from tests.llm.corpora import generate_text, table
from tests.llm.gradients import assert_gradients_correct

PAGES_SCHEMA = "page_id bigint, html string"

MENU = "<ul><li><a href=/>Home</a></li><li><a href=/news>News</a></li><li><a href=/about>About us</a></li></ul>"
LAYOUTS = {
    "tags": """<header><h1>The Daily Example</h1><nav>{menu}</nav></header><main><article>{article}
        <aside><p>{other}</p></aside></article>
        <section id="comments"><h3>2 comments</h3><article><p>{other}</p></article></section></main>
        <form><label>Email</label><input><button>Join</button></form><footer><p>© Example</p></footer>""",
    "names": """<div class="cookie-banner"><p>We use cookies on this site.</p></div><div id="topNav">{menu}</div>
        <div class="xq-7 wrapper"><div class="post-body">{article}<div class="ad-slot">{other}</div></div>
        <div class="sidebar"><p>{other}</p>{menu}</div></div><div class="comment-list"><p>{other}</p></div>""",
    "nothing": """<div><div>{menu}</div><div><div>{article}</div><div><h4>More stories</h4>{menu}</div></div>
        <div>© 2024 Example. All rights reserved.</div></div>""",
    "table": """<table><tr><td>{menu}</td><td>{article}</td></tr></table>
        <div><a href=/p>Privacy</a> | <a href=/t>Terms</a></div>""",
    "wrapped": """<form class="has-sidebar"><nav>{menu}</nav><div>{article}</div><aside>{other}</aside></form>""",
    "partly wrapped": """<div class="page has-sidebar noAds"><nav>{menu}</nav><div class="post with-comments">{article}
        </div><div class="sidebar"><p>{other}</p></div></div><footer><p>© Example</p></footer>""",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    pages = [
        (page_id, f"<nav>{MENU}</nav><article><p>{generate_text(rng, 60)}</article>")
        for page_id in range(40)
    ]
    pages += [(40, None), (None, ""), pages[0]]
    return BlockLabeller.fit(
        table(spark, pages, PAGES_SCHEMA, clashing=["text", "label"])
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\tb&nbsp;c<br>d<p>e<b>f</b>g", ["a b c d", "efg"]),
        (
            "&lt;p&gt; &amp;amp; &#233; &#x1F9F8; &copy &unknown; 1 < 2",
            ["<p> &amp; é 🧸 © &unknown; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style>a<!-- <p>no --><![odd[ no ]]>b<svg>c</svg>',
            ["ab"],
        ),
        ("<div>a<div>b</div>c</span></div></div>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            [*"abcdef"],
        ),
        ('<a title="a > b">link</a> <p', ["link"]),
        ("<div>" * 20_000 + f"&#{'0' * 9000}65;&#{'9' * 9000};", ["A�"]),
    ],
    ids=[
        "spaces",
        "references",
        "hidden",
        "stray tags",
        "implied ends",
        "cut off",
        "extreme",
    ],
)
def test_parses_blocks_from_edge_case_markup(html, blocks):
    assert [block.text for block in parse_blocks(html)] == blocks


def test_bidirectional_gradients_match_finite_differences():
    pages = [
        parse_blocks(html)
        for html in (f"<nav>{MENU}</nav><p>one two<p>three", "", "<p>alone")
    ]
    inputs = labeller._Inputs.of(pages, {"nav": 0, "p": 1, "a": 2})
    weights = labeller._init_weights(3, np.random.default_rng(0))
    assert_gradients_correct(
        lambda weights: labeller._ForwardPass(weights, inputs),
        weights,
        np.array([0.0, 0, 0, 1, 1, 1]),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layout(spark, model, layout):
    rng, pages, expected = random.Random(2), [], []
    for page_id in range(40):
        blocks = [
            generate_text(rng, n)
            for n in (6, 50, *rng.choices((1, 5, 30, 90), k=rng.randint(0, 12)))
        ]
        article = f"<h1>{blocks[0]}</h1>" + "".join(
            f"<p>{block}</p>" for block in blocks[1:]
        )
        pages.append(
            (
                page_id,
                LAYOUTS[layout].format(
                    menu=MENU, article=article, other=generate_text(rng, 40)
                ),
            )
        )
        expected.append("\n\n".join(blocks))
    extracted = (
        model.extract(table(spark, pages, PAGES_SCHEMA)).orderBy("page_id").collect()
    )
    assert np.mean([row.text == text for row, text in zip(extracted, expected)]) >= 0.95


def test_extracts_edge_case_pages_without_truncation(spark, model):
    paragraph = generate_text(random.Random(3), 40) + " 🧸"
    long_page = f"<nav>{MENU}</nav><article>{f'<p>{paragraph}' * 5000}</article><footer>Imprint</footer>"
    pages = table(
        spark,
        [
            (1, None),
            (2, ""),
            (3, f"<nav>{MENU}</nav>"),
            (None, long_page),
            (None, long_page),
        ],
        PAGES_SCHEMA,
        ["text"],
    )
    full_text = "\n\n".join([paragraph] * 5000)
    assert (
        collect_rows(model.extract(pages)["text", "n_chars"])
        == [("", 0)] * 3 + [(full_text, len(full_text))] * 2
    )
    assert model.extract(pages.limit(0)).isEmpty()


def test_labeller_fits_on_empty_input(spark):
    fitted = BlockLabeller.fit(
        table(spark, [], PAGES_SCHEMA), n_composed=300, n_steps=100
    )
    page = f"<nav>{MENU}</nav><article><p>A sentence that stands alone.</p></article>"
    assert (
        fitted.extract(table(spark, [(1, page)], PAGES_SCHEMA)).first().text
        == "A sentence that stands alone."
    )
