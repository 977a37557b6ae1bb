"""Tests for main-text extraction. All HTML pages defined here are synthetic."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from dueline.llm import main_text
from dueline.llm.boosting import fit_forest
from dueline.llm.dom import Trees
from dueline.llm.page_layouts import generate_synthetic_pages
from tests.llm.corpus import make_df, read_table_rows

HEADLINE = "The harbour reopens after the storm"
FIRST_PARAGRAPH = "Boats returned on Monday, when the last of the wreckage had been lifted from the basin."
SECOND_PARAGRAPH = " ".join(
    ["The harbour master said that the northern pier would take longer to mend."] * 4
)
ARTICLE_HTML = (
    f"<h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>Yes.</p>"
)
EXPECTED = "\n".join([HEADLINE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, "Yes."])
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Weather")
)
READER_COMMENT = (
    "I sailed there for thirty years and have never seen anything like it. " * 5
)
COOKIE_NOTICE = (
    "We store small files on your device to remember your settings. Go on to agree."
)

LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Coast Post</a></h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article>{ARTICLE_HTML}</article><section id="comments"><h2>2 replies</h2>
        <article><p>{READER_COMMENT}</p></article><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>Printed by the sea</footer>""",
    "class names": f"""<div class="page has-sidebar"><div id="topNav"><ul>{LINKS}</ul></div>
        <div class="cookie-bar">{COOKIE_NOTICE}</div><div class="entry-content">{ARTICLE_HTML}</div>
        <div class="comment-list"><div><p>{READER_COMMENT}</p></div></div>
        <div class="site-footer">Printed by the sea</div></div>""",
    "bare boxes": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{COOKIE_NOTICE}</div>
        <div class="x3">{ARTICLE_HTML}</div><div class="x4"><div><b>ann</b><p>{READER_COMMENT}</p></div>
        <div><b>bo</b><p>{READER_COMMENT}</p></div></div><div class="x5">Printed by the sea</div>""",
    "table": f"""<table><tr><td colspan=2>Coast Post<tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}
        <tr><td colspan=2>Printed by the sea</table>""",
    "furniture inside": f"""<article><h1>{HEADLINE}</h1><div class="share"><ul>{LINKS}</ul></div>
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot">{COOKIE_NOTICE}</div><p>{SECOND_PARAGRAPH}</p><p hidden>{COOKIE_NOTICE}</p>
        <p>Yes.</p><form><label>Your address</label><input><button>Join</button></form>
        <div class="comments"><p>{READER_COMMENT}</p></div></article>""",
    "one big form": f"<form><ul>{LINKS}</ul><div>{ARTICLE_HTML}</div><footer>By the sea</footer></form>",
    "no furniture": ARTICLE_HTML,
    "very deep": "<div>" * 20_000 + ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return main_text.fit(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>e&amp;f &#233;&lt;p&gt;&nbsp;",
            ["a bc d", "e&f é<p>"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style>a<!-- <p>no --> b<br>c',
            ["a b", "c"],
        ),
        (
            '<TITLE>no</TITLE><DIV title="1 > 0">1 < 2</span></div></div>tail',
            ["1 < 2", "tail"],
        ),
        ("<ul><li>a<li>b</ul><svg/><p>c<!-- never closed <p>d", ["a", "b", "c"]),
        ("<p>a</p><div class='never closed", ["a"]),
        (
            '<p>a <span class="ad">no <span>no</span> no</span> b<i hidden>no</i>',
            ["a b"],
        ),
        (
            '<p>a <a id=promoLink>no<p>b <span class="ad"/>c <span class="add">d',
            ["a", "b c d"],
        ),
        pytest.param(
            "&#xD800;&#" + "9" * 5000, ["\ufffd\ufffd"], id="impossible references"
        ),
    ],
)
def test_parses_text_blocks_from_edge_case_html(page, blocks):
    assert [text for text in Trees([page]).text if text] == blocks


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 5)).astype(np.float32)
    labels = (features[:, 0] > 0.5) ^ (features[:, 3] > 0.3)
    forest = fit_forest(features[:3000], labels[:3000], trees=30, depth=3, seed=0)
    assert np.mean((forest.logits(features[3000:]) > 0) == labels[3000:]) > 0.95


@pytest.mark.parametrize("layout", LAYOUTS)
def test_hand_written_layouts(model, layout):
    assert main_text.extract_main_text_batch(model, [LAYOUTS[layout]]) == [EXPECTED]


def test_held_out_layouts(spark, model):
    pages = generate_synthetic_pages(spark, 4400).tail(400)
    extracted_texts = main_text.extract_main_text_batch(
        model, [page.html for page in pages]
    )
    actual = {
        (i, line)
        for i, text in enumerate(extracted_texts)
        for line in text.splitlines()
    }
    expected = {
        (i, line) for i, page in enumerate(pages) for line in page.text.splitlines()
    }
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_extracts_article_text_from_sample_pages(model, medium_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>|<br>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = [page for (page,) in read_table_rows(medium_dir, "pages", "html")]
    assert main_text.extract_main_text_batch(model, pages) == list(
        map(extract_article_text, pages)
    )


def test_null_empty_duplicate_and_very_long_pages(spark, model):
    long_page = f"<nav>{LINKS}</nav><article>{ARTICLE_HTML}{f'<p>{SECOND_PARAGRAPH}' * 10_000}</article>"
    pages = [
        None,
        "",
        f"<nav><ul>{LINKS}</ul></nav>",
        ARTICLE_HTML,
        ARTICLE_HTML,
        long_page,
    ]
    input_df = make_df(
        spark,
        list(enumerate(pages)),
        pa.schema({"id": pa.int64(), "html": pa.string()}),
    )
    actual = [
        text
        for _, text in sorted(
            input_df.select("id", main_text.extract_main_text(model)).collect()
        )
    ]
    assert actual == [
        "",
        "",
        "",
        EXPECTED,
        EXPECTED,
        EXPECTED + f"\n{SECOND_PARAGRAPH}" * 10_000,
    ]
    assert input_df.limit(0).select(main_text.extract_main_text(model)).collect() == []


def test_model_without_training_data_extracts_no_text(spark):
    untrained_model = main_text.fit(generate_synthetic_pages(spark, 0))
    assert main_text.extract_main_text_batch(untrained_model, [ARTICLE_HTML]) == [""]
