"""Tests for main text extraction. All HTML in this file, including malformed HTML, is synthetic."""

import html
import re
import time
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedpulse.llm.arrays import Ragged
from bedpulse.llm.documents import load
from bedpulse.llm.extraction import extract_main_text, fit_block_labeller
from bedpulse.llm.lstm import BiLstm
from bedpulse.llm.page_blocks import leaf_blocks
from bedpulse.llm.queries import page_texts
from tests.llm.corpus import prose, normalize_rows
from tests.support import read_rows

MENU = "<ul>" + "".join(f'<li><a href="/{n}">Item {n}</a>' for n in range(6)) + "</ul>"
BLOCKS = [
    "The headline",
    prose(60, 1),
    "A heading",
    prose(30, 2),
    "Point one",
    "Two",
    prose(45, 3),
]
ARTICLE = (
    "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}<ul><li>{}<li>{}</ul>INSIDE<p>{}</p>".format(
        *BLOCKS
    )
)
COMMENTS = "".join(
    f"<article><b>Reader {n}</b><p>{prose(40, -n)}</p></article>" for n in (1, 2, 3)
)
LAYOUTS = [
    f"""<header>Site name{MENU}</header><div class="cookie-notice"><p>{prose(25, 4)}</p></div>
    <main><article>{ARTICLE}</article><section id="comments">{COMMENTS}</section></main>
    <aside><p>{prose(50, 5)}</p></aside><footer><p>{prose(20, 6)}</p></footer>""",
    f"""<body class="has-sidebar"><div id="topNav">{MENU}</div><div class="post-body">{ARTICLE}
    <form><label>Your mail</label><button>Send</button></form></div>
    <div class="sidebar"><p>{prose(50, 5)}</p></div><div class="comment-list">{COMMENTS}</div>""",
    f"""<nav>{MENU}</nav><div class="x7">{ARTICLE}</div><footer>{prose(10, 6)}</footer>""",
    f"""<div>{MENU}</div><article>{ARTICLE}</article><div><p>{prose(30, 7)}</p></div>""",
]


def extract_texts(spark, labeller, html_pages: list[str | None]) -> list[str]:
    pages_df = spark.createDataFrame(
        list(enumerate(html_pages)), "page_id bigint, html string"
    )
    return [
        row.text
        for row in extract_main_text(pages_df, labeller).orderBy("page_id").collect()
    ]


def expected_article_text(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<.*?>", " ", block)).split()) for block in blocks
    )
    return "\n\n".join(filter(None, texts))


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_block_labeller(load(spark, sample_dir, "pages").where("page_id % 2 = 0"))


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a <b>b</b>c<br>d\n e&nbsp;<p>&lt;p&gt; &amp;amp; &#x41;",
            ["a bc d e", "<p> &amp; A"],
        ),
        (
            "<title>t</title><style>p{}</style>a<SCRIPT>x='</p>'</SCRIPT >b<!-- <p>c -->",
            ["ab"],
        ),
        (
            '<div title="a>b">1 < 2<hr>x</p>y</span></div>z<a href="',
            ["1 < 2", "x", "y", "z"],
        ),
        (
            "a<svg><text>b</text></svg><i hidden>c</i>d<p style='display: none'>e</p>",
            ["ad"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><![x]>d<script>e",
            ["a", "b", "c", "d"],
        ),
        ("a&#" + "9" * 5000, ["a\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(6),
)
def test_leaf_blocks(page, blocks):
    assert [block.text for block in leaf_blocks(page)] == blocks


@pytest.mark.parametrize(
    "piece", ["<!--", "<a ", '<a b="', "<script ", "<div>", "</x>", "<", "&a"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    leaf_blocks("<div>" * 20_000 + piece * 100_000)
    assert time.process_time() - start_time < 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = BiLstm.untrained(4, 3, rng).weights
    model = BiLstm(
        {
            name: rng.normal(size=values.shape)
            for name, values in initial_weights.items()
        }
    )
    sequences = Ragged(rng.normal(size=(9, 4)), np.array([0, 2, 2, 8, 9]))
    labels = np.arange(9) % 2

    def loss(name: str, delta: np.ndarray) -> float:
        logits = BiLstm(model.weights | {name: model.weights[name] + delta}).logits(
            sequences
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in model.gradients(sequences, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (loss(name, step) - loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), 1e-4)


def test_logits_use_bidirectional_context_within_page_only():
    rng = np.random.default_rng(0)
    model = BiLstm.untrained(4, 3, rng)
    features = rng.normal(size=(8, 4))
    original_logits = model.logits(Ragged(features, np.array([0, 3, 8])))
    features[5] += 1
    changed = model.logits(Ragged(features, np.array([0, 3, 8]))) != original_logits
    assert changed.tolist() == [False] * 3 + [True] * 5


def test_held_out_pages_with_and_without_semantic_tags(spark, sample_dir, labeller):
    pages = [
        row["html"] for row in read_rows(sample_dir, "pages") if row["page_id"] % 2
    ]
    expected = [expected_article_text(page) for page in pages]
    assert extract_texts(spark, labeller, pages) == expected
    non_semantic_pages = [
        re.sub(r'(</?)(article|nav|footer|div class="ad")>', r"\1div>", page)
        for page in pages
    ]
    assert (
        np.mean(np.equal(extract_texts(spark, labeller, non_semantic_pages), expected))
        >= 0.9
    )


def test_generalizes_to_unseen_layouts(spark, labeller):
    ad_html = f'<div class="advert"><p>{prose(20, 8)}</p></div><script>ads()</script>'
    pages = [layout.replace("INSIDE", ad_html) for layout in LAYOUTS]
    assert extract_texts(spark, labeller, pages) == ["\n\n".join(BLOCKS)] * len(pages)


def test_extracts_article_from_wrapper_with_boilerplate_name(spark, labeller):
    article = ARTICLE.replace("INSIDE", "")
    sidebar = f'<div class="sidebar"><p>{prose(50, 5)}</div>'
    pages = [
        f'<div class="layout sidebar-right"><article>{article}</article>{sidebar}</div>',
        f'<form><div class="menu">{MENU}</div><div id="content">{article}</div>{sidebar}</form>',
        f'<main><div class="content-sidebar-wrap"><div>{article}</div>{sidebar}</div></main>',
        f'<header><h1>Site name</h1></header><article class="post comments-open">{article}',
        f'<form><div class="nav-closed"><nav>{MENU}</nav><div>{article}</div>{sidebar}',
    ]
    assert extract_texts(spark, labeller, pages) == ["\n\n".join(BLOCKS)] * len(pages)


def test_text_heavy_boilerplate_with_heading_is_not_treated_as_wrapper(spark, labeller):
    text = prose(30, 1)
    boilerplate = f"<h1>More</h1><article><p>{prose(200, 2)}</p></article>"
    pages = [
        f'<article><p>{text}</p></article><section id="comments">{boilerplate}</section>',
        f"<article><p>{text}</p></article><aside>{boilerplate}</aside>",
        f'<article><h1>{text}</h1></article><div class="related">{boilerplate}</div>',
    ]
    assert extract_texts(spark, labeller, pages) == [text] * len(pages)


def test_keeps_headline_and_drops_inline_ads_and_comments(spark, labeller):
    ad_html = '<ins class="adsbygoogle">Buy this</ins><span class="ad">And that</span>'
    headline, body = ARTICLE.replace("INSIDE", ad_html).split("</h1>")
    page = f"""<header><h1>Site name</h1></header><main><article>
        <header>{headline}</h1><p>By a writer, in News</p></header>{body}</article>
        <ol class="commentlist"><li>{COMMENTS}</ol>
        <div id="disqus_thread">{COMMENTS}</div></main>"""
    assert extract_texts(spark, labeller, [page]) == ["\n\n".join(BLOCKS)]


def test_keeps_headings_regardless_of_anchor_ids_and_header_tags(spark, labeller):
    blocks = ["Related work", prose(40, 1), "Side effects", prose(30, 2)]
    body = """<h2 id="related-work">{}</h2><p>{}</p>
        <section><header><h2>{}</h2></header><p>{}</p></section>""".format(*blocks)
    wrappers = ["<article>", "<main>", '<div itemprop="articleBody">']
    pages = [
        f"<header><h2>Site name</h2></header>{wrapper}{body}" for wrapper in wrappers
    ]
    assert extract_texts(spark, labeller, pages) == ["\n\n".join(blocks)] * len(pages)


def test_drops_marked_and_unmarked_boilerplate_in_any_order(spark, labeller):
    boilerplate = [
        f"<nav>{MENU}</nav>",
        f'<div id="mainmenu">{MENU}</div>',
        f"<div>{MENU}</div>",
        f'<div class="x1"><p>{prose(30, 7)}</p></div>',
        '<div class="skip-to-content"><a href="#top">Skip to content</a></div>',
        '<div role="search">Search this site</div>',
        '<article><h3><a href="/next">Another story</a></h3></article>' * 2,
    ]
    article = f"<article>{ARTICLE.replace('INSIDE', '')}</article>"
    pages = [a + b + article + c for a, b, c in permutations(boilerplate, 3)]
    assert set(extract_texts(spark, labeller, pages)) == {"\n\n".join(BLOCKS)}


def test_link_heavy_article_is_not_treated_as_teaser(spark, labeller):
    page = f"<main><article><h1>Reading list</h1>{MENU}</article></main>"
    blocks = ["Reading list", *(f"Item {n}" for n in range(6))]
    assert extract_texts(spark, labeller, [page]) == ["\n\n".join(blocks)]


def test_edge_case_pages(spark, labeller):
    paragraphs = [prose(70, n) for n in range(5000)]
    long_page = f"<nav>{MENU}</nav><article><p>" + "<p>".join(paragraphs)
    rows = [
        (None, "<article>a"),
        (1, None),
        (2, ""),
        (3, long_page),
        *[(4, "<main>b</main>")] * 2,
    ]
    pages_df = spark.createDataFrame(rows, "page_id bigint, html string").withColumn(
        "text", F.lit(1)
    )
    expected = [
        (None, "a"),
        (1, ""),
        (2, ""),
        (3, "\n\n".join(paragraphs)),
        (4, "b"),
        (4, "b"),
    ]
    extracted_df = extract_main_text(pages_df, labeller).select("page_id", "text")
    assert normalize_rows(extracted_df) == normalize_rows(expected)
    assert extract_main_text(pages_df.limit(0), labeller).collect() == []


def test_corpus_without_weak_labels(spark, tmp_path):
    text = f"{prose(50, 1)} \N{AMBULANCE}."
    rows = [
        (1, None, f"<div>{MENU}</div><div><p>{text}<p>{text}</div>"),
        (2, "u", None),
    ]
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = normalize_rows(
        row[:4] for row in page_texts(spark, str(tmp_path)).collect()
    )
    assert actual == [
        (1, None, f"{text}\n\n{text}", 2 * len(text) + 2),
        (2, "u", "", 0),
    ]
    assert fit_block_labeller(pages_df.limit(0), steps=1).weights
