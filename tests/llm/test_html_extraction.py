import html
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm import queries
from fundloom.llm.html_extraction import (
    decode_tree,
    extract_main_text,
    fit_extraction_model,
    layout_model,
    extract_texts,
)
from fundloom.llm.html_tree import PageTrees
from fundloom.llm.page_layouts import generate_example_pages
from tests.llm.support import generate_text
from tests.support import make_df, collect_sorted_rows

FIRST = generate_text(1, 70) + "."
SECOND = generate_text(2, 50) + "."
OTHER = generate_text(3, 40) + "."
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/c'>Contact</a></ul>"
ARTICLE_HTML = (
    f"<h1>A title</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><p>Ok.</p>"
)
ARTICLE_TEXT = f"A title\n\n{FIRST}\n\nPart two\n\n{SECOND}\n\nOk."
TAG_SOUP_FRAGMENTS = (
    "<p> </p> <li> <a> </a> <td> <tr> <div </div> <svg> </svg> <hr> <h1> </h2>".split()
)
TAG_SOUP_FRAGMENTS += [">", "<", "x", "'", "=", "<!--"]

# Synthetic pages whose exact layouts do not appear in the training examples.
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <div role="alert">We use cookies, as everyone does.</div>
        <main><article>{ARTICLE_HTML}<div class="ad-slot">{OTHER}</div></article>
        <section id="comments"><h2>2 comments</h2><article><p>{OTHER}</p></article></section>
        <form><label>Your name <input></label><button>Send</button></form></main>
        <aside><p>{OTHER}</p></aside><footer><p>&copy; The Daily</p></footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="topMenu">{NAV_LINKS_HTML}</div>
        <div class="entry-content">{ARTICLE_HTML}</div><div class="commentList"><p>{OTHER}</p></div>
        <div class="left_sidebar"><p>{OTHER}</p></div><div id="foot">All rights.</div></div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr>
        <tr><td><a href="/i">Imprint</a> | <a href="/p">Privacy</a></td></tr></table>""",
    "wrapped": f"""<nav>{NAV_LINKS_HTML}</nav><article>
        {ARTICLE_HTML.replace("<p>", "<section><div><p>").replace("</p>", "</p></div></section>")}
        </article><div class="x7"><p>{OTHER}</p></div>""",
    "plain": ARTICLE_HTML,
}


def blocks(page: str) -> list[str]:
    return [text for text in PageTrees.parse([page]).texts if text]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d e", "f"]),
        ("&lt;i&gt; &amp;amp;&nbsp;&#x41;", ["<i> &amp; A"]),
        (
            "<script>t='</p>x'</script><style>p{}</style><!-- <p>no --><title>no</title>yes",
            ["yes"],
        ),
        ("<div>one<p>two</p>three</div><hr>four", ["one", "two", "three", "four"]),
        ("<p title='a > b'>1 < 2</P><UL><LI>x<LI>y</UL>", ["1 < 2", "x", "y"]),
        (
            "<p>a<span hidden>b</span>c<p style='display: none'>d<p>e<svg/>f",
            ["ac", "ef"],
        ),
        ("\ufeff</div></b>text<script>never closed", ["text"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"]),
    ],
    ids=range(8),
)
def test_html_parsing_matches_browser_behavior(page, expected):
    assert blocks(page) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
def test_tag_soup_parses_to_one_tree_per_page(fragments):
    trees = PageTrees.parse(["".join(fragments)] * 2)
    assert np.count_nonzero(trees.parents < 0) in (0, 2)
    assert all(np.isfinite(values).all() for values in trees.features().values())


def test_decode_tree_finds_best_selection_without_orphans():
    parents = [2, 2, 6, 5, 5, 6, -1]
    valid_masks = [
        mask
        for mask in itertools.product([False, True], repeat=7)
        if all(mask[parent] for selected, parent in zip(mask[:-1], parents) if selected)
    ]
    for scores in np.random.default_rng(1).normal(size=(50, 7)):
        assert tuple(decode_tree(parents, list(scores))) == max(
            valid_masks, key=scores.dot
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(layout):
    assert extract_texts([LAYOUTS[layout]], layout_model()) == [ARTICLE_TEXT]


MISLEADING_LAYOUTS = {
    "a state": ("<article class='post comments-open'>{story}</article>", ""),
    "two roles": ("<article class='post sponsored-by-nobody'>{story}</article>", ""),
    "a discussion": (
        "<article>{story}<section id='discussion'><h2>Outlook</h2><p>{other}</section></article>",
        f"\n\nOutlook\n\n{OTHER}",
    ),
    "related work": (
        "<article>{story}<section id='related-work'><h2>Others</h2><p>{other}</section></article>",
        f"\n\nOthers\n\n{OTHER}",
    ),
    "side effects": (
        "<article>{story}<h2 id='side-effects'>Side effects</h2><p>{other}</article>",
        f"\n\nSide effects\n\n{OTHER}",
    ),
    "an inline name": (
        "<article>{story}<ol><li>Open a <span class='menu'>File</span> list.<li>Go.</ol></article>",
        "\n\nOpen a File list.\n\nGo.",
    ),
    "an inline advert": (
        "<article>{story}<span class='ad'>Buy it now</span></article>",
        "",
    ),
    "a comment list": (
        "<article>{story}<ol class='commentlist'><li>{other}</ol></article>",
        "",
    ),
    "an advert box": ("<article>{story}<div class='adbox'>{other}</div></article>", ""),
    "a longer id": (
        "<article>{story}<div id='reader-comments'><p>{other}</div></article>",
        "",
    ),
    "unseen names": (
        "<div class='js-x blogpost'>{story}<div class='usercommentthread'><p>{other}</div></div>",
        "",
    ),
    "comments": (
        "<article>{story}<section id='comments'><h2>Comments</h2><p>{other}</section></article>",
        "",
    ),
}


@pytest.mark.parametrize("case", MISLEADING_LAYOUTS)
def test_extraction_handles_misleading_class_and_id_names(case):
    body_template, extra_text = MISLEADING_LAYOUTS[case]
    page = f"<nav>{NAV_LINKS_HTML}</nav>{body_template.format(story=ARTICLE_HTML, other=OTHER)}<footer>The Daily</footer>"
    assert extract_texts([page], layout_model()) == [ARTICLE_TEXT + extra_text]


def test_extraction_accuracy_on_held_out_pages():
    pages, expected_texts = zip(*generate_example_pages(200, seed=1))
    actual, expected = (
        {(n, block) for n, text in enumerate(texts) for block in text.split("\n\n")}
        for texts in (extract_texts(pages, layout_model()), expected_texts)
    )
    assert len(actual & expected) / len(actual | expected) > 0.96


def test_extracts_exact_article_from_every_sample_page(spark, sample_dir):
    def extract_article(page):
        parts = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, texts))

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], (text := extract_article(p["html"])), len(text))
        for p in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        expected
    )


def test_handles_edge_case_pages_and_column_name_collisions():
    paragraphs = [generate_text(seed, 20) for seed in range(5000)]
    deep_page = "<div>" * 5000 + f"<article>{ARTICLE_HTML}"
    wide_page = "<article><p>" + "<p>".join(paragraphs)
    pages = [None, "", ARTICLE_HTML, ARTICLE_HTML, deep_page, wide_page]
    pages_df = make_df(
        "page_id long, html string, text int", [(*page, 1) for page in enumerate(pages)]
    )
    expected_texts = [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n\n".join(paragraphs),
    ]
    assert collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    ) == [(n, text, len(text)) for n, text in enumerate(expected_texts)]
    assert collect_sorted_rows(
        extract_main_text(pages_df.filter("page_id < 2")), "text"
    ) == [("",), ("",)]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_model_learns_site_layout_from_labelled_pages():
    def make_page(seed):
        return f"<article><p>{generate_text(seed, 9)}</p></article><aside>{generate_text(-seed, 8)}</aside>"

    labelled_df = make_df(
        "html string, text string",
        [(make_page(n), generate_text(-n, 8)) for n in range(1, 40)],
    )
    model = fit_extraction_model(labelled_df)
    extracted_df = extract_main_text(
        make_df("html string", [(make_page(99),)]), model=model
    )
    assert collect_sorted_rows(extracted_df, "text") == [(generate_text(-99, 8),)]
