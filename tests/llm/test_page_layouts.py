"""Tests for main text extraction across page layouts. All pages are synthetic."""

from itertools import product

import pytest

from aftercast.llm import queries
from aftercast.llm.main_text import (
    INITIAL_WEIGHTS,
    extract_main_text,
    extract_page_text,
)
from aftercast.llm.main_text import train_block_classifier as train
from tests.llm.support import PAGES_SCHEMA, prose

ONE, TWO, THREE, NOISE, CHATTER = (f"{prose(seed, 40)}." for seed in range(5))
EXPECTED_BLOCKS = ["Title", ONE, "Part", TWO, THREE]
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>All of our other stories</a></ul>"
REPLY = f"<div><div><a href=/u>reader</a> 3 May</div><p>{CHATTER}</p><a href=#r>Svara</a></div>"
BODY = f"<p>{ONE}</p>{{within}}<h2>Part</h2><p>{TWO}</p><p>{THREE}</p>"

SITE_TEMPLATES = (
    f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main>{{}}</main><footer>{NOISE}</footer>",
    f"<div id=mainmenu>{LINKS}</div><div id=content>{{}}</div><div class=sitefooter>{NOISE}</div>",
    f"<div class='page with-sidebar'>{{}}<div class=sidebar><p>{NOISE}</p></div></div>",
    f"<div id=main><header><h1><a href=/>Site</a></h1>{LINKS}</header>{{}}</div>",
    f"<table><tr><td>{LINKS}<td>{{}}<tr><td>(c) Someone</table>",
    f"<div>{LINKS}</div><div>{{}}</div><div>{LINKS}<div>We use cookies.</div>{LINKS}</div>",
)
ARTICLE_TEMPLATES = (
    f"<article><h1>Title</h1>{BODY}</article>{{after}}",
    f"<article class='post has-comments tag-social'><h2>Title</h2>{BODY}</article>{{after}}",
    f"<article class=comments-open><div class=banner><h1>Title</h1></div>{BODY}</article>{{after}}",
    f"<div><h1>Title</h1><div class=entry-content>{BODY}</div></div>{{after}}",
    f"<div><h1>Title</h1>{BODY}</div>{{after}}",
    f"<article><h1>Title</h1><p>{ONE}</p>{{within}}<section id=the-search-for-gold><header>"
    f"<h2 id=social-life>Part</h2></header><p>{TWO}<br> <br>{THREE}</section></article>{{after}}",
)
INLINE_BOILERPLATE = (
    "",
    LINKS,
    f"<div class=ad-slot><p>{NOISE}</p></div>",
    "<ins class=adsbygoogle>Buy now.</ins><a class=advert href=/x>Cheap flights</a>",
    f"<form><p>{NOISE}</p><input></form><div class=share-bar>{LINKS}</div>",
)
TRAILING_BOILERPLATE = (
    "",
    f"<ol class=commentlist><li><p>{CHATTER}<li><p>{CHATTER}</ol>",
    f"<div><h3>Kommentare (4)</h3>{f'<p>{CHATTER}</p>' * 4}</div>",
    f"<div>{REPLY * 5}</div>",
    f"<div><h3>Popular</h3>{LINKS}{LINKS}</div>",
    f"<aside><article><h3>More</h3><p>{NOISE}</p></article></aside>",
)
COMBINED_LAYOUTS = [
    site.format(article.format(within=inline, after=trailing))
    for site, article, inline, trailing in product(
        SITE_TEMPLATES, ARTICLE_TEMPLATES, INLINE_BOILERPLATE, TRAILING_BOILERPLATE
    )
]

STANDALONE_LAYOUTS = {
    "comments as inner articles": (
        f"<article><h1>Title</h1><p>{ONE}<article><p>{CHATTER}</article></article>",
        ["Title", ONE],
    ),
    "teasers beside the article": (
        f"<article><h1>Title</h1><p>{ONE}</article>"
        + f"<article><h3><a href=/more>More</a></h3><p>{NOISE}</article>" * 2,
        ["Title", ONE],
    ),
    "title above the article": (
        f"<main><header><h1>Title</h1></header><article><p>{ONE}<p>{TWO}</article></main>",
        ["Title", ONE, TWO],
    ),
    "several articles of equal standing": (
        "".join(f"<article><p>{text}</article>" for text in (ONE, TWO, THREE)),
        [ONE, TWO, THREE],
    ),
    "each paragraph in a wrapper": (
        f"<div>{LINKS}</div><div><div><h1>Title</h1></div><div><p>{ONE}</div><div><h2>Part</h2>"
        f"<p>{TWO}</div><div><p>{THREE}</div></div><div>(c) Someone. All rights reserved.</div>",
        EXPECTED_BLOCKS,
    ),
    "sections that share a link": (
        "<article>"
        + "".join(
            f"<div><h2>Part</h2><p>{text}</p><a href=#>Top</a></div>"
            for text in (ONE, TWO)
        ),
        ["Part", ONE, "Top", "Part", TWO, "Top"],
    ),
    "text that goes on after the comments": (
        f"<article><p>{ONE}<h2>2 comments</h2><p>{CHATTER}<h2>Part</h2><p>{TWO}</article>",
        [ONE, "Part", TWO],
    ),
    "a table of contents, steps and sources": (
        f"<article><ol><li><a href=#a>First</a><li><a href=#b>Second</a></ol><p>{ONE}"
        "<ul><li>See <a href=/a>this</a></ul><ul><li><a href=https://example.org>Study</a></ul>",
        [ONE, "See this", "Study"],
    ),
    "a title with tags, and a menu with a heading": (
        f"<article><header><h2>Title</h2>{LINKS}</header><p>{ONE}<div><h3>More</h3>{LINKS}</div>",
        ["Title", ONE],
    ),
    "words that only resemble hints": (
        f"<article class=commentary><h2>Comments on style</h2><p>{ONE}"
        "<pre>x = 1 <span class=comment># one</span></pre></article>",
        ["Comments on style", ONE, "x = 1 # one"],
    ),
}


@pytest.fixture(scope="module", params=["untrained", "trained"])
def weights(request, spark, data_dir):
    if request.param == "untrained":
        return list(INITIAL_WEIGHTS.values())
    return train(queries.read_table(spark, data_dir, "pages"))


def test_extracts_text_from_all_site_article_and_boilerplate_combinations(weights):
    failed_pages = [
        page
        for page in COMBINED_LAYOUTS
        if extract_page_text(page, weights).split("\n\n") != EXPECTED_BLOCKS
    ]
    assert not failed_pages


@pytest.mark.parametrize("name", STANDALONE_LAYOUTS)
def test_extracts_text_from_standalone_layouts(name, weights):
    page, blocks = STANDALONE_LAYOUTS[name]
    assert extract_page_text(page, weights).split("\n\n") == blocks


def test_extracts_every_article_after_training_on_mixed_layouts(build):
    pages_df = build.frame(
        PAGES_SCHEMA, [(i, "u", page) for i, page in enumerate(COMBINED_LAYOUTS)]
    )
    text_counts_df = extract_main_text(pages_df).groupBy("text").count()
    assert dict(text_counts_df.collect()) == {
        "\n\n".join(EXPECTED_BLOCKS): len(COMBINED_LAYOUTS)
    }
