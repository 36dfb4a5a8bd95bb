import html
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aftercast.llm import queries
from aftercast.llm.main_text import (
    INITIAL_WEIGHTS,
    extract_main_text,
    extract_page_text,
    train_block_classifier,
)
from aftercast.llm.min_cut import find_min_cut_source_side
from tests.llm.support import (
    PAGES_SCHEMA,
    get_physical_plan,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ONE, TWO, THREE = (f"{prose(seed, 40)}." for seed in (1, 2, 3))
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>All of our other stories</a></ul>"

# Synthetic pages and their expected article blocks.
ARTICLES = {
    "marked up": (
        f"<title>Site</title><header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>"
        f"<header><h1>Title</h1></header><p>{ONE}</p><div class='ad-slot'>{THREE}</div>"
        f"<ul><li>Salt<li>Flour</ul><p>{TWO}</p><section id=comments><article>"
        f"<div class=content><p>{THREE * 5}</div></article></section></article>"
        f"<aside><p>{THREE}</aside></main><form><p>{THREE}<input></form><p>Print this page",
        ["Title", ONE, "Salt", "Flour", TWO],
    ),
    "without any hints": (
        f"<div><div>Sign in</div>{LINKS}</div><div><h2>Title</h2><div>{ONE}</div><div>No</div>"
        f"<div>{TWO}</div></div><div>{LINKS}<div>We use cookies.</div>{LINKS}</div>",
        ["Title", ONE, "No", TWO],
    ),
    "in a table": (
        f"<table><tr><td>{LINKS}<td><p>{ONE}<p>Yes.<p>{TWO}<tr><td>(c) Someone</table>",
        [ONE, "Yes.", TWO],
    ),
    "in a misleading wrapper": (
        f"<form><div class='has-sidebar'><div><h1>Title</h1><p>{ONE}<p>{TWO}</div>"
        f"<div class=leftSidebar><p>{THREE}</div></div></form>",
        ["Title", ONE, TWO],
    ),
    "with references and unseen text": (
        "<article><p> a&amp;b\n&#233;&lt;p&gt; <b>bo</b>ld<br>next</i> <a href=x>link</a>"
        "<script>t='</p>'</script><!-- no --><![if x]><span hidden>no</span> end"
        "<p style='display: none'>no<p>cut off",
        ["a&b é<p> bold next link end", "cut off"],
    ),
    "without an article": (f"<nav>{LINKS}</nav><footer>{ONE}</footer>", []),
}


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    return train_block_classifier(queries.read_table(spark, data_dir, "pages"))


nodes = st.integers(0, 6)


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(nodes, nodes, st.integers(0, 9)), max_size=14),
)
def test_min_cut_returns_smallest_minimum_cost_source_side(terminals, edges):
    def cut_cost(side):
        unary_cost = sum(
            abs(t) for node, t in enumerate(terminals) if (t > 0) != (node in side)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if (a in side) != (b in side)
        )

    source_sides = (side for size in range(8) for side in combinations(range(7), size))
    assert find_min_cut_source_side(terminals, edges) == set(
        min(source_sides, key=cut_cost)
    )


@pytest.mark.parametrize("page", ARTICLES)
def test_extracts_articles_with_initial_and_trained_weights(page, trained):
    markup, blocks = ARTICLES[page]
    assert trained != list(INITIAL_WEIGHTS.values())
    assert extract_page_text(markup, trained) == "\n\n".join(blocks)
    assert extract_page_text(markup, list(INITIAL_WEIGHTS.values())) == "\n\n".join(
        blocks
    )


def test_adjacent_blocks_override_low_confidence_prediction(trained):
    link = "<p><a href=x>See the report</a></p>"
    assert "See the report" in extract_page_text(
        f"<p>{ONE}</p>{link}<p>{TWO}</p>", trained
    )
    assert extract_page_text(link, trained) == ""


@given(
    st.lists(
        st.sampled_from("< > </ <! <![ <? p li a td svg script = ' & &# ; x --".split())
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    assert isinstance(
        extract_page_text("".join(fragments), list(INITIAL_WEIGHTS.values())), str
    )


def test_handles_edge_case_pages(build):
    long_page = "<article>" + f"<p>{ONE}</p>" * 20_000
    nested_page = "<div>" * 5000 + f"<p>{ONE}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", long_page),
        (4, "u", nested_page),
        (5, "u", ONE),
    ]
    pages_df = build.frame(PAGES_SCHEMA, [*rows, rows[-1], (None, "u", ONE)])
    texts_df = extract_main_text(with_conflicting_columns(pages_df))
    long_text = "\n\n".join([ONE] * 20_000)
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (3, "u", long_text),
        (4, "u", ONE),
        *[(5, "u", ONE)] * 2,
    ]
    assert collect_sorted_rows(texts_df) == expected
    assert "Exchange" not in get_physical_plan(texts_df)
    assert extract_main_text(build.frame(PAGES_SCHEMA, [])).count() == 0


def test_query_returns_exact_article_element_text(spark, data_dir):
    expected = []
    for page_id, markup in stored(data_dir, "pages", "page_id", "html").items():
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, text, len(text)))
    assert sorted(
        queries.extract_page_texts(spark, data_dir).drop("url").collect()
    ) == sorted(expected)
