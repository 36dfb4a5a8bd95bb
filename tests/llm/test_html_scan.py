"""Tests for parsing malformed HTML. All pages are synthetic, and most are deliberately corrupted."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aftercast.llm.html_scan import EndTag, StartTag, scan_page
from aftercast.llm.main_text import INITIAL_WEIGHTS, extract_page_text

WEIGHTS = list(INITIAL_WEIGHTS.values())
HTML_FRAGMENTS = "< > / = ' \" ! - ? & # ; 0 a <p <!-- --> <![ <script </script <li> </div> <br>".split()


def test_parses_tags_attributes_and_text():
    page = "<!DOCTYPE html><A HREF=/x/ title = 'a>b' hidden>1 < 2 &amp; 3</a ><br/><!-- <p> -->z"
    assert list(scan_page(page)) == [
        StartTag("a", {"href": "/x/", "title": "a>b", "hidden": ""}),
        "1 < 2 & 3",
        EndTag("a"),
        StartTag("br", {}),
        EndTag("br"),
        "z",
    ]


def test_skips_script_and_style_content_until_matching_end_tag():
    page = "<script>write('</p></scripted>')</SCRIPT>a<style>p {"
    start_tags = StartTag("script", {}), StartTag("style", {})
    assert list(scan_page(page)) == [
        start_tags[0],
        EndTag("script"),
        "a",
        start_tags[1],
    ]


def test_decodes_very_long_numeric_character_references():
    page = f"&#{'0' * 5000}65; &#{'1' * 5000}; &#x{'f' * 5000};"
    assert list(scan_page(page)) == [
        "A \N{REPLACEMENT CHARACTER} \N{REPLACEMENT CHARACTER}"
    ]


@pytest.mark.parametrize(
    "scrap", ["<a ", "<!--", "<a b='", "</", "<?", "<![", "<script>"]
)
def test_long_unclosed_markup_parses_quickly_without_losing_text(scrap):
    page = f"<article><p>It stays.</p></article>{scrap * 100_000}"
    start_time = time.process_time()
    assert extract_page_text(page, WEIGHTS) == "It stays."
    assert time.process_time() - start_time < 2


def test_long_heading_is_not_truncated():
    heading = "1" * 200_000 + "x"
    assert (
        extract_page_text(f"<article><h2>{heading}</h2></article>", WEIGHTS) == heading
    )


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "])).map("".join))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(page):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text(page, WEIGHTS).split("\n\n")
    )
