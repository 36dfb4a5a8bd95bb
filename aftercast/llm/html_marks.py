"""Markup heuristics for locating a page's main content.

The labels are weak signals rather than final decisions: they provide the classifier's training
labels and adjust the capacities of the graph cut.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from aftercast.llm.html_blocks import HEADINGS, Block, Element, Page

# Ordered labels: boilerplate, no hint, content area (may still contain menus), main article.
BOILERPLATE = -1
UNMARKED = 0
CONTENT = 1
ARTICLE = 2

# Tags, and keywords in class, id and role attributes, that indicate content or boilerplate.
_CONTENT_TAGS = frozenset(("article", "main"))
_CONTENT_WORDS = frozenset(
    "article articlebody content entry main maincontent post story".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "alert complementary consent contentinfo copyright dialog disclaimer gdpr login masthead modal "
    "nav notice pager pagination popup promo recommended related replies reply respond search "
    "share sharing signup social subscribe toolbar topbar topnav widget".split()
)
# These indicate boilerplate even as substrings, as in "commentlist".
_BOILERPLATE_STEM = re.compile(
    "banner|breadcrumb|comment(?!ary)|cookie|disqus|footer|menu|navbar|navigation|newsletter|"
    "sidebar"
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*(?:(?:reader'?s?'? |user )?comments|\d+ (?:comment|responses?|repl(?:y|ies))"
    r"|leave a (?:comment|reply)|(?:leser)?kommentare|commentaires|comentarios)[\d\W]*",
    re.IGNORECASE,
)
# Maximum length of a block that may be a byline, a button or a comment section heading.
_LABEL_CHARS = 40


def label_blocks(page: Page) -> list[int]:
    """Return the heuristic label of each block.

    Descendants of boilerplate inherit that label, such as an ``article`` used for a user comment.
    If a main ``article`` is found, nothing outside it is labelled as content. A header inside an
    article belongs to that article; elsewhere it is treated as the site header.
    """
    boilerplate = _find_boilerplate(page)
    main_article = _find_main_article(page, boilerplate)
    labels = {page.elements[0]: UNMARKED}
    for element in page.elements[1:]:
        parent_label = labels[element.parent]
        if element in boilerplate or parent_label == BOILERPLATE:
            labels[element] = BOILERPLATE
        elif element is main_article:
            labels[element] = ARTICLE
        elif parent_label == ARTICLE and element.tag == "article":
            labels[element] = BOILERPLATE
        elif parent_label == UNMARKED and _is_site_header(element, page):
            labels[element] = BOILERPLATE
        elif parent_label == UNMARKED and _has_content_hint(element):
            labels[element] = CONTENT
        else:
            labels[element] = parent_label
    block_labels = (labels[block.element] for block in page.blocks)
    return [
        UNMARKED if main_article and label == CONTENT else label
        for label in block_labels
    ]


def _has_content_hint(element: Element) -> bool:
    return element.tag in _CONTENT_TAGS or not _CONTENT_WORDS.isdisjoint(element.words)


def _has_boilerplate_hint(element: Element) -> bool:
    hits = (
        word in _BOILERPLATE_WORDS or _BOILERPLATE_STEM.search(word)
        for word in element.words
    )
    return element.tag in _BOILERPLATE_TAGS or element.is_advert or any(hits)


def _is_page_wrapper(element: Element, page: Page) -> bool:
    return (
        element.holds_title and 2 * element.plain_chars > page.elements[0].plain_chars
    )


def _is_site_header(element: Element, page: Page) -> bool:
    is_header = (
        "header" in (element.tag, *element.words) and element.tag not in HEADINGS
    )
    return (
        is_header
        and not _has_content_hint(element)
        and not _is_page_wrapper(element, page)
    )


def _find_boilerplate(page: Page) -> set[Element]:
    """Return all boilerplate elements and their descendants.

    Two kinds of false positive are exempt: an element containing an article's own title, and a
    wrapper containing both the title and most of the page's text.
    """
    boilerplate = {
        *_find_menus(page),
        *_find_comment_sections(page),
        *_find_comment_records(page.blocks),
    }
    in_content = set()
    for element in page.elements:
        if element.parent in in_content or _has_content_hint(element):
            in_content.add(element)
        exempt = (element.holds_title and element in in_content) or _is_page_wrapper(
            element, page
        )
        if element.parent in boilerplate or (
            not exempt and _has_boilerplate_hint(element)
        ):
            boilerplate.add(element)
    return boilerplate


def _find_menus(page: Page) -> Iterator[Element]:
    """Yield lists that contain only internal links, and their captions.

    Lists with external links are skipped because they may cite sources.
    """
    lists = (element for element in page.elements if element.tag in ("ol", "ul"))
    menus = [elem for elem in lists if not elem.plain_chars and not elem.links_out]
    parents = {menu.parent for menu in menus}
    headings = (
        elem
        for elem in page.elements
        if elem.tag in HEADINGS and elem.parent in parents
    )
    yield from menus
    yield from filter(_is_caption, headings)


def _is_caption(heading: Element) -> bool:
    """Return whether ``heading`` is the only non-link text next to a menu.

    A title only qualifies if it is a link outside an article.
    """
    parent = heading.parent
    if heading.tag == "h1" or "header" in (parent.tag, *parent.words):
        return not parent.plain_chars and "article" not in (
            parent.tag,
            (parent.parent or parent).tag,
        )
    return heading.plain_chars == parent.plain_chars


def _find_comment_sections(page: Page) -> Iterator[Element]:
    """Yield comment headings and their following siblings, up to a heading of at least equal rank."""
    headings = {
        element
        for text, _, element in page.blocks
        if element.tag in HEADINGS[1:]
        and len(text) <= _LABEL_CHARS
        and _COMMENTS_HEADING.fullmatch(text)
    }
    open_section_tags: dict[Element, str] = {}
    for element in page.elements if headings else ():
        if element in headings:
            open_section_tags[element.parent] = element.tag
        elif element.tag in HEADINGS and element.tag <= open_section_tags.get(
            element.parent, ""
        ):
            del open_section_tags[element.parent]
        if element.parent in open_section_tags:
            yield element


def _find_comment_records(blocks: list[Block]) -> Iterator[Element]:
    """Yield user comments detected by structure, independent of language.

    Comments are sibling elements without headings that each have a byline and the same button.
    """
    with_heading = set()
    label_counts = Counter()
    records_by_button = defaultdict(set)
    for text, link_share, element in blocks:
        record = element if element.holds_blocks else element.parent
        if element.tag in HEADINGS:
            with_heading.add(record)
        elif (
            len(text) <= _LABEL_CHARS
            and record
            and record.tag in ("article", "div", "li")
        ):
            label_counts[record] += 1
            if link_share == 1 and not record.holds_title:
                records_by_button[record.parent, text].add(record)
    for siblings in records_by_button.values():
        records = [
            elem
            for elem in siblings
            if label_counts[elem] > 1 and elem not in with_heading
        ]
        if len(records) > 1:
            yield from records


def _find_main_article(page: Page, boilerplate: set[Element]) -> Element | None:
    """Return the ``article`` with the title, falling back to the one with most of the text.

    Nested articles are counted separately. An article with little text beyond its title does not
    qualify.
    """
    nearest_article: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    char_counts: Counter = Counter()
    with_title = set()
    for text, link_share, element in page.blocks:
        if element in boilerplate:
            continue
        if element.tag == "h1":
            with_title.add(nearest_article[element])
        else:
            char_counts[nearest_article[element]] += len(text) * (1 - link_share)
    total_chars = char_counts.total()
    candidates = (
        article
        for article, chars in char_counts.items()
        if article and chars * (5 if article in with_title else 2) > total_chars
    )
    return max(
        candidates,
        key=lambda article: (article in with_title, char_counts[article]),
        default=None,
    )
