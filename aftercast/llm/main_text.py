"""Extract the main text of web pages by classifying their blocks with a minimum cut.

A logistic classifier gives each block the log-odds of being content, which become its capacity
from the source or to the sink. Smoothness edges connect adjacent and sibling blocks, so a short
line within an article is kept and an isolated sentence among menus is dropped.

Training is weakly supervised and needs no manual labels. The classifier learns from pages whose
markup identifies the content, and generalizes to pages and blocks without such markup.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import mul

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.llm.frames import Rows, map_rows, select_pages
from aftercast.llm.html_blocks import HEADINGS, Block, Element, parse_page
from aftercast.llm.html_marks import (
    ARTICLE,
    BOILERPLATE,
    CONTENT,
    UNMARKED,
    label_blocks,
)
from aftercast.llm.logistic import fit_logistic
from aftercast.llm.min_cut import find_min_cut_source_side

# Block features and their initial weights for training.
INITIAL_WEIGHTS = {
    "bias": -2.5,
    "doublings_of_length": 0.5,
    "link_share": -5.0,
    "ends_sentence": 0.5,
    "is_prose_element": 1.0,
    "in_densest_element": 2.0,
    "is_title": 2.0,
}
# L2 regularization towards the initial weights, relative to the mean loss per block.
_RIDGE_PENALTY = 0.05
# Log-odds offset per markup label. Unlabelled blocks are penalized on pages with labelled content.
_LABEL_LOG_ODDS = {ARTICLE: 8.0, CONTENT: 3.5, BOILERPLATE: -16.0}
_OUTSIDE_CONTENT_LOG_ODDS = -5.0
# The cost, in log-odds, of assigning different classes to adjacent blocks, to siblings with the
# same tag, and to a heading and the block that follows it.
_ADJACENT_COST = 2.0
_SIBLING_COST = 1.0
_HEADING_COST = 6.0
_CAPACITY_PER_LOG_ODDS = 100
_DEPTH_DECAY = 0.6

_PROSE_TAGS = frozenset(("p", *HEADINGS, "blockquote", "pre"))
_SENTENCE_ENDS = tuple('.!?…。！？"”»')


def train_block_classifier(pages: DataFrame, sample_pages: int = 5000) -> list[float]:
    """Fit the weights on the labelled blocks of about ``sample_pages`` pages, sampled by hash.

    Features have low cardinality, so blocks are aggregated into a count table of bounded size.
    Returns the initial weights if no block is labelled.
    """

    def count_blocks(rows: Rows) -> Rows:
        block_counts: Counter = Counter()
        for (html,) in rows:
            page = parse_page(html)
            labels = label_blocks(page)
            block_counts.update(
                zip(_extract_block_features(page.blocks, labels), labels)
            )
        return (
            (list(vector), label, count)
            for (vector, label), count in block_counts.items()
            if label
        )

    pages = select_pages(pages)
    sample = pages.filter(
        F.pmod(F.xxhash64("page_id"), F.lit(pages.count() or 1)) < sample_pages
    )
    partial_counts = map_rows(
        sample.select("html"), count_blocks, "cell array<double>, mark int, n long"
    )
    count_table = sorted(
        partial_counts.groupBy("cell", "mark").agg(F.sum("n")).collect()
    )
    weights = np.array(list(INITIAL_WEIGHTS.values()))
    if count_table:
        features, labels, counts = map(np.array, zip(*count_table))
        signed_features = features * np.sign(labels)[:, None]
        weights = fit_logistic(
            signed_features, _RIDGE_PENALTY, weights, counts / counts.sum()
        )
    return weights.tolist()


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``: the content blocks in order, joined by blank lines.

    If ``weights`` is omitted, the classifier is first trained on these pages. Null or empty pages
    and pages without content yield empty text; URLs pass through even if null. Malformed HTML is
    parsed on a best-effort basis, and pages are never truncated. Ties are classified as
    boilerplate. Duplicate rows are preserved, and empty input yields empty output. Pages are not
    shuffled. A list of relative links is always treated as navigation; a list of absolute URLs
    within an article is kept as references.
    """
    weights = train_block_classifier(pages) if weights is None else list(weights)

    def extract_partition(rows: Rows) -> Rows:
        return (
            (page_id, url, extract_page_text(html, weights))
            for page_id, url, html in rows
        )

    return map_rows(
        select_pages(pages), extract_partition, "page_id long, url string, text string"
    )


def extract_page_text(html: str, weights: Sequence[float]) -> str:
    page = parse_page(html)
    blocks, labels = page.blocks, label_blocks(page)
    label_log_odds = _LABEL_LOG_ODDS | {
        UNMARKED: _OUTSIDE_CONTENT_LOG_ODDS * _labelled_content_ratio(blocks, labels)
    }
    terminal_capacities = [
        int(
            _CAPACITY_PER_LOG_ODDS
            * (sum(map(mul, weights, features)) + label_log_odds[label])
        )
        for label, features in zip(labels, _extract_block_features(blocks, labels))
    ]
    content_indices = find_min_cut_source_side(
        terminal_capacities, _build_smoothness_edges(blocks, labels)
    )
    return "\n\n".join(blocks[idx].text for idx in sorted(content_indices))


def _count_plain_chars(block: Block, mark: int) -> float:
    return len(block.text) * (1 - block.link_share) * (mark != BOILERPLATE)


def _labelled_content_ratio(blocks: list[Block], labels: list[int]) -> float:
    """Return the fraction of candidate text labelled as content, or 1 if there is an article."""
    if ARTICLE in labels:
        return 1.0
    content_chars = sum(
        _count_plain_chars(block, label)
        for block, label in zip(blocks, labels)
        if label == CONTENT
    )
    return content_chars and content_chars / sum(
        map(_count_plain_chars, blocks, labels)
    )


def _find_densest_element(blocks: list[Block], labels: list[int]) -> Element | None:
    """Return the element with the most text in its children.

    Text one level deeper, such as within sections, counts at a reduced weight.
    """
    char_counts: Counter = Counter()
    for block, label in zip(blocks, labels):
        parent = block.element.parent
        chars = _count_plain_chars(block, label)
        char_counts[parent] += chars
        if parent:
            char_counts[parent.parent] += _DEPTH_DECAY * chars
    return max(char_counts, key=char_counts.get, default=None)


def _extract_block_features(
    blocks: list[Block], labels: list[int]
) -> Iterator[tuple[float, ...]]:
    """Yield each block's feature vector, in ``INITIAL_WEIGHTS`` order."""
    densest = _find_densest_element(blocks, labels)
    for text, link_share, element in blocks:
        yield (
            1.0,
            float(min(int(math.log2(1 + len(text) / 8)), 6)),
            int(4 * link_share + 0.5) / 4,
            float(text.endswith(_SENTENCE_ENDS)),
            float(element.tag in _PROSE_TAGS),
            float(
                densest is None or _ancestor_at_depth(element, densest.depth) is densest
            ),
            float(element.tag == "h1"),
        )


def _ancestor_at_depth(element: Element, depth: int) -> Element:
    while element.depth > depth:
        element = element.parent
    return element


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _build_smoothness_edges(
    blocks: list[Block], labels: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to the previous block and its previous same-tag sibling.

    Adjacency costs decrease with tree distance. Labelled boilerplate is skipped, so that an advert
    does not cause its neighbours to be dropped.
    """
    candidates = [
        (idx, blocks[idx].element)
        for idx, label in enumerate(labels)
        if label != BOILERPLATE
    ]
    for (prev_idx, prev_element), (idx, element) in pairwise(candidates):
        cost = _ADJACENT_COST / max(_tree_distance(prev_element, element) - 1, 1)
        if (
            idx == prev_idx + 1
            and prev_element.tag in HEADINGS
            and element.tag not in HEADINGS
        ):
            cost = _HEADING_COST
        yield prev_idx, idx, int(_CAPACITY_PER_LOG_ODDS * cost)

    last_sibling: dict[tuple, int] = {}
    for idx, element in candidates:
        sibling_key = element.parent, element.tag
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], idx, int(
                _CAPACITY_PER_LOG_ODDS * _SIBLING_COST
            )
        last_sibling[sibling_key] = idx
