import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aftercast.llm import decontamination, queries
from aftercast.llm.decontamination import (
    find_contamination,
    flag_contaminated,
    least_edit_distance,
)
from tests.llm.support import documents, prose, stored, with_conflicting_columns
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    prev_row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        row = [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def folded(text):
    return " ".join(text.lower().split())


@given(st.text("abé", min_size=1, max_size=90), st.text("abé"))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert least_edit_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_find_contamination_matches_brute_force(build, block_chars):
    rng = random.Random(4)
    items = [prose(seed, 3 + seed) for seed in range(8)]
    texts = []
    # Embed a synthetic benchmark item with random typos in each document.
    for seed in range(120):
        chars = list(rng.choice(items))
        for _ in range(rng.randint(0, 8)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "y"])
        texts.append(
            prose(seed + 10, seed % 3) + "".join(chars) + prose(seed + 500, seed % 4)
        )

    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, folded(text))) <= len(item) // 10
    ]
    benchmark_df = build.frame(ITEMS_SCHEMA, enumerate(items))
    matches_df = find_contamination(
        documents(build, texts), benchmark_df, 0.1, block_chars
    )
    assert 40 < len(expected) < 110
    assert sorted(matches_df.collect()) == expected


def test_handles_edge_case_documents_and_items(build):
    item = prose(1, 20)
    items_df = build.frame(
        ITEMS_SCHEMA,
        [(5, item), (5, item), (3, item), (6, None), (7, " "), (None, "a")],
    )
    rows = [
        (1, item.upper().replace(" ", "\n ")),
        (2, None),
        (3, ""),
        (4, item[:60]),
        (None, item),
    ]
    rows += [(5, f"{prose(2, 200_000)} {item[1:]}")] * 2
    docs_df = documents(build, rows)
    flagged_df = flag_contaminated(
        with_conflicting_columns(docs_df), with_conflicting_columns(items_df)
    )
    clean_rows = [(doc_id, False, 0, None, None) for doc_id in (2, 3, 4)]
    assert collect_sorted_rows(flagged_df) == [
        (1, True, 2, 3, 0),
        *clean_rows,
        *[(5, True, 2, 3, 1)] * 2,
    ]
    assert find_contamination(docs_df, build.frame(ITEMS_SCHEMA, [])).count() == 0
    assert flag_contaminated(documents(build, []), items_df).count() == 0


def test_skips_edit_distance_when_only_shared_prompt_matches(monkeypatch):
    # A synthetic benchmark whose items all share a prefix.
    items = [
        f"which of the following is true of {prose(seed, 40)}" for seed in range(500)
    ]
    checked_patterns = []

    def spy_edit_distance(pattern, text):
        checked_patterns.append(pattern)
        return least_edit_distance(pattern, text)

    monkeypatch.setattr(decontamination, "least_edit_distance", spy_edit_distance)
    matcher = decontamination._BenchmarkMatcher(list(enumerate(items)), 0.05)
    text = items[7][:-2]
    assert list(matcher.search(text)) == [
        (7, reference_edit_distance(items[7], folded(text)))
    ]
    assert checked_patterns == [items[7]]


def test_passage_matching_detects_partial_items(build):
    item, short_item = prose(1, 80), prose(2, 8)
    items_df = build.frame(
        ITEMS_SCHEMA, [(1, item), (2, short_item), (3, None), (4, ""), (None, item)]
    )
    passages_df = decontamination.with_passages(with_conflicting_columns(items_df))
    excerpts = [
        item[:100],
        item[-100:],
        *(item[start:][:150] for start in range(1, 300, 7)),
    ]
    docs_df = documents(build, [*excerpts, short_item, item[120:200], prose(3), None])
    matches = collect_sorted_rows(
        find_contamination(docs_df, passages_df), "doc_id", "item_id"
    )
    assert sorted(matches) == [
        *((i, 1) for i in range(len(excerpts))),
        (len(excerpts), 2),
    ]
    assert collect_sorted_rows(
        find_contamination(docs_df, items_df), "doc_id", "item_id"
    ) == [(len(excerpts), 2)]


def test_passage_shared_by_many_items_matches_once(build):
    prompt = prose(1, 60)
    items_df = build.frame(
        ITEMS_SCHEMA, [(i, f"{prompt} {prose(i + 10, 40)}") for i in range(300)]
    )
    docs_df = documents(build, [prompt[:150], prose(17, 40)])
    matches_df = find_contamination(docs_df, decontamination.with_passages(items_df))
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [(0, 0), (1, 7)]


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    items = list(map(folded, stored(data_dir, "benchmark", "item_id", "text").values()))
    texts = stored(data_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: any(map(folded(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    flagged_df = queries.flag_contaminated_documents(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(flagged_df.collect()) == expected
