import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aftercast.llm import golay, queries, simhash
from tests.llm.support import (
    documents,
    reference_connected_components,
    reference_simhash,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@given(st.text("aAbÉé \t\n\x0b\x1c\N{NO-BREAK SPACE}"))
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_long_text_is_hashed_without_truncation():
    text = prose(1, 40_000)
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@given(st.integers(0, 2**23 - 1))
def test_words_within_hamming_distance_two_share_a_codeword(word):
    positions, codewords = golay.find_nearby_codewords(word ^ golay.flip_masks(23, 2))
    assert set(np.bincount(positions)) <= {1, 6} and codewords.max() < 4096
    matching_positions = positions[np.isin(codewords, codewords[positions == 0])]
    assert set(matching_positions) == set(positions)


@pytest.mark.parametrize(
    "max_distance, crowd", [(1, 1), (2, 64), (2, 3), (3, 4), (4, 1000)]
)
def test_connected_components_match_all_pairs_comparison(build, max_distance, crowd):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted(
        set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    )

    fingerprints_df = build.frame("fingerprint long", zip(fingerprints))
    edges = simhash.link_fingerprints(fingerprints_df, max_distance, crowd).collect()
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert all(0 < distance(*edge) <= max_distance for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)


def test_group_near_duplicates_handles_edge_case_documents(build):
    text = prose(1, 5000)
    rows = [
        (9, text),
        (5, f"{text} more"),
        (7, text.replace("b", "B")),
        (7, text),
        (3, prose(2)),
    ]
    rows += [(8, None), (6, ""), (4, " \n"), (None, text)]
    groups_df = simhash.group_near_duplicates(
        with_conflicting_columns(documents(build, rows))
    )
    expected = [(3, 3), (4, 4), (5, 5), (6, 4), (7, 5), (7, 5), (8, 4), (9, 5)]
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == expected


def reference_duplicate_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )


def test_near_duplicates_are_grouped_transitively_beyond_max_distance(
    spark, build, tmp_path
):
    words = prose(1, 1200).split()
    texts = {
        start * 37 % 101: " ".join(words[start : start + 1000]) for start in range(101)
    }
    documents(build, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    expected = reference_duplicate_groups(texts)
    fingerprints = {doc_id: int(hex_digits, 16) for doc_id, hex_digits, _ in expected}
    assert any(
        distance(fingerprints[doc_id], fingerprints[component_id]) > 2
        for doc_id, _, component_id in expected
    )
    assert (
        sorted(queries.find_near_duplicates(spark, str(tmp_path)).collect()) == expected
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = reference_duplicate_groups(
        stored(data_dir, "documents", "doc_id", "text")
    )
    assert sorted(queries.find_near_duplicates(spark, data_dir).collect()) == expected
