import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aftercast.llm import queries, run_index
from aftercast.llm.repeats import (
    ShardingConfig,
    remove_repeated_bytes,
    deduplicate_substrings,
    find_repeated_spans,
)
from tests.llm.support import (
    documents,
    split_around_spans,
    reference_repeated_spans,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"ab", b"a" * 9, b"abracadabra!"]),
    min_size=1,
).map(b"".join)


def collect_spans(df):
    return {row.doc_id: [tuple(span) for span in row.spans] for row in df.collect()}


@given(repetitive_bytes)
def test_index_stores_bwt_runs_and_boundary_suffixes(text):
    suffix_array = sorted(range(len(text) + 1), key=lambda pos: text[pos:])
    bwt = [text[pos - 1] if pos else run_index.END_OF_TEXT for pos in suffix_array]
    index = run_index.build_index(text)
    run_ends = np.cumsum(index.lengths)
    assert np.repeat(index.symbols, index.lengths).tolist() == bwt
    assert np.diff(index.symbols).all()
    assert index.first_suffixes.tolist() == [
        suffix_array[row] for row in run_ends - index.lengths
    ]
    assert index.last_suffixes.tolist() == [suffix_array[row] for row in run_ends - 1]


@given(repetitive_bytes, st.integers(1, 30))
def test_matching_statistics_agree_with_suffix_array(text, limit):
    pointers, lengths = run_index.compute_matching_statistics(
        run_index.build_index(text), text, limit
    )
    suffix_array = sorted(range(len(text) + 1), key=lambda pos: text[pos:])
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        lcp_length = len(commonprefix([text[prev_pos:], text[pos:]]))
        assert (pointers[pos], lengths[pos]) == (prev_pos, min(lcp_length, limit))


def test_repeated_text_adds_few_bwt_runs():
    single_index, repeated_index = (
        run_index.build_index(prose(1, 300).encode() * copies) for copies in (1, 50)
    )
    assert len(repeated_index.symbols) <= len(single_index.symbols) + 10


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(),
        ShardingConfig(
            anchor_bytes=8,
            piece_bytes=50,
            common_hits=6,
            route_bytes=300,
            shard_bytes=200,
        ),
        ShardingConfig(
            anchor_bytes=11, piece_bytes=7, common_hits=1, route_bytes=1, shard_bytes=1
        ),
    ],
    ids=["default", "mixed", "all crowded"],
)
def test_spans_match_brute_force_regardless_of_sharding(build, sharding):
    rng = random.Random(3)
    passages = [prose(seed, rng.randint(1, 12)) for seed in range(25)] + [
        "ab" * 30,
        "\0" * 45,
    ]
    texts = {
        doc_id: "".join(
            rng.choice(passages)[rng.randint(0, 9) :] for _ in range(doc_id % 9)
        )
        for doc_id in rng.sample(range(-(2**62), 2**62, 2**40 + 1), 150)
    }
    actual = collect_spans(
        find_repeated_spans(documents(build, texts.items()), 40, sharding)
    )
    assert actual == {
        doc_id: spans
        for doc_id, spans in reference_repeated_spans(texts, 40).items()
        if spans
    }


def test_remove_repeated_bytes_handles_edge_case_documents(build):
    text = prose(1).encode()[:100].decode()
    short_text = "z" * 60
    long_text = prose(2, 100_000)
    rows = [
        (1, text),
        (1, text),
        (2, text[:-1] + "?"),
        (3, f"<{text}>"),
        (4, None),
        (5, ""),
    ]
    rows += [
        (6, short_text),
        (7, short_text),
        (8, "y" * 101),
        (9, f"{long_text}|{long_text}"),
        (None, text),
    ]
    deduped_df = remove_repeated_bytes(with_conflicting_columns(documents(build, rows)))
    expected_texts = [
        text,
        text,
        text[:-1] + "?",
        "<>",
        "",
        "",
        short_text,
        short_text,
        "y",
        f"{long_text}|",
    ]
    expected = [
        (doc_id, expected_text.encode())
        for (doc_id, _), expected_text in zip(rows, expected_texts)
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == expected
    assert remove_repeated_bytes(documents(build, [])).count() == 0


def test_partial_utf8_characters_are_kept_in_bytes_but_dropped_from_text(build):
    shared = "".join(f"{number:03d}" for number in range(40))
    # The characters before the shared substring have the same last UTF-8 byte, and those after it
    # have the same first byte.
    docs_df = documents(build, [f"aé{shared}éb", f"cũ{shared}èd", shared, None])
    assert collect_sorted_rows(remove_repeated_bytes(docs_df), "doc_id", "kept")[1] == (
        1,
        b"c\xc5\xa8d",
    )
    expected = [(0, f"aé{shared}éb"), (1, "cd"), (3, None)]
    assert (
        collect_sorted_rows(deduplicate_substrings(docs_df), "doc_id", "text")
        == expected
    )


def test_deduplication_preserves_complete_characters_outside_span(build):
    shared = "".join(f"{number:03d}" for number in range(40))
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    # The two emoji differ only in the last of their four UTF-8 bytes.
    texts = [
        f"aé{shared}\U0001f600b",
        f"c{replacement_char}ũ{shared}\U0001f601{replacement_char}d",
    ]
    actual = collect_sorted_rows(
        deduplicate_substrings(documents(build, texts)), "doc_id", "text"
    )
    assert actual == [(0, texts[0]), (1, f"c{replacement_char}{replacement_char}d")]


def test_query_matches_brute_force(spark, data_dir):
    texts = stored(data_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans in reference_repeated_spans(texts).items():
        size = len(texts[doc_id].encode())
        kept_bytes = b"".join(split_around_spans(texts[doc_id], spans))
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert (
        sorted(queries.summarize_repeated_substrings(spark, data_dir).collect())
        == expected
    )
