import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aftercast.llm import queries, tokens
from aftercast.llm.differencing import partition_balanced, pack_windows
from aftercast.llm.packing import pack_documents
from tests.llm.support import documents, prose, stored, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark, vocabulary):
    return tokens.TextEncoder(spark, vocabulary, word_by_word=True)


edge_case_fragments = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\0'sSe\u0301ΣİÉ1.!^😀",
    "'ll",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(edge_case_fragments)).map("".join),
        max_size=5,
    )
)
def test_word_by_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert [token_ids.tolist() for token_ids in encoder.encode(texts)] == list(
        map(plain_ids, texts)
    )


def test_word_cache_eviction_preserves_token_ids(
    spark, vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    small_cache_encoder = tokens.TextEncoder(spark, vocabulary, word_by_word=True)
    for text in map(prose, (1, 2, 1, 3)):
        assert small_cache_encoder.encode([text])[0].tolist() == plain_ids(text)


def test_differencing_returns_expected_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert [load for load, _ in partition_balanced(sizes, 2)] == [14, 16]
    assert [load for load, _ in partition_balanced(sizes, 3)] == [8, 11, 11]
    assert [len(pack_windows(sizes, capacity)) for capacity in (30, 16, 15, 10)] == [
        1,
        2,
        3,
        4,
    ]


@given(st.lists(st.integers(1, 50)), st.integers(1, 9))
def test_partitions_are_balanced_and_each_item_is_packed_once(sizes, n_partitions):
    loads = [load for load, _ in partition_balanced(sizes, n_partitions)] or [0]
    assert sum(loads) == sum(sizes) and max(loads) - min(loads) <= max(sizes, default=0)
    windows = pack_windows(sizes, 50)
    assert sorted(i for window in windows for i in window) == list(range(len(sizes)))
    assert all(0 < sum(sizes[i] for i in window) <= 50 for window in windows)


def test_edge_case_documents_round_trip_through_packing(build, encoder, plain_ids):
    rng = random.Random(1)
    rows = [(i, prose(i % 50, rng.randint(1, 30))) for i in range(200)]
    rows += [
        (-1, None),
        (-2, " "),
        (-3, "a " * 63),
        (-4, prose(4, 20_000)),
        rows[0],
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(documents(build, rows))
    options = {
        "end_id": 1,
        "pad_id": 7,
        "capacity": 64,
        "filler_tokens": 4,
        "group_docs": 50,
    }
    sequences = sorted(pack_documents(docs_df, encoder, **options).collect())

    unpacked = []
    for _, n_tokens, data, pieces in sequences:
        token_ids = np.frombuffer(data, "<u4").tolist()
        assert token_ids[n_tokens:] == (
            [] if n_tokens in (1, 2, 4, 8, 16, 32) else [7] * (64 - n_tokens)
        )
        for doc_id, start, length, _, offset in pieces:
            unpacked += [
                (doc_id, start + i, token_ids[offset + i]) for i in range(length)
            ]
    tokenized = ((key, [*plain_ids(text), 1]) for key, text in rows[:-1])
    assert sorted(unpacked) == sorted(
        (key, *entry) for key, token_ids in tokenized for entry in enumerate(token_ids)
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert (
        sorted(pack_documents(docs_df.repartition(5), encoder, **options).collect())
        == sequences
    )


def test_splits_short_documents_only_to_limit_padding(build, encoder):
    over_half_capacity_df = documents(build, ["a " * 1099] * 200)
    assert pack_documents(over_half_capacity_df, encoder, end_id=1).count() <= 109
    padded_sequences = pack_documents(
        over_half_capacity_df, encoder, end_id=1, max_padding=1.0
    ).collect()
    assert [len(sequence.pieces) for sequence in padded_sequences] == [1] * 200


def test_power_of_two_length_sequence_is_not_padded(build, encoder):
    (sequence,) = pack_documents(
        documents(build, ["a b c"]), encoder, end_id=1
    ).collect()
    assert (sequence.n_tokens, len(sequence.token_ids)) == (4, 16)


def test_query_packs_each_token_once_with_low_padding(spark, data_dir, plain_ids):
    texts = stored(data_dir, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*plain_ids(text), 1], "<u4") for doc_id, text in texts.items()
    }
    pieces_by_doc = defaultdict(list)
    pieces_by_sequence = defaultdict(list)
    for piece in queries.list_packed_pieces(spark, data_dir).collect():
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids) and (
            piece.length == len(token_ids) or len(token_ids) > 2048
        )
        pieces_by_doc[piece.doc_id].append((piece.start, piece.length))
        pieces_by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def sum_contiguous_lengths(pieces):
        starts, lengths = zip(*sorted(pieces))
        *expected_starts, total = accumulate(lengths, initial=0)
        assert list(starts) == expected_starts
        return total

    assert all(
        sum_contiguous_lengths(pieces_by_doc[doc_id]) == len(token_ids)
        for doc_id, token_ids in tokens_by_doc.items()
    )
    sequence_lengths = list(map(sum_contiguous_lengths, pieces_by_sequence.values()))
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )
