"""Numeric features of writing style, independent of a text's language or topic."""

from __future__ import annotations

import string
from collections import Counter
from operator import eq

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.llm.frames import Rows, map_rows, select_texts

# Byte classes whose relative frequencies are features: broad classes, then each punctuation mark.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    bytes(range(128, 256)),
    b"!#$%&*+<=>@^_`|~",
    *(mark.encode() for mark in string.punctuation),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in group for byte in range(256)] for group in _BYTE_CLASSES], float
)
# Smoothing terms added to the denominators, so very short texts do not produce extreme ratios.
_EXTRA_WORDS, _EXTRA_BYTES = 10, 50

FEATURE_COUNT = 8 + len(_BYTE_CLASSES)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for each full text. Values are finite even if it is empty."""

    def featurize(rows: Rows) -> Rows:
        compressor = zstandard.ZstdCompressor(level=1)
        return ((doc_id, _compute_features(text, compressor)) for doc_id, text in rows)

    texts = select_texts(docs).select("doc_id", F.col("text").cast("binary"))
    return map_rows(texts, featurize, "doc_id long, features array<float>")


def _compute_features(text: bytes, compressor: zstandard.ZstdCompressor) -> np.ndarray:
    words, lines = text.split(), text.splitlines()
    word_counts = Counter(words)
    n_words = len(words) + _EXTRA_WORDS
    n_bytes = len(text) + _EXTRA_BYTES
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    text_stats = [
        np.log(n_words),
        np.count_nonzero(word_lengths <= 3) / n_words,
        np.count_nonzero(word_lengths >= 15) / n_words,
        (len(words) - len(word_counts)) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        max(len(text) - len(compressor.compress(text)), 0) / n_bytes,
    ]
    byte_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes
    )
    return np.concatenate([text_stats, np.sqrt(byte_ratios)], dtype=np.float32)
