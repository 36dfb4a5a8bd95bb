"""Run publicly available tokenizers inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKEN_ID = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
_SEPARATOR = " ^ "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Wraps a tokenizer from the ``tokenizers`` library, broadcast once to the executors.

    Set ``word_by_word`` only if the tokenizer discards whitespace and encodes words independently.
    Each distinct word is then encoded once and cached, which is several times faster when a call
    processes a few megabytes of text.
    """

    def __init__(
        self, spark: SparkSession, path: str, word_by_word: bool = False
    ) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )
        self._word_by_word = word_by_word

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text, without truncation or added special tokens."""
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder_cls = _CachedWordEncoder if self._word_by_word else _PlainEncoder
            worker_state["encoder"] = encoder_cls(
                Tokenizer.from_str(worker_state["definition"])
            )
        return worker_state["encoder"].encode(texts)


class _PlainEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [np.array(encode([text])[0].ids, TOKEN_ID) for text in texts]


class _CachedWordEncoder:
    """Caches the most frequent words and their token ids in Arrow arrays."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._plain = _PlainEncoder(tokenizer)
        [[self._separator_id]] = self._plain.encode([_SEPARATOR])
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        num_cached = len(self._words)
        # Dictionary indices are assigned in order of appearance, so cached words keep theirs.
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.flatten()]
        ).dictionary_encode()
        self._words, word_indices = (
            dict_encoded.dictionary,
            dict_encoded.indices[num_cached:],
        )
        starts = range(num_cached, len(self._words), _WORDS_PER_CALL)
        new_ids = (
            self._spell(self._words.slice(start, _WORDS_PER_CALL)) for start in starts
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])

        ids_per_word = self._ids.take(word_indices)
        text_ends = ids_per_word.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]]
        self._forget_rare_words(word_indices.to_numpy())
        return np.split(ids_per_word.flatten().to_numpy(), text_ends)[:-1]

    def _spell(self, uncached_words: pa.Array) -> pa.Array:
        """Tokenize words in one call, or individually if any produces the separator token."""
        words = uncached_words.to_numpy(zero_copy_only=False).tolist()
        (ids,) = self._plain.encode([_SEPARATOR.join([*words, ""])])
        word_ends = np.flatnonzero(ids == self._separator_id)
        if len(word_ends) != len(words):
            return pa.array(self._plain.encode(words), self._ids.type)
        offsets = np.concatenate([[0], word_ends - np.arange(len(words))]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))

    def _forget_rare_words(self, word_indices: np.ndarray) -> None:
        counts = np.bincount(word_indices, minlength=len(self._words))
        counts[: len(self._uses)] += self._uses
        if len(counts) > _REMEMBERED_WORDS:
            top_k = np.argsort(-counts)[:_REMEMBERED_WORDS]
            self._words, self._ids, counts = (
                self._words.take(top_k),
                self._ids.take(top_k),
                counts[top_k],
            )
        self._uses = counts
