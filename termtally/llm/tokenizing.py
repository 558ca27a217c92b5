"""Encodes blocks of texts as token ids using a pretrained ``tokenizers`` vocabulary file."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from termtally.llm.blocks import (
    compute_block_bounds,
    dictionary_encode,
    release_memory,
    split_words,
)
from termtally.storage import read_small_file

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Use large blocks, because each block requires a scan of the entire word cache.
BLOCK_BYTES = 4 << 20

_MAX_DEFINITION_BYTES = 64 << 20
_MAX_REMEMBERED_BYTES = 32 << 20
_BYTES_PER_CALL = 1 << 17
_PROBE = " Two  Words,\tit's 42\r\nmore-words\x0b\x0cΣΑΣ ́e 日本 語\n\n."


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer for use on executors. Its definition file is read once and broadcast."""

    definition: Broadcast
    special_as_text: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, special_as_text: bool = False
    ) -> "TextEncoder":
        """Load a tokenizer file of at most 64 MiB.

        Args:
            path: Tokenizer file. Defaults to `DEFAULT_TOKENIZER` in the local ``$TOKENIZER_DIR``.
            special_as_text: Whether to encode special token strings as ordinary text.
        """
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
        definition = read_small_file(spark, path, _MAX_DEFINITION_BYTES).decode()
        return cls(spark.sparkContext.broadcast(definition), special_as_text)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text counts, including an `end_id` after each text."""
        ids, counts = _get_worker_encoder(
            self.definition.value, self.special_as_text
        ).encode(texts)
        release_memory()
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1


class _CachingEncoder:
    """Caches token ids per distinct word, if the tokenizer encodes words independently.

    This holds for tokenizers that drop whitespace, and is checked with a probe string. Other
    tokenizers fall back to encoding full texts. The cache is in insertion order. When it exceeds
    its size limit the newer half is evicted, since frequent words tend to be seen early.
    """

    def __init__(self, definition: str, special_as_text: bool) -> None:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        probe = pa.array([_PROBE])
        self._words = pc.unique(split_words(probe)[0])
        self._word_ids = self._tokenize(self._words)
        self._by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.string())
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._tokenize(texts)
        return ids.values.to_numpy(), np.diff(ids.offsets.to_numpy())

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_indices = split_words(texts)
        word_indices, unique_words = dictionary_encode(words)
        ids = self._look_up(unique_words).take(word_indices)
        word_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return ids.values.to_numpy(), np.diff(ids.offsets.to_numpy()[word_offsets])

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, tokenizing and storing any cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > _MAX_REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        word_ids = pa.concat_arrays([self._word_ids, self._tokenize(new_words)])
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, new_words]),
            word_ids,
        )
        return word_ids.take(cache_indices)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        ids, counts = [np.empty(0, np.uint32)], [0]
        for start, end in compute_block_bounds(texts, _BYTES_PER_CALL):
            raw = (
                texts[start:end].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            )
            decoded = [text.decode(errors="replace") for text in raw]
            encoded = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encoded]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts.extend(map(len, batch_ids))
        return pa.ListArray.from_arrays(
            np.cumsum(counts, dtype=np.int32), np.concatenate(ids)
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, special_as_text: bool) -> _CachingEncoder:
    """Return an encoder that is reused, with its word cache, across a Python worker's tasks."""
    return _CachingEncoder(definition, special_as_text)
