"""Language identification using hyperdimensional character n-gram profiles (Joshi et al., 2016).

Each letter is assigned a random bipolar (+1/-1) vector. An n-gram vector is the element-wise
product of its letter vectors, each rotated by its position. N-gram vectors are summed into a text
profile, and text profiles are summed into a language prototype. Each text is assigned the language
with the highest cosine similarity.
"""

import sys
import unicodedata
from dataclasses import asdict, dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm.blocks import (
    Batches,
    Columns,
    code_points,
    dictionary_encode,
    apply_text_udf,
    sum_over_partitions,
    iter_text_blocks,
)
from termtally.llm.documents import text_or_empty
from termtally.llm.model_files import read_model, write_model
from termtally.storage import require_new_paths
from termtally.validation import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_KIND = "language profiles"
_BLOCK_BYTES = 1 << 19
_GRAMS_PER_STEP = 512
_GRAM_LETTERS = 3
_CODE_BITS = 21
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class HypervectorEncoder:
    """Encodes texts as unit vectors, deriving letter vectors from `seed` and the code point."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 64 or self.dimensions < 64 * _GRAM_LETTERS:
            raise ValueError(
                f"dimensions must be a multiple of 64 from {64 * _GRAM_LETTERS} on"
            )

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return each text's normalized trigram profile, or a zero vector if it has no letters.

        Trigrams are weighted by the square root of their count so that repeated words do not
        dominate. Each distinct trigram is bound once per block, and the vectors are bundled
        (summed) by matrix multiplication.
        """
        trigrams, text_indices = _extract_trigrams(texts)
        trigram_ids, vocab = dictionary_encode(trigrams)
        flat_indices, counts = np.unique(
            trigram_ids * len(texts) + text_indices, return_counts=True
        )
        bundles = np.zeros((len(texts), self.dimensions), np.float32)
        for start in range(0, len(vocab), _GRAMS_PER_STEP):
            vectors = self.bind(vocab[start : start + _GRAMS_PER_STEP].to_numpy())
            offset = start * len(texts)
            weights = np.zeros(len(vectors) * len(texts), np.float32)
            chunk = slice(
                *np.searchsorted(flat_indices, [offset, offset + len(weights)])
            )
            weights[flat_indices[chunk] - offset] = np.sqrt(counts[chunk])
            bundles += weights.reshape(len(vectors), -1).T @ vectors
        return _normalize_rows(bundles)

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return hypervectors for trigrams that are each packed as three 21-bit code points."""
        bits = np.zeros((len(trigrams), self.dimensions // 64), np.uint64)
        for position in range(_GRAM_LETTERS):
            codes = trigrams >> (_CODE_BITS * position) & ((1 << _CODE_BITS) - 1)
            letters, letter_indices = np.unique(codes, return_inverse=True)
            # Signs are stored as bits, so element-wise multiplication is an XOR.
            bits ^= np.roll(self._letter_bits(letters), position, axis=1)[
                letter_indices
            ]
        return (
            1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)
        ).astype(np.float32)

    def _letter_bits(self, letters: np.ndarray) -> np.ndarray:
        """Generate each letter's sign bits with SplitMix64 to avoid storing a lookup table."""
        n_words = self.dimensions // 64
        counters = (letters[:, None] + (self.seed << _CODE_BITS)) * n_words + np.arange(
            n_words
        )
        bits = counters.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
        return bits ^ bits >> 31


@dataclass(frozen=True)
class LanguageProfiles:
    """A language classifier with one unit prototype vector per language, in alphabetical order."""

    encoder: HypervectorEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, encoder: HypervectorEncoder = HypervectorEncoder()
    ) -> "LanguageProfiles":
        """Fit prototypes on all rows with a non-null `lang` and at least one letter in `text`.

        Each task returns one partial sum per language, so language skew does not affect task size.
        Inputs with more than `MAX_LANGUAGES` languages are rejected.
        """
        labeled_docs = docs.select(
            F.col("lang").cast("string"), text_or_empty().alias("text")
        ).dropna()
        lang_rows = collect_bounded(
            labeled_docs.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
        languages = sorted(row.lang for row in lang_rows)

        def sum_profiles_by_language(batches: Batches) -> np.ndarray:
            sums = np.zeros((len(languages), encoder.dimensions))
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                lang_ids = pc.index_in(block["lang"], pa.array(languages)).to_numpy()
                profiles = encoder.profiles(block["text"])
                for lang_id in np.unique(lang_ids):
                    sums[lang_id] += profiles[lang_ids == lang_id].sum(axis=0)
            return sums

        total = (
            sum_over_partitions(labeled_docs, sum_profiles_by_language)
            if languages
            else np.empty(0)
        )
        sums = total.reshape(len(languages), encoder.dimensions)
        fitted_ids = np.flatnonzero(sums.any(axis=1))
        return cls(
            encoder,
            tuple(languages[i] for i in fitted_ids),
            _normalize_rows(sums[fitted_ids]),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageProfiles":
        """Load profiles written by `save`."""
        metadata, arrays = read_model(spark, folder, _KIND)
        encoder = HypervectorEncoder(**metadata["encoder"])
        return cls(encoder, tuple(metadata["languages"]), arrays["prototypes"])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the profiles to a new directory."""
        require_new_paths(spark, folder)
        metadata = {"encoder": asdict(self.encoder), "languages": self.languages}
        write_model(spark, folder, _KIND, metadata, prototypes=self.prototypes)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language from its text alone and return ``doc_id, lang_pred, score``.

        `score` is the cosine similarity to the nearest prototype, with negative values clipped to
        0. Ties are broken alphabetically. Null texts and texts without letters get ``und`` and a
        score of 0, as do all texts if the model has no languages. No shuffle is required.
        """
        schema = "lang_pred string, score double"
        prediction = apply_text_udf(
            docs.sparkSession, self._nearest, schema, _BLOCK_BYTES
        )
        return docs.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )

    def _nearest(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        profiles = self.encoder.profiles(texts)
        similarities = profiles @ self.prototypes.T
        predictions = np.array(self.languages, object)[similarities.argmax(axis=1)]
        predictions[~profiles.any(axis=1)] = UNDETERMINED
        return {"lang_pred": predictions, "score": similarities.max(axis=1).clip(0, 1)}


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram centered on each letter, packed into an integer, and its text index."""
    codes, lengths = code_points(texts, " ")
    lowercase_table, is_letter = _build_alphabet_tables()
    center_mask = is_letter.take(codes[1:-1])
    codes = lowercase_table.take(codes).astype(np.int64)
    trigrams = codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:]
    return (
        trigrams[center_mask],
        np.repeat(np.arange(len(texts)), lengths)[1:-1][center_mask],
    )


@cache
def _build_alphabet_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build a lowercase lookup table and a letter mask, both indexed by code point.

    Characters other than letters and combining marks map to a space.
    """
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    lowercase_table = np.full(len(characters), _SPACE_CODE_POINT, np.int32)
    is_letter = np.zeros(len(characters), bool)
    for character in filter(str.isprintable, characters):
        if (category := unicodedata.category(character)[0]) in "LM":
            lowercase_table[ord(character)] = ord(character.lower()[0])
            is_letter[ord(character)] = category == "L"
    return lowercase_table, is_letter


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
