"""Document scoring with a recurrent language model trained on the corpus.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token added per document.
The vocabulary is unbounded: the most frequent words get dedicated network symbols, and all other
words are hashed to a suffix symbol by their last two bytes:

    P(word | history) = P(class | history) P(symbol | class, history) P(word | symbol)

The network predicts the first two factors. The third is the word's relative frequency within its
symbol, computed from exact training counts with add-0.5 smoothing. Unseen words have a count of 0.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm.blocks import (
    Batches,
    average_partition_weights,
    map_batches,
    iter_text_blocks,
    utf8_bytes,
)
from termtally.llm.documents import text_or_empty
from termtally.llm.gru import END_SYMBOL, Gru, GruSettings, Trainer
from termtally.llm.model_files import read_model, write_model
from termtally.operators.joins import join_lookup
from termtally.storage import pin, read_table, require_new_paths
from termtally.validation import require_positive

_MODEL_KIND = "a recurrent language model"
_RARE_TABLE = "rare_counts"
_SMOOTHING = 0.5
_BLOCK_BYTES = 6 << 20
_COUNTING_BLOCK_BYTES = 24 << 20
_MAX_COMMON_WORD_BYTES = 64
_LEVELS_PER_DOUBLING = 4
_SYMBOLS_PER_ENDING = 2
_STAGE_GROWTH = 4
# Words are never empty, so the empty string is a safe end-of-document token.
_END_TOKEN = ""


@dataclass(frozen=True)
class _Lexicon:
    """The bounded subset of the vocabulary that is broadcast to every task.

    Symbol 0 is the end token, the next `n_endings` symbols are suffix buckets, and the remaining
    symbols map to the first entries of `words`.
    """

    words: pa.Array
    counts: np.ndarray
    n_endings: int
    n_symbols: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and its index in `words` (-1 if not found)."""
        word_indices = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        word_symbols = word_indices + 1 + self.n_endings
        suffix_symbols = _hash_endings(tokens, self.n_endings)
        has_word_symbol = (
            (word_indices >= 0)
            & (word_symbols < self.n_symbols)
            & (suffix_symbols != END_SYMBOL)
        )
        return np.where(has_word_symbol, word_symbols, suffix_symbols), word_indices


@dataclass(frozen=True)
class RecurrentLanguageModel:
    """A trained network and the token counts of its training corpus."""

    network: Gru
    lexicon: Broadcast
    rare_counts: DataFrame
    symbol_masses: np.ndarray
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: GruSettings = GruSettings(),
        stages: int = 3,
        common_words: int = 200_000,
    ) -> "RecurrentLanguageModel":
        """Count all tokens in the corpus and train the network for one epoch.

        If `docs` is empty, every token is unseen and the network keeps its initial weights.

        Args:
            stages: Number of training stages, each with four times as many documents as the last.
                In each stage, tasks train on their own partitions and the weights are averaged.
            common_words: Maximum number of frequent words to broadcast; the rest are joined.
                At or above the network's symbol count, this affects only performance.
        """
        require_positive("stages", stages)
        texts = docs.select(text_or_empty().alias("text"))
        n_endings = settings.symbols // _SYMBOLS_PER_ENDING
        counts = pin(_count_token_frequencies(texts, n_endings))
        level_counts = counts.groupBy("ending", _frequency_level().alias("level")).agg(
            F.count("*").alias("distinct"), F.sum("count").alias("tokens")
        )
        # Safe to collect: one row per suffix and frequency level, regardless of vocabulary size.
        histogram = level_counts.toArrow()
        is_common = _frequency_level() >= _find_cutoff_level(histogram, common_words)
        common_counts = counts.filter(is_common).toArrow()
        common_counts = common_counts.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        words = common_counts["token"].combine_chunks()
        lexicon = _Lexicon(
            words, common_counts["count"].to_numpy(), n_endings, settings.symbols
        )
        masses = _compute_symbol_masses(histogram, lexicon)
        broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
        network = Gru.initial(settings, masses / masses.sum())
        for stage_texts in _split_into_stages(docs, stages):
            network = _train(stage_texts, network, broadcast_lexicon)
        n_tokens, n_distinct = (
            sum(histogram[name].to_pylist()) for name in ("tokens", "distinct")
        )
        rare_counts = counts.filter(~is_common).select("token", "count")
        return cls(
            network, broadcast_lexicon, rare_counts, masses, n_tokens, n_distinct
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RecurrentLanguageModel":
        """Load a model written by `save`.

        Rare word counts are read lazily, so `folder` must remain available.
        """
        metadata, arrays = read_model(spark, folder, _MODEL_KIND)
        network = Gru(GruSettings(**metadata["settings"]), arrays["weights"])
        buffers = [
            None,
            pa.py_buffer(arrays["word_bounds"]),
            pa.py_buffer(arrays["word_bytes"]),
        ]
        words = pa.Array.from_buffers(
            pa.large_string(), len(arrays["word_counts"]), buffers
        )
        sizes = metadata["n_endings"], network.settings.symbols
        lexicon = _Lexicon(words.cast(pa.string()), arrays["word_counts"], *sizes)
        return cls(
            network,
            spark.sparkContext.broadcast(lexicon),
            read_table(spark, f"{folder}/{_RARE_TABLE}", "token string, count long"),
            arrays["symbol_masses"],
            metadata["train_tokens"],
            metadata["distinct_tokens"],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new directory. Rare word counts are written by the executors."""
        require_new_paths(spark, folder)
        # Write the table before the model file so that a partial save cannot be loaded.
        self.rare_counts.write.parquet(f"{folder}/{_RARE_TABLE}")
        lexicon = self.lexicon.value
        word_bytes, word_offsets = utf8_bytes(lexicon.words)
        metadata = {
            "settings": asdict(self.network.settings),
            "n_endings": lexicon.n_endings,
            "train_tokens": self.train_tokens,
            "distinct_tokens": self.distinct_tokens,
        }
        arrays = {
            "weights": self.network.weights,
            "symbol_masses": self.symbol_masses,
            "word_bytes": word_bytes,
            "word_bounds": word_offsets,
            "word_counts": lexicon.counts,
        }
        write_model(spark, folder, _MODEL_KIND, metadata, **arrays)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, unigram_score, score`` for every row.

        `score` is the log10 probability of the full text including its end token, so a null or
        empty text has one token. `unigram_score` is the equivalent under a smoothed unigram model,
        and `n_known` counts the tokens seen in training. Duplicate rows are scored independently.
        Texts are not shuffled; only words outside the broadcast lexicon are joined to their counts.
        """
        weights = self.network.weights
        settings = self.network.settings
        lexicon = self.lexicon
        log_masses = np.log10(np.maximum(self.symbol_masses, _SMOOTHING))

        def score_blocks(batches: Batches) -> Batches:
            network = Gru(settings, weights)
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                yield _score_block(block, network, lexicon.value, log_masses)

        scored = map_batches(
            docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")),
            score_blocks,
            "doc_id long, n_tokens long, symbol_logs double, common_logs double,"
            " rare array<string>",
        )
        scored = pin(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_tokens = scored.select("row", F.explode("rare").alias("token"))
        seen_rare_stats = (
            join_lookup(rare_tokens, self.rare_counts, ["token"])
            .groupBy("row")
            .agg(
                F.count("*").alias("n_seen"),
                F.sum(F.log10(F.col("count") + _SMOOTHING)).alias("seen_logs"),
            )
        )
        doc_stats = scored.withColumn("n_rare", F.size("rare")).drop("rare")
        n_unseen = F.col("n_rare") - F.col("n_seen")
        log_count_sum = (
            F.col("common_logs")
            + F.col("seen_logs")
            + n_unseen * math.log10(_SMOOTHING)
        )
        smoothed_total = self.train_tokens + _SMOOTHING * (self.distinct_tokens + 1)
        return (
            doc_stats.join(seen_rare_stats, "row", "left")
            .fillna(0, ["n_seen", "seen_logs"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - n_unseen).alias("n_known"),
                (log_count_sum - F.col("n_tokens") * math.log10(smoothed_total)).alias(
                    "unigram_score"
                ),
                (log_count_sum + F.col("symbol_logs")).alias("score"),
            )
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count per text, including each end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # A trailing space makes the split emit the empty end token; an empty text already yields one.
    separators = pc.if_else(pc.equal(trimmed, ""), "", " ")
    tokens = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, _END_TOKEN, separators)
    )
    return tokens.flatten(), tokens.value_lengths().to_numpy().astype(np.int64)


def _hash_endings(tokens: pa.Array, n_endings: int) -> np.ndarray:
    """Hash each word's last two bytes to a symbol >= 1. The end token maps to `END_SYMBOL`."""
    data, offsets = utf8_bytes(tokens)
    padded = np.append(np.zeros(2, np.uint8), data)
    lengths = np.diff(offsets)
    last_byte = padded.take(offsets[1:] + 1)
    prev_byte = padded.take(offsets[1:]) * (lengths > 1)
    hashes = (prev_byte.astype(np.uint32) << 8 | last_byte) * np.uint32(
        0x9E3779B1
    ) >> 16
    return np.where(lengths > 0, 1 + (hashes * n_endings >> 16), END_SYMBOL).astype(
        np.int32
    )


def _count_token_frequencies(texts: DataFrame, n_endings: int) -> DataFrame:
    """Return ``token, ending, count``, pre-aggregating each block before the shuffle."""

    def count_block_tokens(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, _COUNTING_BLOCK_BYTES):
            tokens, counts = pc.value_counts(_tokenize(block["text"])[0]).flatten()
            suffix_symbols = _hash_endings(tokens, n_endings)
            yield pa.record_batch(
                {"token": tokens, "ending": suffix_symbols, "count": counts}
            )

    partial_counts = map_batches(
        texts, count_block_tokens, "token string, ending int, count long"
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


def _frequency_level() -> Column:
    """Return a token's log-scale frequency level, or -1 if the token is too long to broadcast."""
    level = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    return F.when(F.octet_length("token") <= _MAX_COMMON_WORD_BYTES, level).otherwise(
        -1
    )


def _find_cutoff_level(histogram: pa.Table, max_words: int) -> int:
    """Return the lowest frequency level with at most `max_words` distinct tokens at or above it."""
    levels = histogram["level"].to_numpy()
    distinct_counts = histogram["distinct"].to_numpy()
    words_per_level = np.bincount(levels[levels >= 0], distinct_counts[levels >= 0])
    return int((np.cumsum(words_per_level[::-1]) > max_words).sum())


def _compute_symbol_masses(histogram: pa.Table, lexicon: _Lexicon) -> np.ndarray:
    """Sum smoothed token counts per symbol, reserving mass for one unseen word per suffix."""

    def sum_by_symbol(symbols: np.ndarray, masses: np.ndarray) -> np.ndarray:
        return np.bincount(symbols, masses, lexicon.n_symbols).astype(np.float64)

    smoothed_counts = (
        histogram["tokens"].to_numpy() + _SMOOTHING * histogram["distinct"].to_numpy()
    )
    masses = sum_by_symbol(histogram["ending"].to_numpy(), smoothed_counts)
    # For words with a dedicated symbol, move their mass from the suffix bucket to that symbol.
    masses -= sum_by_symbol(
        _hash_endings(lexicon.words, lexicon.n_endings), lexicon.counts + _SMOOTHING
    )
    masses += sum_by_symbol(
        lexicon.look_up(lexicon.words)[0], lexicon.counts + _SMOOTHING
    )
    masses[1 : 1 + lexicon.n_endings] += _SMOOTHING
    masses[END_SYMBOL] = max(masses[END_SYMBOL], _SMOOTHING)
    return masses


def _split_into_stages(docs: DataFrame, stages: int) -> Iterator[DataFrame]:
    """Split the texts by `doc_id` hash into training stages of increasing size.

    Early stages are small because averaging works well only once the tasks' weights are similar.
    """
    bounds = np.cumsum([0, *(_STAGE_GROWTH**stage for stage in range(stages))]).tolist()
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(bounds[-1]))
    for low, high in pairwise(bounds):
        yield docs.filter(bucket.between(low, high - 1)).select(
            text_or_empty().alias("text")
        )


def _train(texts: DataFrame, initial_network: Gru, lexicon: Broadcast) -> Gru:
    settings = initial_network.settings
    weights = initial_network.weights

    def train_partition(batches: Batches) -> tuple[np.ndarray, int]:
        trainer = Trainer(Gru(settings, weights.copy()))
        n_tokens = 0
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            symbols, _ = lexicon.value.look_up(_tokenize(block["text"])[0])
            trainer.learn(symbols)
            n_tokens += len(symbols)
        return trainer.network.weights, n_tokens

    averaged_weights = average_partition_weights(texts, train_partition)
    return (
        initial_network if averaged_weights is None else Gru(settings, averaged_weights)
    )


def _score_block(
    block: pa.RecordBatch, network: Gru, lexicon: _Lexicon, log_masses: np.ndarray
) -> pa.RecordBatch:
    """Return each text's partial scores and the `rare` words that still need a count lookup."""
    tokens, lengths = _tokenize(block["text"])
    symbols, word_indices = lexicon.look_up(tokens)
    offsets = np.append(0, np.cumsum(lengths))
    symbol_logs = network.log_likelihoods(symbols, lengths) / math.log(10)
    symbol_logs -= np.add.reduceat(log_masses.take(symbols), offsets[:-1])
    # Rare words have index -1, which selects the appended 0.
    log_counts = np.append(np.log10(lexicon.counts + _SMOOTHING), 0.0).take(
        word_indices
    )
    rare_positions = np.flatnonzero(word_indices < 0)
    rare_offsets = np.searchsorted(rare_positions, offsets).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": lengths,
            "symbol_logs": symbol_logs,
            "common_logs": np.add.reduceat(log_counts, offsets[:-1]),
            "rare": pa.ListArray.from_arrays(rare_offsets, tokens.take(rare_positions)),
        }
    )
