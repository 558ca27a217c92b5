"""A text classifier on averaged embeddings of hashed subwords (Joulin et al., 2017).

A document is represented as the mean embedding of its words, word bigrams and character n-grams,
and a softmax layer maps that mean to class probabilities. Case and punctuation are preserved
because they are strong quality signals.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm.blocks import (
    Batches,
    Columns,
    average_partition_weights,
    code_points,
    apply_text_udf,
    iter_text_blocks,
)
from termtally.llm.labelled import sample_labels, join_labels
from termtally.llm.model_files import read_model, write_model
from termtally.storage import require_new_paths, temporary_pins
from termtally.validation import require_positive

_MODEL_KIND = "a subword classifier"
_BLOCK_BYTES = 1 << 17
_EXAMPLES_PER_TASK = 2500
_GRAM_LENGTHS = (3, 4, 5)
_PADDING = " " * (max(_GRAM_LENGTHS) - 1)
_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A document's hash buckets, the fraction of its features in each bucket, and its label.
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class ClassifierSettings:
    """Model size and training hyperparameters.

    Attributes:
        max_examples: Maximum number of labels to train on, sampled by a hash of `doc_id`.
    """

    classes: int = 2
    bucket_bits: int = 17
    dimensions: int = 8
    epochs: int = 8
    learning_rate: float = 1.0
    max_examples: int = 20_000
    seed: int = 0

    def __post_init__(self) -> None:
        for name in ("classes", "bucket_bits", "dimensions", "epochs", "max_examples"):
            require_positive(name, getattr(self, name))


class SubwordClassifier:
    """An embedding table and a softmax layer, stored as views of one flat weight vector."""

    def __init__(
        self, settings: ClassifierSettings, weights: np.ndarray | None = None
    ) -> None:
        n_embedding_weights = settings.dimensions << settings.bucket_bits
        if weights is None:
            # All tasks start from the same output layer, so their embeddings can be averaged.
            rng = np.random.default_rng(settings.seed)
            output = rng.normal(size=(settings.dimensions, settings.classes))
            output /= math.sqrt(settings.dimensions)
            weights = np.append(np.zeros(n_embedding_weights), output).astype(
                np.float32
            )
        self.settings, self.weights = settings, weights
        self.embeddings = weights[:n_embedding_weights].reshape(-1, settings.dimensions)
        self.output = weights[n_embedding_weights:].reshape(settings.dimensions, -1)

    @classmethod
    @temporary_pins()
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ClassifierSettings = ClassifierSettings(),
    ) -> "SubwordClassifier":
        """Train on the full text of the documents referenced by the ``doc_id, label`` rows.

        Each task runs stochastic gradient descent on a few thousand examples, and the resulting
        weights are averaged. Labels that are null, have a null id or fall outside 0 to
        ``classes - 1`` are ignored, and documents that share an id produce one example. With no
        examples, all classes are equally likely.
        """
        sampled_labels = sample_labels(
            labels, settings.classes, settings.max_examples, settings.seed
        )
        labelled_docs = join_labels(docs, sampled_labels)
        examples = labelled_docs.groupBy("doc_id", "label").agg(
            F.min("text").alias("text")
        )
        n_partitions = max(1, math.ceil(sampled_labels.count() / _EXAMPLES_PER_TASK))

        def train_partition(batches: Batches) -> tuple[np.ndarray, int]:
            model = cls(settings)
            local_examples = list(_iter_examples(batches, settings.bucket_bits))
            model.descend(local_examples)
            return model.weights, len(local_examples)

        partitioned = examples.repartition(n_partitions).sortWithinPartitions(
            "doc_id", "label"
        )
        return cls(settings, average_partition_weights(partitioned, train_partition))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SubwordClassifier":
        """Load a classifier written by `save`."""
        settings, arrays = read_model(spark, folder, _MODEL_KIND)
        return cls(ClassifierSettings(**settings), arrays["weights"])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a new folder."""
        require_new_paths(spark, folder)
        write_model(
            spark, folder, _MODEL_KIND, asdict(self.settings), weights=self.weights
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Classify each row's text and return `doc_id` and an array of class `probabilities`.

        Null text is scored as an empty string, which has only whitespace features. Does not
        shuffle.
        """
        # The output layer is linear, so applying it before averaging is equivalent and cheaper.
        logit_table = np.ascontiguousarray((self.embeddings @ self.output).T)
        bucket_bits = self.settings.bucket_bits

        def classify(texts: pa.Array) -> Columns:
            logit_sums, n_features = 0.0, 0
            for buckets, counts in extract_hashed_features(texts, bucket_bits):
                logit_sums += _segment_sum(logit_table.take(buckets, axis=1), counts)
                n_features += counts
            return {"probabilities": _softmax((logit_sums / n_features).T).tolist()}

        prediction = apply_text_udf(
            docs.sparkSession, classify, "probabilities array<double>", _BLOCK_BYTES
        )
        return docs.select("doc_id", prediction["probabilities"].alias("probabilities"))

    def descend(self, examples: list[Example]) -> None:
        """Run one SGD step per example per epoch, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(self.settings.seed)
        epoch_orders = [
            rng.permutation(len(examples)) for _ in range(self.settings.epochs)
        ]
        order = np.concatenate(epoch_orders)
        learning_rates = np.linspace(
            self.settings.learning_rate, 0, len(order), endpoint=False
        )
        for index, lr in zip(order.tolist(), learning_rates.tolist()):
            buckets, freqs, label = examples[index]
            vectors = self.embeddings.take(buckets, axis=0)
            mean = freqs @ vectors
            error = _softmax(mean @ self.output)
            error[label] -= 1
            # Normalize by the squared input norm so long and short texts get the same step size.
            vectors -= np.outer(freqs * (lr / (freqs @ freqs)), self.output @ error)
            self.embeddings[buckets] = vectors
            self.output -= np.outer(mean * (0.01 * lr / (1 + mean @ mean)), error)


def extract_hashed_features(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened bucket indices and per-text feature counts for each feature type."""
    codes, lengths = code_points(texts, _PADDING)
    # Treat control characters as spaces. A text's last n-grams extend into the next text's padding.
    codes = np.append(
        np.maximum(codes, _SPACE_CODE_POINT),
        np.full(len(_PADDING), _SPACE_CODE_POINT, np.uint32),
    )
    n_positions = len(codes) - len(_PADDING)
    shift = np.uint32(32 - bucket_bits)
    ngram_hashes = {0: np.ones(n_positions, np.uint32)}
    for length in range(1, max(_GRAM_LENGTHS) + 1):
        ngram_hashes[length] = _mix_hashes(
            ngram_hashes[length - 1] + codes[length - 1 :][:n_positions]
        )
        if length in _GRAM_LENGTHS:
            yield ngram_hashes[length] >> shift, lengths

    # A word's hash is the sum of the trigram hashes centred on its characters.
    word_bounds = np.flatnonzero(np.diff(codes > _SPACE_CODE_POINT))
    word_hashes = np.add.reduceat(ngram_hashes[3], word_bounds, dtype=np.uint32)[::2]
    text_indices = np.searchsorted(np.cumsum(lengths), word_bounds[::2], "right")
    yield _mix_hashes(word_hashes) >> shift, np.bincount(
        text_indices, minlength=len(texts)
    )
    # Bigrams hash the difference of their word hashes, so all repeated-word bigrams share a feature.
    same_text = text_indices[1:] == text_indices[:-1]
    bigram_hashes = _mix_hashes(np.diff(word_hashes)[same_text] + np.uint32(1))
    yield bigram_hashes >> shift, np.bincount(
        text_indices[1:][same_text], minlength=len(texts)
    )


def _iter_examples(batches: Batches, bucket_bits: int) -> Iterator[Example]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        buckets_by_type = [
            np.split(buckets, np.cumsum(counts)[:-1])
            for buckets, counts in extract_hashed_features(block["text"], bucket_bits)
        ]
        for label, *doc_buckets in zip(block["label"].to_pylist(), *buckets_by_type):
            buckets, counts = np.unique(np.concatenate(doc_buckets), return_counts=True)
            yield buckets, (counts / counts.sum()).astype(np.float32), label


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return (hashes ^ hashes >> np.uint32(15)) * _HASH_MULTIPLIER


def _segment_sum(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive column segments whose lengths are `counts`. Empty segments sum to zero."""
    sums = np.zeros((len(values), len(counts)))
    non_empty = counts > 0
    sums[:, non_empty] = np.add.reduceat(
        values, (np.cumsum(counts) - counts)[non_empty], axis=1
    )
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
