"""Samples a bounded training set of labelled documents for the supervised operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.documents import text_or_empty
from termtally.operators.joins import join_lookup
from termtally.storage import pin

_SAMPLE_BROADCAST_BYTES = 32 << 20


def sample_labels(
    labels: DataFrame, n_classes: int, max_examples: int, seed: int = 0
) -> DataFrame:
    """Sample and pin up to `max_examples` valid ``doc_id, label`` rows, lowest id hash first.

    A row is valid if neither column is null and the label is between 0 and ``n_classes - 1``.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    valid_labels = valid_labels.filter(F.col("label").between(0, n_classes - 1))
    # Downsample first to keep the final sort small regardless of the number of labels.
    fraction = min(1.0, (2 * max_examples + 100) / max(valid_labels.count(), 1))
    sample_key = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / (1 << 53)
    return pin(
        valid_labels.filter(sample_key < fraction)
        .orderBy(sample_key, "label")
        .limit(max_examples)
    )


def join_labels(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Join the documents to the output of `sample_labels`, returning ``doc_id, text, label``."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return join_lookup(
        texts, sampled_labels, ["doc_id"], broadcast_bytes=_SAMPLE_BROADCAST_BYTES
    )
