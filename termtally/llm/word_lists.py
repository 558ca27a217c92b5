"""Learns a blocklist for `make_blocklist_rule` from labelled documents, in any language."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.blocks import (
    Batches,
    dictionary_encode,
    map_batches,
    iter_text_blocks,
)
from termtally.llm.labelled import sample_labels, join_labels
from termtally.llm.text_measures import extract_normalized_words
from termtally.storage import pin, temporary_pins
from termtally.validation import require_positive

_BLOCK_BYTES = 1 << 18


@temporary_pins()
def learn_blocked_words(
    docs: DataFrame,
    labels: DataFrame,
    *,
    odds: int = 4,
    clean_one_in: int = 1000,
    max_examples: int = 20_000,
    max_words: int = 10_000,
) -> list[str]:
    """Return words predictive of flagged texts, by descending flagged count and then by word.

    `labels` has ``doc_id, label``, with 1 for flagged and 0 for clean; other rows are ignored.
    Texts are deduplicated and a word counts once per text, so repeated phrases and duplicate
    documents cannot inflate its count. The result is empty unless both classes are present.

    Args:
        odds: Minimum ratio of flagged to clean texts containing a word, with add-one smoothing
            of the clean count.
        clean_one_in: A blocked word may appear in at most ``1 / clean_one_in`` of the clean texts.
        max_examples: Maximum number of labels to learn from, sampled by a hash of `doc_id`.
        max_words: Maximum number of words to return.
    """
    require_positive("odds", odds)
    require_positive("clean_one_in", clean_one_in)
    require_positive("max_examples", max_examples)
    require_positive("max_words", max_words)
    examples = join_labels(docs, sample_labels(labels, 2, max_examples))
    examples = pin(examples.select("label", "text").distinct())
    n_clean = examples.filter("label = 0").count()
    if not n_clean:
        return []
    flagged, clean = F.col("flagged"), F.col("clean")
    blocked_words = (
        map_batches(
            examples,
            _count_document_frequencies,
            "word string, flagged long, clean long",
        )
        .groupBy("word")
        .agg(F.sum(flagged).alias("flagged"), F.sum(clean).alias("clean"))
        .filter((flagged >= odds * (clean + 1)) & (clean * clean_one_in <= n_clean))
    )
    return [
        row.word
        for row in blocked_words.orderBy(flagged.desc(), "word").take(max_words)
    ]


def _count_document_frequencies(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words, text_indices = extract_normalized_words(block["text"])
        ids, unique_words = dictionary_encode(words)
        ids, text_indices = np.divmod(
            np.unique(ids * len(block) + text_indices), len(block)
        )
        bin_indices = 2 * ids + block["label"].to_numpy()[text_indices]
        clean, flagged = (
            np.bincount(bin_indices, minlength=2 * len(unique_words)).reshape(-1, 2).T
        )
        yield pa.record_batch(
            {"word": unique_words, "flagged": flagged, "clean": clean}
        )
