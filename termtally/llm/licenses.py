"""License notice detection with an exact set-similarity join, using only Spark built-in functions.

Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lowercased, so line
breaks and comment markers inside a notice are ignored. The set tokens are word bigrams, because
unigrams would not distinguish "under the MIT License" from other license notices.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm.documents import (
    ALPHANUMERIC_WORD,
    DOC_KEY,
    lower_words,
    text_or_empty,
)
from termtally.llm.license_notices import NOTICES, PHRASES
from termtally.llm.set_index import BROADCAST_BYTES, SetIndex, build_index
from termtally.operators.joins import join_lookup
from termtally.storage import pin_result
from termtally.validation import require_positive

_TOKEN_WORDS = 2


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in phrases and notices as ``label, text`` rows."""
    pairs = F.array(
        *(F.struct(F.lit(label), F.lit(text)) for label, text in PHRASES + NOTICES)
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(pairs).alias("label", "text")
    )


@pin_result
def find_notices(
    docs: DataFrame,
    templates: DataFrame,
    threshold: float = 0.8,
    step_words: int = 32,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find all text blocks that contain at least a `threshold` fraction of a template's tokens.

    Templates are ``label, text`` rows. Blocks are sliding windows of ``2 * step_words`` words with
    a stride of `step_words`, so every template-length span fits entirely in some block. Templates
    longer than `step_words` words are rejected. Texts and templates without words never match,
    and duplicate rows in either input count once.

    Returns:
        ``doc_id, text_hash, label``, the normalized template as `pattern`, `block_start`,
        `containment`, the `first` and `last` matched word positions, and `verbatim_starts`, the
        start positions of exact matches in the block. Positions are zero-based word offsets in
        the document. Because blocks overlap, a notice is usually reported in two of them.
    """
    require_positive("step_words", step_words)
    words = lower_words(text_or_empty(), ALPHANUMERIC_WORD)
    if not templates.filter(F.size(words) > step_words).isEmpty():
        raise ValueError(f"A template has more than step_words = {step_words} words")
    patterns = templates.select("label", F.array_join(words, " ").alias("pattern"))
    patterns = patterns.filter(F.col("pattern") != "").distinct()
    index = build_index(docs, patterns, _TOKEN_WORDS, threshold, broadcast_bytes)
    probes = _explode_block_prefixes(index, step_words, broadcast_bytes)
    matches = _verify_candidates(
        join_lookup(probes, index.prefixes, ["token"], broadcast_bytes=broadcast_bytes)
    )
    return join_lookup(matches, patterns, ["pattern"], broadcast_bytes=broadcast_bytes)


def _explode_block_prefixes(
    index: SetIndex, step_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return one row per prefix token of each block, with the block's `hits` and `tokens`.

    Tokens that appear in no template are excluded because they cannot contribute to an overlap.
    """
    position = F.col("at")
    block_start = F.col("block_start")
    aligned_start = position - position % step_words
    blocks = (
        join_lookup(
            index.hits, index.frequencies, ["token"], broadcast_bytes=broadcast_bytes
        )
        .withColumn(
            "block_start", F.explode(F.array(aligned_start - step_words, aligned_start))
        )
        .filter(
            (block_start >= 0)
            & (position + F.col("width") <= block_start + 2 * step_words)
        )
        .groupBy(*DOC_KEY, "width", block_start)
        .agg(
            F.sort_array(F.collect_set(F.struct("at", "token"))).alias("hits"),
            F.sort_array(F.collect_set(F.struct("frequency", "token")))["token"].alias(
                "tokens"
            ),
        )
    )
    min_overlap = index.prefixes.agg(F.min("needed")).first()[0] or 1
    prefix = F.slice(
        "tokens", 1, F.greatest(F.size("tokens") - min_overlap + 1, F.lit(0))
    )
    return blocks.select("*", F.posexplode(prefix).alias("block_rank", "token"))


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Apply the length and positional filters, then verify candidates by set intersection."""
    required_overlap = F.col("needed")
    hits = F.col("hits")
    sequence = F.col("sequence")
    has_enough_tokens = F.size("tokens") >= required_overlap
    # If the join token is the rarest shared token, any further overlap must come after it.
    max_overlap = F.least(
        F.size("tokens") - F.col("block_rank"), F.size("members") - F.col("rank")
    )
    shared_tokens = F.array_intersect("members", "tokens")
    # The join emits a pair once per shared prefix token; deduplicate by keeping only the rarest.
    is_match = (F.size(shared_tokens) >= required_overlap) & (
        F.get(shared_tokens, 0) == F.col("token")
    )
    matched_positions = F.filter(
        hits, lambda hit: F.array_contains("members", hit["token"])
    )["at"]

    def is_verbatim_start(hit: Column, i: Column) -> Column:
        last_offset = F.size(sequence) - 1
        is_contiguous = F.get(hits, i + last_offset)["at"] == hit["at"] + last_offset
        return is_contiguous & (
            F.slice(hits, i + 1, last_offset + 1)["token"] == sequence
        )

    return candidates.filter(
        has_enough_tokens & (max_overlap >= required_overlap) & is_match
    ).select(
        *DOC_KEY,
        "pattern",
        "block_start",
        (F.size(shared_tokens) / F.size("members")).alias("containment"),
        F.array_min(matched_positions).alias("first"),
        (F.array_max(matched_positions) + F.col("width") - 1).alias("last"),
        F.filter(hits, is_verbatim_start)["at"].alias("verbatim_starts"),
    )
