"""The indexing stage of a prefix-filtered set similarity join between short patterns and a corpus.

A pattern is represented as its set of word shingles. Under a global shingle order, a text span
that contains `needed` of a pattern's n shingles must contain one from its prefix, the first
n - `needed` + 1 (Chaudhuri et al., 2006; Xiao et al., 2008). Ordering by ascending corpus
frequency puts the shingles that generate the fewest candidates in the prefix.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.documents import (
    ALPHANUMERIC_WORD,
    DOC_KEY,
    select_keyed_texts,
    lower_words,
    shingles,
)
from termtally.operators.joins import join_lookup
from termtally.storage import pin
from termtally.validation import require_positive

# Patterns up to this on-disk size are broadcast. Above it, both sides are shuffled and hot
# shingles are salted.
BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class SetIndex:
    """An index of pattern shingle occurrences in a corpus, with the prefix tokens to join on.

    A `token` is the id of a distinct shingle. Shingles are matched by text, not by hash.

    Attributes:
        hits: ``doc_id, text_hash, n_words, width, at, token``; `at` is a zero-based word offset.
        frequencies: ``token, frequency`` over the whole corpus, for tokens that occur.
        prefixes: One row per prefix `token` of each `pattern`, with its zero-based `rank` in
            `members`, the pattern's distinct tokens by ascending frequency. `sequence` lists the
            tokens in text order, and `needed` is the number of members required for a match.
    """

    hits: DataFrame
    frequencies: DataFrame
    prefixes: DataFrame


def build_index(
    docs: DataFrame,
    patterns: DataFrame,
    shingle_words: int,
    threshold: float,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> SetIndex:
    """Index a corpus in a single pass against a `pattern` column of space-separated words.

    A pattern with fewer than `shingle_words` words is treated as a single shingle.
    """
    require_positive("shingle_words", shingle_words)
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    words, width = F.col("words"), F.col("width")
    pattern_shingles = pin(
        patterns.select("pattern")
        .distinct()
        .withColumn("words", F.split("pattern", " "))
        .withColumn("width", F.least(F.size(words), F.lit(shingle_words)))
        .select(
            "pattern",
            "width",
            F.posexplode(shingles(words, width)).alias("at", "shingle"),
        )
    )
    distinct_shingles = pattern_shingles.select("shingle").distinct()
    tokens = pin(distinct_shingles.withColumn("token", F.monotonically_increasing_id()))
    widths = pattern_shingles.agg(F.collect_set("width")).first()[0]
    corpus_shingles = _explode_shingles(docs, widths)
    matches = join_lookup(
        corpus_shingles, tokens, ["shingle"], broadcast_bytes=broadcast_bytes
    )
    hits = pin(matches.drop("shingle"))
    frequencies = pin(hits.groupBy("token").agg(F.count("*").alias("frequency")))
    token_counts = tokens.join(frequencies, "token", "left").fillna({"frequency": 0})
    pattern_tokens = join_lookup(
        pattern_shingles, token_counts, ["shingle"], broadcast_bytes=broadcast_bytes
    )
    return SetIndex(
        hits, frequencies, pin(_explode_prefix_tokens(pattern_tokens, threshold))
    )


def _explode_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return every shingle of the given widths in the corpus, with its word offset."""
    words, width = F.col("words"), F.col("width")
    offsets = range(max(widths, default=1))
    # Zipping shifted word arrays uses codegen, whereas a per-word lambda would be interpreted.
    windows = F.arrays_zip(
        *(F.slice(words, offset + 1, F.size(words)) for offset in offsets)
    )
    shingle = F.concat_ws(
        " ", *(F.when(width > n, F.col("run")[str(n)]) for n in offsets)
    )
    return (
        select_keyed_texts(docs)
        .select(*DOC_KEY, lower_words(F.col("text"), ALPHANUMERIC_WORD).alias("words"))
        .select(
            *DOC_KEY,
            F.size(words).alias("n_words"),
            F.posexplode(windows).alias("at", "run"),
        )
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .filter(F.col("at") + width <= F.col("n_words"))
        .select(*DOC_KEY, "n_words", width, "at", shingle.alias("shingle"))
    )


def _explode_prefix_tokens(pattern_tokens: DataFrame, threshold: float) -> DataFrame:
    token_sets = pattern_tokens.groupBy("pattern").agg(
        F.sort_array(F.collect_list(F.struct("at", "token")))["token"].alias(
            "sequence"
        ),
        F.sort_array(F.collect_set(F.struct("frequency", "token")))["token"].alias(
            "members"
        ),
    )
    size = F.size("members")
    # Use decimals so floating-point error cannot raise the ceiling: 0.8 * 15 must be exactly 12.
    min_overlap = F.ceil(size * F.lit(threshold).cast("decimal(10, 9)")).cast("int")
    prefix = F.slice("members", 1, size - F.col("needed") + 1)
    with_min_overlap = token_sets.withColumn("needed", min_overlap)
    return with_min_overlap.select("*", F.posexplode(prefix).alias("rank", "token"))
