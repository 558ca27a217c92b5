"""Term search, BM25 file ranking and TF-IDF keyword extraction.

A *term* has the columns ``term_id, term``, and is tokenized like a line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.numbers import desc_rounded_score
from termtally.operators.counting import global_aggregate
from termtally.operators.joins import join_lookup
from termtally.operators.ranking import top_k
from termtally.operators.words import explode_words
from termtally.rules import Rules
from termtally.storage import pin

# The usual Okapi BM25 constants: term-frequency saturation and length normalisation.
_K1 = 1.2
_B = 0.75


def count_terms(lines: DataFrame, terms: DataFrame, rules: Rules) -> DataFrame:
    """Return ``term_id, cnt, n_lines, n_files`` for every term, counting duplicate rows."""
    phrases = _tokenize_terms(terms, rules)
    # Duplicate lines match at the same positions, so matches / positions is the number of copies.
    totals = (
        _find_phrase_matches(
            lines.select("line_id", "file_name", "line"), phrases, rules, context=0
        )
        .groupBy("phrase", "file_name", "line_id")
        .agg(F.count("*").alias("cnt"), F.count_distinct("pos").alias("places"))
        .groupBy("phrase")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.sum(F.expr("cnt div places")).alias("n_lines"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )
    term_counts = phrases.join(totals, "phrase", "left").select(
        "term_id", "cnt", "n_lines", "n_files"
    )
    return term_counts.fillna(0)


def find_terms_in_context(
    lines: DataFrame, terms: DataFrame, rules: Rules, context: int = 5
) -> DataFrame:
    """Return every term match with its position and the tokens on either side of it.

    Duplicate lines count once. The matches are deduplicated rather than the much larger input.
    """
    phrases = _tokenize_terms(terms, rules)
    source_lines = lines.select("line_id", "file_name", "line_no", "line")
    matches = _find_phrase_matches(source_lines, phrases, rules, context).distinct()
    return join_lookup(matches, phrases.select("phrase", "term_id"), ["phrase"]).select(
        "term_id",
        "line_id",
        "pos",
        "file_name",
        "line_no",
        "left_context",
        "right_context",
    )


def _tokenize_terms(terms: DataFrame, rules: Rules) -> DataFrame:
    tokens = rules.tokens("term")
    return terms.select(
        "term_id",
        F.array_join(tokens, " ").alias("phrase"),
        F.get(tokens, 0).alias("first_token"),
        F.array_size(tokens).alias("n_tokens"),
    )


def _find_phrase_matches(
    lines: DataFrame, phrases: DataFrame, rules: Rules, context: int
) -> DataFrame:
    """Replace `line` with ``phrase, pos, left_context, right_context``, one row per match.

    Candidate phrases are built only from tokens that start a term, once per distinct length of
    those terms. Each token row carries only its context window, not the whole line.
    """
    passthrough_cols = lines.drop("line").columns
    max_phrase_length = phrases.agg(F.max("n_tokens")).first()[0] or 0
    offset = F.col("offset")
    length = F.col("n_tokens")
    n_before = F.least(offset, F.lit(context))
    tokens = (
        lines.select(*passthrough_cols, rules.tokens().alias("tokens"))
        .select("*", F.posexplode_outer("tokens").alias("offset", "first_token"))
        .withColumn(
            "tokens",
            F.slice(
                "tokens", offset - n_before + 1, n_before + max_phrase_length + context
            ),
        )
    )

    def join_tokens(start: Column, size: Column | int) -> Column:
        return F.array_join(F.slice("tokens", start + 1, size), " ")

    phrase_starts = phrases.select("first_token", "n_tokens").distinct()
    valid_starts = join_lookup(tokens, phrase_starts, ["first_token"]).filter(
        F.size("tokens") >= n_before + length
    )
    candidates = valid_starts.select(
        *passthrough_cols,
        join_tokens(n_before, length).alias("phrase"),
        (offset + 1).cast("long").alias("pos"),
        join_tokens(F.lit(0), n_before).alias("left_context"),
        join_tokens(n_before + length, context).alias("right_context"),
    )
    return join_lookup(
        candidates, phrases.select("phrase").distinct(), ["phrase"], "left_semi"
    )


def extract_term_words(terms: DataFrame, rules: Rules) -> DataFrame:
    """Return the distinct ``term_id, word`` pairs of the terms."""
    return explode_words(
        terms.withColumnRenamed("term", "line"), rules, "term_id"
    ).distinct()


def rank_files(
    file_counts: DataFrame, terms: DataFrame, rules: Rules, k: int = 10
) -> DataFrame:
    """For each term, rank the files containing any of its words by BM25 `score`."""
    term_words = extract_term_words(terms, rules)
    file_lengths = pin(
        file_counts.groupBy("file_name").agg(F.sum("cnt").alias("length"))
    )
    postings = pin(
        join_lookup(
            file_counts, term_words.select("word").distinct(), ["word"], "left_semi"
        )
    )
    doc_freq = F.col("n_files")
    idf = F.log1p(
        (global_aggregate(file_lengths, F.count("*")) - doc_freq + 0.5)
        / (doc_freq + 0.5)
    )
    relative_length = F.col("length") / global_aggregate(file_lengths, F.avg("length"))
    cnt = F.col("cnt")
    weight = idf * (_K1 + 1) * cnt / (cnt + _K1 * (1 - _B + _B * relative_length))
    posting_stats = join_lookup(
        _with_file_frequency(postings), file_lengths, ["file_name"]
    )
    scores = (
        join_lookup(
            posting_stats.select("file_name", "word", weight.alias("weight")),
            term_words,
            ["word"],
        )
        .groupBy("term_id", "file_name")
        .agg(F.sum("weight").alias("score"))
    )
    return top_k(scores, k, ["term_id"], [desc_rounded_score("score"), "file_name"])


def tf_idf(file_counts: DataFrame, min_files: int = 1) -> DataFrame:
    """Add `n_files` and ``score = cnt * ln(N / n_files)``, dropping words found in all N files."""
    total_files = global_aggregate(file_counts, F.count_distinct("file_name"))
    return (
        _with_file_frequency(file_counts, min_files)
        .filter(F.col("n_files") < total_files)
        .withColumn("score", F.col("cnt") * F.ln(total_files / F.col("n_files")))
    )


def extract_keywords(file_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` words of each file by TF-IDF."""
    return top_k(
        tf_idf(file_counts), k, ["file_name"], [desc_rounded_score("score"), "word"]
    )


def _with_file_frequency(file_counts: DataFrame, min_files: int = 1) -> DataFrame:
    doc_freqs = file_counts.groupBy("word").agg(F.count("*").alias("n_files"))
    frequent_words = doc_freqs.filter(F.col("n_files") >= min_files)
    return join_lookup(file_counts, frequent_words, ["word"], hashed=True)
