"""Approximate queries over `text_lines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.analysis import estimates
from termtally.analysis.search import extract_term_words
from termtally.functions.dates import utc_date
from termtally.operators.catalog import join_catalog
from termtally.operators.words import explode_words
from termtally.sources.tables import Tables
from termtally.storage import new_work_dir, save_table


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words making up at least 0.1% of the corpus) in bounded memory.

    Only small sketches are shuffled, not word rows. The estimation error is below 0.05% of the
    total word count.

    Returns ``word, est_cnt, total_words``.
    """
    tables = Tables(spark, data_dir)
    return estimates.find_heavy_hitters(
        explode_words(tables.texts(), tables.default_rules)
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per author and in the corpus.

    HyperLogLog sketches avoid shuffling the vocabulary, with an error of about 1%.

    Returns ``scope, grp, n_words, est_distinct``.
    """
    tables = Tables(spark, data_dir)
    lines = join_catalog(tables.texts(), tables.read("file_catalog"), "author")
    words = explode_words(lines, tables.default_rules, "author")
    return estimates.estimate_vocabulary_sizes(
        estimates.build_vocabulary_sketches(words, "author"), "author"
    )


def approx_rolling_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one sketch per `written_at` UTC date and estimate rolling vocabulary sizes from them.

    Distinct counts are not additive across days, but sketches can be merged.

    Returns ``day_utc, est_day, est_week, est_to_date``.
    """
    tables = Tables(spark, data_dir)
    lines = (
        tables.texts()
        .select(utc_date(F.col("written_at")).alias("day_utc"), "line")
        .dropna()
    )
    words = explode_words(lines, tables.default_rules, "day_utc")
    sketches = estimates.build_vocabulary_sketches(words, "day_utc")
    return estimates.estimate_rolling_vocabulary(
        save_table(sketches, new_work_dir(spark, "sketches"))
    )


def approx_frequency_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fixed-size count-min sketch and estimate the frequency of each word in `watch_terms`.

    The sketch is built independently of the lookup words and never underestimates a count.

    Returns ``word, est_cnt, total_words``.
    """
    tables = Tables(spark, data_dir)
    rules = tables.default_rules
    sketch = estimates.build_count_min_sketch(explode_words(tables.texts(), rules))
    saved_sketch = save_table(sketch, new_work_dir(spark, "sketch"))
    lookup_words = (
        extract_term_words(tables.read("watch_terms"), rules).select("word").distinct()
    )
    return estimates.estimate_frequencies(saved_sketch, lookup_words)


def sampled_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 100 corpus words from a 10% sample of the lines.

    Use this to try out rules at a tenth of the cost. The sample is deterministic.

    Returns ``rnk, word, est_cnt``.
    """
    tables = Tables(spark, data_dir)
    return estimates.preview_top_words(tables.read("text_lines"), tables.default_rules)
