"""Vocabulary size, frequency distribution and growth metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.numbers import most_frequent
from termtally.operators.counting import LIST_KEY, count_words, global_aggregate
from termtally.operators.joins import join_lookup
from termtally.operators.ordering import add_row_numbers, add_running_sums
from termtally.operators.ranking import frequency_levels
from termtally.rules import Rules
from termtally.session import task_count
from termtally.storage import pin

_RANKS_PER_ROW = 10_000


def compute_lexical_richness(count_table: DataFrame) -> DataFrame:
    """Return ``n_words, n_distinct, n_once, entropy_bits, zipf_slope`` for each list.

    The metrics depend only on counts, so ranks are generated from the frequency levels in
    chunks distributed across the cluster. This avoids sorting the vocabulary.
    """
    last_rank = F.col("words_through")
    chunk_starts = F.sequence(
        last_rank - F.col("n_tied") + 1, last_rank, F.lit(_RANKS_PER_ROW)
    )
    chunk_ranks = F.sequence(
        "start", F.least(F.col("start") + _RANKS_PER_ROW - 1, last_rank)
    )
    ranks = (
        frequency_levels(count_table)
        .withColumn("start", F.explode(chunk_starts))
        .repartition(task_count(count_table.sparkSession), *LIST_KEY, "start")
        .select(*LIST_KEY, "cnt", F.explode(chunk_ranks).alias("rnk"))
    )
    cnt = F.col("cnt")
    entropy = F.log2(F.sum(cnt)) - F.sum(cnt * F.log2(cnt)) / F.sum(cnt)
    return ranks.groupBy(*LIST_KEY).agg(
        F.sum(cnt).alias("n_words"),
        F.count("*").alias("n_distinct"),
        F.count_if(cnt == 1).alias("n_once"),
        F.when(F.count("*") > 1, entropy).otherwise(0.0).alias("entropy_bits"),
        F.when(F.min(cnt) < F.max(cnt), F.regr_slope(F.ln(cnt), F.ln("rnk"))).alias(
            "zipf_slope"
        ),
    )


def compute_frequency_spectrum(word_counts: DataFrame) -> DataFrame:
    """Return the number of words per `cnt`, and what is retained with that minimum count."""
    total_cnt = F.max("cnt_through").over(Window.partitionBy())
    return frequency_levels(word_counts, by=()).select(
        "cnt",
        F.col("n_tied").alias("n_words"),
        F.col("words_through").alias("n_words_at_least"),
        (F.col("cnt_through") / total_cnt).alias("share_at_least"),
    )


def compute_vocabulary_growth(
    lines: DataFrame, catalog: DataFrame, rules: Rules
) -> DataFrame:
    """Count the new words in each dated work, with running totals in publication order."""
    dated_works = catalog.select("file_id", "file_name", "pub_year").dropna()
    works = pin(
        add_row_numbers(dated_works, [], ["pub_year", "file_name", "file_id"], "pos")
    )
    lines_with_pos = join_lookup(lines, works.select("file_name", "pos"), ["file_name"])
    counts = pin(count_words(lines_with_pos, rules, "pos"))
    work_sizes = counts.groupBy("pos").agg(F.sum("cnt").alias("n_words"))
    first_seen = counts.groupBy("word").agg(F.min("pos").alias("pos"))
    work_stats = (
        works.select("pos", "file_name", "pub_year")
        .join(work_sizes, "pos", "left")
        .join(first_seen.groupBy("pos").agg(F.count("*").alias("n_new")), "pos", "left")
        .fillna(0, ["n_words", "n_new"])
    )
    return add_running_sums(
        work_stats, [], ["pos"], {"total_words": "n_words", "total_distinct": "n_new"}
    )


def compute_dispersion(file_counts: DataFrame, min_count: int = 5) -> DataFrame:
    """Score how unevenly each word is distributed across the files, from 0 (even) to 1.

    This is the deviation of proportions (Gries, 2008). A file without the word contributes its
    share of the corpus, and all shares add up to 1, so only the files with the word are needed.
    """
    share = F.sum("cnt") / global_aggregate(file_counts, F.sum("cnt"))
    file_shares = file_counts.groupBy("file_name").agg(share.alias("file_share"))
    totals = file_counts.groupBy("word").agg(F.sum("cnt").alias("total"))
    frequent_words = join_lookup(
        file_counts, totals.filter(F.col("total") >= min_count), ["word"]
    )
    expected_share = F.col("file_share")
    excess_deviation = (
        F.abs(F.col("cnt") / F.col("total") - expected_share) - expected_share
    )
    return (
        join_lookup(frequent_words, file_shares, ["file_name"])
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("n_files"),
            most_frequent("file_name").alias("top_file"),
            F.greatest((1 + F.sum(excess_deviation)) / 2, F.lit(0.0)).alias(
                "dispersion"
            ),
        )
    )
