"""Comparisons of word usage across authors, genres, languages and decades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.numbers import desc_rounded_score, exact_product
from termtally.operators.counting import global_aggregate
from termtally.operators.joins import join_lookup
from termtally.operators.neighbors import nearest_neighbors
from termtally.operators.ranking import DEFAULT_K, top_k
from termtally.session import task_count
from termtally.storage import pin

_AUTHORS_PER_TILE = 256


def rollup_top_words(counts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Rank ``genre, author, word, cnt`` rows at each `grain`: author, genre and corpus."""
    grouping_sets = [["genre", "author", "word"], ["genre", "word"], ["word"]]
    grain = (
        F.when(F.grouping("author") == 0, "author")
        .when(F.grouping("genre") == 0, "genre")
        .otherwise("corpus")
    )
    totals = counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grain.alias("grain"), F.sum("cnt").alias("cnt")
    )
    return top_k(totals, k, ["grain", "genre", "author"])


def top_words_per_language(
    counts: DataFrame, stop_words: DataFrame, fallback_list: str, k: int = DEFAULT_K
) -> DataFrame:
    """Rank ``lang, word, cnt`` rows per language, excluding that language's stop words.

    `stop_words` has the columns `list_name` and `word`. Each language uses the list with the same
    name or, if there is none, `fallback_list`.
    """
    language_lists = stop_words.select(
        F.col("list_name").alias("lang"), "list_name"
    ).distinct()
    with_list_name = join_lookup(counts, language_lists, ["lang"], "left").fillna(
        {"list_name": fallback_list}
    )
    entries = stop_words.select("list_name", "word").distinct()
    filtered_counts = join_lookup(
        with_list_name, entries, ["list_name", "word"], "left_anti"
    )
    return top_k(filtered_counts.drop("list_name"), k, ["lang"])


def rank_by_keyness(
    counts: DataFrame, by: str, k: int = 25, min_count: int = 5
) -> DataFrame:
    """Rank the words overrepresented in each group relative to all others, by log-likelihood."""
    counts = pin(counts)
    word_totals = counts.groupBy("word").agg(F.sum("cnt").alias("total"))
    group_sizes = counts.groupBy(by).agg(F.sum("cnt").alias("size"))
    cnt = F.col("cnt")
    total = F.col("total")
    size = F.col("size")
    corpus_size = global_aggregate(counts, F.sum("cnt"))
    rest_cnt = total - cnt
    group_term = cnt * F.ln(cnt / (total * (size / corpus_size)))
    rest_term = rest_cnt * F.ln(
        rest_cnt / (total * ((corpus_size - size) / corpus_size))
    )
    keyness = 2 * (group_term + F.when(rest_cnt > 0, rest_term).otherwise(0.0))
    frequent_totals = word_totals.filter(total >= min_count)
    frequent = join_lookup(counts.filter(cnt >= min_count), frequent_totals, ["word"])
    overrepresented = (
        join_lookup(frequent, group_sizes, [by])
        .filter(exact_product(cnt, corpus_size) > exact_product(total, size))
        .select(by, "word", "cnt", rest_cnt.alias("rest_cnt"), keyness.alias("keyness"))
    )
    return top_k(overrepresented, k, [by], [desc_rounded_score("keyness"), "word"])


def compute_list_overlap(author_counts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Compare authors' top-`k` lists pairwise: shared words, Jaccard index and mean rank gap.

    The result has one row per pair; for many authors, use `find_nearest_lists` instead. Each
    author is first reduced to one row of at most `k` ranks. Pairs come from a tiled self-join over
    the upper triangle, so each task handles only a small subset of them.
    """
    rank_maps = _build_rank_maps(author_counts, k)
    last_tile = rank_maps.count() // _AUTHORS_PER_TILE
    author_tile = F.pmod(F.hash("author"), F.lit(last_tile + 1))

    def build_join_side(
        suffix: str, other_suffix: str, other_tiles: Column
    ) -> DataFrame:
        return rank_maps.select(
            author_tile.alias(f"tile_{suffix}"),
            F.explode(other_tiles).alias(f"tile_{other_suffix}"),
            F.col("author").alias(f"author_{suffix}"),
            F.col("ranks").alias(f"ranks_{suffix}"),
        )

    join_keys = ["tile_a", "tile_b"]
    author_cols = ["author_a", "author_b"]
    pairs = (
        build_join_side("a", "b", F.sequence(author_tile, F.lit(last_tile)))
        .repartition(task_count(rank_maps.sparkSession), *join_keys)
        .join(build_join_side("b", "a", F.sequence(F.lit(0), author_tile)), join_keys)
        .filter("tile_a < tile_b or author_a < author_b")
        .withColumns(
            {"author_a": F.least(*author_cols), "author_b": F.greatest(*author_cols)}
        )
    )
    return _compute_overlap_metrics(pairs, *author_cols)


def find_nearest_lists(
    author_counts: DataFrame, n: int = 5, k: int = DEFAULT_K
) -> DataFrame:
    """For each `author`, rank the `n` other authors with the most similar top-`k` lists.

    Lists are compared by cosine similarity using `nearest_neighbors`, so the cost does not grow
    with the number of pairs. Each returned pair has the same metrics as `compute_list_overlap`.
    """
    rank_maps = _build_rank_maps(author_counts, k)
    features = rank_maps.select("author", F.explode(F.map_keys("ranks")), F.lit(1.0))
    nearest = nearest_neighbors(features.toDF("item", "feature", "weight"), n)
    for join_key, suffix in (("item", "a"), ("other", "b")):
        nearest = join_lookup(
            nearest, rank_maps.toDF(join_key, f"ranks_{suffix}"), [join_key]
        )
    pairs = nearest.withColumnsRenamed({"item": "author", "other": "other_author"})
    return _compute_overlap_metrics(pairs, "author", "other_author", "rnk")


def _build_rank_maps(author_counts: DataFrame, k: int) -> DataFrame:
    ranks = F.map_from_entries(F.collect_list(F.struct("word", "rnk"))).alias("ranks")
    return pin(top_k(author_counts, k, ["author"]).groupBy("author").agg(ranks))


def _compute_overlap_metrics(pairs: DataFrame, *keep_cols: str) -> DataFrame:
    rank_gaps = F.map_zip_with("ranks_a", "ranks_b", lambda _, a, b: F.abs(a - b))
    with_gaps = pairs.select(*keep_cols, F.map_values(rank_gaps).alias("either"))
    n_shared = F.size("shared").cast("long")
    gap_sum = F.aggregate("shared", F.lit(0.0), lambda acc, x: acc + x)
    return with_gaps.withColumn("shared", F.array_compact("either")).select(
        *keep_cols,
        n_shared.alias("n_shared"),
        (n_shared / F.size("either")).alias("jaccard"),
        F.try_divide(gap_sum, n_shared).alias("mean_rank_gap"),
    )


def compute_word_trends(
    counts: DataFrame, period: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compute occurrences per million in each period for the `k` most frequent words."""
    counts = pin(counts)
    top_counts = top_k(counts.groupBy("word").agg(F.sum("cnt").alias("cnt")), k, by=())
    top_words = global_aggregate(top_counts, F.collect_list("word"))
    period_sizes = counts.groupBy(period).agg(F.sum("cnt").alias("size"))
    period_counts = counts.filter(F.array_contains(top_words, F.col("word")))
    prev_per_million = F.lag("per_million").over(
        Window.partitionBy("word").orderBy(period)
    )
    return (
        period_sizes.select(F.explode(top_words).alias("word"), period, "size")
        .join(period_counts, ["word", period], "left")
        .fillna(0, ["cnt"])
        .select(
            "word",
            period,
            "cnt",
            (F.col("cnt") * 1e6 / F.col("size")).alias("per_million"),
        )
        .withColumn("prev_per_million", prev_per_million)
    )
