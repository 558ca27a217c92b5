"""Genre classification with complement naive Bayes (Rennie et al., 2003).

The model is stored as three tables, so it supports any vocabulary size. Training and prediction
are deterministic and non-iterative, each consisting of a few aggregations and joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.numbers import desc_rounded_score
from termtally.operators.counting import global_aggregate
from termtally.operators.joins import join_lookup
from termtally.storage import pin, read_table, require_new_paths, save_table

MAX_GENRES = 10_000

# Normalize every file to this many words so that one long file cannot dominate a genre.
_WORDS_PER_FILE = 100.0
_SMOOTHING = 1.0


def train_genre_model(counts: DataFrame, model_path: str) -> None:
    """Train on ``file_id, genre, word, cnt`` rows and save the model to a new directory.

    The rarer a word is in all other genres, the higher its weight for a genre. The weight splits
    into a per-genre `base` and a `lift` that is zero unless the word occurs in the genre, which
    keeps the model sparse.
    """
    require_new_paths(counts.sparkSession, model_path)
    genre_counts = pin(
        _normalize_counts(counts)
        .groupBy("genre", "word")
        .agg(F.sum("amount").alias("own"))
    )
    in_genre_count = F.col("own")
    total = F.col("total")
    totals = genre_counts.groupBy("word").agg(F.sum(in_genre_count).alias("total"))
    vocabulary = save_table(totals, f"{model_path}/vocabulary")

    complement_total = global_aggregate(vocabulary, F.sum(total + _SMOOTHING)) - F.sum(
        in_genre_count
    )
    bases = genre_counts.groupBy("genre").agg(F.ln(complement_total).alias("base"))
    genres = save_table(bases, f"{model_path}/genres")
    if genres.count() > MAX_GENRES:
        raise ValueError(f"A model tells apart at most {MAX_GENRES} genres")

    lift = F.ln((total + _SMOOTHING) / (total - in_genre_count + _SMOOTHING)).alias(
        "lift"
    )
    lifts = join_lookup(genre_counts, vocabulary, ["word"]).select(
        "word", "genre", lift
    )
    lifts.write.parquet(f"{model_path}/lifts")


def predict_genres(counts: DataFrame, model_path: str) -> DataFrame:
    """Return ``file_id, predicted_genre, confidence`` for ``file_id, word, cnt`` rows."""
    vocabulary, genres, lifts = (
        read_table(counts.sparkSession, f"{model_path}/{table}")
        for table in ("vocabulary", "genres", "lifts")
    )
    normalized = _normalize_counts(counts)
    amount = F.col("amount")
    in_vocab_total = F.sum(
        F.when(F.col("total").isNotNull(), amount).otherwise(0.0)
    ).alias("known")
    all_genres = global_aggregate(genres, F.collect_list(F.struct("genre", "base")))
    base_scores = (
        join_lookup(normalized, vocabulary, ["word"], "left")
        .groupBy("file_id")
        .agg(in_vocab_total)
        .withColumn("genres", all_genres)
        .select("file_id", "known", F.inline("genres"))
        .select("file_id", "genre", (F.col("known") * F.col("base")).alias("score"))
    )
    lift_scores = join_lookup(normalized, lifts, ["word"]).select(
        "file_id", "genre", amount * F.col("lift")
    )
    partial_scores = base_scores.union(lift_scores)
    return _select_best_genre(
        partial_scores.groupBy("file_id", "genre").agg(F.sum("score").alias("score"))
    )


def _select_best_genre(scores: DataFrame) -> DataFrame:
    """Select each file's highest-scoring genre, with its softmax probability as the confidence."""
    file_window = Window.partitionBy("file_id")
    return (
        scores.withColumn(
            "odds", F.exp(F.col("score") - F.max("score").over(file_window))
        )
        .withColumn("confidence", F.col("odds") / F.sum("odds").over(file_window))
        .withColumn(
            "rnk",
            F.row_number().over(
                file_window.orderBy(desc_rounded_score("score"), "genre")
            ),
        )
        .filter(F.col("rnk") == 1)
        .select("file_id", F.col("genre").alias("predicted_genre"), "confidence")
    )


def _normalize_counts(counts: DataFrame) -> DataFrame:
    file_lengths = counts.groupBy("file_id").agg(F.sum("cnt").alias("length"))
    normalized_count = F.col("cnt") * _WORDS_PER_FILE / F.col("length")
    return join_lookup(counts, file_lengths, ["file_id"]).withColumn(
        "amount", normalized_count
    )
