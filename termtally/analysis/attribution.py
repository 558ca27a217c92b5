"""Authorship attribution using Burrows' Delta on the most frequent tokens (Burrows, 2002)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.operators.counting import global_aggregate
from termtally.operators.joins import join_lookup
from termtally.operators.ranking import top_k
from termtally.operators.words import explode_tokens
from termtally.rules import Rules
from termtally.session import task_count
from termtally.storage import pin

_PROFILES_PER_BLOCK = 4096


def attribute_authors(
    lines: DataFrame, files: DataFrame, rules: Rules, n_features: int = 100
) -> DataFrame:
    """Return ``file_id, predicted_author, distance`` for each file whose author is null.

    `files` has the columns ``file_id, file_name, author``; rows with an author form the training
    set. A file's features are its relative frequencies of that set's `n_features` most frequent
    tokens, and an author's profile is the mean over their files. `distance` is the mean absolute
    difference between the two, in standard deviations.
    """
    tokens = explode_tokens(
        join_lookup(lines, files, ["file_name"]), rules, "file_id", "author"
    )
    counts = pin(
        tokens.groupBy("file_id", "author", "word").agg(F.count("*").alias("cnt"))
    )
    features = _standardize_features(
        pin(_compute_feature_frequencies(counts, n_features))
    )
    is_labelled = F.col("author").isNotNull()
    vector = F.sort_array(F.collect_list(F.struct("word", "value")))["value"]
    profiles = (
        features.filter(is_labelled)
        .groupBy("author", "word")
        .agg(F.avg("value").alias("value"))
        .groupBy("author")
        .agg(vector.alias("profile"))
    )
    unlabelled = features.filter(~is_labelled).repartition(
        task_count(lines.sparkSession), "file_id"
    )
    return _find_nearest_profile(
        unlabelled.groupBy("file_id").agg(vector.alias("style")), pin(profiles)
    )


def _compute_feature_frequencies(counts: DataFrame, n_features: int) -> DataFrame:
    """Return ``file_id, author, word, share`` for every file and feature, including zeros."""
    training = counts.filter(F.col("author").isNotNull())
    top_words = top_k(
        training.groupBy("word").agg(F.sum("cnt").alias("cnt")), n_features, by=()
    )
    features = [row.word for row in top_words.collect()]
    feature_entry = F.when(F.col("word").isin(features), F.struct("word", "cnt"))
    files = counts.groupBy("file_id", "author").agg(
        F.map_from_entries(F.collect_list(feature_entry)).alias("found"),
        F.sum("cnt").alias("n_tokens"),
    )
    share = F.coalesce(F.try_element_at("found", "word"), F.lit(0)) / F.col("n_tokens")
    dense = files.withColumn("word", F.explode(F.lit(features).cast("array<string>")))
    return dense.select("file_id", "author", "word", share.alias("share"))


def _standardize_features(shares: DataFrame) -> DataFrame:
    """Add `value`, `share` divided by its training standard deviation; drop constant features.

    Centering is unnecessary because the mean cancels out of every difference.
    """
    training = shares.filter(F.col("author").isNotNull())
    feature_stats = training.groupBy("word").agg(
        F.stddev_pop("share").alias("deviation"),
        (F.min("share") < F.max("share")).alias("varies"),
    )
    non_constant = join_lookup(shares, feature_stats.filter("varies"), ["word"])
    return non_constant.withColumn("value", F.col("share") / F.col("deviation"))


def _find_nearest_profile(vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find each file's nearest author profile, processing profiles in blocks to bound memory."""

    def score_candidate(candidate: Column) -> Column:
        abs_diffs = F.zip_with("style", candidate["profile"], lambda x, y: F.abs(x - y))
        distance = F.aggregate(abs_diffs, F.lit(0.0), lambda acc, x: acc + x) / F.size(
            "style"
        )
        return F.struct(distance.alias("distance"), candidate["author"].alias("author"))

    def sort_key(scored: Column) -> Column:
        fields = [scored[name].alias(name) for name in ("author", "distance")]
        return F.struct(F.round(scored["distance"], 9).alias("rounded"), *fields)

    n_blocks = profiles.count() // _PROFILES_PER_BLOCK + 1
    for block_no in range(n_blocks):
        block = profiles.filter(F.pmod(F.hash("author"), F.lit(n_blocks)) == block_no)
        candidates = global_aggregate(
            block, F.collect_list(F.struct("author", "profile"))
        )
        nearest = F.array_min(
            F.transform(F.transform("candidates", score_candidate), sort_key)
        )
        if block_no:
            vectors = pin(vectors)
            nearest = F.least("nearest", nearest)
        vectors = vectors.withColumn("candidates", candidates).withColumn(
            "nearest", nearest
        )
        vectors = vectors.drop("candidates")
    predicted_author = F.col("nearest.author").alias("predicted_author")
    return vectors.select("file_id", predicted_author, "nearest.distance")
