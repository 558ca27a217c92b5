"""Queries that run the operators on a directory of tables. Each takes ``(spark, data_dir)``.

The directory contains ``documents.parquet`` (`doc_id`, `text`, `lang`), ``labels.parquet``
(`doc_id`, `quality`, `toxic`) and ``benchmark.parquet`` (`item_id`, `text`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm import text_measures
from termtally.llm.decontamination import contamination_report, find_passages
from termtally.llm.documents import (
    ALPHANUMERIC_WORD,
    DOC_KEY,
    in_fold,
    select_keyed_texts,
    word_count,
)
from termtally.llm.language_id import LanguageProfiles
from termtally.llm.license_notices import PHRASES
from termtally.llm.licenses import default_templates, find_notices
from termtally.llm.line_dedup import remove_repeated_lines
from termtally.llm.lm_scoring import RecurrentLanguageModel
from termtally.llm.packing import split_into_pieces, pack_pieces
from termtally.llm.quality_classifier import SubwordClassifier
from termtally.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    default_rules,
    evaluate_quality,
)
from termtally.llm.simhash import near_duplicate_groups
from termtally.llm.word_lists import learn_blocked_words
from termtally.operators.joins import null_safe_join
from termtally.storage import exists, read_table

GOOD_QUALITY_SCORE = 0.3


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def build_quality_rules(docs: DataFrame, data_dir: str) -> tuple[Rule, ...]:
    """Return the quality rules, adding blocklist words learned from `toxic` labels if available."""
    spark = docs.sparkSession
    if not exists(spark, f"{data_dir}/labels.parquet"):
        return DEFAULT_RULES
    labels = table(spark, data_dir, "labels")
    if "toxic" not in labels.columns:
        return DEFAULT_RULES
    return default_rules(
        learn_blocked_words(docs, labels.selectExpr("doc_id", "toxic AS label"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences, with a checksum of each piece's token ids."""
    pieces = split_into_pieces(table(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on an 80% split and a unigram baseline."""
    docs = table(spark, data_dir)
    held_out = in_fold(5, 1)
    model = RecurrentLanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus."""
    docs = table(spark, data_dir)
    held_out = in_fold(3, 1)
    predictions = LanguageProfiles.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = near_duplicate_groups(table(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a quality classifier trained on 80% of the labels."""
    docs = table(spark, data_dir)
    held_out = in_fold(5, 0)
    labels = table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    predictions = SubwordClassifier.fit(docs, labels.filter(~held_out)).predict(docs)
    score = F.col("probabilities")[1]
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= GOOD_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and return each text with its removed line count."""
    texts = table(spark, data_dir).select("doc_id", "text")
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["last"] - span["first"] + 1,
    )
    deduplicated = remove_repeated_lines(texts, spans_column="removed_spans")
    return deduplicated.select("doc_id", "text", n_removed.alias("n_lines_removed"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with 13-word benchmark passages and the matched items."""
    docs = table(spark, data_dir)
    windows = find_passages(docs, table(spark, data_dir, "benchmark")).filter(
        "verbatim"
    )
    return contamination_report(docs, windows).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_join_sorted_names(F.col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules and report its basic text statistics.

    `base_failed` flags documents that are too short or too repetitive, regardless of the other
    rules. Labels only extend the insult blocklist; each verdict is computed from the text.
    """
    report = {
        "n_words": text_measures.n_words,
        "word_chars": text_measures.word_chars,
        "n_symbols": text_measures.n_symbols,
        "n_dup_lines": text_measures.n_dup_lines,
        "n_repeat_words": text_measures.n_repeat_words,
    }
    base_failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    docs = table(spark, data_dir)
    verdicts = evaluate_quality(docs, build_quality_rules(docs, data_dir), report)
    return verdicts.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with its detected licenses; `score` is the best match's containment.

    The base columns cover only verbatim matches of the short `PHRASES`.
    """
    docs = table(spark, data_dir)
    is_phrase = F.col("pattern").isin([phrase for _, phrase in PHRASES])
    position = F.col("at").cast("long")
    matches = (
        find_notices(docs, default_templates(spark))
        .withColumn("at", F.explode_outer(F.when(is_phrase, F.col("verbatim_starts"))))
        .groupBy(*DOC_KEY)
        .agg(
            F.count_distinct("at", "pattern").alias("n_base"),
            F.min(position).alias("first_word"),
            F.max(position).alias("last_word"),
            _join_sorted_names(
                F.collect_set(F.when(position.isNotNull(), F.col("label")))
            ).alias("base_labels"),
            _join_sorted_names(F.collect_set("label")).alias("labels"),
            F.max("containment").alias("score"),
        )
    )
    n_words = word_count(F.col("text"), ALPHANUMERIC_WORD)
    word_counts = select_keyed_texts(docs).select(*DOC_KEY, n_words.alias("n_words"))
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return (
        null_safe_join(word_counts, matches, DOC_KEY, "left")
        .drop("text_hash")
        .fillna(defaults)
    )


def _join_sorted_names(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")
