"""Analyses for tuning the rules and the report length."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.operators.counting import LIST_KEY, aggregate_by_scope
from termtally.operators.joins import join_lookup
from termtally.operators.ranking import (
    DEFAULT_K,
    frequency_order,
    frequency_levels,
    top_k,
)
from termtally.operators.words import with_filter_outcome
from termtally.rules import Rules
from termtally.session import local_table
from termtally.storage import pin, pin_result

_RESERVE_WORDS = 500
_BANNED_WORDS_SCHEMA = "word string, round_no long, n_lists long"


def compare_rules(
    lines: DataFrame,
    old_rules: Rules,
    new_rules: Rules,
    group: Column,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return the words that would have `entered` or `left` each top-`k` list under new rules."""
    grouped = lines.select(group.cast("string").alias("grp"), "line")
    counts = aggregate_by_scope(
        _tokenize_with_both_rules(grouped, old_rules, new_rules),
        old_cnt=F.count_if("in_old"),
        new_cnt=F.count_if("in_new"),
    )

    # Most words have the same count under both rule sets, so a single row represents both.
    old_cnt = F.col("old_cnt")
    new_cnt = F.col("new_cnt")
    entries = (
        counts.select("*", _explode_old_and_new(old_cnt, new_cnt, "cnt"))
        .filter(F.col("cnt") > 0)
        .withColumn("list_hash", F.xxhash64(*LIST_KEY))
    )
    # A leading hash sorts faster than strings. Pruning caps the window at 3 * k rows per list.
    partition_cols = ["list_hash", *LIST_KEY]
    candidates = top_k(entries, k, [*partition_cols, "in_old", "in_new"])
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*frequency_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def in_top_k(flag_col: str) -> Column:
        return (
            F.col(flag_col) & (F.count_if(flag_col).over(running_window) <= k)
        ).cast("int")

    # A word in the top k under both rule sets sums to zero and is dropped.
    movement = F.when(F.col("balance") > 0, "entered").otherwise("left")
    return (
        candidates.withColumn("sign", in_top_k("in_new") - in_top_k("in_old"))
        .filter(F.col("sign") != 0)
        .groupBy(*counts.columns)
        .agg(F.sum("sign").alias("balance"))
        .filter(F.col("balance") != 0)
        .select(*LIST_KEY, "word", movement.alias("movement"), "old_cnt", "new_cnt")
    )


def _tokenize_with_both_rules(
    lines: DataFrame, old_rules: Rules, new_rules: Rules
) -> DataFrame:
    """Return ``grp, word, in_old, in_new``, exploding a line once if both tokenizations match."""
    tokenized = lines.select(
        "grp",
        old_rules.tokens(min_length=old_rules.min_length).alias("old"),
        new_rules.tokens(min_length=new_rules.min_length).alias("new"),
    )
    token_arrays = tokenized.select(
        "grp", _explode_old_and_new(F.col("old"), F.col("new"), "tokens")
    )
    words = token_arrays.select(
        "grp", "in_old", "in_new", F.explode("tokens").alias("word")
    )
    for flag_col, rules in (("in_old", old_rules), ("in_new", new_rules)):
        is_kept = F.col(flag_col) & (F.col("fate") == "kept")
        words = (
            with_filter_outcome(words, rules).withColumn(flag_col, is_kept).drop("fate")
        )
    return words.filter(F.col("in_old") | F.col("in_new"))


def _explode_old_and_new(old: Column, new: Column, output_col: str) -> Column:
    """Emit an `in_old` and an `in_new` row; if equal, flag the first as both and null the second."""
    is_equal = old == new
    true_lit = F.lit(True)
    false_lit = F.lit(False)
    rows = F.stack(
        F.lit(2), old, true_lit, is_equal, F.when(~is_equal, new), false_lit, true_lit
    )
    return rows.alias(output_col, "in_old", "in_new")


def suggest_stop_words(
    file_counts: DataFrame, group_col: str, min_share: float = 0.25, min_files: int = 2
) -> DataFrame:
    """Suggest stop words for each group: the words found in a large share of its files."""
    file_counts = pin(file_counts)
    group_sizes = file_counts.groupBy(group_col).agg(
        F.count_distinct("file_name").alias("all_files")
    )
    words = (
        file_counts.groupBy(group_col, "word")
        .agg(F.count("*").alias("n_files"), F.sum("cnt").alias("cnt"))
        .filter(F.col("n_files") >= min_files)
    )
    return (
        join_lookup(words, group_sizes, [group_col])
        .withColumn("file_share", F.col("n_files") / F.col("all_files"))
        .filter(F.col("file_share") >= min_share)
        .drop("all_files")
    )


@pin_result
def grow_stop_list(
    file_counts: DataFrame, k: int = 10, min_lists: int = 3, one_in: int = 20
) -> DataFrame:
    """Iteratively ban words that appear in too many per-file top-`k` lists, until none remain.

    A word is banned if it is in at least `min_lists` lists and in at least ``1 / one_in`` of all
    lists. Returns ``word, round_no, n_lists``: the round that banned it and its list count then.

    Each round uses only the top words of each file. To keep the result exact, files are reranked
    whenever enough words have been banned to exhaust a file's reserve. The banned words are then
    flushed to a table, so only those since the last ranking are held in driver memory.
    """
    spark = file_counts.sparkSession
    n_files = file_counts.select("file_name").distinct().count()
    threshold = max(min_lists, -(-n_files // one_in))
    banned = local_table(spark, [], _BANNED_WORDS_SCHEMA)
    pending_bans: list[tuple[str, int, int]] = []
    top_words = _collect_top_words_per_file(file_counts, k + _RESERVE_WORDS)
    for round_no in count(1):
        if len(pending_bans) > _RESERVE_WORDS:
            banned, pending_bans = (
                pin(
                    banned.union(local_table(spark, pending_bans, _BANNED_WORDS_SCHEMA))
                ),
                [],
            )
            allowed = join_lookup(
                file_counts, banned.select("word"), ["word"], "left_anti"
            )
            top_words = _collect_top_words_per_file(allowed, k + _RESERVE_WORDS)
        pending_words = [word for word, _, _ in pending_bans]
        candidates = F.slice("words", 1, k + len(pending_words))
        remaining = F.array_except(
            candidates, F.split(F.lit(" ".join(pending_words)), " ")
        )
        # The lists hold up to k * n_files entries, so at most k * one_in words reach the threshold.
        new_bans = (
            top_words.select(F.explode(F.slice(remaining, 1, k)).alias("word"))
            .groupBy("word")
            .agg(F.count("*").alias("n_lists"))
            .filter(F.col("n_lists") >= threshold)
            .collect()
        )
        if not new_bans:
            break
        pending_bans.extend((row.word, round_no, row.n_lists) for row in new_bans)
    return banned.union(local_table(spark, pending_bans, _BANNED_WORDS_SCHEMA))


def _collect_top_words_per_file(file_counts: DataFrame, k: int) -> DataFrame:
    sorted_words = F.sort_array(F.collect_list(F.struct("rnk", "word")))["word"]
    ranked = top_k(file_counts, k, ["file_name"])
    return pin(
        ranked.groupBy("file_name").agg(sorted_words.alias("words")).select("words")
    )


def profile_word_lengths(word_counts: DataFrame) -> DataFrame:
    """Return counts per `word_length`, and the totals retained with that minimum length."""
    length_counts = word_counts.groupBy(
        F.length("word").cast("long").alias("word_length")
    ).agg(F.sum("cnt").alias("cnt"), F.count("*").alias("n_words"))
    # The unpartitioned window is small: N characters give at most sqrt(2N) distinct word lengths.
    window = Window.orderBy(F.desc("word_length"))
    return length_counts.withColumns(
        {
            "kept_cnt": F.sum("cnt").over(window),
            "kept_words": F.sum("n_words").over(window),
        }
    )


def compute_top_k_coverage(count_table: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return each list's top-`k` coverage and the number of words needed to cover 50% and 90%."""
    cnt, n_tied = F.col("cnt"), F.col("n_tied")
    total_cnt = F.max("cnt_through").over(Window.partitionBy(*LIST_KEY))
    levels = frequency_levels(count_table).withColumn("whole", total_cnt)
    words_before = F.col("words_through") - n_tied
    n_in_top_k = F.least(n_tied, F.greatest(k - words_before, F.lit(0)))

    def count_words_to_cover(tenths: int) -> Column:
        # At the level that crosses the target, subtract the tied words not needed to reach it.
        surplus = F.col("cnt_through") * 10 - F.col("whole") * tenths
        excess_words = F.least(F.call_function("div", surplus, cnt * 10), n_tied)
        return F.min(F.when(surplus >= 0, F.col("words_through") - excess_words))

    return levels.groupBy(*LIST_KEY).agg(
        F.max("whole").alias("n_words"),
        F.sum(n_tied).alias("n_distinct"),
        (F.sum(n_in_top_k * cnt) / F.max("whole")).alias("top_share"),
        count_words_to_cover(5).alias("k_half"),
        count_words_to_cover(9).alias("k_ninety"),
    )
