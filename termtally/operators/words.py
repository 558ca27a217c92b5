"""Tokenize and filter text, turning rows with a `line` column into rows with a `word` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.text import LINE_ENDING, is_integer
from termtally.operators.joins import join_lookup
from termtally.rules import Rules
from termtally.storage import pin


def texts_to_lines(
    texts: DataFrame, text: Column, rules: Rules, *keep_cols: Column | str
) -> DataFrame:
    """Select `text` as `line`, splitting on line endings only if the patterns require it."""
    line = F.explode(F.split(text, LINE_ENDING)) if rules.needs_lines else text
    return texts.select(*keep_cols, line.alias("line"))


def explode_tokens(lines: DataFrame, rules: Rules, *keep_cols: str) -> DataFrame:
    """Emit one row per token, without filtering."""
    return lines.select(*keep_cols, F.explode(rules.tokens()).alias("word"))


def posexplode_tokens(lines: DataFrame, rules: Rules, *keep_cols: str) -> DataFrame:
    """Like `explode_tokens`, but add `pos`, the token's 1-based position in its line."""
    tokens = lines.select(*keep_cols, F.posexplode(rules.tokens()).alias("pos", "word"))
    return tokens.withColumn("pos", F.col("pos").cast("long") + 1)


def explode_words(lines: DataFrame, rules: Rules, *keep_cols: str) -> DataFrame:
    """Emit one row per word occurrence, excluding short tokens, integers and stop words."""
    tokens = lines.select(
        *keep_cols, F.explode(rules.tokens(min_length=rules.min_length)).alias("word")
    )
    return remove_stop_words(remove_integers(tokens), rules)


def remove_integers(tokens: DataFrame, column: str = "word") -> DataFrame:
    """Drop signed and unsigned integers. Tokens such as ``1st`` and ``3.14`` are kept."""
    return tokens.filter(~is_integer(F.col(column)))


def remove_short_tokens(
    tokens: DataFrame, min_length: int, column: str = "word"
) -> DataFrame:
    """Drop tokens shorter than `min_length` code points."""
    return tokens.filter(F.length(column) >= min_length)


def remove_stop_words(
    tokens: DataFrame, rules: Rules, column: str = "word"
) -> DataFrame:
    """Drop tokens that exactly match a stop word."""
    if rules.stop_table is None:
        return tokens.filter(~F.expr(_stop_word_predicate(column, rules)))
    return join_lookup(tokens, rules.stop_table.toDF(column), [column], "left_anti")


def apply_word_filters(
    tokens: DataFrame, rules: Rules, column: str = "word"
) -> DataFrame:
    """Drop short tokens, integers and stop words."""
    candidates = remove_integers(
        remove_short_tokens(tokens, rules.min_length, column), column
    )
    return remove_stop_words(candidates, rules, column)


def with_filter_outcome(tokens: DataFrame, rules: Rules) -> DataFrame:
    """Add `fate`: the first matching filter (``stop_word``, ``integer``, ``short``) or ``kept``."""
    word = F.col("word")
    if rules.stop_table is None:
        flagged = tokens.withColumn(
            "_stop", F.expr(_stop_word_predicate("word", rules))
        )
    else:
        stop_word_flags = rules.stop_table.withColumn("_stop", F.lit(True))
        flagged = join_lookup(tokens, stop_word_flags, ["word"], "left")
    outcome = (
        F.when(F.col("_stop"), "stop_word")
        .when(is_integer(word), "integer")
        .when(F.length(word) < rules.min_length, "short")
        .otherwise("kept")
    )
    return flagged.withColumn("fate", outcome).drop("_stop")


def word_sequences(lines: DataFrame, rules: Rules, *keep_cols: str) -> DataFrame:
    """Return each line's words as the ordered array `words`, dropping lines with no words."""
    tokens = rules.tokens(min_length=rules.min_length)
    if rules.stop_table is None:
        non_stop_tokens = F.expr(
            f"filter(tokens, token -> NOT {_stop_word_predicate('token', rules)})"
        )
        words = F.filter(non_stop_tokens, lambda token: ~is_integer(token))
        # Wrap the array in explode() so the size filter does not tokenize each line again.
        tokenized = lines.select(*keep_cols, tokens.alias("tokens"))
        sequences = tokenized.select(
            *keep_cols, F.explode(F.array(words)).alias("words")
        )
        return sequences.filter(F.size("words") > 0)

    lines_with_id = pin(
        lines.select(*keep_cols, "line", F.monotonically_increasing_id().alias("_line"))
    )
    tokens_with_pos = lines_with_id.select(
        *keep_cols, "_line", F.posexplode(tokens).alias("_pos", "word")
    )
    return (
        apply_word_filters(tokens_with_pos, rules)
        .groupBy("_line", *keep_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("_pos", "word")))["word"].alias(
                "words"
            )
        )
        .drop("_line")
    )


def _stop_word_predicate(column: str, rules: Rules) -> str:
    """Build the stop-word predicate as SQL; `Column.isin` would make a JVM call per entry."""
    literals = ", ".join(
        f"'{word}'" if word.isalnum() else f"string(X'{word.encode().hex()}')"
        for word in sorted(rules.stop_words)
    )
    return f"(`{column}` IN ({literals}))" if literals else "false"
