"""Heuristic quality rules, applied as a cascade that short-circuits on a document's first failure.

Rule order affects the cost but not which documents pass. `plan_cascade` profiles every rule on a
sample and orders the rules by descending rejections per second.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm import text_measures as measures
from termtally.llm.blocks import (
    Batches,
    Columns,
    map_batches,
    apply_text_udf,
    iter_text_blocks,
)
from termtally.llm.documents import text_or_empty
from termtally.llm.text_measures import Measure
from termtally.validation import require_positive

_BLOCK_BYTES = 1 << 19
_SAMPLE_ROWS_PER_TASK = 500

# Common English insults.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)


@dataclass(frozen=True)
class Rule:
    """A named predicate that takes one count array per measure and returns a rejection mask."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's selectivity (fraction of texts rejected) and cost (seconds per text) on a sample."""

    rule: Rule
    selectivity: float
    cost: float

    @property
    def rejections_per_second(self) -> float:
        """The sort key used to order the cascade."""
        return self.selectivity / max(self.cost, 1e-12)


def make_ratio_rule(
    name: str, numerator: Measure, denominator: Measure, percent: int
) -> Rule:
    """Create a rule that rejects a text if `numerator` exceeds `percent`% of `denominator`."""
    return Rule(
        name,
        (numerator, denominator),
        lambda count, total: 100 * count > percent * total,
    )


def make_blocklist_rule(
    name: str, words: Sequence[str], min_hits: int = 2, max_words_per_hit: int = 200
) -> Rule:
    """Create a rule that rejects a text if blocklist hits reach both a minimum count and density.

    Matching is whole-word and case-insensitive, works in any script and ignores surrounding
    punctuation. Raises `ValueError` if an entry is not a single word.
    """
    blocklist, entry_indices = measures.extract_normalized_words(
        pa.array(words, pa.string())
    )
    if not np.array_equal(entry_indices, np.arange(len(words))):
        raise ValueError(f"Every entry of the list {name!r} must be a single word")
    rule_measures = (partial(measures.n_listed, listed=blocklist), measures.n_words)
    return Rule(
        name,
        rule_measures,
        lambda hits, n: (hits >= min_hits) & (hits * max_words_per_hit >= n),
    )


_SHAPE_RULES = (
    Rule("too_few_words", (measures.n_words,), lambda n_words: n_words < 20),
    make_ratio_rule("repeated_passages", measures.n_repeat_words, measures.n_words, 30),
    make_ratio_rule("repeated_lines", measures.dup_line_chars, measures.word_chars, 30),
    make_ratio_rule("symbols", measures.n_symbols, measures.n_words, 20),
    make_ratio_rule("capitals", measures.n_capitals, measures.word_chars, 40),
    make_ratio_rule("digits", measures.n_digits, measures.word_chars, 50),
    Rule(
        "long_words",
        (measures.word_chars, measures.n_words),
        lambda chars, n: chars > 20 * n,
    ),
)


def default_rules(extra_insults: Sequence[str] = ()) -> tuple[Rule, ...]:
    """Return the default rules, extending `INSULTS` with words from e.g. `learn_blocked_words`."""
    return *_SHAPE_RULES, make_blocklist_rule("insults", [*INSULTS, *extra_insults])


DEFAULT_RULES = default_rules()


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 2000
) -> list[RuleEstimate]:
    """Order the rules by rejections per second on about `sample_rows` random documents.

    Each rule is profiled independently on the full sample, on the executors. Ties preserve the
    input order; on an empty table, all rules tie.
    """
    require_positive("sample_rows", sample_rows)
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select(text_or_empty().alias("text")).sample(fraction, seed=0)
    profiles = map_batches(
        sample.repartition(-(-sample_rows // _SAMPLE_ROWS_PER_TASK)),
        lambda batches: _profile_rules(batches, rules),
        "rule long, texts long, rejected long, seconds double",
    )
    n_texts = F.sum("texts")
    rates = profiles.groupBy("rule").agg(
        F.sum("rejected") / n_texts, F.sum("seconds") / n_texts
    )
    stats_by_rule = {rule_index: stats for rule_index, *stats in rates.collect()}
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(estimates, key=lambda estimate: -estimate.rejections_per_second)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Return ``doc_id, kept, rejected_by`` for every row, plus one column per measure in `report`.

    `rejected_by` is the first failing rule in the planned order, so it can vary between runs when
    several rules fail. Reported measures are also computed for rejected documents. All measures
    are 0 for null or empty text, and duplicate rows are evaluated independently.
    """
    verdict = _build_verdict_column(docs, rules, report or {})
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Filter to rows that pass every rule, preserving all columns. The filter does not shuffle."""
    return docs.filter(_build_verdict_column(docs, rules, {})["kept"])


def run_cascade(
    texts: pa.Array, rules: Sequence[Rule], report: Mapping[str, Measure]
) -> Columns:
    """Apply the rules in order to one block, skipping texts that an earlier rule rejected."""
    cache = _MeasureCache(texts)
    passing_rows = all_rows = np.arange(len(texts))
    rejected_by = np.full(len(texts), None)
    for rule in rules:
        is_rejected = rule.rejects(
            *(cache.of(measure, passing_rows) for measure in rule.measures)
        )
        rejected_by[passing_rows[is_rejected]] = rule.name
        passing_rows = passing_rows[~is_rejected]
    report_columns = {
        name: cache.of(measure, all_rows) for name, measure in report.items()
    }
    return {
        "kept": np.isin(all_rows, passing_rows),
        "rejected_by": rejected_by,
        **report_columns,
    }


class _MeasureCache:
    """A lazy cache that computes each measure at most once per text in a block."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._known: dict[Measure, np.ndarray] = {}

    def of(self, measure: Measure, rows: np.ndarray) -> np.ndarray:
        cached = self._known.setdefault(measure, np.full(len(self._texts), -1))
        if len(missing := rows[cached[rows] < 0]):
            cached[missing] = measure(self._texts.take(missing))
        return cached[rows]


def _build_verdict_column(
    docs: DataFrame, rules: Sequence[Rule], report: Mapping[str, Measure]
) -> Column:
    ordered_rules = [estimate.rule for estimate in plan_cascade(docs, rules)]
    schema = ", ".join(
        ["kept boolean", "rejected_by string", *(f"{name} long" for name in report)]
    )
    cascade = partial(run_cascade, rules=ordered_rules, report=report)
    return apply_text_udf(docs.sparkSession, cascade, schema, _BLOCK_BYTES)


def _profile_rules(batches: Batches, rules: Sequence[Rule]) -> Batches:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        for rule_index, rule in enumerate(rules):
            start_time = time.thread_time()
            is_rejected = rule.rejects(
                *(measure(block["text"]) for measure in rule.measures)
            )
            seconds = time.thread_time() - start_time
            stats = [[rule_index], [len(block)], [int(is_rejected.sum())], [seconds]]
            yield pa.record_batch(stats, ["rule", "texts", "rejected", "seconds"])
