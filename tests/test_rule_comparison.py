"""Tests for comparing two rule sets in a single pass over the text."""

import random
from collections import Counter

from pyspark.sql import functions as F

from termtally import Rules
from termtally.analysis.tuning import compare_rules
from termtally.storage import pin
from tests.support import make_lines_df, recorded_plans, collect_sorted_rows


def test_both_rule_sets_are_counted_and_ranked_from_one_scan(spark):
    rng = random.Random(3)
    words = [f"oak{n}" for n in range(20)] + ["oak3\u2014elm", "ox", "123"]
    lines = [" ".join(rng.choices(words, k=3)) for _ in range(60)] + ["oak1 ox"] * 9
    old_counts = Counter(
        word for word in " ".join(lines).split() if word not in ("ox", "123")
    )
    scrubbed_text = " ".join(lines).replace("\u2014", " ")
    new_counts = Counter(
        word for word in scrubbed_text.split() if word not in ("oak1", "123")
    )
    old_top_k, new_top_k = (
        set(sorted(counts, key=lambda w: (-counts[w], w))[:8])
        for counts in (old_counts, new_counts)
    )

    lines_df = pin(make_lines_df(spark, *lines, None))
    proposed_rules = Rules(["\u2014"], ["oak1"], min_length=2)
    with recorded_plans() as plans:
        actual = collect_sorted_rows(
            compare_rules(lines_df, Rules(), proposed_rules, F.col("file_name"), k=8)
        )
    assert actual == [
        (
            *report_key,
            word,
            "entered" if word in new_top_k else "left",
            old_counts[word],
            new_counts[word],
        )
        for report_key in (("corpus", "all"), ("group", "f"))
        for word in sorted(old_top_k ^ new_top_k)
    ]
    assert "".join(plans).count("FileScan") == 1
