"""Tests for the optimizations that reduce the pattern audit's per-line cost."""

import pytest

from termtally.analysis.audits import audit_patterns
from termtally.functions.patterns import extract_literal_prefix
from termtally.session import local_table
from termtally.sources.tables import SCHEMAS
from termtally.storage import pin
from tests.support import make_lines_df, get_physical_plan, collect_sorted_rows

EXPECTED_LITERAL_PREFIXES = {
    "https?://": "http",
    r"\[[0-9]+\]": "[",
    "-{2,}": "-",
    "ab{0,2}": "a",
    "a*b": "",
    "ab|c": "",
    "(?i)oak": "",
    r"a\Q\E?": "",
    r"\d": "",
}


@pytest.mark.parametrize("pattern", EXPECTED_LITERAL_PREFIXES)
def test_literal_prefix_is_common_to_all_matches(pattern):
    assert extract_literal_prefix(pattern) == EXPECTED_LITERAL_PREFIXES[pattern]


def test_audit_prefilters_lines_and_avoids_per_line_explode(spark):
    pattern_rows = [
        ("marks", n, regex) for n, regex in enumerate([r"[,\]]", r"\.", ",", " ", "a+"])
    ]
    patterns_df = local_table(spark, pattern_rows, SCHEMAS["skip_patterns"])
    audit_df = audit_patterns(
        pin(make_lines_df(spark, "a,b],c.", "aa b", None, "")), patterns_df
    )
    assert "Contains(" in get_physical_plan(
        audit_df
    ) and "posexplode" not in get_physical_plan(audit_df)
    assert [row[3:] for row in collect_sorted_rows(audit_df)] == [
        (1, 3),
        (1, 1),
        (0, 0),
        (2, 5),
        (2, 2),
    ]
