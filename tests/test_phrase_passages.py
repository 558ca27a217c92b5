"""Tests for phrase extraction across adjacent lines."""

import re
from random import Random

import pytest
from termtally.plans.phrases import top_phrases
from tests.support import make_lines_df, recorded_plans

LINES_SCHEMA = "line_id long, file_name string, line_no long, line string"
TREE_WORDS = ["oak", "elm", "ash", "fir", "yew"]


@pytest.fixture(scope="module")
def odd_lines():
    """Return short, long, wordless and null lines; one file has only three distinct line numbers."""
    rng = Random(1)
    positions = [
        (f"f{file_no}", line_no) for file_no in range(30) for line_no in range(1, 140)
    ]
    positions += [("crowded", n % 3) for n in range(1000)] + [
        (None, 1),
        (None, 70),
        ("", -1),
        ("", 0),
    ]
    rng.shuffle(positions)

    def generate_line():
        length = rng.choices([None, 0, 1, 2, 6, 300], [5, 5, 40, 20, 29, 1])[0]
        return (
            length
            if length is None
            else " ".join(rng.choices([*TREE_WORDS, "12"], k=length))
        )

    return [
        (line_id, *position, generate_line())
        for line_id, position in enumerate(positions)
    ]


def test_raw_text_is_scanned_once(spark, sample_dir):
    with recorded_plans() as plans:
        top_phrases(spark, sample_dir)
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bline#", "".join(plans))) == 1
