"""Test separator-based token counting against a sequential reference scan."""

import numpy as np
import pytest

from termtally.llm.token_counts import count_tokens
from tests.support import collect_sorted_rows, write_files

SEPARATOR_TOKEN_ID = 257


def reference_token_counts(file_name, tokens):
    rows, start = [], 0
    for offset, token in enumerate(tokens):
        if token == SEPARATOR_TOKEN_ID:
            rows.append((file_name, len(rows), start, offset - start, True))
            start = offset + 1
    if start < len(tokens):
        rows.append((file_name, len(rows), start, len(tokens) - start, False))
    return rows


@pytest.mark.parametrize("dtype, block_tokens", [("<u2", 7), (">u4", 1 << 21)])
def test_counts_tokens_in_documents_spanning_blocks_and_sections(
    spark, tmp_path, dtype, block_tokens
):
    files = {
        # Token 256 followed by 1 contains the separator's bytes, but not aligned to a token boundary.
        "mixed.bin": np.random.default_rng(0).choice(
            [SEPARATOR_TOKEN_ID, 256, 1], 900, p=[0.1, 0.5, 0.4]
        ),
        "deep/one long+%.bin": [SEPARATOR_TOKEN_ID, *[5] * 300, SEPARATOR_TOKEN_ID],
        "open.bin": [5] * 70,
        "exact.bin": [*[5] * 6, SEPARATOR_TOKEN_ID] * 3,
        "separators.bin": [SEPARATOR_TOKEN_ID] * 15,
        "empty.bin": [],
    }
    contents = {
        name: np.array(tokens, dtype).tobytes() for name, tokens in files.items()
    }
    token_dir = write_files(tmp_path / "tokens", contents | {"_notes": b"odd"})
    counts_df = count_tokens(
        spark, token_dir, SEPARATOR_TOKEN_ID, dtype, block_tokens, blocks_per_section=3
    )
    assert collect_sorted_rows(counts_df) == sorted(
        row for file in files.items() for row in reference_token_counts(*file)
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert (
        collect_sorted_rows(count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID))
        == []
    )


def test_rejects_truncated_file_and_out_of_range_separator(spark, tmp_path):
    token_dir = write_files(tmp_path / "tokens", {"torn.bin": b"abc"})
    with pytest.raises(Exception, match="Ends inside a token id: torn.bin"):
        count_tokens(spark, token_dir, SEPARATOR_TOKEN_ID)
    with pytest.raises(ValueError, match="separator"):
        count_tokens(spark, token_dir, 70_000)
