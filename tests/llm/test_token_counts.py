"""Test separator-based token counting on files with known document lengths."""

import numpy as np
import pytest

from wickline.llm.token_counts import count_document_tokens, list_token_files

SEPARATOR = 0x0102
FILES_SCHEMA = "path string, length long, block string"


def write_tokens(path, lengths, token_type="<u2", tail=0):
    """Write a token file using filler IDs that match the separator if misaligned by one byte."""
    ids = [token for length in lengths for token in [0x0201] * length + [SEPARATOR]]
    np.array(ids + [7] * tail, token_type).tofile(path)


@pytest.mark.parametrize(
    "token_type, block_tokens", [("<u2", 1), (">u4", 7), ("<u2", 1 << 22)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    lengths_by_file = {"a b.bin": [0, 6, 0, 0, 5, 700, 1, 13], "c.bin": [3, 2]}
    for name, lengths in lengths_by_file.items():
        write_tokens(tmp_path / name, lengths, token_type)
    files_df = list_token_files(spark, str(tmp_path))
    token_counts = count_document_tokens(
        files_df, SEPARATOR, token_type, block_tokens
    ).collect()
    assert sorted(token_counts) == [
        (f"file:{tmp_path}/{name}", index, sum(lengths[:index]) + index, length, True)
        for name, lengths in lengths_by_file.items()
        for index, length in enumerate(lengths)
    ]


def test_handles_edge_case_files(spark, tmp_path):
    truncated, unterminated, empty = (
        str(tmp_path / name) for name in ("cut", "endless", "empty")
    )
    write_tokens(truncated, [2], tail=4)
    write_tokens(unterminated, [], tail=1_000_000)
    rows = [
        (truncated, 13),
        (truncated, 13),
        (unterminated, 2_000_000),
        (empty, 0),
        (None, 8),
        ("gone", None),
    ]
    files_df = spark.createDataFrame([(*row, "mine") for row in rows], FILES_SCHEMA)
    assert sorted(
        count_document_tokens(files_df, SEPARATOR, block_tokens=4096).collect()
    ) == [
        (truncated, 0, 0, 2, True),
        (truncated, 1, 3, 3, False),
        (unterminated, 0, 0, 1_000_000, False),
    ]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_document_tokens(
        list_token_files(spark, str(tmp_path)), SEPARATOR
    ).isEmpty()
