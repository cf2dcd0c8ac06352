"""Tests that operators handle invalid UTF-8, which Spark strings can hold. Inputs are synthetic."""

import pytest

from farelens.llm import (
    bpe,
    html_extraction,
    line_dedup,
    near_duplicates,
    substring_dedup,
)
from tests.llm.made_up import generate_text

BYTE_TOKENIZER = bpe.Tokenizer({bytes([byte]): byte for byte in range(256)})
OPERATORS = {
    "bpe": lambda df: bpe.encode_and_decode(df, BYTE_TOKENIZER),
    "html": lambda df: html_extraction.extract_main_text(df, "text", "text"),
    "lines": line_dedup.dedup_lines,
    "simhash": near_duplicates.near_duplicate_groups,
    "spans": substring_dedup.remove_repeated_spans,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_does_not_crash_python_workers(frame, name):
    invalid_utf8 = b"//\xff\xe6\xbc " + generate_text(1, 20).encode() + b" \xed\xa0\x80"
    df = frame(
        [(1, invalid_utf8), (2, invalid_utf8 + b"x")], "doc_id long, text binary"
    )
    assert (
        len(OPERATORS[name](df.selectExpr("doc_id", "string(text) AS text")).collect())
        == 2
    )
