"""Test incremental UTF-8 decoding against one-shot decoding. The malformed bytes are synthetic."""

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm.utf8_stream import Utf8Stream

# Boundary values of the UTF-8 byte ranges.
BOUNDARY_BYTES = bytes.fromhex("7f 80 8f 90 9f a0 bf c1 c2 e0 e1 ed ef f0 f1 f4 f5")


def decode_chunks(chunks):
    stream = Utf8Stream()
    return [*map(stream.feed, chunks), stream.finish()]


def test_decodes_boundary_sequences_byte_by_byte():
    for sequence in product(BOUNDARY_BYTES, repeat=4):
        text = "".join(decode_chunks(bytes([byte]) for byte in sequence))
        assert text == bytes(sequence).decode(errors="replace")


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.sampled_from(BOUNDARY_BYTES)).map(bytes)))
def test_output_is_independent_of_chunk_boundaries(chunks):
    assert "".join(decode_chunks(chunks)) == b"".join(chunks).decode(errors="replace")


def test_buffers_only_valid_incomplete_sequences():
    assert decode_chunks([b"a\xe6\xbc", b"", b"\xa2\xf0"]) == ["a", "", "漢", "�"]
    assert decode_chunks([b"\xed\xa0", b"\xc0"]) == ["��", "�", ""]
