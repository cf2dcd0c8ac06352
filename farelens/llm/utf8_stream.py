"""An incremental UTF-8 decoder for tokens that may end in the middle of a character."""

_BETWEEN, _BROKEN = "between characters", "broken"
_MAX_INCOMPLETE_BYTES = 3

# Well-formed byte sequences from the Unicode Standard (table 3-7). Maps each state to its valid
# byte ranges and their target states.
_BYTE_RANGES = {
    _BETWEEN: [
        (0x00, 0x7F, _BETWEEN),
        (0xC2, 0xDF, "one to come"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two to come"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two to come"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three to come"),
        (0xF4, 0xF4, "after F4"),
    ],
    "one to come": [(0x80, 0xBF, _BETWEEN)],
    "two to come": [(0x80, 0xBF, "one to come")],
    "three to come": [(0x80, 0xBF, "two to come")],
    "after E0": [(0xA0, 0xBF, "one to come")],
    "after ED": [(0x80, 0x9F, "one to come")],
    "after F0": [(0x90, 0xBF, "two to come")],
    "after F4": [(0x80, 0x8F, "two to come")],
}
_NEXT_STATE = {
    (state, byte): target
    for state, ranges in _BYTE_RANGES.items()
    for min_byte, max_byte, target in ranges
    for byte in range(min_byte, max_byte + 1)
}


class Utf8Stream:
    """Streaming decoder that emits each character as soon as its bytes are complete.

    Invalid bytes are replaced with U+FFFD. The output does not depend on chunk boundaries.
    """

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk, buffering any incomplete trailing character."""
        data = self._unfinished + chunk
        complete_length = len(data) - _incomplete_suffix_length(data)
        self._unfinished = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer: return U+FFFD if the stream ends mid-character, else an empty string."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")


def _incomplete_suffix_length(data: bytes) -> int:
    """Return the number of trailing bytes that form a valid but incomplete UTF-8 sequence.

    The state machine resets at each character's first byte, so earlier bytes can be skipped.
    """
    state, length = _BETWEEN, 0
    for byte in data[-_MAX_INCOMPLETE_BYTES:]:
        if (state, byte) not in _NEXT_STATE:
            state, length = _BETWEEN, 0
        state = _NEXT_STATE.get((state, byte), _BROKEN)
        length = 0 if state in (_BETWEEN, _BROKEN) else length + 1
    return length
