"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (Berglund et al., "Constructing a BPE Tokenization DFA", 2024). A nondeterministic transducer
can therefore end a token wherever a vocabulary entry is allowed to follow the previous token. Its
runs form a tree, since every input prefix has exactly one encoding.

A deterministic state is the subtree where the active runs still diverge: the pending bytes and
the token ending at each of them. Tokens are emitted as soon as all active runs share them, so
lookahead is bounded by the vocabulary. Merge ranks are only used when a transition is first
compiled.
"""

from collections.abc import Mapping

MAX_TRANSITIONS = 600_000
START = 0

Tokens = tuple[int, ...]

_NO_MERGE = float("inf")


class Transducer:
    """BPE encoder backed by a merge rank table, which must contain all 256 single bytes.

    States are multiples of 256, so ``state + byte`` identifies a transition. Only ``START`` and
    the state most recently returned by ``feed`` are valid.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._max_transitions = max_transitions
        self._start_afresh()

    def encode(self, piece: bytes) -> list[int]:
        """Encode a piece as token ids. A piece in the vocabulary is always a single token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        state, token_ids = self.feed(START, piece)
        token_ids += self.finish(state)
        return token_ids

    def feed(self, state: int, data: bytes) -> tuple[int, list[int]]:
        """Consume more bytes of a piece and return the new state and any finalised token ids."""
        token_ids = []
        for byte in data:
            state, emitted = self._transitions.get(state + byte) or self._compile(
                state, byte
            )
            token_ids += emitted
        return state, token_ids

    def finish(self, state: int) -> Tokens:
        """Return the tokens still pending at the end of a piece."""
        return self._finals[state >> 8]

    def _compile(self, state: int, byte: int) -> tuple[int, Tokens]:
        """Compute one transition by subset construction and cache it."""
        pending, end_tokens = self._pending[state >> 8], self._ends[state >> 8]
        if len(self._transitions) >= self._max_transitions:
            self._start_afresh()
            state = self._state(pending, end_tokens)

        pending += bytes((byte,))
        for start in range(len(pending)):
            token = pending[start:]
            if token in self._ranks and self._can_follow(
                end_tokens[start - 1] if start else None, token
            ):
                end_tokens += (self._ranks[token],)
                break

        # Backtrack from the start of each active run's last token to their lowest common ancestor.
        active = {
            start
            for start in range(len(pending) + 1)
            if pending[start:] in self._unfinished
        }
        while len(active) > 1:
            rightmost = max(active)
            active.remove(rightmost)
            active.add(rightmost - len(self._tokens[end_tokens[rightmost - 1]]))
        (prefix_length,) = active

        target = self._state(pending[prefix_length:], end_tokens[prefix_length:])
        transition = self._transitions[state + byte] = target, self._run_to(
            prefix_length, end_tokens
        )
        return transition

    def _state(self, pending: bytes, end_tokens: Tokens) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._states) << 8
            self._pending.append(pending)
            self._ends.append(end_tokens)
            self._finals.append(self._run_to(len(end_tokens), end_tokens))
        return self._states[pending]

    def _run_to(self, stop: int, end_tokens: Tokens) -> Tokens:
        """Return the encoding of the first ``stop`` pending bytes as an interned tuple."""
        run = ()
        while stop:
            run = (end_tokens[stop - 1], *run)
            stop -= len(self._tokens[run[0]])
        return self._runs.setdefault(run, run)

    def _can_follow(self, previous: int | None, token: bytes) -> bool:
        """Return whether BPE reproduces the token pair, or a lone first token, from its bytes."""
        cache = self._followers.setdefault(previous, {})
        rank = self._ranks[token]
        if rank not in cache:
            tokens = [token] if previous is None else [self._tokens[previous], token]
            cache[rank] = self._merged(b"".join(tokens)) == tokens
        return cache[rank]

    def _merged(self, data: bytes) -> list[bytes]:
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [
            get_rank(data[i : i + 2], _NO_MERGE) for i in range(len(data) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) is not _NO_MERGE:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return parts

    def _start_afresh(self) -> None:
        """Clear all cached states and transitions to keep memory bounded on any input."""
        self._states = {b"": START}
        self._pending, self._ends, self._finals = [b""], [()], [()]
        self._transitions: dict[int, tuple[int, Tokens]] = {}
        self._runs: dict[Tokens, Tokens] = {}
        self._followers: dict[int | None, dict[int, bool]] = {}
