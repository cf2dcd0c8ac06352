"""Plain Python reference implementations of the corpus operators, independent of the library."""

import base64
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import regex
import tiktoken
import xxhash

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())


def sliding_windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def bitwise_majority(hashes):
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def simhash(text, width=3):
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(tokens, min(width, len(tokens))) if tokens else []
    return bitwise_majority(
        [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    )


def find_hamming_pairs(fingerprints, max_distance):
    """Return index pairs (i, j), i < j, of unsigned fingerprints within a Hamming distance."""
    values = np.array(fingerprints, np.uint64)
    return [
        (int(i), j)
        for j in range(len(values))
        for i in np.flatnonzero(
            np.bitwise_count(values[:j] ^ values[j]) <= max_distance
        )
    ]


def smallest_reachable(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def near_duplicate_groups(documents, max_distance=2):
    """Return (id, hex fingerprint, smallest reachable id) for (id, text) rows with distinct ids."""
    ids = [doc_id for doc_id, _ in documents]
    hashes = [simhash(text) for _, text in documents]
    roots = smallest_reachable(
        ids, [(ids[a], ids[b]) for a, b in find_hamming_pairs(hashes, max_distance)]
    )
    return [
        (doc_id, f"{value:016x}", roots[doc_id]) for doc_id, value in zip(ids, hashes)
    ]


def levenshtein(left, right):
    code_points = np.array([ord(char) for char in left])
    offsets = np.arange(len(left) + 1)
    row = offsets
    for i, char in enumerate(right, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def common_subsequence_lengths(text, candidates):
    char_masks = Counter()
    full_mask = (1 << len(text)) - 1
    for i, char in enumerate(text):
        char_masks[char] |= 1 << i
    for candidate in candidates:
        unmatched = full_mask
        for char in candidate:
            matched = unmatched & char_masks[char]
            unmatched = (unmatched + matched) | (unmatched - matched)
        yield len(text) - (unmatched & full_mask).bit_count()


def find_similar_pairs(lines, min_similarity=0.8):
    """Yield all pairs of lines whose edit similarity is at least ``min_similarity``.

    The prefilters have no false negatives: one edit changes the length by at most one, affects at
    most two character bigrams, and removes at most one character from a common subsequence.
    """
    lines = sorted(lines, key=len)
    lengths = np.array([len(line) for line in lines])
    bigrams = np.zeros((len(lines), 509), "i4")
    for i, line in enumerate(lines):
        for first, second in sliding_windows(line, 2):
            bigrams[i, (ord(first) * 31 + ord(second)) % 509] += 1
        max_edits = int((1 - min_similarity) * len(line) + 1e-9)
        start = np.searchsorted(lengths, len(line) - max_edits)
        overlap = np.minimum(bigrams[start:i], bigrams[i]).sum(axis=1)
        candidates = [
            lines[start + n]
            for n in np.flatnonzero(overlap >= len(line) - 1 - 2 * max_edits)
        ]
        for candidate, lcs_length in zip(
            candidates, common_subsequence_lengths(line, candidates)
        ):
            if (
                lcs_length >= len(line) - max_edits
                and levenshtein(line, candidate) <= max_edits
            ):
                yield line, candidate


def remove_duplicate_lines(documents, min_similarity=0.8):
    """Return {id: text} with near-duplicate lines removed, for (id, text) rows with unique ids."""
    first_seen = {}
    for doc_id, text in sorted(documents):
        for i, line in enumerate(text.split("\n")):
            if words(line):
                first_seen.setdefault(
                    " ".join(tokenize_words(line) or words(line)), (doc_id, i)
                )
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in find_similar_pairs(first_seen, min_similarity)
    ]
    canonical_positions = set(smallest_reachable(first_seen.values(), edges).values())
    return {
        doc_id: "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if (doc_id, i) in canonical_positions or not words(line)
        )
        for doc_id, text in documents
    }


def max_window_similarity(text, item, width=5):
    """Return the highest weighted Jaccard similarity of an item to any item-sized text window."""
    width = min(width, len(tokenize_words(item)))
    item_ngrams, text_ngrams = (
        sliding_windows(tokenize_words(s), width) for s in (item, text)
    )
    item_counts = Counter(item_ngrams)
    windows = map(
        Counter, sliding_windows(text_ngrams, len(item_ngrams)) or [text_ngrams]
    )
    return max(
        (counts & item_counts).total() / (counts | item_counts).total()
        for counts in windows
    )


def find_base_secrets(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def remove_duplicate_windows(documents, width=13):
    """Return {id: words} outside n-grams seen in lower ids, for (id, text) rows with unique ids."""
    seen, words_by_id = set(), {}
    for doc_id, text in sorted(documents):
        tokens = words(text)
        ngrams = [" ".join(window) for window in sliding_windows(tokens, width)]
        removed = {
            i + n
            for i, window in enumerate(ngrams)
            if window in seen
            for n in range(width)
        }
        words_by_id[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed
        ]
        seen.update(ngrams)
    return words_by_id


def top_k(queries, vectors, k):
    """Return each query's top k as (query id, rank, id, score), given {id: integer vector} maps."""
    results = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, n + 1, match_id, -neg_score)
            for n, (neg_score, match_id) in enumerate(sorted(scores)[:k])
        ]
    return results


def get_rank_file_path(name="byte_bpe_multi_50k.tiktoken"):
    return Path(os.environ["TOKENIZER_DIR"], name)


def build_tiktoken_encoding(ranks=None):
    if ranks is None:
        entries = map(bytes.split, get_rank_file_path().read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
