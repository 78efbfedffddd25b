"""Vectorised hashing of words and word shingles for tasks that handle Arrow batches of texts.

Words are runs of bytes other than ASCII white space (``\\x20`` and ``\\x09-\\x0D``) of the
text with A-Z lower-cased. Every word gets a 64-bit hash from prefix sums over the bytes,
so a batch of texts is hashed without a Python loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE_BYTES = 1 << 20  # bytes hashed at once; a longer word is hashed in one piece of its own length
GROUP_BYTES = 2 << 20  # texts handled together

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.array(0xD6E8FEB86659FD93, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(32))) * np.array(0xD6E8FEB86659FD93, dtype=np.uint64)
    return x ^ (x >> np.uint64(32))


def _powers(name: str, base: int, length: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least ``length`` of them."""
    known = _POWERS.get(name)
    if known is None or len(known) < length:
        steps = np.full(max(length, PIECE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if length <= PIECE_BYTES + 1:
            _POWERS[name] = known
    return known


def hash_words(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(start offset, hash) of every word of a lower-cased buffer."""
    data = np.frombuffer(buffer, dtype=np.uint8)
    space = np.ones(len(data) + 2, dtype=np.int8)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(np.diff(space))
    starts, ends = edges[0::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + PIECE_BYTES, side="right")))
        piece = data[first:ends[j - 1]]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * _powers("up", _BASE, len(piece))[:len(piece)], out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        hashes[i:j] = (sums[e] - sums[s]) * _powers("down", pow(_BASE, -1, 1 << 64), len(piece))[s]
        i = j
    return starts, mix(hashes)


def grouped(texts: list[bytes | None], together: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about so many bytes together."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t) + 1 if t else 1
        if size >= together:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_sequences(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; null and blank texts have none."""
    for a, b in grouped(texts):
        part = [t or b"" for t in texts[a:b]]
        starts, hashes = hash_words(b"\n".join(part).lower())
        begins = np.cumsum([0] + [len(t) + 1 for t in part])
        cuts = np.searchsorted(starts, begins)
        for i in range(len(part)):
            yield hashes[cuts[i]:cuts[i + 1]]


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run of its own length."""
    if not len(words):
        return words
    run = min(size, len(words))
    total = np.full(len(words) - run + 1, (run * _BASE) & _MASK, dtype=np.uint64)
    for j in range(run):
        total += words[j:len(words) - run + 1 + j] * np.array(pow(_BASE, 2 * j + 3, 1 << 64), dtype=np.uint64)
    return np.unique(mix(total))
