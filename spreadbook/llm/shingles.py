"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
_BYTE = np.arange(256)
_SPACE = np.isin(_BYTE, [9, 10, 11, 12, 13, 32])
#: A random number for each byte, the same for A-Z as for a-z; white space counts as nothing.
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_CODES[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x2545F4914F6CDD1D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit numbers over all bits; no two numbers get the same result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The ascending distinct 64-bit hashes of each text's shingles of five words in a row.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of one to four words has one
    shingle of all its words; a text without words, or null, has none.
    """
    raw = [(text or "").encode("utf-8", "replace") + b" " for text in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.cumsum([len(x) for x in raw])
    words = np.searchsorted(starts, ends) - np.searchsorted(starts, ends - [len(x) for x in raw])
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(lengths.max(), _BASE), dtype=np.uint64)
    at = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], lengths)
    word = mix(np.add.reduceat(_CODES[data[starts[0] :]] * powers[at], starts - starts[0]))
    owner = np.repeat(np.arange(len(texts)), words)
    first = np.cumsum(words) - words
    # A short text's only shingle begins at its first word and takes in the words that it has.
    rows = np.concatenate([np.flatnonzero(owner[: -WORDS + 1] == owner[WORDS - 1 :]) if len(owner) >= WORDS else np.zeros(0, int), first[(words > 0) & (words < WORDS)]])
    hashes, padded = np.zeros(len(rows), np.uint64), np.append(word, np.zeros(WORDS, np.uint64))
    for i in range(WORDS):
        inside = rows + i < (first + words)[owner[rows]]
        hashes = hashes * _STEP + padded[rows + i] * inside
    hashes, owner = mix(hashes), owner[rows]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return np.split(hashes[new], np.searchsorted(owner[new], np.arange(1, len(texts))))
