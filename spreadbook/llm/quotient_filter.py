"""Counts of word n-grams in counting quotient filters, which lose nothing.

An n-gram is a row of up to three 64-bit word numbers. An invertible permutation spreads it evenly. The upper bits of
the result, the quotient, aren't stored: entries are sorted, and a filter only says how many entries each quotient has.
The rest, the remainder, is stored in full, so n-grams can be read back and never share a counter. Filters with the
same ranges merge by range.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spreadbook.llm.shingles import mix

#: Bytes that the remainder of an n-gram's first column takes. The quotient has the other bits, or more if there are more ranges.
KEPT_BYTES = 6


class Counts(NamedTuple):
    """Permuted n-grams in ascending order, as columns, and how often each occurs."""

    columns: list[np.ndarray]
    counts: np.ndarray


def permute(words: list[np.ndarray]) -> list[np.ndarray]:
    """Spreads n-grams evenly over the first column; the other columns stay."""
    spread = np.zeros(1, np.uint64)
    for column in reversed(words[1:]):
        spread = mix(column + spread)
    return [mix(words[0] ^ spread), *words[1:]]


def restore(columns: list[np.ndarray]) -> list[np.ndarray]:
    """The n-grams that permute() was given."""
    spread = np.zeros(1, np.uint64)
    for column in reversed(columns[1:]):
        spread = mix(column + spread)
    return [unmix(columns[0]) ^ spread, *columns[1:]]


def unmix(x: np.ndarray) -> np.ndarray:
    """The number that mix() was given."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


def count(columns: list[np.ndarray], counts: np.ndarray | None = None) -> Counts:
    """Sorts permuted n-grams and adds up the counts of equal ones; without counts, each row counts once."""
    if not len(columns[0]):
        return Counts(columns, np.zeros(0, np.int64))
    order = np.argsort(columns[0], kind="stable")
    same = columns[0][order[1:]] == columns[0][order[:-1]]
    equal = np.logical_and.reduce([same] + [x[order[1:]] == x[order[:-1]] for x in columns[1:]])
    if (same != equal).any():  # different n-grams share their first column
        order = np.lexsort(columns[::-1])
        equal = np.logical_and.reduce([x[order[1:]] == x[order[:-1]] for x in columns])
    firsts = np.flatnonzero(np.append(True, ~equal))
    if counts is None:
        sums = np.diff(np.append(firsts, len(order)))
    else:
        sums = np.add.reduceat(counts[order], firsts)
    return Counts([x[order[firsts]] for x in columns], sums)


def _quotient_bits(range_bits: int) -> int:
    return max(64 - 8 * KEPT_BYTES, range_bits)


def filters(entries: Counts, range_bits: int):
    """Cuts counted n-grams into 2 ** range_bits ranges of quotients; yields each range that has some, and its filter."""
    first, bits = entries.columns[0], _quotient_bits(range_bits)
    quotients = (first >> np.uint64(64 - bits)).astype(np.int64)
    ends = np.searchsorted(quotients, np.arange(1, (1 << range_bits) + 1) << (bits - range_bits))
    remainders = first.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES]
    start = 0
    for number, end in enumerate(ends.tolist()):
        if end > start:
            some = slice(start, end)
            slots = np.bincount(quotients[some] - (number << (bits - range_bits)), minlength=1 << (bits - range_bits))
            counts = entries.counts[some]
            yield number, {
                "slots": slots.astype("<u4").tobytes(),
                "remainders": remainders[some].tobytes() + b"".join(x[some].astype("<u8").tobytes() for x in entries.columns[1:]),
                # Small counts take a byte; larger ones follow in full.
                "counts": np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype("<i8").tobytes(),
            }
        start = end


def read(number: int, range_bits: int, slots: bytes, remainders: bytes, counts: bytes) -> Counts:
    """The counted n-grams of a range's filter."""
    sizes, bits = np.frombuffer(slots, "<u4"), _quotient_bits(range_bits)
    n = int(sizes.sum())
    first = np.zeros((n, 8), np.uint8)
    first[:, :KEPT_BYTES] = np.frombuffer(remainders, np.uint8, n * KEPT_BYTES).reshape(n, KEPT_BYTES)
    quotients = np.repeat(np.arange(len(sizes), dtype=np.uint64) + np.uint64(number << (bits - range_bits)), sizes)
    first = first.view("<u8").ravel() | (quotients << np.uint64(64 - bits))
    others = np.frombuffer(remainders, "<u8", offset=n * KEPT_BYTES).reshape(-1, n)
    small = np.frombuffer(counts, np.uint8, n).astype(np.int64)
    small[small == 255] = np.frombuffer(counts, "<i8", offset=n)
    return Counts([first, *others], small)


def merge(parts: list[Counts]) -> Counts:
    """One sorted list with the added counts of several."""
    return count([np.concatenate(x) for x in zip(*(p.columns for p in parts))], np.concatenate([p.counts for p in parts]))
