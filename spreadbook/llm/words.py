"""Words of many texts at once, as Arrow arrays over the texts' UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spreadbook.llm.shingles import mix

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEYS = np.random.default_rng(23).integers(1, 1 << 63, 256, dtype=np.uint64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins, with the end of the last. A null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The maximal runs of bytes that are `inside`, with A-Z in lower case, and where they start. None crosses a text's end."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[:-1][np.diff(bounds) > 0]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    kept = _LOWER[data[inside]]
    offsets = np.append(np.flatnonzero(begins[inside]), len(kept)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(kept)]), starts


def lengths(words: pa.Array) -> np.ndarray:
    """The number of code points of each word."""
    data, bounds = utf8(words.cast(pa.large_string()))
    return np.diff(np.append(0, np.cumsum((data & 0xC0) != 0x80))[bounds])


def numbers(words: pa.Array, seed: int) -> np.ndarray:
    """A 64-bit number for each word. Words share one hardly ever; with another seed, other words do."""
    data, bounds = utf8(words.cast(pa.large_string()))
    sizes = np.diff(bounds)
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(bounds[:-1], sizes).astype(np.uint64)
    each = mix(_KEYS[data] + (place + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    sums = np.zeros(len(words), np.uint64)
    if len(data):
        sums[sizes > 0] = np.add.reduceat(each, bounds[:-1][sizes > 0])
    return mix(sums)
