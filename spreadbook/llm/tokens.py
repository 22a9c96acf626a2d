"""Byte-level BPE token ids of whole texts, encoded once per distinct word."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_BYTE = np.arange(256)
_SPACE = np.isin(_BYTE, [9, 10, 11, 12, 13, 32])
#: Bytes that end a word when white space follows, unless they belong to a white-space character themselves.
_WORD = _BYTE > 32
#: First bytes, by length, of the UTF-8 characters among which there is white space.
_TWO, _THREE = _BYTE == 0xC2, np.isin(_BYTE, [0xE1, 0xE2, 0xE3])
#: Distinct pieces whose ids a worker remembers. With more, it keeps those of its latest batch.
REMEMBERED = 600_000
#: Longer pieces are not remembered, so that texts without spaces don't fill the memory.
REMEMBERED_BYTES = 64
#: Bytes of text that are encoded at once.
BATCH_BYTES = 8_000_000


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cuts texts before white space that follows a word; also returns where each text's pieces end.

    The byte-level pre-tokenizer never joins a word with the white space after it, so a text's ids are the ids of
    its pieces in a row. After a few characters, dashes for one, no cut is made, which only makes a piece longer.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    data = np.frombuffer(buffer, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    bounds = bounds - first
    spaces = np.flatnonzero(_SPACE[data])
    spaces = spaces[spaces > 2]
    cuts = spaces[_WORD[data[spaces - 1]] & ~_TWO[data[spaces - 2]] & ~_THREE[data[spaces - 3]]]
    is_start = np.zeros(len(data), bool)
    is_start[cuts] = is_start[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(is_start)
    ends = np.append(starts, len(data)).astype(np.int64)
    cut = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return cut, np.searchsorted(starts, bounds[1:])


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids. Equal words are encoded once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = self.ids = pa.array([], pa.large_binary())

    def _ids(self, words: pa.Array) -> pa.Array:
        """The ids of distinct pieces."""
        at = pc.index_in(words, value_set=self.words)
        missing = at.is_null()
        new = words.filter(missing)
        new_ids = []
        for at_once in range(0, len(new), 20_000):  # the tokenizer's results are large
            some = new[at_once : at_once + 20_000].cast(pa.large_string()).to_pylist()
            new_ids += [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        new_ids = pa.array(new_ids, pa.large_binary())
        place = np.where(missing, len(self.ids) + np.cumsum(missing) - 1, at.fill_null(0))
        ids = pa.concat_arrays([self.ids, new_ids]).take(pa.array(place))
        if len(self.words) + len(new) > REMEMBERED:
            self.words, self.ids, new, new_ids = self.words[:0], self.ids[:0], words, ids
        short = pc.less_equal(pc.binary_length(new), REMEMBERED_BYTES)
        self.words = pa.concat_arrays([self.words, new.filter(short)])
        self.ids = pa.concat_arrays([self.ids, new_ids.filter(short)])
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as bytes; a null text has none."""
        cut, ends = pieces(texts)
        distinct = cut.dictionary_encode()
        ids = self._ids(distinct.dictionary).take(distinct.indices)
        _, offsets, data = ids.buffers()
        if not len(ids):
            return [b""] * len(texts)
        bounds = np.frombuffer(offsets, np.int64)[np.append(0, ends)].tolist()
        return [bytes(memoryview(data)[a:b]) for a, b in zip(bounds, bounds[1:])]


@cache
def encoder(definition: str) -> Encoder:
    """One encoder for each worker process, which serves many tasks."""
    return Encoder(definition)


def small_batches(batches, rows: int = 500):
    """Cuts Arrow batches to a few hundred rows, fewer if texts are long, so that few are held as Python strings at once."""
    return sized_batches(batches, rows)


def sized_batches(batches, most: int | None = None):
    """Cuts Arrow batches to rows of about BATCH_BYTES together, but at least one row and no more than `most`.

    Workers outlive their tasks, so at the end the memory that Arrow no longer uses goes back to the system.
    """
    for batch in batches:
        rows = max(batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1), 1)
        rows = min(rows, most or rows)
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()
