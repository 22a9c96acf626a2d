"""Finds passages of a benchmark in documents, also slightly edited ones.

Texts are compared by their letters and digits in lower case. An item of m characters with at most e edits keeps at
least m + 1 - q - q * e of its q-grams, and those lie on close diagonals (place in the document less place in the
item). Shared q-grams are counted in overlapping bands of diagonals; only bands that reach the number are aligned.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.tokens import small_batches

Q = 10
#: Edits allowed for each character of an item.
EDITS = 0.05
#: Characters of the benchmark that go to every task at once; a longer benchmark is searched for in several passes.
BLOCK_CHARS = 4_000_000
PASSAGES = "array<struct<item_id: long, edits: int, start: int, end: int>>"


@cache
def _counted() -> np.ndarray:
    return np.array([chr(i).isalnum() for i in range(1 << 16)])


def characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits of a text in lower case, as code points, and their places in the text."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(x if len(x.lower()) > 1 else x.lower() for x in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), "<u4")
    places = np.flatnonzero(_counted()[np.minimum(codes, 0xFFFF)])
    return codes[places], places


def grams(codes: np.ndarray, size: int = Q) -> np.ndarray:
    """A 64-bit hash of the `size` characters from each place on."""
    hashes = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(hashes)]
    return hashes * np.uint64(0xFF51AFD7ED558CCD)


def align(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """The fewest edits that turn the item into a part of the text, and where that part ends.

    Only diagonals from `low` to `high` are looked at. The part may start anywhere.
    """
    width = high - low + 1
    padded = np.full(len(item) + width, -1, np.int64)
    begin, end = max(low, 0), min(low + len(padded), len(text))
    padded[begin - low : max(end, begin) - low] = text[begin : max(end, begin)]
    steps, costs = np.arange(width), np.zeros(width, np.int64)
    for i, character in enumerate(item.astype(np.int64)):
        changed = costs + (padded[i : i + width] != character)
        changed[:-1] = np.minimum(changed[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(changed - steps) + steps
    return int(costs.min()), int(low + len(item) + costs.argmin())


class Benchmark:
    """The q-grams of some items, searched for in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in items]
        self.items = [characters(text)[0] for _, text in items]
        hashes = [grams(x) for x in self.items]
        every = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.owner = np.repeat(np.arange(len(items)), [len(x) for x in hashes])[order]
        self.place = np.concatenate([*(np.arange(len(x)) for x in hashes), np.zeros(0, int)])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True
        sizes = np.array([len(x) for x in self.items], int)
        self.edits = (EDITS * sizes).astype(int)
        self.least = np.maximum(sizes + 1 - Q - Q * self.edits, 1)
        # Items too short for q-grams, by their length and the hash of the whole.
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, own in enumerate(self.items):
            if 0 < len(own) < Q:
                self.short.setdefault(len(own), {}).setdefault(int(grams(own, len(own))[0]), []).append(i)

    def _find_short(self, codes: np.ndarray, places: np.ndarray) -> list[dict]:
        """Passages of the items that are too short for q-grams: the same characters, not cut out of a longer word."""
        found = []
        if not self.short:
            return found
        # Words go on where two characters touch, unless one is of a script that has no spaces between words.
        spaced = (codes < 0x0E00) | ((codes >= 0x10A0) & (codes < 0x1780)) | ((codes >= 0x1E00) & (codes < 0x2E80))
        goes_on = np.zeros(len(codes) + 1, bool)
        goes_on[1:-1] = (np.diff(places) == 1) & spaced[1:] & spaced[:-1]
        for size, known in self.short.items():
            hashes = grams(codes, size)
            at = np.flatnonzero(np.isin(hashes, np.fromiter(known, np.uint64)))
            for start in at[~goes_on[at] & ~goes_on[at + size]].tolist():
                for i in known[int(hashes[start])]:
                    if np.array_equal(codes[start : start + size], self.items[i]):
                        found.append({"item_id": self.ids[i], "edits": 0, "start": int(places[start]), "end": int(places[start + size - 1]) + 1})
        return found

    def find(self, text: str | None) -> list[dict]:
        """item_id, edits, start and end (in the text) of every passage."""
        codes, places = characters(text or "")
        return self._find_short(codes, places) + self._find_long(codes, places)

    def _find_long(self, codes: np.ndarray, places: np.ndarray) -> list[dict]:
        hashes = grams(codes)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        first, last = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        times = last - first
        if not times.sum():
            return []
        hit = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, diagonal = self.owner[hit], np.repeat(at, times) - self.place[hit]
        # Band b of an item with e edits has the diagonals from b * (e + 1) on, 2 * (e + 1) of them.
        band = diagonal // (self.edits[item] + 1)
        keys, counts = np.unique(np.concatenate([item, item]) * (1 << 40) + np.concatenate([band, band - 1]) + (1 << 39), return_counts=True)
        items, bands = keys >> 40, (keys & ((1 << 40) - 1)) - (1 << 39)
        found = {}
        for i, b in zip(*(x[counts >= self.least[items]] for x in (items, bands))):
            own, e = self.items[i], int(self.edits[i])
            low, high = int(b) * (e + 1) - e, (int(b) + 2) * (e + 1) + e
            edits, end = align(own, codes, low, high)
            if edits <= e:
                # The same alignment from the back gives the start.
                size = len(codes)
                _, back = align(own[::-1], codes[:end][::-1], 0, 2 * e)
                start, end = max(end - back, 0), min(end, size)
                found[int(i), int(places[start])] = {"item_id": self.ids[i], "edits": edits, "start": int(places[start]), "end": int(places[end - 1]) + 1}
        return list(found.values())


def _blocks(benchmark: DataFrame):
    """The benchmark's items in lists of limited size. Items without a letter or digit are left out."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        if not len(characters(row["text"])[0]):
            continue
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds `passages` to every document: item_id, edits, and start and end in the text of each benchmark item in it.

    An item counts as a whole, with edits to at most one in twenty of its letters and digits. One of fewer than Q
    letters and digits counts where the same ones stand as whole words, so an item that is a common word marks every
    text with that word. A document without any passage, or with null text, has an empty array. A column named passages is replaced.
    """
    documents = documents.withColumn("passages", F.array().cast(PASSAGES))
    types = documents.schema
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    for items in _blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(items)  # at most BLOCK_CHARS and one item

        def search(batches, shared=shared):
            known = Benchmark(shared.value)
            for batch in small_batches(batches):
                before = batch["passages"].to_pylist()
                found = pa.array([x + known.find(text) for x, text in zip(before, batch["text"].to_pylist())], kind)
                yield pa.RecordBatch.from_arrays([found if x == "passages" else batch[x] for x in batch.schema.names], batch.schema.names)

        documents = documents.mapInArrow(search, types)
    return documents


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any passage of the benchmark."""
    return find_passages(documents, benchmark).where(F.size("passages") == 0).drop("passages")
