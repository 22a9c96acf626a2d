"""Finds secrets in texts: by patterns, and by how well a string fits the formats of known credentials.

Formats are learned, not listed. Strings that the patterns find in a sample of documents are the labelled credentials of
each kind; a probabilistic automaton is inferred for each kind, and one for ordinary strings. Every long string of every
text is then scored by how much likelier a credential's automaton makes it than the ordinary one.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.automata import Automaton, likelihoods
from spreadbook.llm.tables import sample_rows
from spreadbook.llm.tokens import sized_batches
from spreadbook.llm.words import utf8

#: Patterns by kind, the least length of what their last group finds, and what a text must hold for a match.
PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6, "(?i)password|passwd|secret|token|api_?key"),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20, "AKIA[A-Z0-9]{16}"),
    "hex": (re.compile("([0-9a-f]{24,})"), 24, "[0-9a-f]{24}"),
}
INFERRED = "inferred"
#: Strings of at least so many of the characters of credentials are scored.
SHORTEST = 16
_PART = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-", np.uint8))
#: How much likelier, as a logarithm, a string must be as a credential. There are far more ordinary strings.
LEAST_RATIO = 14.0
#: Documents that are searched for examples, about, and examples of each kind.
SAMPLE_ROWS, EXAMPLES = 50_000, 2_000
SPANS = "array<struct<kind: string, start: long, end: long>>"


class Formats(NamedTuple):
    """The tables of the automata of each kind of credential, and of ordinary strings."""

    credentials: dict
    ordinary: tuple | None


def _matches(texts: pa.Array) -> list[list[tuple[str, re.Match]]]:
    """What the patterns find in each text, by kind."""
    found = [[] for _ in range(len(texts))]
    for kind, (pattern, least, needed) in PATTERNS.items():
        at = np.flatnonzero(pc.match_substring_regex(texts, needed).fill_null(False).to_numpy(zero_copy_only=False))
        for i, text in zip(at.tolist(), texts.take(pa.array(at)).to_pylist()):
            found[i] += [(kind, x) for x in pattern.finditer(text) if x.end(1) - x.start(1) >= least]
    return found


def _long_strings(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the long strings of texts start, and their sizes. Points and dashes around them don't belong to them."""
    part = np.zeros(len(data) + 2, bool)
    part[1:-1] = _PART[data]
    starts, ends = np.flatnonzero(part[1:] & ~part[:-1]), np.flatnonzero(part[:-1] & ~part[1:])
    # Texts that follow each other without a gap are cut apart.
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    inner = np.unique(inner[part[inner] & part[inner + 1]])
    starts, ends = np.sort(np.append(starts, inner)), np.sort(np.append(ends, inner))
    long = ends - starts >= SHORTEST
    starts, ends = starts[long], ends[long]
    around = np.isin(data, np.frombuffer(b".-", np.uint8))
    while len(starts) and (trim := (ends > starts) & around[starts]).any():
        starts = starts + trim
    while len(starts) and (trim := (ends > starts) & around[ends - 1]).any():
        ends = ends - trim
    long = ends - starts >= SHORTEST
    return starts[long], (ends - starts)[long]


def _characters(data: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text that each place in the bytes belongs to, and its place there in code points."""
    before = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    text = np.searchsorted(bounds, at, "right") - 1
    return text, before[at] - before[bounds[text]]


def learn_formats(documents: DataFrame, sample: int = SAMPLE_ROWS, examples: int = EXAMPLES) -> Formats:
    """Infers the formats from about `sample` documents and at most `examples` different strings of each kind.

    Which ones are taken depends on their hashes only, so the same documents give the same formats.
    """

    def label(batches):
        for batch in sized_batches(batches):
            texts = batch["text"].cast(pa.large_string())
            kinds, strings, known = [], [], set()
            for found in _matches(texts):
                for kind, x in found:
                    kinds.append(kind)
                    strings.append(x[1])
                    known.add(x[1])
            data, bounds = utf8(texts)
            for start, size in zip(*(x.tolist() for x in _long_strings(data, bounds))):
                string = data[start : start + size].tobytes().decode()
                if not any(x in string for x in known):
                    kinds.append("")
                    strings.append(string)
            yield pa.RecordBatch.from_pydict({"kind": pa.array(kinds, pa.string()), "example": pa.array(strings, pa.string())})

    found = sample_rows(documents.select("doc_id", "text"), "doc_id", sample).select("text").mapInArrow(label, "kind string, example string")
    distinct = found.where(F.length("example") <= 500).distinct().checkpoint()
    learned = {}
    for kind in sorted(x.kind for x in distinct.select("kind").distinct().collect()):
        some = sample_rows(distinct.where(F.col("kind") == kind), "example", examples)
        learned[kind] = Automaton(sorted(x.example.encode() for x in some.select("example").collect())).tables()
    return Formats({kind: x for kind, x in learned.items() if kind}, learned.get(""))


def find_secrets(documents: DataFrame, formats: Formats, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """doc_id and `secrets` of every document: spans in code points with their kind, by start and kind.

    Kinds are those of PATTERNS, and INFERRED for strings that only their format gives away. A span of a pattern stays
    whatever its format; an inferred one never overlaps it. Null and empty texts have no secrets.
    """

    def search(batches):
        for batch in sized_batches(batches):
            texts = batch["text"].cast(pa.large_string())
            spans = [[(x.start(), order, kind, x.end()) for order, kind in enumerate(PATTERNS) for k, x in found if k == kind] for found in _matches(texts)]
            data, bounds = utf8(texts)
            starts, sizes = _long_strings(data, bounds)
            if len(starts) and formats.credentials:
                best = np.max([likelihoods(x, data, starts, sizes) for x in formats.credentials.values()], axis=0)
                # Strings like neither kind of example must at least be likelier than bytes drawn at random.
                usual = -np.log(256) * sizes
                if formats.ordinary:
                    usual = np.maximum(usual, likelihoods(formats.ordinary, data, starts, sizes))
                likely = best - usual >= least_ratio
                text, places = _characters(data, bounds, starts[likely])
                for i, start, size in zip(text.tolist(), places.tolist(), sizes[likely].tolist()):
                    if all(start + size <= x[0] or x[3] <= start for x in spans[i]):
                        spans[i].append((start, len(PATTERNS), INFERRED, start + size))
            rows = [[{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(x)] for x in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id long, secrets {SPANS}")
