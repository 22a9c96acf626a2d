"""Packs token sequences of limited length: large pieces are matched in pairs, small ones best-fit the gaps.

The number of bins depends only on how many pieces there are of each length, so the packing is planned on that
histogram, which has at most `capacity` rows for any corpus. Spark then looks up each piece's place by its length
and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.tables import number_rows
from spreadbook.llm.tokens import encoder, sized_batches, tokenizer_json

CAPACITY = 1024
END_OF_TEXT = 2


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first piece, first bin, pieces in each bin, offset in the bin).

    Pieces longer than a third of the capacity go at most two to a bin. From the longest on, each is matched with
    the longest other one that fits, which gives the most pairs. The rest go, longest first, into the smallest gap
    that holds them, and into new bins when none does. `counts` maps lengths from 1 to `capacity` to how many
    pieces have them.
    """
    left, placed, slots, bins = Counter(counts), Counter(), [], 0
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: first bin, number of bins

    def place(length: int, first: int, n: int, each: int, offset: int) -> None:
        slots.append((length, placed[length], first, each, offset))
        placed[length] += n * each
        left[length] -= n * each

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            fits = (x for x in large if x <= length and x + length <= capacity and left[x] > (x == length))
            partner = next(fits, None)
            if partner == length:
                n = left[length] // 2
                place(length, bins, n, 2, 0)
            else:
                n = min(left[length], left[partner]) if partner else left[length]
                place(length, bins, n, 1, 0)
                if partner:
                    place(partner, bins, n, 1, length)
            gaps[capacity - length - (partner or 0)].append((bins, n))
            bins += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        for gap in range(length, capacity + 1):
            while left[length] and (gaps[gap] or gap == capacity):
                if not gaps[gap]:
                    n = -(-left[length] // (capacity // length))
                    gaps[gap].append((bins, n))
                    bins += n
                first, n = gaps[gap].pop()
                each = min(gap // length, left[length])
                full = min(n, left[length] // each)
                place(length, first, full, each, capacity - gap)
                gaps[gap - each * length].append((first, full))
                if n > full:
                    gaps[gap].append((first + full, n - full))
    return slots


def pack(pieces: DataFrame, key: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to `pieces`, which have a `length` from 1 to `capacity`.

    `key` names columns that tell the pieces apart. Places in a sequence are gapless from 0. `pieces` is read
    several times: checkpoint a costly one. An empty table gives an empty one.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = np.array(sorted(plan_bins(counts, capacity)), np.int64).reshape(-1, 5)
    starts = (slots[:, 0] << 48) + slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, at = length.to_numpy(np.int64), number.to_numpy(np.int64)
        _, first, first_bin, each, offset = slots[np.searchsorted(starts, (size << 48) + at, side="right") - 1].T
        return pd.DataFrame({"sequence_id": first_bin + (at - first) // each, "offset": offset + (at - first) % each * size})

    numbered = number_rows(pieces, ["length"], key, "_number")
    return numbered.withColumn("_place", place("length", "_number")).select(*pieces.columns, "_place.*")


def token_pieces(documents: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length and the CRC-32 of its ids.

    A document's ids end with an end-of-text id, so an empty or null text has one id. Documents longer than the
    capacity are cut into full pieces; the first one takes what is over.
    """
    definition = tokenizer_json(tokenizer)
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches):
        for batch in sized_batches(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(definition).encode(batch["text"])):
                ids += end
                n, start = len(ids) // 4, 0
                for piece in range(-(-n // capacity)):
                    stop = start + ((n - 1) % capacity + 1 if piece == 0 else capacity)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start = stop
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Packs all documents into few sequences of at most `capacity` tokens; one row for each piece."""
    return pack(token_pieces(documents, capacity, tokenizer).checkpoint(), ["doc_id", "piece"], capacity)
