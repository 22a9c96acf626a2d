"""Finds documents with nearly the same word shingles: an exact Jaccard join by T-occurrence search.

Two documents link when their shingle sets reach the similarity; the result is the connected component of each.

1. Documents with equal sets become one.
2. Sets that may link are brought together. Each set gets BANDS keys, each of four min-hashes of the whole set. Sets
   at similarity 0.8 share none of them less than once in ten billion pairs, whatever their sizes, and more similar
   ones still more rarely; sets that only share a passage hardly ever share a key. Sets connected by keys form a region.
3. In a region, an inverted index lists the sets that hold each shingle. A set that links with another must occur in
   at least T of its lists. DivideSkip merges the short lists, leaves out the longest ones, and looks the remaining
   candidates up in those by binary search. Overlaps are exact. Sets already connected aren't compared again.

A large region is cut into blocks, and each two blocks are searched by one task, so no task holds more than two.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.functions.joins import bounded_broadcast
from spreadbook.llm.components import components
from spreadbook.llm.shingles import mix, shingle_sets
from spreadbook.llm.tokens import small_batches

BANDS, HASHES = 50, 4
#: Shingles in a block.
BLOCK_SHINGLES = 1_500_000
_FLIPS, _FACTORS = np.random.default_rng(11).integers(1, 1 << 32, (2, BANDS * HASHES, 1), dtype=np.uint32) | np.uint32(1)
#: Shingles whose min-hashes are taken at once, so that the products stay in the processor's cache.
_AT_ONCE = 256


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """BANDS keys for each non-empty set."""
    lowest = np.full((len(sets), BANDS * HASHES), (1 << 32) - 1, np.uint32)
    for low, hashes in zip(lowest, sets):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), _AT_ONCE):
            np.minimum(low, ((short[at : at + _AT_ONCE] ^ _FLIPS) * _FACTORS).min(axis=1), out=low)
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for i in range(BANDS * HASHES):
        keys[:, i // HASHES] = mix(keys[:, i // HASHES] + lowest[:, i] + np.uint64(i))
    return keys.view(np.int64)


def _described(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, digest of the set and its keys; the last two are null for an empty set."""

    def describe(batches):
        for batch in small_batches(batches):
            sets = shingle_sets(batch["text"].to_pylist())
            full = [i for i, x in enumerate(sets) if len(x)]
            keys, digests = [None] * len(sets), [None] * len(sets)
            for i, row in zip(full, band_keys([sets[i] for i in full]) if full else ()):
                keys[i], digests[i] = row, hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
            columns = pa.array([len(x) for x in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_shingles", "digest", "keys"])

    return documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, digest binary, keys array<long>")


def linked_pairs(ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets that are connected by links. Only sets of different blocks are compared, if there are two."""
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    ids, blocks, sets, sizes = ids[order], blocks[order], [sets[i] for i in order], sizes[order]
    # The inverted index: postings sorted by shingle, then set; lists are numbered from 0.
    hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    by_hash = np.argsort(hashes, kind="stable")
    postings, ordered = owners[by_hash], hashes[by_hash]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    begins = np.append(np.flatnonzero(new), len(ordered))
    lengths = np.diff(begins)
    numbered = np.cumsum(new) - 1
    keys = numbered * len(sets) + postings  # ascending, so one binary search finds a set in a list
    lists = np.empty(len(hashes), np.int64)
    lists[by_hash] = numbered
    firsts = np.cumsum(sizes) - sizes
    group, members, links, cross = np.arange(len(sets)), {i: [i] for i in range(len(sets))}, [], len(np.unique(blocks)) > 1
    for i, n in enumerate(sizes):
        own = lists[firsts[i] : firsts[i] + n]
        own = own[lengths[own] > 1]
        # |A & B| >= p / (100 + p) * (|A| + |B|), and only sets at least as large are looked for.
        least = -(-2 * n * percent // (100 + percent))
        if len(own) < least:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        skipped = min(least - 1, int(least / (0.01 * np.log2(lengths[own[-1]]) + 1)))
        short, long = own[: len(own) - skipped], own[len(own) - skipped :]
        # Merging the short lists counts how many of them hold each set.
        starts, counts = begins[short], lengths[short]
        merged = postings[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        occurs = np.bincount(merged, minlength=len(sets))
        found = np.flatnonzero(occurs >= least - skipped)
        found = found[(found > i) & (group[found] != group[i])]
        if cross:
            found = found[blocks[found] != blocks[i]]
        for some in np.array_split(found, len(found) // 512 + 1):
            if not len(some):
                continue
            wanted = long[:, None] * len(sets) + some
            overlap = occurs[some] + (keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted).sum(axis=0)
            for j in some[100 * overlap >= percent * (n + sizes[some] - overlap)]:
                if group[j] != group[i]:
                    small, large = sorted((group[i], group[j]), key=lambda g: len(members[g]))
                    group[members[small]] = large
                    members[large] += members.pop(small)
                    links.append((int(ids[i]), int(ids[j])))
    return links


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """n_shingles and component_id of every document, where component_id is the smallest doc_id reachable by links.

    Two documents link when their shingle sets have a Jaccard similarity of at least `percent` / 100, which must be
    80 or more. Documents without a word, or with null text, link with nothing. doc_id must be unique and not null.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the keys find pairs at a similarity of 80 to 100 percent")
    described = _described(documents).checkpoint()
    copies = described.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"))
    same = described.select("doc_id", "digest").join(copies, "digest").select("doc_id", "first").checkpoint()
    sets = described.join(same.where("doc_id = first").select("doc_id"), "doc_id")

    held = sets.select("doc_id", F.explode("keys").alias("key"))
    shared = held.groupBy("key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = held.join(shared, "key").where("doc_id != least").select("doc_id", "least")
    regions = components(near).join(described.select(F.col("doc_id").alias("node"), "n_shingles"), "node").checkpoint()

    # Small regions share a task; each two blocks of a large one have their own.
    sums = regions.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    everything = regions.agg(F.sum("n_shingles")).first()[0] or 0
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    searched = (
        regions.join(sums, "component").withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int"))
        .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("node").alias("doc_id"), "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
            F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("component"), F.lit(everything // BLOCK_SHINGLES + 1))).otherwise(F.col("component")).alias("region"),
        )
    )

    def hashed(batches):
        for batch in small_batches(batches):
            found = [x.tobytes() for x in shingle_sets(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.binary())], [*batch.schema.names[1:], "hashes"])

    def search(group: pa.Table) -> pa.Table:
        found = [np.frombuffer(x.as_py(), np.uint64) for x in group["hashes"]]
        links = linked_pairs(group["doc_id"].to_numpy(), group["block"].to_numpy(), found, percent)
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*links) if links else ([], []))], ["a", "b"])

    links = (
        documents.select("doc_id", "text").join(bounded_broadcast(searched.checkpoint()), "doc_id")
        .select("text", "doc_id", "block", "one", "two", "region")
        .mapInArrow(hashed, "doc_id long, block int, one int, two int, region long, hashes binary")
        .groupBy("region", "one", "two").applyInArrow(search, "a long, b long")
    )
    found = components(links.unionByName(same.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    return described.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
