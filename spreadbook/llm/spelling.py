"""Groups spelling variants: words one edit apart, and the far more frequent word that each is a variant of.

Two words at one edit agree in all but one of SEGMENTS segments, so words that agree in the others are brought together.
There, a bit-sliced index has a bit for each word, for every position and letter. One pass over the letters of a word
keeps two kinds of sets: words that agree so far, and words with one error so far, a replaced or an inserted letter.
Each step handles 64 words in one operation; after an inserted letter, positions are shifted by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadbook.functions.joins import bounded_broadcast
from spreadbook.llm.tokens import sized_batches
from spreadbook.llm.words import lengths, runs, utf8

SEGMENTS = 4
#: Words that are searched together, about.
GROUP_WORDS = 4096


def count_words(documents: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """word and n of each word of at least `shortest` letters that the texts hold `least` times.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are put in lower case. Null texts have none.
    """

    def count(batches):
        for batch in sized_batches(batches):
            data, bounds = utf8(batch["text"])
            # U+00C0 to U+00FF are the byte C3 and any one after it.
            letters, two = (data | 32) - 97 < 26, data == 0xC3
            letters |= two
            letters[1:] |= two[:-1]
            found = runs(data, bounds, letters)[0].dictionary_encode()
            n = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary)).astype(np.int64)
            long = pa.array(lengths(found.dictionary) >= shortest)
            word = found.dictionary.filter(long).cast(pa.large_string()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([word, pa.array(n).filter(long)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _bits(flags: np.ndarray) -> np.ndarray:
    """Flags along the last axis, a multiple of 64 of them, as 64-bit numbers."""
    return np.packbits(flags, axis=-1, bitorder="little").view(np.uint64)


def near_pairs(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs at one edit, as two arrays of places in `words`: the first has `length` letters, the second as many or one more."""
    sizes = np.array([len(x) for x in words])
    letters = np.full((len(words) + -len(words) % 64, length + 2), -1, np.int32)
    flat = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    alphabet, codes = np.unique(flat, return_inverse=True)
    row = np.repeat(np.arange(len(words)), sizes)
    letters[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = codes
    asked = np.flatnonzero(sizes == length)
    same_length, longer = (_bits(np.pad(sizes == n, (0, -len(words) % 64))) for n in (length, length + 1))

    def having(position: int) -> np.ndarray:
        """For each letter, the words that have it there."""
        return _bits(letters[:, position] == np.arange(len(alphabet))[:, None])

    found = [], []
    for some in np.array_split(asked, len(asked) // GROUP_WORDS + 1):
        exact = np.full((len(some), len(letters) // 64), ~np.uint64(0))
        replaced, inserted, here = np.zeros_like(exact), np.zeros_like(exact), having(0)
        for position in range(length):
            after = having(position + 1)
            letter = letters[some, position]
            match = here[letter]
            inserted = (inserted | exact) & after[letter]
            replaced = (replaced & match) | (exact & ~match)
            exact &= match
            here = after
        near = (replaced & same_length) | ((inserted | exact) & longer)
        at, block = np.nonzero(near)
        hit, bit = np.nonzero(np.unpackbits(near[at, block][:, None].view(np.uint8), axis=1, bitorder="little"))
        found[0].append(some[at[hit]])
        found[1].append(block[hit] * 64 + bit)
    return np.concatenate(found[0]), np.concatenate(found[1])


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near and near_n for every two of `words` (word and n, each word once) that are one edit apart, both ways.

    An edit inserts, deletes or replaces one code point.
    """
    length = F.length("word")
    # The shorter word of a pair has as many letters as this one, or one fewer. Segments are counted from the start
    # before the edit and from the end after it, so an inserted letter only changes its own.
    keyed = (
        words.withColumn("short", F.explode(F.array(length, length - 1))).where("short >= 0")
        .withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))))
        .withColumns({"begin": F.expr(f"short * segment div {SEGMENTS}"), "end": F.expr(f"short * (segment + 1) div {SEGMENTS}")})
        .withColumn("key", F.xxhash64("segment", F.expr("substr(word, 1, begin)"), F.expr("right(word, short - end)")))
        .select("word", "n", F.col("short").cast("int").alias("short"), "key")
    )
    counts = words.groupBy(length.alias("short")).count().checkpoint()
    either = counts.unionByName(counts.withColumn("short", F.col("short") - 1)).groupBy("short").agg(F.sum("count").alias("words"))
    groups = F.ceil(F.col("words") * SEGMENTS / GROUP_WORDS)

    def search(key: tuple, group: pa.Table) -> pa.Table:
        # A word may have come by several keys.
        group = group.group_by(["word"]).aggregate([("n", "max")])
        words = group["word"].to_pylist()
        short, long = near_pairs(words, key[0].as_py())
        longer = np.array([len(words[x]) for x in long], np.int64) > key[0].as_py()  # equally long words find each other
        one, two = group.take(pa.array(np.append(short, long[longer]))), group.take(pa.array(np.append(long, short[longer])))
        return pa.table([one["word"], one["n_max"], two["word"], two["n_max"]], ["word", "n", "near", "near_n"])

    pairs = (
        keyed.join(bounded_broadcast(either), "short").withColumn("group", F.pmod("key", groups)).select("short", "group", "word", "n")
        .groupBy("short", "group").applyInArrow(search, "word string, n long, near string, near_n long")
    )
    return pairs.distinct()


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The form of each of `words` (word and n): its most frequent near word, if `times` as frequent as the word itself.

    Returns word, form, root, n, n_near and form_n. root is where the forms lead, the word itself if it has none; n_near
    counts the words that are one edit away. Without a form, form and form_n are null. Of equally frequent near words,
    the first in code point order counts. Rows without a word or n are left out.
    """
    words = words.select("word", "n").where("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    near = near_words(words)
    first = F.min(F.struct(-F.col("near_n"), "near"))
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("best")).select("word", "n_near", F.col("best.near").alias("first"), (-F.col("best.col1")).alias("most"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("most") >= times * F.col("n"), F.struct(F.col("first").alias("form"), F.col("most").alias("form_n"))).alias("chosen"),
    ).select("word", "chosen.form", "n", "n_near", "chosen.form_n").checkpoint()
    # Each pass doubles how far a word is led. Frequencies grow at every step, so there are few steps.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = roots.checkpoint()
        further = roots.join(bounded_broadcast(roots.toDF("root", "next")), "root")
        if further.isEmpty():
            break
        roots = roots.join(bounded_broadcast(roots.toDF("root", "next")), "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(bounded_broadcast(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
