"""Finds collocations: phrases whose words stand together far more often than by chance.

1. Words are counted per language, and each gets a 64-bit number that no other word has.
2. Pairs of frequent words are counted, then triples of frequent pairs. A task counts its n-grams in a counting quotient
   filter; filters are merged by range. A phrase can't be more frequent than its parts, so nothing frequent is missed.
3. A phrase is scored by its weakest cut into two parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadbook.functions.joins import bounded_broadcast
from spreadbook.llm import quotient_filter
from spreadbook.llm.shingles import mix
from spreadbook.llm.tokens import sized_batches
from spreadbook.llm.words import numbers, runs, utf8

_BYTE = np.arange(256)
_BREAK = np.isin(_BYTE, [*b".,;:!?", 10, 11, 12, 13])
_IN_WORD = ~_BREAK & ~np.isin(_BYTE, [9, 32])
#: Bits of the table that tells a task which words or pairs may be frequent: 32 MB. Chance hits only cost time.
TABLE_BITS = 28
#: Counted n-grams that a task holds before it passes them on, and words of the corpus for each range of the filters.
HELD, RANGE_WORDS = 3_000_000, 2_000_000


class _Words:
    """The words of a batch: each one's number and piece of text, and the distinct ones of each language."""

    def __init__(self, batch: pa.RecordBatch, seed: int):
        data, bounds = utf8(batch["text"])
        words, starts = runs(data, bounds, _IN_WORD[data])
        text = np.searchsorted(bounds, starts, "right") - 1
        self.pieces = np.searchsorted(np.flatnonzero(_BREAK[data]), starts) + text
        words, langs = words.dictionary_encode(), batch["lang"].dictionary_encode()
        self.words, self.langs = words.dictionary, langs.dictionary
        # A word of two languages is two words.
        word, lang = _indices(words), _indices(langs)[text]
        both = pa.array(lang * max(len(self.words), 1) + word).dictionary_encode()
        self.lang, self.word = np.divmod(both.dictionary.to_numpy(), max(len(self.words), 1))
        self.distinct = mix(numbers(self.words, seed)[self.word] + numbers(self.langs, seed + 1)[self.lang])
        self.places = _indices(both)
        self.ids = self.distinct[self.places]

    def counted(self) -> pa.RecordBatch:
        n = np.bincount(self.places, minlength=len(self.distinct)).astype(np.int64)
        lang, word = self.langs.take(pa.array(self.lang)).cast(pa.string()), self.words.take(pa.array(self.word)).cast(pa.large_string())
        return pa.RecordBatch.from_arrays([pa.array(self.distinct.view(np.int64)), lang, word.cast(pa.string()), pa.array(n)], ["id", "lang", "word", "n"])


def _indices(encoded: pa.DictionaryArray) -> np.ndarray:
    return encoded.indices.to_numpy().astype(np.int64)


def _vocabulary(texts: DataFrame) -> tuple[DataFrame, int]:
    """id, lang, word and n of every word, and the seed for which no two words share an id."""
    for seed in range(0, 20, 2):
        def count(batches, seed=seed):
            for batch in sized_batches(batches):
                yield _Words(batch, seed).counted()

        words = texts.mapInArrow(count, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(F.sum("n").alias("n")).checkpoint()
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return words, seed
    raise RuntimeError("words keep sharing numbers")


def _table(places: DataFrame) -> np.ndarray:
    """A bit for each value of the upper TABLE_BITS bits of the 64-bit column `place`: whether it occurs."""
    bit = F.shiftrightunsigned("place", 64 - TABLE_BITS)
    parts = places.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(0x7FFF))).alias("bits"))
    table = np.zeros((1 << (TABLE_BITS - 15), 4096), np.uint8)
    for part, bits in parts.toLocalIterator():
        table[part] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _frequent_ngrams(texts: DataFrame, seed: int, size: int, parts: DataFrame, n_words: int, least: int) -> DataFrame:
    """place, w1 to w`size` and f of each n-gram that occurs `least` times. `parts` has the frequent shorter ones' places."""
    table = texts.sparkSession.sparkContext.broadcast(_table(parts))
    range_bits = (n_words // RANGE_WORDS).bit_length()

    def rows(held):
        made = list(quotient_filter.filters(quotient_filter.merge(held), range_bits))
        columns = {name: pa.array([x[name] for _, x in made], pa.binary()) for name in ("slots", "remainders", "counts")}
        yield pa.RecordBatch.from_pydict({"range": pa.array([x for x, _ in made], pa.int32())} | columns)

    def count(batches):
        held = []
        for batch in sized_batches(batches):
            words = _Words(batch, seed)
            ids, pieces = words.ids, words.pieces
            if len(ids) < size:
                continue
            short = ids if size == 2 else quotient_filter.permute([ids[:-1], ids[1:]])[0]
            bits = short >> np.uint64(64 - TABLE_BITS)
            frequent = (table.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0
            at = np.flatnonzero(frequent[:-1] & frequent[1:] & (pieces[size - 1 :] == pieces[: 1 - size]))
            held.append(quotient_filter.count(quotient_filter.permute([ids[at + i] for i in range(size)])))
            if sum(len(x.counts) for x in held) > HELD:
                yield from rows(held)
                held = []
        if held:
            yield from rows(held)

    def merge(group: pa.Table) -> pa.Table:
        found = quotient_filter.merge([quotient_filter.read(x.pop("range"), range_bits, **x) for x in group.to_pylist()])
        kept = found.counts >= least
        columns = [x[kept] for x in found.columns]
        return pa.table([x.view(np.int64) for x in (columns[0], *quotient_filter.restore(columns))] + [found.counts[kept]], names)

    names = ["place", *(f"w{i + 1}" for i in range(size)), "f"]
    filters = texts.mapInArrow(count, "range int, slots binary, remainders binary, counts binary")
    return filters.groupBy("range").applyInArrow(merge, ", ".join(f"{x} long" for x in names)).checkpoint()


def _score(left: str, right: str) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts of up to 14 digits."""
    return F.expr(f"(CAST(a AS decimal(14,0)) * CAST(a AS decimal(14,0)) * 1000000) div (CAST({left} AS decimal(14,0)) * CAST({right} AS decimal(14,0)))")


def find_phrases(documents: DataFrame, top: int = 2000, least: int = 10, covered: int = 50) -> DataFrame:
    """The `top` phrases of two or three words of each language: lang, rank, phrase, a, l, r, n and score.

    Words stand between spaces and tabs, with A-Z in lower case; no phrase goes over a line break or one of .,;:!? A
    phrase occurs `a` times, `least` at least; its parts at the cut with the lowest score occur l and r times, and the
    language has n words. The score is a million times a * a / (l * r), rounded down. A phrase isn't listed if at least
    `covered` percent of its occurrences lie in one longer phrase. Texts without lang have the language `und`, and null
    texts no words. Ties go to the more frequent phrase, then to the first in byte order.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words, seed = _vocabulary(texts)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n")).checkpoint()
    n_words = int(totals.agg(F.sum("n")).first()[0] or 0)
    words = words.where(F.col("n") >= least).withColumnsRenamed({"n": "f", "id": "w"}).checkpoint()
    pairs = _frequent_ngrams(texts, seed, 2, words.select(F.col("w").alias("place")), n_words, least)
    triples = _frequent_ngrams(texts, seed, 3, pairs, n_words, least)

    word, pair = bounded_broadcast(words.select("w", "f")), bounded_broadcast(pairs.drop("place"))
    inside = triples.select("f", F.inline(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))))
    longer = inside.groupBy("w1", "w2").agg(F.max("f").alias("longer"))
    twos = (
        pairs.withColumnRenamed("f", "a").join(longer, ["w1", "w2"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
        .join(word.toDF("w1", "l"), "w1").join(word.toDF("w2", "r"), "w2")
        .select("w1", "w2", F.lit(None).cast("long").alias("w3"), "a", "l", "r", _score("l", "r").alias("score"))
    )
    threes = (
        triples.withColumnRenamed("f", "a")
        .join(word.toDF("w1", "l1"), "w1").join(pair.toDF("w2", "w3", "r1"), ["w2", "w3"])
        .join(pair.toDF("w1", "w2", "l2"), ["w1", "w2"]).join(word.toDF("w3", "r2"), "w3")
        .withColumns({"one": _score("l1", "r1"), "two": _score("l2", "r2")}).withColumn("first", F.col("one") <= F.col("two"))
        .select("w1", "w2", "w3", "a", F.when(F.col("first"), F.col("l1")).otherwise(F.col("l2")).alias("l"),
                F.when(F.col("first"), F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("one", "two").alias("score"))
    )
    names = bounded_broadcast(words.select("w", "word", "lang"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # All ties of the last place stay until the phrases are spelled out.
    phrases = (
        twos.unionByName(threes).join(names.toDF("w1", "first", "lang"), "w1")
        .withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
        .join(names.toDF("w2", "second", "_"), "w2").join(names.toDF("w3", "third", "_"), "w3", "left")
        .withColumn("phrase", F.concat_ws(" ", "first", "second", "third"))
    )
    return (
        phrases.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")).where(F.col("rank") <= top)
        .join(F.broadcast(totals) if totals.count() <= 10_000 else totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
