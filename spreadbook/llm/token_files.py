"""Binary token files: each document's ids compressed on their own with one shared zstandard dictionary.

A store is a folder with two Parquet tables, so Spark commits it whole or not at all:

* `dictionary`: one row with the dictionary and its hash;
* `segments`: runs of documents in ascending doc_id order. `body` holds their compressed ids one after another;
  `doc_ids`, `ends` (where each one ends in the body) and `counts` (ids in each) are the index into it, so that
  one document is read by decompressing only its own bytes. `first` and `last` are its doc_ids' bounds, by which
  Parquet skips other segments; `part` and `ids_before` order the segments.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadbook.llm.tables import sample_rows, tasks
from spreadbook.llm.tokens import encoder, sized_batches, small_batches, tokenizer_json

END_OF_DOCUMENT = 0
DICTIONARY_BYTES, LEVEL = 64_000, 3
#: Documents that the dictionary is trained on, and the most bytes taken of each one's ids. Only the
#: compression ratio depends on them.
TRAINING_DOCUMENTS, TRAINING_BYTES = 1_000, 16_000
SEGMENT_BYTES = 1 << 20
SEGMENTS = "part int, ids_before long, first long, last long, dictionary_hash string, doc_ids array<long>, ends array<long>, counts array<long>, body binary"


def train_dictionary(documents: DataFrame, definition: str) -> bytes:
    """A zstandard dictionary from the id arrays of a bounded sample; empty when there is too little to learn."""

    def ids(batches):
        for batch in sized_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array([x[:TRAINING_BYTES] for x in encoder(definition).encode(batch["text"])], pa.binary())], ["ids"])

    sample = [row["ids"] for row in sample_rows(documents.select("doc_id", "text"), "doc_id", TRAINING_DOCUMENTS).select("text").mapInArrow(ids, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(documents: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Writes the ids of all documents to a new store. A null text counts as empty; each document ends with id 0."""
    spark, definition = documents.sparkSession, tokenizer_json(tokenizer)
    trained = train_dictionary(documents, definition)
    digest = hashlib.sha256(trained).hexdigest()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def compress(batches):
        shared = zstandard.ZstdCompressionDict(trained) if trained else None
        if shared:
            shared.precompute_compress(level=LEVEL)  # else every document would digest the dictionary again
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        part, before, n, doc_ids, ends, counts, body = TaskContext.get().partitionId(), 0, 0, [], [], [], bytearray()

        def segment():
            values = [[part], [before], [doc_ids[0]], [doc_ids[-1]], [digest], [doc_ids], [ends], [counts], [bytes(body)]]
            types = [pa.int32(), *[pa.int64()] * 3, pa.string(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], [x.split()[0] for x in SEGMENTS.split(", ")])

        for batch in sized_batches(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(definition).encode(batch["text"])):
                body += packer.compress(ids + end)
                doc_ids.append(doc_id)
                ends.append(len(body))
                counts.append(len(ids) // 4 + 1)
                n += counts[-1]
                if len(body) >= SEGMENT_BYTES:
                    yield segment()
                    before, doc_ids, ends, counts, body = n, [], [], [], bytearray()
        if doc_ids:
            yield segment()

    in_order = documents.select("doc_id", "text").repartitionByRange(2 * tasks(spark), "doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(compress, SEGMENTS).write.option("compression", "none").parquet(f"{folder}/segments")
    spark.createDataFrame([(digest, trained)], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")


def _dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{folder}/dictionary").first()
    return row["dictionary_hash"], bytes(row["dictionary"])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each stored document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    digest, trained = _dictionary(spark, folder)
    segments = spark.read.schema(SEGMENTS).parquet(f"{folder}/segments")
    # One row for each writing task; a segment knows the ids before it in its own part.
    totals = segments.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("part_start"))
    stored = segments.join(F.broadcast(starts), "part").withColumn("ids_before", F.col("ids_before") + F.col("part_start"))

    def decode(batches):
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        for batch in small_batches(batches, 1):
            row = batch.to_pylist()[0]
            if row["dictionary_hash"] != digest:
                raise ValueError(f"a segment of {folder} needs dictionary {row['dictionary_hash']}, the store has {digest}")
            counts, body = np.array(row["counts"], np.int64), memoryview(row["body"])
            checks = []
            for begin, end, n in zip([0, *row["ends"]], row["ends"], row["counts"]):
                ids = unpacker.decompress(body[begin:end])
                if len(ids) != 4 * n:
                    raise ValueError(f"a document in {folder} has {len(ids) // 4} ids; its index says {n}")
                checks.append(zlib.crc32(ids))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (row["doc_ids"], row["ids_before"] + np.cumsum(counts) - counts, counts, checks)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.select("dictionary_hash", "ids_before", "doc_ids", "ends", "counts", "body").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[int] | None:
    """The ids of one document, or None. Only its segment is read, and only its own bytes are decompressed."""
    _, trained = _dictionary(spark, folder)
    at = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    begin = F.when(at > 1, F.element_at("ends", F.greatest(at - 1, F.lit(1)))).otherwise(0)
    row = (
        spark.read.schema(SEGMENTS).parquet(f"{folder}/segments")
        .where((F.col("first") <= doc_id) & (F.col("last") >= doc_id) & F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
        .select(F.col("body").substr((begin + 1).cast("int"), (F.element_at("ends", at) - begin).cast("int")).alias("bytes"))
        .first()
    )
    if row is None:
        return None
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    return np.frombuffer(unpacker.decompress(bytes(row["bytes"])), "<u4").tolist()
