"""Puts rows into shards by jump consistent hashing of a stable key."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadbook.llm.tables import number_rows


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key. With one more shard, a key stays or moves into the new one."""
    keys, shard, jump = keys.astype(np.uint64), np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        steps = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (float(1 << 31) / steps)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0, that a key of any type goes to. Only the key and the number of shards decide."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    return jump(F.xxhash64(key))


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """The shard and place of every document: doc_id, size, text_crc32, shard, slot and grown_shard.

    size is the text's UTF-8 bytes and one for the end of the record; a null text has no bytes. slot numbers a
    shard's documents from 0 without gaps. grown_shard is the shard after one more has been appended.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"), shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return number_rows(rows, ["shard"], ["doc_id"], "slot")
