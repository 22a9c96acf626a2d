"""Prepares a training corpus: from raw documents to packed token sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which run() writes as Parquet and reads again for the
next one. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadbook.functions.joins import bounded_broadcast
from spreadbook.llm import decontamination, lines, near_duplicates, packing, quality
from spreadbook.llm.tables import read
from spreadbook.sources.storage import shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic and poor documents."""
    return quality.select_good(docs, read(spark, folder, "labels")).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the lines that many documents of a source have."""
    cleaned = lines.drop_boilerplate(docs, "source")
    return cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates."""
    others = near_duplicates.near_duplicates(docs).where("component_id != doc_id").select("doc_id").checkpoint()
    return docs.join(bounded_broadcast(others), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("boilerplate", drop_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in `folder`. Their results stay in a new folder beside the checkpoints."""
    docs, results = read(spark, folder, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{results}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
