"""Runs each text operator on a folder of tables, with the settings meant for production."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadbook.llm import credentials, decontamination, language, lines, near_duplicates, packing, phrases, quality, sharding, surrogates, token_files, vector_search
from spreadbook.llm.tables import read
from spreadbook.sources.storage import shared_folder


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all vectors, of every fiftieth vector."""
    vectors = read(spark, folder, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents worth training on, with their expected grade and the chance of each grade or better."""
    documents = read(spark, folder, "documents")
    return quality.select_good(documents, read(spark, folder, "labels")).select("doc_id", "expected_grade", "tail_probabilities")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name one."""
    documents = read(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language.train(documents.where("NOT held_out"))
    found = language.identify(documents, model)
    return found.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to a new store in the checkpoint folder and reads them back."""
    store = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(read(spark, folder, "documents"), store)
    return token_files.read_tokens(spark, store)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, which only its doc_id and the number of shards decide."""
    sharded = sharding.shard_documents(read(spark, folder, "documents"), shards=16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the benchmark in a document: which item, with how many edits, and where."""
    found = decontamination.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("passages"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced. spreadbook.surrogateSecret sets the secret behind the surrogates."""
    secret = spark.conf.get("spreadbook.surrogateSecret", "not secret: set spreadbook.surrogateSecret")
    return surrogates.pseudonymize(read(spark, folder, "documents"), secret).select("doc_id", "text", "n_replaced")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that stand in many documents of their source."""
    return lines.drop_boilerplate(read(spark, folder, "documents"), "source").select("doc_id", "source", "text", "n_dropped")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets lie in every document: counts by kind, all spans, and a digest of those that patterns found."""
    documents = read(spark, folder, "documents")
    found = credentials.find_secrets(documents, credentials.learn_formats(documents))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    matched = F.filter("secrets", lambda x: x["kind"] != credentials.INFERRED)
    return found.withColumns({f"n_{kind}": count(kind) for kind in credentials.PATTERNS} | {"base_sha256": F.sha2(listed(matched), 256), "spans": listed(F.col("secrets"))}).drop("secrets")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.find_phrases(read(spark, folder, "documents"))
