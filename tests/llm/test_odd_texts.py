"""Every text operator and the whole pipeline on empty tables and on rows with nulls, repeats and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spreadbook.llm import decontamination, language, lines, near_duplicates, packing, quality, queries, sharding, surrogates, token_files, vector_search
from spreadbook.sources.storage import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns of other tables may have any name, those that the operators use themselves too.
CLASHING = ["length", "piece", "start", "offset", "sequence_id", "component_id", "passages", "page", "line", "shard", "slot", "size", "grade", "n_dropped", "n_replaced", "lang_pred", "score", "expected_grade"]
# Made-up texts.
ROWS = [
    (1, "A plain text of some words that nobody wrote before, about nothing at all.", "en", "a", 10),
    (2, None, None, None, None),
    (3, "", "en", "a", 0),
    (4, "word " * 30_000, "en", "b", None),
    (5, "A plain text of some words that nobody wrote before, about nothing at all.", "de", None, 10),
    (5, "A plain text of some words that nobody wrote before, about nothing at all.", "de", None, 10),
    (None, "Its number is missing.", None, "a", None),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def documents(spark, request):
    shared_folder(spark)
    rows = ROWS if request.param == "odd" else []
    return spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit("taken") for name in CLASHING})


def test_each_operator_answers_for_every_row(spark, documents, tmp_path):
    n = documents.count()
    benchmark = spark.createDataFrame([(1, "a plain text of some words that nobody wrote before"), (None, None)], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (4, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert packing.pack_documents(documents).where("piece = 0").count() == n
    assert near_duplicates.near_duplicates(documents).count() == n
    assert sharding.shard_documents(documents, 4).count() == n
    assert lines.drop_boilerplate(documents).count() == n
    assert surrogates.pseudonymize(documents, "secret").count() == n
    assert decontamination.find_passages(documents, benchmark).count() == n
    assert decontamination.drop_contaminated(documents, benchmark).count() == max(n - 3, 0)
    assert quality.grade(documents, quality.train(documents, quality.document_ratings(labels), 3)).count() == n
    assert language.identify(documents, language.train(documents)).count() == n
    token_files.write_tokens(documents, f"{tmp_path}/store")
    assert token_files.read_tokens(spark, f"{tmp_path}/store").count() == n


def test_search_without_vectors_finds_nothing(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_k(none, none, k=5).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, documents, tmp_path):
    folder = str(tmp_path)
    documents.select(*[c.split()[0] for c in SCHEMA.split(", ")]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "its number is missing and so is this text"), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder).where("piece = 0")
    kept = [x.doc_id for x in packed.orderBy("doc_id").collect()]
    assert kept == ([None, 1, 2, 3, 4] if documents.count() else [])
    assert queries.packed_sequences(spark, folder).where("piece = 0").count() == documents.count()
