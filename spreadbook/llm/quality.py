"""Grades documents by ordinal regression: one set of hashed-text weights with ordered thresholds.

The model is the cumulative link P(grade <= k) = sigmoid(threshold[k] - score), where the score is the mean weight
of a text's distinct terms, times the root of their number. Terms are words, the beginnings of words, runs of
punctuation, and how many of the text's words are distinct.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from spreadbook.llm.tables import sample_rows
from spreadbook.llm.tokens import small_batches

#: Most rated documents that a model is fitted on.
TRAINING_ROWS = 10_000
BUCKETS = 1 << 20
#: A bucket that fewer training documents have gets no weight.
LEAST_DOCUMENTS = 5
#: Letters in the beginnings of words that are terms.
BEGINNINGS = (4, 6)
TERM = re.compile(r"\w+|[^\w\s]+")


def terms(text: str | None) -> np.ndarray:
    """The hash buckets of a text's distinct terms in lower case."""
    words = TERM.findall((text or "").lower())
    distinct = set(words)
    found = distinct | {f"^{x[:n]}" for n in BEGINNINGS for x in distinct if len(x) > n}
    found.add(f" {10 * len(distinct) // max(len(words), 1)}")
    buckets = {zlib.crc32(x.encode("utf-8", "replace")) % BUCKETS for x in found}
    return np.fromiter(buckets, np.int32, len(buckets))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """Weights by hash bucket and one threshold fewer than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """P(grade >= k) for k from 1."""
        found = terms(text)
        return sigmoid(self.weights[found].sum() / max(len(found), 1) ** 0.5 - self.thresholds)


def fit(columns: np.ndarray, sizes: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 200, rate: float = 0.5, shrink: float = 1e-5) -> GradeModel:
    """Maximum likelihood by gradient steps that adapt to each weight.

    `columns` holds the terms of one text after another, `sizes` how many each has, at least one.
    """
    common = np.bincount(columns, minlength=BUCKETS) >= LEAST_DOCUMENTS
    used = np.flatnonzero(common)
    keep = common[columns]
    kept = np.add.reduceat(keep, np.cumsum(sizes) - sizes, dtype=np.int64)
    columns = (np.cumsum(common) - 1)[columns[keep]]
    filled, starts, scale = kept > 0, (np.cumsum(kept) - kept)[kept > 0], 1 / np.sqrt(sizes)
    shares = np.array([(grades < k).mean() for k in range(1, n_grades)]).clip(0.01, 0.99)
    # The thresholds stay in order: the first one and the logarithms of the steps between them are fitted.
    start = np.log(shares / (1 - shares))
    parameters = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, first, gaps = parameters[: len(used)], parameters[len(used)], np.exp(parameters[len(used) + 1 :])
        thresholds = np.concatenate([[-np.inf], first + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.zeros(len(sizes))
        if len(columns):
            score[filled] = np.add.reduceat(weights[columns], starts) * scale[filled]
        upper, lower = sigmoid(thresholds[grades + 1] - score), sigmoid(thresholds[grades] - score)
        slope_upper, slope_lower = upper * (1 - upper) * (grades < n_grades - 1), lower * (1 - lower) * (grades > 0)
        chance = np.maximum(upper - lower, 1e-9)
        by_threshold = np.zeros(n_grades + 1)
        np.add.at(by_threshold, grades + 1, -slope_upper / chance)
        np.add.at(by_threshold, grades, slope_lower / chance)
        by_threshold = by_threshold[1:-1]
        by_weight = np.bincount(columns, np.repeat((slope_upper - slope_lower) / chance * scale, kept), len(used)) / len(sizes)
        tail = np.cumsum(by_threshold[::-1])[::-1] / len(sizes)
        gradient = np.concatenate([by_weight + shrink * weights, tail[:1], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters = parameters - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    full = np.zeros(BUCKETS, np.float32)
    full[used] = parameters[: len(used)]
    gaps = np.exp(parameters[len(used) + 1 :])
    return GradeModel(full, parameters[len(used)] + np.concatenate([[0], np.cumsum(gaps)]))


def train(documents: DataFrame, ratings: DataFrame, n_grades: int, rows: int = TRAINING_ROWS) -> GradeModel | None:
    """Fits a model on at most about `rows` of the `ratings` (doc_id, grade from 0); None if none has a document."""
    rated = ratings.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, n_grades - 1)).select("doc_id", F.col("grade").cast("int"))

    def features(batches):
        for batch in small_batches(batches):
            found = pa.array([terms(x) for x in batch["text"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["grade"], found], ["grade", "terms"])

    chosen = F.broadcast(sample_rows(rated, "doc_id", rows))  # bounded by `rows`
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "grade").mapInArrow(features, "grade int, terms array<int>").toArrow()
    if not sample.num_rows:
        return None
    found = sample["terms"].combine_chunks()
    return fit(found.flatten().to_numpy(), found.value_lengths().to_numpy(), sample["grade"].to_numpy(), n_grades)


def grade(documents: DataFrame, model: GradeModel | None) -> DataFrame:
    """Adds expected_grade and tail_probabilities (P(grade >= k) for k from 1) to every document.

    Columns of these names are replaced. Without a model both are null.
    """
    documents = documents.drop("expected_grade", "tail_probabilities")
    if model is None:
        return documents.withColumns({"expected_grade": F.lit(None).cast("double"), "tail_probabilities": F.lit(None).cast("array<double>")})
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights
    added = [StructField("expected_grade", DoubleType()), StructField("tail_probabilities", ArrayType(DoubleType()))]

    def score(batches):
        for batch in small_batches(batches):
            tails = [shared.value.tails(x).tolist() for x in batch["text"].to_pylist()]
            columns = [*batch.columns, pa.array([sum(x) for x in tails], pa.float64()), pa.array(tails, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "expected_grade", "tail_probabilities"])

    return documents.mapInArrow(score, StructType(documents.schema.fields + added))


def document_ratings(labels: DataFrame) -> DataFrame:
    """Grades from the two labels of a document: 0 toxic, 1 poor, 2 good. Rows without a verdict are left out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade")).where("grade IS NOT NULL")


def select_good(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose chance of the best grade is at least `least`, with their grades.

    Without any labelled document there is nothing to judge by, and all documents stay. A null text counts as empty.
    """
    graded = grade(documents, train(documents, document_ratings(labels), n_grades=3))
    return graded.where(F.coalesce(F.element_at("tail_probabilities", -1) >= least, F.lit(True)))
